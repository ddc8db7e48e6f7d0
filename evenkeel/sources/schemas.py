"""Table schemas and DataFrame schema validation.

All timestamps are `timestamp_ntz` values in UTC, so results do not depend on the session time zone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from evenkeel.functions.times import to_utc_ntz

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


TRANSACTIONS_SCHEMA = build_schema(
    id=LONG, customer_id=LONG, amount=DOUBLE, event_ts=TIME, day=DATE
)
CUSTOMERS_SCHEMA = build_schema(customer_id=LONG, segment=TEXT, signup_date=DATE)
DAILY_SALES_SCHEMA = build_schema(
    event_date=DATE, segment=TEXT, bucket=TEXT, tx_count=LONG, revenue=DOUBLE
)
RUNS = build_schema(
    model_name=TEXT,
    run_id=TEXT,
    start_ts=TIME,
    end_ts=TIME,
    duration_seconds=DOUBLE,
    status=TEXT,
    cost_eur=DOUBLE,
)
RUN_LOG_LINES_SCHEMA = build_schema(log_file=TEXT, line_no=LONG, line_text=TEXT)
LINEAGE_SCHEMA = build_schema(
    logged_ts=TIME, action=TEXT, model_name=TEXT, path=TEXT, version=TEXT
)
REGISTRY_SCHEMA = build_schema(
    model_name=TEXT,
    owner=TEXT,
    description=TEXT,
    inputs=TEXT,
    outputs=TEXT,
    schedule=TEXT,
    tier=TEXT,
)
STORAGE_FILES_SCHEMA = build_schema(path=TEXT, size_bytes=LONG, modified_ts=TIME)

# Composite key that is expected to uniquely identify a transaction.
TRANSACTION_KEY = ("day", "customer_id", "id")

TABLE_SCHEMAS = {
    "raw_transactions": TRANSACTIONS_SCHEMA,
    "resent_transactions": TRANSACTIONS_SCHEMA,
    "raw_customers": CUSTOMERS_SCHEMA,
    "job_runs": RUNS,
    "run_log_lines": RUN_LOG_LINES_SCHEMA,
    "model_lineage": LINEAGE_SCHEMA,
    "models_registry": REGISTRY_SCHEMA,
    "storage_files": STORAGE_FILES_SCHEMA,
}

# Source types that can be cast losslessly to each declared type. Spark infers a partition column as void
# when all its values are null.
_LOSSLESS_CASTS = {
    "date": {"void"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"float"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def conform_to_schema(
    df: DataFrame, schema: StructType, name: str = "input"
) -> DataFrame:
    """Return the declared columns in their declared order and types, or raise `SchemaError`.

    Narrower numeric types are widened, timestamps become UTC `timestamp_ntz` and extra columns are dropped.
    """
    dtypes = dict(df.dtypes)
    errors = [
        error
        for field in schema
        if (error := describe_type_mismatch(field, dtypes.get(field.name)))
    ]
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    return df.select(
        *[
            (
                field.name
                if dtypes[field.name] == field.dataType.simpleString()
                else _cast_to_field_type(field)
            )
            for field in schema
        ]
    )


def describe_type_mismatch(field: StructField, actual: str | None) -> str | None:
    """Return an error message if the column is missing or type `actual` is incompatible with `field`, else None."""
    expected = field.dataType.simpleString()
    if actual == expected or actual in _LOSSLESS_CASTS.get(expected, ()):
        return None
    return (
        f"{field.name} is {actual}, expected {expected}"
        if actual
        else f"{field.name} is missing"
    )


def describe_schema(df: DataFrame) -> list[str]:
    """Return one line per column with its name, type and nullability."""
    return [
        f"{field.name}: {field.dataType.simpleString()} ({'nullable' if field.nullable else 'not null'})"
        for field in df.schema
    ]


def _cast_to_field_type(field: StructField) -> Column:
    column = col(field.name)
    return (
        to_utc_ntz(column) if field.dataType == TIME else column.cast(field.dataType)
    ).alias(field.name)
