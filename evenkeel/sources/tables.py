"""Readers for partitioned and unpartitioned Parquet tables."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from evenkeel.sources import storage
from evenkeel.sources.footers import validate_file_schemas
from evenkeel.sources.schemas import DOUBLE, LONG, conform_to_schema, build_schema


def read_validated_table(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read an externally written table, validating every file against `schema`.

    An empty directory is read as an empty table; a missing directory raises an error.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return create_empty_table(spark, schema)
    if not storage.is_file(spark, path):
        validate_file_schemas(spark, path, schema)
        # The file Spark inferred the schema from may have narrower numeric types than the others.
        inferred = {field.name: field.dataType for field in df.schema}
        widened = inferred | {
            f.name: f.dataType
            for f in schema
            if f.dataType in (LONG, DOUBLE) and f.name in inferred
        }
        if widened != inferred:
            conform_to_schema(df, schema, path)
            df = spark.read.schema(build_schema(**widened)).parquet(path)
    return conform_to_schema(df, schema, path)


def read_trusted_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table known to match `schema`. Partition columns get their declared type and position."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with `schema`."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)
