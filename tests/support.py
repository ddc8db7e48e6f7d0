"""Test helpers for building small DataFrames and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.sources.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_parquet_file(
    path: Path, rows: Iterable[Sequence], schema: StructType
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    # Parquet statistics exclude NaN, so a reader could wrongly infer that the file contains no NaN values.
    pq.write_table(to_arrow_table(rows, schema), path, write_statistics=False)


def write_data_folder(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write a data folder and return its path. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet_file(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def evaluate_expression(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    values: Iterable,
    dtype: str,
) -> list:
    """Apply a column expression to each value and return the results in input order."""
    df = frame(spark, enumerate(values), f"place int, value {dtype}")
    return [
        result
        for _, result in sorted(
            collect_rows(df.select("place", expression(df["value"])))
        )
    ]


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def count_scanned_rows(df: DataFrame) -> int:
    """Run a simple filter query and return the number of rows output by its file scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session's tasks."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def corrupt_parquet_files(folder: Path | str) -> None:
    """Zero out the Parquet files in a folder so reads fail, preserving file sizes and timestamps."""
    for file in Path(folder).glob("*.parquet"):
        original_stat = file.stat()
        file.write_bytes(b"\0" * original_stat.st_size)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "**/*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection.execute(sql)


def parquet_files(folder: Path | str) -> dict[str, int]:
    """Map each Parquet file under a folder to its modification time, for detecting rewrites."""
    return {
        str(file.relative_to(folder)): file.stat().st_mtime_ns
        for file in Path(folder).rglob("*.parquet")
    }


def find_rewritten_folders(
    before: Mapping[str, int], after: Mapping[str, int]
) -> set[str]:
    """Return the non-hidden top-level folders that differ between two `parquet_files` snapshots."""
    changed = {Path(file).parts[0] for file, _ in before.items() ^ after.items()}
    return {folder for folder in changed if not folder.startswith("_")}


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def stop(*_arguments: object, **_options: object) -> None:
    raise SimulatedCrash


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    result = run_sql(sql, data_dir)
    sql_dtypes = [(name, str(dtype).lower()) for name, dtype, *_ in result.description]
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in sql_dtypes
    ]
    assert_same_rows(df, result.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, counting duplicates. Floats use a tolerance, and NaN equals NaN."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
