"""Load platform tables from a data directory, where each is a file or directory named `<name>.parquet`.

The run log, lineage log and registry, which teams edit manually or append to, may instead be CSV with a
header, named `<name>.csv`. A lake's `ops` zone uses this layout.
"""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.sources import storage
from evenkeel.sources.csv_log import CsvLog
from evenkeel.sources.schemas import TABLE_SCHEMAS
from evenkeel.sources.tables import read_validated_table
from evenkeel.sources.text import read_csv, read_lines


def table_path(data_dir: str, name: str, extension: str = "parquet") -> str:
    """Return the path of table `name` in `data_dir`."""
    return storage.join(data_dir, f"{name}.{extension}")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a platform table with its declared schema. Parquet takes precedence over CSV if both exist."""
    schema = TABLE_SCHEMAS[name]
    parquet_path = table_path(data_dir, name)
    csv_path = table_path(
        data_dir, "job_runs" if name == "run_log_lines" else name, "csv"
    )
    if not storage.exists(spark, parquet_path) and storage.exists(spark, csv_path):
        if name in ("job_runs", "model_lineage"):
            return CsvLog(spark, csv_path, schema).read()
        if name == "models_registry":
            return read_csv(spark, csv_path, schema)
        if name == "run_log_lines":
            return read_lines(spark, csv_path)
    return read_validated_table(spark, parquet_path, schema)
