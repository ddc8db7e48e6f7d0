"""Load corpus tables, each stored as a Parquet file or directory under a data directory."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.sources.data_folder import table_path
from evenkeel.sources.schemas import SchemaError

# Columns that the operators read. Extra columns are allowed.
REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with all its columns, raising `SchemaError` if a required column is missing."""
    path = table_path(data_dir, table_name)
    table = spark.read.parquet(path)
    if missing := [
        column for column in REQUIRED_COLUMNS[table_name] if column not in table.columns
    ]:
        raise SchemaError(f"{path} lacks {', '.join(missing)}")
    return table
