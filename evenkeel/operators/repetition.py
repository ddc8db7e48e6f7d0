"""Row replication based on a count column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from evenkeel.plans.settings import get_shuffle_partitions, get_slice_rows


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row `count_col` times, adding a zero-based copy index in `index_col`.

    Large counts are split into chunks so that no single task generates all copies. The partition count is
    explicit because Spark would otherwise size partitions by the small input rather than the exploded output.
    """
    spark = df.sparkSession
    chunk_size = get_slice_rows(spark)
    chunk_start = col("_first")
    count = col(count_col).cast("bigint")
    return (
        df.filter(count > 0)
        .withColumn("_first", explode(sequence(lit(0), count - 1, lit(chunk_size))))
        .repartition(get_shuffle_partitions(spark), *df.columns, chunk_start)
        .withColumn(
            index_col,
            explode(sequence(chunk_start, least(chunk_start + chunk_size, count) - 1)),
        )
        .drop("_first")
    )
