"""Previews and summaries of the two input tables, and the top keys report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    grouping,
    lit,
    struct,
)

from evenkeel.functions.numbers import percent, rounded_percent
from evenkeel.functions.text import format_percent, format_thousands
from evenkeel.operators.frequencies import top_keys
from evenkeel.operators.profiling import union_all
from evenkeel.plans.materialize import materialize
from evenkeel.sales.rollup import WALK_IN_CUSTOMER
from evenkeel.sources import storage
from evenkeel.sources.documents import format_csv, format_markdown_table


def preview(df: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` rows, sorted by all columns (nulls last) so the result is deterministic."""
    return df.orderBy(*map(asc_nulls_last, df.columns)).limit(limit)


def summarize_fact_table(
    transactions: DataFrame, hot_key: int = WALK_IN_CUSTOMER, limit: int = 10
) -> DataFrame:
    """Compute row counts and percentages for the `total`, `hot_key`, `top_key` and `day` sections in one scan."""
    counts = materialize(
        transactions.groupingSets([["customer_id"], ["day"]], "customer_id", "day").agg(
            (grouping("day") == 0).alias("is_day"), count("*").alias("row_count")
        )
    )
    day_counts = counts.filter("is_day")
    key_counts = counts.filter(~col("is_day"))
    row_count_sum = coalesce(F.sum("row_count"), lit(0)).alias("row_count")
    hot_key_counts = key_counts.filter(col("customer_id") == hot_key)
    sections = {
        "total": day_counts.agg(row_count_sum),
        "hot_key": hot_key_counts.agg(
            row_count_sum, lit(hot_key).cast("bigint").alias("customer_id")
        ),
        "top_key": key_counts.orderBy(
            desc("row_count"), asc_nulls_last("customer_id")
        ).limit(limit),
        "day": day_counts,
    }
    return union_all(
        df.withColumn("section", lit(name)) for name, df in sections.items()
    ).select(
        "section",
        "customer_id",
        "day",
        "row_count",
        coalesce(
            percent("row_count", day_counts.agg(row_count_sum).scalar()), lit(0.0)
        ).alias("pct"),
    )


def save_top_keys(
    df: DataFrame, key: str, output_dir: str, limit: int = 10
) -> DataFrame:
    """Write the heaviest keys to `top_keys.csv` and `top_keys.md` in `folder`, and return the saved rows.

    Both files come from one evaluation of at most `limit` rows, so they cannot disagree.
    """
    spark = df.sparkSession
    total = df.count()
    shares = top_keys(df, key, limit).select(
        key,
        col("row_count").alias("count"),
        rounded_percent(col("row_count"), lit(total)).alias("pct"),
    )
    top_rows = shares.select(
        "*",
        struct(key, format_thousands("count"), format_percent("pct")).alias("shown"),
    ).collect()

    summary = [f"# Most frequent values of {key}", "", f"The table has {total:,} rows."]
    if top_rows:
        hottest_key, _, share = top_rows[0].shown
        summary += [
            f"Its hottest key is {key} = {'null' if hottest_key is None else hottest_key}, with {share} of them.",
            "",
            format_markdown_table(shares.columns, [row.shown for row in top_rows]),
        ]
    csv_path = storage.join(output_dir, "top_keys.csv")
    storage.write_text(
        spark, csv_path, format_csv([shares.columns, *(row[:-1] for row in top_rows)])
    )
    storage.write_text(
        spark, storage.join(output_dir, "top_keys.md"), "\n".join(summary) + "\n"
    )
    return spark.read.csv(
        csv_path, shares.schema, header=True, escape='"', multiLine=True
    )
