"""SparkSession setup for the CLI and the tests.

All other modules use the session passed to them and work in any session time zone.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from evenkeel.plans.settings import SHUFFLE_PARTITIONS, is_local

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "evenkeel",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the spark-submit setting applies.

    In local mode, the number of shuffle partitions defaults to one per core unless set explicitly.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULTS, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark
