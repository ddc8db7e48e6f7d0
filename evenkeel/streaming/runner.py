"""Helpers for reading file streams and starting queries with an available-now or processing-time trigger."""

import math
import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from evenkeel.plans.materialize import materialize, scratch_scope
from evenkeel.plans.settings import (
    SHUFFLE_PARTITIONS,
    overridden,
    get_stream_task_bytes,
)
from evenkeel.sources import storage
from evenkeel.sources.snapshots import SnapshotTable

# Maximum input per core in each micro-batch when processing a backlog.
_BATCH_BYTES_PER_CORE = 1024**3

# State is never evicted, so store it on disk rather than on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Each state partition has its own off-heap write buffer, so the partitions on a core share this memory budget.
_WRITE_BUFFER_CONF_KEY = "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB"
_BUFFER_MB_PER_CORE, _LEAST_BUFFER_MB = 64, 8


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files as a stream from `path`, which may be a directory or a single file."""
    if storage.is_file(spark, path):
        # The file source rejects a path to a single file, but accepts a glob that matches only that file.
        parent, name = posixpath.split(path)
        path = storage.join(parent, f"{{{name}}}")
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        max_bytes = (
            bytes_per_batch
            or _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    # By default, Spark ignores files modified more than a week before the newest one.
    return reader.option("maxFileAge", "36500d").parquet(path).select(*schema.names)


@contextmanager
def paced_files(
    spark: SparkSession, path: str, schema: StructType
) -> Iterator[DataFrame]:
    """Yield a rate-limited `read_parquet_stream` for a query that keeps state for most rows.

    Start the query inside the block. Each task holds its whole share of a batch in memory, so that share is capped
    at `get_stream_task_bytes`. A batch contains at least one file, so the number of state partitions is sized for
    the largest file. Spark fixes that number when the query first starts.
    """
    task_bytes = get_stream_task_bytes(spark)
    cores = spark.sparkContext.defaultParallelism
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    max_file_bytes = files_df.agg(F.max("length")).first()[0] or 0
    num_partitions = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS, None) or cores),
        math.ceil(max_file_bytes / task_bytes),
    )
    buffer_mb = max(
        _BUFFER_MB_PER_CORE // math.ceil(num_partitions / cores), _LEAST_BUFFER_MB
    )
    settings = {
        SHUFFLE_PARTITIONS: num_partitions,
        "spark.sql.files.maxPartitionBytes": task_bytes,
        # The default open cost would pack at most two files, however small, into a task of this size.
        "spark.sql.files.openCostInBytes": task_bytes // 32,
        _WRITE_BUFFER_CONF_KEY: spark.conf.get(_WRITE_BUFFER_CONF_KEY, None)
        or buffer_mb,
    }
    with overridden(spark, settings):
        yield read_parquet_stream(
            spark, path, schema, bytes_per_batch=num_partitions * task_bytes
        )


def start(
    writer: DataStreamWriter,
    spark: SparkSession,
    checkpoint_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that triggers at `interval` or, without one, processes all available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # AQE cannot coalesce state partitions, so default to one per core.
    defaults = {
        **_ROCKSDB_STATE_STORE_CONF,
        SHUFFLE_PARTITIONS: spark.sparkContext.defaultParallelism,
    }
    with overridden(
        spark,
        {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        },
    ):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def get_checkpoint_path(table: SnapshotTable) -> str:
    """Return the checkpoint path for the stream that writes to `table`.

    The checkpoint is stored inside the table because neither is usable without the other. A table with versions
    but no checkpoint is rejected: batch IDs start at zero, so new batches would be mistaken for replays.
    """
    checkpoint_path = storage.join(table.path, "_checkpoint")
    if table.latest() and not storage.exists(table.spark, checkpoint_path):
        raise ValueError(
            f"{table.path} has versions but no checkpoint of a stream that wrote them"
        )
    return checkpoint_path


def start_snapshot_merge(
    updates_df: DataFrame,
    table: SnapshotTable,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each batch of `updates_df` into `table` exactly once, using `merge_fn(state_df, batch_df)`.

    The batch ID is committed as the table version, so a batch replayed after a restart is not merged again.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(table.spark):
            # Even a replayed batch must be evaluated so that its state is committed to the state store.
            batch_df = materialize(batch_df)
            if not table.has_version(batch_id):
                table.commit(merge_fn(table.read(), batch_df), version=batch_id)

    writer = updates_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(writer, table.spark, get_checkpoint_path(table), interval)
