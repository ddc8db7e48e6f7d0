"""Exact substring deduplication using suffix arrays.

A full suffix array is many times larger than its corpus. This module sorts only the suffixes at anchors that occur
more than once, with one bucket per anchor. A forward sort and a backward sort together determine, for every window
around an anchor, whether another window matches it on both sides.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from evenkeel.llm.anchors import EXCERPTS_SCHEMA, excerpts_of
from evenkeel.llm.batches import concat_texts, text_udf
from evenkeel.llm.corpus import DOC_KEY, join_findings, document_key
from evenkeel.llm.spans import (
    remove_byte_spans,
    evaluate_once,
    merge_spans,
    empty_if_null,
)
from evenkeel.llm.suffix_sort import Suffixes
from evenkeel.operators.joins import lookup_join
from evenkeel.plans.materialize import materialize, materialize_and_count, scratch_scope

# Factor by which the band width shrinks on each iteration that leaves an oversized bucket.
_BAND_SHRINK_FACTOR = 8


def remove_repeats(
    docs: DataFrame, window: int = 400, bucket_rows: int = 1024
) -> DataFrame:
    """Add `spans`, the ranges of `text` covered by duplicate `window`-byte substrings, and `kept`, the remaining bytes.

    Text is read as UTF-8, and `spans` are merged byte ranges. Every occurrence is removed, including the first,
    whether its duplicate is in another row, is in the same text or overlaps it. Matches never cross document
    boundaries. Removing a span may split a character; use `make_valid_utf8` to convert `kept` back to text.

    Null or empty text yields empty `kept` and `spans`. Duplicate rows count as duplicates of each other's substrings.
    Empty input returns an empty result. Existing columns with the same names as the output columns are replaced.

    No task sorts more than `bucket_rows` suffixes together: larger buckets are split, which does not affect the result.
    """
    if window < 1 or bucket_rows < 2:
        raise ValueError("window must be at least 1 and bucket_rows at least 2")
    with scratch_scope(docs.sparkSession) as materialize_result:
        spans = materialize_result(
            merge_spans(
                reduce(DataFrame.union, _find_repeated_spans(docs, window, bucket_rows))
            )
        )
    docs_with_spans = join_findings(docs, spans).withColumn(
        "spans", empty_if_null("spans")
    )
    return docs_with_spans.withColumn(
        "kept", remove_byte_spans(col("text"), col("spans"))
    )


def _find_repeated_spans(
    docs: DataFrame, window: int, bucket_rows: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of `key`, `start` and `end` that together cover all repeated windows."""
    excerpts_udf = text_udf(
        docs.sparkSession, partial(excerpts_of, window=window), EXCERPTS_SCHEMA
    )
    doc_excerpts = materialize(
        docs.select(
            document_key().alias(DOC_KEY), excerpts_udf("text").alias("excerpts")
        )
    )
    anchors = doc_excerpts.select(DOC_KEY, inline("excerpts"))
    yield anchors.filter(col("echo_end") > 0).select(
        DOC_KEY, "start", col("echo_end").alias("end")
    )

    excerpts, n_oversized = materialize_and_count(
        _fetch_shared_anchor_excerpts(docs, anchors, bucket_rows), col("crowded")
    )
    sortable = excerpts.filter(~col("crowded"))
    band_width = window
    oversized = excerpts.filter("crowded")
    while n_oversized:
        duplicate_spans, distinct = _deduplicate_excerpts(oversized.drop("crowded"))
        yield duplicate_spans
        buckets, n_oversized = materialize_and_count(
            _shared_buckets(distinct, bucket_rows), col("crowded")
        )
        excerpts = lookup_join(distinct, buckets, "bucket", "inner")
        sortable = sortable.unionByName(excerpts.filter(~col("crowded")))
        band_width = max(band_width // _BAND_SHRINK_FACTOR, 1)
        oversized = _split_into_bands(excerpts.filter("crowded"), window, band_width)

    yield (
        sortable.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_sort_buckets, window=window),
            f"{DOC_KEY} struct<id:bigint,check:bigint>, start int, end int",
        )
    )


def _shared_buckets(excerpts: DataFrame, bucket_rows: int) -> DataFrame:
    bucket_sizes = excerpts.groupBy("bucket").count().filter(col("count") > 1)
    return bucket_sizes.select("bucket", (col("count") > bucket_rows).alias("crowded"))


def _fetch_shared_anchor_excerpts(
    docs: DataFrame, anchors: DataFrame, bucket_rows: int
) -> DataFrame:
    """Fetch the `bytes` of excerpts whose anchor occurs more than once. No other text is passed downstream."""
    candidates = materialize(
        lookup_join(
            anchors,
            materialize(_shared_buckets(anchors, bucket_rows)),
            "bucket",
            "inner",
        )
        .groupBy(DOC_KEY)
        .agg(
            sort_array(
                collect_set(struct("start", "length", "anchor", "bucket", "crowded"))
            ).alias("wanted")
        )
    )

    def with_bytes(data: Column) -> Column:
        return transform(
            "wanted",
            lambda excerpt: excerpt.withField(
                "bytes", data.substr(excerpt["start"] + 1, excerpt["length"])
            ),
        )

    return (
        join_findings(docs.select("doc_id", "text"), candidates, "inner", bulky=True)
        .withColumn(DOC_KEY, document_key())
        .select(DOC_KEY, inline(evaluate_once(col("text").cast("binary"), with_bytes)))
        .drop("length")
    )


def _deduplicate_excerpts(excerpts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of excerpts with an exact duplicate in their bucket, and the deduplicated excerpts."""
    hashed = excerpts.withColumn(
        "digest", concat_ws(":", "bucket", "anchor", sha2("bytes", 256))
    )
    groups = materialize(
        hashed.groupBy("digest").agg(
            count("*").alias("copies"), F.min(struct(*excerpts.columns)).alias("one")
        )
    )
    duplicates = lookup_join(
        hashed, groups.filter(col("copies") > 1).select("digest"), "digest", "inner"
    )
    return duplicates.select(
        DOC_KEY, "start", col("start") + length("bytes")
    ), groups.select("one.*")


def _split_into_bands(excerpts: DataFrame, window: int, band_width: int) -> DataFrame:
    """Split each excerpt into bands of up to `band_width` windows, by the distance from window start to anchor.

    The windows in a band share all but `band_width - 1` of their bytes, which are hashed into a finer bucket key.
    With a band width of 1, each bucket contains only duplicates of a single window.
    """
    anchor = col("anchor")
    data = col("bytes")
    band_index = col("band")
    min_distance = anchor - (length(data) - window)
    band_max = least(anchor, band_index * band_width + band_width - 1)
    band_min = greatest(min_distance, band_index * band_width)
    shared_bytes = data.substr(
        anchor - band_index * band_width + 1, lit(window - band_width + 1)
    )
    band_indices = sequence(
        (min_distance / band_width).cast("int"), (anchor / band_width).cast("int")
    )
    return excerpts.withColumn("band", explode(band_indices)).select(
        DOC_KEY,
        (col("start") + anchor - band_max).alias("start"),
        band_max.alias("anchor"),
        xxhash64("bucket", band_index, shared_bytes).alias("bucket"),
        data.substr(anchor - band_max + 1, band_max - band_min + window).alias("bytes"),
    )


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort batches ordered by bucket. Each batch's last bucket is buffered, as it may continue in the next batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        buckets = batch["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        pending = [batch[last_bucket_start:]]
        if last_bucket_start:
            yield _find_repeated_windows(batch[:last_bucket_start], window)
    yield from (_find_repeated_windows(remainder, window) for remainder in pending)


def _find_repeated_windows(excerpts: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the span from each excerpt's first repeated window to its last. These windows all overlap at the anchor."""
    text, offsets = concat_texts(excerpts["bytes"])
    data = np.frombuffer(text, np.uint8)
    anchor_offsets = excerpts["anchor"].to_numpy().astype(np.int64)
    anchors = offsets[:-1] + anchor_offsets
    _, bucket_sizes = np.unique(excerpts["bucket"].to_numpy(), return_counts=True)
    forward_order, forward_lcp = Suffixes(
        data, anchors, offsets[1:] - 1 - anchors
    ).sort(bucket_sizes)
    backward_order, backward_lcp = Suffixes(
        data[::-1], len(data) - anchors, anchor_offsets
    ).sort(bucket_sizes)

    n_anchors = len(anchors)
    backward_rank = np.argsort(backward_order)[forward_order]
    max_distance = np.full(n_anchors, -1)
    min_distance = np.full(n_anchors, window)
    for distance in range(backward_lcp.max() + 1):
        # Two windows are equal if, in both suffix arrays, the longest common prefix (LCP) never drops
        # below the required length between their anchors.
        forward_groups = np.cumsum(forward_lcp < window - distance)
        backward_groups = np.cumsum(backward_lcp < distance)
        group_ids = forward_groups * n_anchors + backward_groups[backward_rank]
        order = np.argsort(group_ids, kind="stable")
        duplicate_indices = np.flatnonzero(np.diff(group_ids[order]) == 0)
        repeated = forward_order[
            order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
        ]
        max_distance[repeated] = distance
        min_distance[repeated] = np.minimum(min_distance[repeated], distance)

    doc_positions = excerpts["start"].to_numpy() + anchor_offsets
    spans = {
        "start": np.int32(doc_positions - max_distance),
        "end": np.int32(doc_positions - min_distance + window),
    }
    return pa.record_batch({DOC_KEY: excerpts[DOC_KEY], **spans}).filter(
        max_distance >= 0
    )
