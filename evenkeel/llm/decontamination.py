"""Finds and removes benchmark passages that have leaked into a corpus.

The benchmark's word windows (n-grams) are broadcast as a hash set. Each task hashes the windows of its own
documents, looks them up and verifies every match word by word, so the corpus is read once and never shuffled.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_set,
    flatten,
    inline,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from evenkeel.llm import batches
from evenkeel.llm.batches import NOT_ALPHANUMERIC, TokenizedBatch
from evenkeel.llm.corpus import DOC_KEY, join_findings, document_key, with_struct_fields
from evenkeel.llm.spans import (
    SPANS_SCHEMA,
    remove_byte_spans,
    merge_spans,
    empty_if_null,
    total_length,
)
from evenkeel.plans.materialize import materialize
from evenkeel.plans.sizing import measure_table_bytes

_FILTER_BITS = 24


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 8 * 1024 * 1024,
) -> DataFrame:
    """Annotate each `text` with its overlap with `benchmark`, a table of `item_id` and `text`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item's windows are
    its sequences of `window` consecutive words, or the whole item if it is shorter. The added columns are
    `n_words`, `n_hit` (words covered by a matching window), the runs of matched words as `word_spans` and as
    UTF-8 byte `spans`, and the sorted ids of the matching `items`.

    Null and empty texts have no words, in either input. Duplicate item ids are listed once; an item with a null
    id still matches but is not listed. Each row is scanned independently and in full.
    Empty input returns an empty result, and existing columns with the output names are overwritten.

    Up to roughly `shard_bytes` of items are broadcast at a time. A larger benchmark requires one scan per shard
    and produces the same result.
    """
    items = benchmark.select("item_id", "text").dropna(subset="text").distinct()
    num_shards = math.ceil(measure_table_bytes(items) / shard_bytes)
    if num_shards <= 1:
        annotated_docs = with_struct_fields(docs, _benchmark_matches(items, window))
    else:
        annotated_docs = join_findings(
            docs, materialize(_find_matches_by_shard(docs, items, window, num_shards))
        )
    return annotated_docs.withColumns(
        {
            "n_hit": total_length("word_spans"),
            "items": sort_array(array_distinct(array_compact("items"))),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the documents that match no benchmark window, with the columns added by `find_contamination`."""
    return find_contamination(docs, benchmark, window).filter(col("n_hit") == 0)


def cut_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Run `find_contamination` and remove the matched `spans` from each `text`. Null text becomes an empty string."""
    cleaned_text = remove_byte_spans(col("text"), col("spans")).cast("string")
    return find_contamination(docs, benchmark, window).withColumn("text", cleaned_text)


def _find_matches_by_shard(
    docs: DataFrame, items: DataFrame, window: int, num_shards: int
) -> DataFrame:
    keyed_docs = docs.select(document_key().alias(DOC_KEY), "text")
    shard = pmod(xxhash64("item_id", "text"), lit(num_shards))
    scans = (
        with_struct_fields(
            keyed_docs, _benchmark_matches(items.filter(shard == shard_id), window)
        )
        for shard_id in range(num_shards)
    )
    matches = reduce(
        DataFrame.union, (materialize(scan.drop("text")) for scan in scans)
    )
    merged = matches.groupBy(DOC_KEY).agg(
        F.max("n_words").alias("n_words"), flatten(collect_set("items")).alias("items")
    )
    for span_col in ("word_spans", "spans"):
        merged_spans = merge_spans(matches.select(DOC_KEY, inline(span_col)), span_col)
        merged = merged.join(merged_spans, DOC_KEY, "left").withColumn(
            span_col, empty_if_null(span_col)
        )
    return merged


def _benchmark_matches(items: DataFrame, window: int) -> Column:
    """Build an expression that scans `text` for the windows of `items`, which must be small enough to broadcast."""
    spark, table = items.sparkSession, items.toArrow()
    words = TokenizedBatch(table["text"].combine_chunks(), NOT_ALPHANUMERIC, lower=True)
    widths = np.minimum(words.counts, window)
    window_sets = [
        vars(_WindowSet.of(words, widths == width, width))
        for width in set(widths.tolist()) - {0}
    ]
    vocabulary = {word: code + 1 for code, word in enumerate(words.distinct())}
    broadcast_index = spark.sparkContext.broadcast(
        (vocabulary, window_sets, table["item_id"].combine_chunks())
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    return_type = f"struct<n_words:bigint,items:array<{id_type}>,word_spans:{SPANS_SCHEMA},spans:{SPANS_SCHEMA}>"
    return batches.text_udf(
        spark, lambda texts: _scan_batch(texts, *broadcast_index.value), return_type
    )("text")


@dataclass(frozen=True)
class _WindowSet:
    """An index of the distinct windows of one `width`, sorted by their `hashes`.

    Window `w` is `numbers[starts[w]:][:width]` and belongs to `items[item_offsets[w]:item_offsets[w + 1]]`.
    `occupied` is a bitmap indexed by hash prefix, which rejects most non-matches without a binary search.
    """

    width: int
    numbers: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    occupied: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray

    @classmethod
    def of(
        cls, words: TokenizedBatch, item_mask: np.ndarray, width: int
    ) -> "_WindowSet":
        word_ids = (words.codes + 1).astype(np.uint32)
        starts = words.window_starts(width)
        starts = starts[item_mask[words.owners[starts]]]
        hashes = batches.window_hashes(word_ids, width)
        windows = np.lib.stride_tricks.sliding_window_view(word_ids, width)
        starts = starts[np.lexsort([*windows[starts].T, hashes[starts]])]
        unique_indices = np.flatnonzero(
            np.diff(windows[starts], axis=0, prepend=np.uint32(0)).any(axis=1)
        )
        hashes = hashes[starts[unique_indices]]
        occupied = np.zeros(1 << _FILTER_BITS, bool)
        occupied[_filter_slots(hashes)] = True
        bitmap = np.packbits(occupied, bitorder="little")
        return cls(
            width,
            word_ids,
            starts[unique_indices],
            hashes,
            bitmap,
            words.owners[starts],
            np.append(unique_indices, len(starts)),
        )

    def occurrences(
        self, words: TokenizedBatch, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and the window id of each match."""
        positions = words.window_starts(self.width)
        hashes = batches.window_hashes(word_ids, self.width)[positions]
        slots = _filter_slots(hashes)
        candidates = np.flatnonzero(self.occupied[slots >> 3] >> (slots & 7) & 1)
        first_match = np.searchsorted(self.hashes, hashes[candidates], "left")
        match_counts = (
            np.searchsorted(self.hashes, hashes[candidates], "right") - first_match
        )
        positions = np.repeat(positions[candidates], match_counts)
        window_ids = batches.concat_ranges(first_match, match_counts)
        for offset in range(self.width):
            is_match = (
                word_ids[positions + offset]
                == self.numbers[self.starts[window_ids] + offset]
            )
            positions = positions[is_match]
            window_ids = window_ids[is_match]
        return positions, window_ids

    def items_of(self, doc_indices: np.ndarray, window_ids: np.ndarray) -> np.ndarray:
        """Return a two-row array pairing each document index with the items that contain its matched windows."""
        doc_indices, window_ids = batches.distinct_pairs(doc_indices, window_ids)
        item_counts = self.item_offsets[window_ids + 1] - self.item_offsets[window_ids]
        return np.stack(
            [
                np.repeat(doc_indices, item_counts),
                self.items[
                    batches.concat_ranges(self.item_offsets[window_ids], item_counts)
                ],
            ]
        )


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int32)


def _scan_batch(
    texts: pa.Array,
    vocabulary: dict[bytes, int],
    window_sets: list[dict],
    item_ids: pa.Array,
) -> pa.Array:
    words = TokenizedBatch(texts, NOT_ALPHANUMERIC, lower=True)
    word_ids = np.fromiter(map(vocabulary.get, words.distinct(), repeat(0)), np.uint32)[
        words.codes
    ]
    # Pad each text with one slot so that a run of matched words cannot extend into the next text.
    hit_mask = np.zeros(len(word_ids) + len(texts), bool)
    doc_item_pairs = [np.empty((2, 0), np.int64)]
    for fields in window_sets:
        window_set = _WindowSet(**fields)
        positions, window_ids = window_set.occurrences(words, word_ids)
        for offset in range(window_set.width):
            hit_mask[positions + words.owners[positions] + offset] = True
        doc_item_pairs.append(window_set.items_of(words.owners[positions], window_ids))
    item_doc_indices, item_indices = batches.distinct_pairs(*np.hstack(doc_item_pairs))

    starts, ends = batches.find_true_runs(hit_mask)
    doc_offsets = batches.sizes_to_offsets(words.counts + 1)
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    word_spans = batches.to_struct_array(
        start=starts - doc_offsets[doc_indices], end=ends - doc_offsets[doc_indices]
    )
    byte_offsets = words.offsets[doc_indices]
    spans = batches.to_struct_array(
        start=words.starts[starts - doc_indices] - byte_offsets,
        end=words.ends[ends - doc_indices - 1] - byte_offsets,
    )
    return batches.to_struct_array(
        n_words=words.counts,
        items=batches.to_list_array(
            item_ids.take(item_indices), item_doc_indices, len(texts)
        ),
        word_spans=batches.to_list_array(word_spans, doc_indices, len(texts)),
        spans=batches.to_list_array(spans, doc_indices, len(texts)),
    )
