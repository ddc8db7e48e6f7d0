"""Jaccard similarity self-join within buckets of any size, with a bounded number of members per task.

Each bucket is split into blocks, and a tile is a block paired with itself or with another block. Each member is
compared with the first `meets` blocks of its bucket.
"""

from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from evenkeel.functions.numbers import ceil_div
from evenkeel.llm.prefix_tree import find_similar_sets
from evenkeel.llm.shingles import shingle_sets
from evenkeel.operators.graphs import connected_components
from evenkeel.operators.joins import lookup_join
from evenkeel.plans.materialize import materialize, materialize_and_count

# For block sizing, every set counts as at least this many shingles.
_MIN_SET_COST = 4096


@dataclass(frozen=True)
class BucketJoin:
    """Similarity self-join of `texts`, in blocks of up to roughly `block_sets` shingle sets.

    Each text has a `node` id and the number of `copies` it represents.
    """

    texts: DataFrame
    width: int
    threshold: Fraction
    block_sets: int

    def forests(self, members: DataFrame, count_links: bool) -> DataFrame:
        """Return `node`, `root` and `links` rows with the same connectivity as the within-bucket similarity graph.

        `members` has a `node`, its `size` and a `bucket` per row. With `count_links`, all block pairs are compared,
        and a node's `links` sum to the total copies of its matching nodes.
        """
        block_counts, num_split_buckets = materialize_and_count(
            blocks_per_bucket(members, self.block_sets), col("blocks") > 1
        )
        assigned = lookup_join(members, block_counts, "bucket", "inner").withColumn(
            "block", _assign_block("blocks")
        )
        if count_links:
            return self._join(
                assigned.withColumn("meets", col("blocks")), each_pair_once=True
            )

        edges = self._join(
            assigned.withColumn(
                "meets", when(col("block") == 0, col("blocks")).otherwise(1)
            )
        )
        if num_split_buckets:
            edges = edges.union(
                self._join(
                    self._around_largest(assigned.filter(col("blocks") > 1), edges)
                )
            )
        return edges

    def _around_largest(self, members: DataFrame, edges: DataFrame) -> DataFrame:
        """Assign blocks to compare all pairs in a bucket, except those within its largest component in `edges`."""
        members = materialize(
            members.join(merge_forests(edges), "node", "left").select(
                "node",
                "size",
                "bucket",
                coalesce("component", "node").alias("component"),
            )
        )
        load = col("load")
        buckets = materialize(
            members.groupBy("bucket", "component")
            .agg(_bucket_cost().alias("load"))
            .groupBy("bucket")
            .agg(
                max_by("component", load).alias("largest"),
                _num_blocks(F.max(load), self.block_sets).alias("inner"),
                _num_blocks(F.sum(load) - F.max(load), self.block_sets).alias("outer"),
            )
            .filter(col("outer") > 0)
        )
        in_largest = col("component") == col("largest")
        num_outer_blocks = col("outer")
        return lookup_join(members, buckets, "bucket", "inner").withColumns(
            {
                "block": when(
                    in_largest, num_outer_blocks + _assign_block("inner")
                ).otherwise(_assign_block("outer")),
                "meets": when(in_largest, num_outer_blocks).otherwise(
                    num_outer_blocks + col("inner")
                ),
            }
        )

    def _join(self, assigned: DataFrame, each_pair_once: bool = False) -> DataFrame:
        node_blocks = assigned.groupBy("node").agg(
            collect_list(struct("bucket", "block", "meets")).alias("places")
        )
        other_buckets = (
            col("places.bucket") if each_pair_once else array().cast("array<bigint>")
        )
        width, threshold = self.width, self.threshold
        return materialize(
            self.texts.join(node_blocks, "node")
            .select(
                "node",
                "copies",
                "text",
                other_buckets.alias("buckets"),
                inline("places"),
            )
            .withColumn("other", explode(sequence(lit(0), col("meets") - 1)))
            .withColumns(
                {"low": least("block", "other"), "high": greatest("block", "other")}
            )
            .groupBy("bucket", "low", "high")
            .applyInArrow(
                lambda tile: _join_tile(tile, width, threshold),
                "node bigint, root bigint, links bigint",
            )
        )


def blocks_per_bucket(members: DataFrame, block_sets: int) -> DataFrame:
    """Return the number of `blocks` for each `bucket` with more than one member."""
    num_blocks = when(count("*") > 1, _num_blocks(_bucket_cost(), block_sets))
    return members.groupBy("bucket").agg(num_blocks.alias("blocks")).dropna()


def merge_forests(forests: DataFrame) -> DataFrame:
    """Return each `node` in the forests with its connected `component`."""
    return connected_components(
        forests.select(col("node").alias("src"), col("root").alias("dst"))
    )


def _bucket_cost() -> Column:
    return F.sum(greatest("size", lit(_MIN_SET_COST)))


def _num_blocks(load: Column, block_sets: int) -> Column:
    return ceil_div(load, block_sets * _MIN_SET_COST).cast("int")


def _assign_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("node", "bucket"), num_blocks_col).cast("int")


def _join_tile(tile: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    tile = tile.sort_by("node")
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    bucket, low, high = (tile[name][0].as_py() for name in ("bucket", "low", "high"))
    build_rows = np.flatnonzero(blocks == low)
    probe_rows = np.flatnonzero(blocks == high)
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    if len(build_rows) and len(probe_rows):
        adjacency = find_similar_sets(
            shingle_sets(tile["text"].combine_chunks(), width),
            build_rows,
            probe_rows,
            threshold,
        )

    # Count each pair only in its lowest shared bucket.
    earlier_buckets = defaultdict(list)
    for member, buckets in enumerate(tile["buckets"].to_pylist()):
        for other_bucket in buckets:
            if other_bucket < bucket:
                earlier_buckets[other_bucket].append(member)
    for bucket_members in earlier_buckets.values():
        adjacency[np.ix_(bucket_members, bucket_members)] = False

    matched = np.flatnonzero(adjacency.any(axis=1))
    links = np.array([copies[adjacency[member]].sum() for member in matched], np.int64)
    return pa.table(
        {
            "node": nodes[matched],
            "root": nodes[_find_component_roots(adjacency, matched)[matched]],
            "links": links,
        }
    )


def _find_component_roots(adjacency: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Label each of `members` with the first member of its connected component, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for member in members:
        frontier = [member] if roots[member] < 0 else []
        while len(frontier):
            roots[frontier] = member
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
