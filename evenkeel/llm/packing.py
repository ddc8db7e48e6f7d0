"""Bin-packs document pieces into training sequences, aiming for the fewest sequences without splitting a piece."""

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from evenkeel.functions.numbers import floor_div
from evenkeel.llm.packing_plan import Lengths, plan_sequences
from evenkeel.operators.joins import lookup_join
from evenkeel.plans.materialize import materialize, materialize_and_measure
from evenkeel.plans.settings import get_shuffle_partitions

_ALLOCATION_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset`, packing pieces contiguously up to `capacity` per sequence.

    `pieces` must have a `length` between 1 and `capacity`, as produced by `token_pieces`; any other value raises
    ValueError. Sequence ids start at 0. Duplicate rows are packed separately, and ties between pieces of equal
    length are broken by content alone.
    Empty input returns an empty result, and existing columns with the output names are overwritten.

    Packing is global, but only the piece count per length is collected to the driver. The resulting plan maps rank
    ranges to sequences, and each piece is assigned by its rank among pieces of the same length. Skewed lengths are
    salted into slices for ranking. Payload columns, such as the ids, are never sorted.
    """
    payload = pieces.drop("sequence_id", "offset")
    row_id = monotonically_increasing_id().alias("number")
    indexed_df = materialize(
        payload.select(
            row_id, "length", xxhash64("*").alias("draw"), struct("*").alias("row")
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(indexed_df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    allocations = indexed_df.sparkSession.createDataFrame(
        _build_allocations(plan_sequences(counts, capacity))
    )

    rank = col("rank")
    relative_rank = rank - col("first_rank")
    assignments, _, can_broadcast = materialize_and_measure(
        lookup_join(
            _ranked(indexed_df.drop("row"), counts), allocations, "length", "inner"
        )
        .filter((rank >= col("first_rank")) & (rank < col("end_rank")))
        .select(
            "number",
            (
                col("first_sequence") + floor_div(relative_rank, col("per_sequence"))
            ).alias("sequence_id"),
            (
                col("first_offset")
                + relative_rank % col("per_sequence") * col("length")
            ).alias("offset"),
        )
    )
    packed_df = indexed_df.join(
        assignments.hint("broadcast" if can_broadcast else "shuffle_hash"), "number"
    )
    return packed_df.select("row.*", "sequence_id", "offset")


def _ranked(df: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Add a zero-based `rank` within each length, salting skewed lengths into task-sized slices."""
    rows_per_task = sum(counts.values()) / get_shuffle_partitions(df.sparkSession) or 1
    slice_counts = [
        math.ceil(counts.get(length, 0) / rows_per_task)
        for length in range(max(counts, default=0) + 1)
    ]
    salted_df = df.withColumn(
        "slice", pmod("draw", expr(f"array({str(slice_counts)[1:-1]})[int(length)]"))
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    # Small enough to broadcast: one row per length plus at most one per task.
    slice_offsets = (
        salted_df.groupBy("length", "slice")
        .count()
        .withColumn("before", running_count - col("count"))
    )
    rank_in_slice = row_number().over(
        Window.partitionBy("length", "slice").orderBy("draw")
    )
    return salted_df.join(broadcast(slice_offsets), ["length", "slice"]).withColumn(
        "rank", col("before") + rank_in_slice - 1
    )


def _build_allocations(plan: Counter[Lengths]) -> pa.Table:
    """Build a table mapping rank ranges to sequence positions, with one row per combination and distinct length."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for combination, n_sequences in sorted(plan.items()):
        offset = 0
        for length, per_sequence in Counter(combination).items():
            first_rank = next_rank[length]
            next_rank[length] += n_sequences * per_sequence
            rows.append(
                dict(
                    zip(
                        _ALLOCATION_COLUMNS,
                        (
                            length,
                            first_rank,
                            next_rank[length],
                            sequence_id,
                            per_sequence,
                            offset,
                        ),
                    )
                )
            )
            offset += length * per_sequence
        sequence_id += n_sequences
    return pa.Table.from_pylist(
        rows, pa.schema((name, pa.int64()) for name in _ALLOCATION_COLUMNS)
    )
