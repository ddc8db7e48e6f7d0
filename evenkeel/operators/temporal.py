"""As-of and interval joins. Both sides are unioned into one timeline per key to avoid generating candidate pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from evenkeel.functions.blocks import blocks_containing, blocks_covering_range
from evenkeel.operators.ordered import Frame, OrderedGroups, running_count, running_max
from evenkeel.plans.materialize import materialize

_TIMELINE_ORDER = ["_time", "_turn", "_tie"]


def asof_join(
    points: DataFrame,
    events: DataFrame,
    join_key: str,
    at: str,
    since: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Join each point to the latest event with the same key whose `since` is at or before `at`.

    With `strict`, the event must be strictly earlier than the point. Timestamp ties are broken by comparing the
    remaining event columns in order and taking the greatest. Event columns are null if no event matches or if
    the point's key or timestamp is null.
    """
    payload_cols = [name for name in events.columns if name not in (join_key, since)]
    timeline = _to_timeline_entries(
        points, join_key, col(at), 0 if strict else 2, _point=struct(*points.columns)
    ).unionByName(
        _to_timeline_entries(
            events.dropna(subset=[join_key, since]),
            join_key,
            col(since),
            1,
            _event=struct(since, *payload_cols),
        ),
        allowMissingColumns=True,
    )
    return (
        OrderedGroups(timeline, [join_key], _TIMELINE_ORDER)
        .scan(_event=running_max(col("_event")))
        .filter(col("_point").isNotNull())
        .select("_point.*", "_event.*")
    )


def join_covering_intervals(
    points: DataFrame,
    intervals: DataFrame,
    join_key: str,
    at: str,
    start: str,
    end: str,
    value: str,
) -> DataFrame:
    """Return each point covered by intervals with the same key, with their count (`covering`) and minimum `value`.

    An interval covers `start <= at < end`, and a null `end` makes it open-ended. Points are indexed along the
    timeline, so each interval maps to an index range that decomposes into a few aligned blocks. Intervals are
    aggregated per block and each point joins to the few blocks containing it, which avoids a pairwise range join.
    """
    points = points.dropna(subset=[join_key, at])
    intervals = intervals.select(join_key, start, end, value).dropna(
        subset=[join_key, start]
    )
    interval = struct(start, end, value)
    timeline = _to_timeline_entries(
        points, join_key, col(at), 2, _point=struct(*points.columns)
    ).unionByName(
        _to_timeline_entries(
            intervals, join_key, col(start), 0, _interval=interval
        ).union(
            _to_timeline_entries(
                intervals.dropna(subset=[end]),
                join_key,
                col(end),
                1,
                _interval=interval,
            )
        ),
        allowMissingColumns=True,
    )
    is_start, is_end, is_point = (col("_turn") == priority for priority in range(3))
    points_seen = col("_seen")
    indexed_timeline = materialize(
        OrderedGroups(timeline, [join_key], _TIMELINE_ORDER).scan(
            _seen=running_count(is_point), _points=running_count(is_point, Frame.GROUP)
        )
    )
    index_ranges = (
        indexed_timeline.filter(~is_point)
        .groupBy(join_key, "_interval")
        .agg(
            count_if(is_start).alias("covering"),
            F.max(when(is_start, points_seen)).alias("_from"),
            coalesce(F.max(when(is_end, points_seen)), F.max("_points")).alias("_to"),
        )
    )
    agg_exprs = [F.sum("covering").alias("covering"), F.min(value).alias(value)]
    blocks = explode(blocks_covering_range(col("_from"), col("_to"))).alias("_block")
    block_aggregates = materialize(
        index_ranges.select(join_key, blocks, "covering", f"_interval.{value}")
        .groupBy(join_key, "_block")
        .agg(*agg_exprs)
    )
    return (
        indexed_timeline.filter(is_point)
        .select(
            join_key,
            "_point",
            points_seen,
            explode(blocks_containing(points_seen - 1, col("_points"))).alias("_block"),
        )
        .join(block_aggregates, [join_key, "_block"])
        .groupBy("_point", points_seen)
        .agg(*agg_exprs)
        .select("_point.*", "covering", value)
    )


def _to_timeline_entries(
    df: DataFrame, join_key: str, timestamp: Column, priority: int, **payload: Column
) -> DataFrame:
    """Convert `df` to timeline entries. For equal timestamps, a lower `priority` value sorts first."""
    return df.select(
        join_key,
        timestamp.alias("_time"),
        lit(priority).alias("_turn"),
        xxhash64(*df.columns).alias("_tie"),
        *[value.alias(name) for name, value in payload.items()],
    )
