"""Time gaps between consecutive events of a key, and gap-based sessionization.

A plain window would sort all events of a hot key in one task. These operators split events into evenly sized slices,
or pre-aggregate them by timestamp or time bucket so that window size depends on the time range, not the event count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgewatch.functions.temporal import (
    DAY,
    days_between,
    round_half_up,
    seconds_between,
    time_bucket,
)
from lodgewatch.operators.combine import join_lookup, union_all
from lodgewatch.operators.running import assign_range_slices
from lodgewatch.operators.skew import split_by_group_size
from lodgewatch.scratch import materialize

# Time span of a key's events that is sorted in one window partition.
PERIOD_SECONDS = 32 * DAY


def aggregate_by_timestamp(
    events: DataFrame, keys: Sequence[str], time_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate events by key and non-null timestamp, and add the key's `previous_time`.

    Each period of a key is sorted independently, with an extra leading row that carries over the last timestamp
    before the period. `events` is read twice.
    """
    valid_events = events.filter(F.isnotnull(time_col))
    period = time_bucket(time_col, PERIOD_SECONDS).alias("period")
    aggregated = (
        valid_events.groupBy(*keys, time_col).agg(*aggregates).select("*", period)
    )
    period_ends = valid_events.groupBy(*keys, period).agg(
        F.max(time_col).alias(time_col)
    )
    boundary_rows = period_ends.withColumns(
        {
            time_col: F.lag(time_col).over(Window.partitionBy(*keys).orderBy("period")),
            "carried": F.lit(True),
        }
    )
    return (
        union_all([aggregated, boundary_rows])
        .withColumn(
            "previous_time",
            F.lag(time_col).over(Window.partitionBy(*keys, "period").orderBy(time_col)),
        )
        .filter("carried IS NULL")
        .drop("period", "carried")
    )


def with_gaps(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break: str,
    whole_up_to: int = 0,
) -> DataFrame:
    """Add the key's `previous_time`, the `gap_days` since then and the key's `mean_gap_days` to each event.

    Events are ordered by time, nulls first, then by `tie_break`. Keys must not be null. `events` is computed once.
    Keys with at most `whole_up_to` events use a plain window and a single shuffle. The remaining events are split into
    evenly sized slices regardless of skew or duplicates. Each slice is scanned independently, starting from the last
    timestamp of the previous slice.
    """
    numbered = materialize(
        events.withColumn("copy", F.monotonically_increasing_id()), "events"
    )
    if not whole_up_to:
        return _compute_gaps_by_slice(numbered, keys, time_col, tie_break)
    small_groups, large_groups = split_by_group_size(numbered, keys, whole_up_to)
    gaps = _compute_gaps_by_key(small_groups.drop("copy"), keys, time_col, tie_break)
    return (
        gaps
        if large_groups is None
        else gaps.unionByName(
            _compute_gaps_by_slice(large_groups, keys, time_col, tie_break)
        )
    )


def _compute_gaps_by_key(
    events: DataFrame, keys: Sequence[str], time_col: str, tie_break: str
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(time_col, tie_break)
    key_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        events.withColumn("previous_time", F.lag(time_col).over(ordered_window))
        .withColumn("gap_days", days_between("previous_time", time_col).cast("double"))
        .withColumn(
            "mean_gap_days",
            round_half_up(F.avg("gap_days").over(key_window)).cast("double"),
        )
    )


def _compute_gaps_by_slice(
    numbered: DataFrame, keys: Sequence[str], time_col: str, tie_break: str
) -> DataFrame:
    sliced = assign_range_slices(numbered, [*keys, time_col, tie_break, "copy"])
    slice_keys = [*keys, "slice"]
    lagged = F.lag(time_col).over(
        Window.partitionBy(*slice_keys).orderBy(time_col, tie_break)
    )
    return (
        sliced.join(
            _get_slice_boundaries(
                aggregate_half_day_buckets(sliced, slice_keys, time_col), keys
            ),
            slice_keys,
        )
        .withColumn("previous_time", F.coalesce(lagged, "carried"))
        .withColumn("gap_days", days_between("previous_time", time_col).cast("double"))
        .select(
            *numbered.drop("copy").columns, "previous_time", "gap_days", "mean_gap_days"
        )
    )


def _get_slice_boundaries(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the last timestamp before each key's slice as `carried`, along with the key's overall mean gap."""
    key_window = Window.partitionBy(*keys)
    previous_time = F.lag("last_at").over(key_window.orderBy("slice", "slot"))
    gap_count = F.sum(F.when(F.isnotnull("slot"), F.col("events"))).over(key_window) - 1
    mean_gap = F.try_divide(
        F.zeroifnull(F.sum(days_between("carried", "first_at")).over(key_window)),
        gap_count,
    )
    is_slice_start = (
        ~F.lag("slice")
        .over(key_window.orderBy("slice", "slot"))
        .eqNullSafe(F.col("slice"))
    )
    return (
        buckets.withColumns({"carried": previous_time, "opens": is_slice_start})
        .withColumn("mean_gap_days", round_half_up(mean_gap).cast("double"))
        .filter("opens")
        .select(*keys, "slice", "carried", "mean_gap_days")
    )


def aggregate_time_buckets(
    events: DataFrame, keys: Sequence[str], time_col: str, bucket_seconds: int
) -> DataFrame:
    """Compute the `events` count, `first_at` and `last_at` per key and bucket. Null timestamps share a null `slot`."""
    return events.groupBy(
        *keys, time_bucket(time_col, bucket_seconds).alias("slot")
    ).agg(
        F.count("*").alias("events"),
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
    )


def aggregate_half_day_buckets(
    events: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Aggregate into half-day buckets, which suffice for whole-day gaps because gaps within a bucket round to zero."""
    return aggregate_time_buckets(events, keys, time_col, DAY // 2)


def merge_time_buckets(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the time buckets from multiple batches of events."""
    return buckets.groupBy(*keys, "slot").agg(*_bucket_aggregates())


def _bucket_aggregates() -> list[Column]:
    return [
        F.sum("events").alias("events"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]


def compute_gap_statistics(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-key gap statistics from the output of `aggregate_half_day_buckets`.

    The result has events, first_at, last_at, gaps, and the total, longest and mean gap in days. Each gap is rounded to
    whole days before averaging, and the mean is rounded again. The gap count and the three gap metrics are null for
    keys with fewer than two non-null timestamps.
    """
    previous_time = F.lag("last_at").over(Window.partitionBy(*keys).orderBy("slot"))
    gap_count = F.nullif(
        F.sum(F.when(F.isnotnull("slot"), F.col("events"))) - 1, F.lit(0)
    )
    return (
        buckets.withColumn(
            "gap", F.coalesce(days_between(previous_time, "first_at"), F.lit(0))
        )
        .groupBy(*keys)
        .agg(
            *_bucket_aggregates(),
            gap_count.alias("gaps"),
            F.when(gap_count > 0, F.sum("gap")).alias("total_gap_days"),
            F.when(gap_count > 0, F.max("gap"))
            .cast("double")
            .alias("longest_gap_days"),
            round_half_up(F.sum("gap") / gap_count)
            .cast("double")
            .alias("mean_gap_days"),
        )
    )


def sessionize_events(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap_seconds: int,
    min_events: int,
) -> DataFrame:
    """Return events in sessions of at least `min_events`, adding `run_start`, `run_end` and `run_events`.

    A session continues while consecutive events are at most `max_gap_seconds` apart. Events in a time bucket of that
    length always share a session, so sessions are computed over buckets. Keys and timestamps must not be null, and
    `events` is read twice.
    """
    ordered_window = Window.partitionBy(*keys).orderBy("slot")
    session_window = Window.partitionBy(*keys, "run_start")
    is_same_session = (
        seconds_between(F.lag("last_at").over(ordered_window), "first_at")
        <= max_gap_seconds
    )
    sessions = (
        aggregate_time_buckets(events, keys, time_col, max_gap_seconds)
        .withColumn(
            "opening", F.when(is_same_session, None).otherwise(F.col("first_at"))
        )
        .withColumn("run_start", F.max("opening").over(ordered_window))
        .withColumns(
            {
                "run_end": F.max("last_at").over(session_window),
                "run_events": F.sum("events").over(session_window),
            }
        )
        .filter(F.col("run_events") >= min_events)
        .select(*keys, "slot", "run_start", "run_end", "run_events")
    )
    return join_lookup(
        events.withColumn("slot", time_bucket(time_col, max_gap_seconds)),
        sessions,
        [*keys, "slot"],
    ).drop("slot")
