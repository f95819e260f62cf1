"""Per-key time series: trailing windows and consecutive pairs, exact for keys of any size.

A trailing total is the difference of two running totals: values that have entered the window minus those that have
left it. This takes one pass over a key's sorted rows regardless of window size, whereas a sliding frame would
re-aggregate every window. Distinct counts work the same way. Successive occurrences of a value at most one window
span apart form a *run*; the value enters the window with the run's first row and leaves with its last.

Non-skewed keys need one shuffle. Hot keys are first pre-aggregated per timestamp, which removes ties, and then salted
by time. Time is divided into *periods* whose length divides every span, and each period into *buckets* (`_cell`). A
bucket's index within its period is the *salt* (`_lane`). Both ends of a window have the same salt, so buckets with
other salts lie entirely inside or outside the window and only their totals are needed. Each salt is processed as a
separate task, and no rows are replicated.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import flag
from txnrisk.functions.frames import union_by_name
from txnrisk.functions.times import MICROSECOND, to_time_units, timestamp_ntz_literal
from txnrisk.operators.ordering import with_range_partition_id
from txnrisk.operators.skew import HotKeys
from txnrisk.sources.storage import checkpoint

TIMESTAMP_COLUMN = "transaction_timestamp"


@dataclass(frozen=True)
class TrailingMeasure:
    """An output column: the sum or distinct non-null count of `column` over the trailing `span`."""

    name: str
    column: str
    span: timedelta
    distinct: bool = False

    @property
    def micros(self) -> int:
        return self.span // MICROSECOND

    @property
    def enters(self) -> str:
        return f"_enters_{self.name}" if self.distinct else self.column

    @property
    def leaves(self) -> str:
        return f"_leaves_{self.name}" if self.distinct else self.column


def with_trailing_measures(
    df: DataFrame,
    hot_keys: HotKeys,
    measures: Sequence[TrailingMeasure],
    include_end: bool = False,
) -> DataFrame:
    """Add each measure, computed per key over `[t - span, t)`, or `[t - span, t]` if `include_end`.

    The key is `hot_keys.column`. Input rows are deduplicated. An empty window yields 0.
    """
    key = hot_keys.column
    non_skewed_df = _with_timestamp_micros(hot_keys.ordinary_rows_by_key(df).distinct())
    for column, distinct_measures in _group_distinct_measures(measures).items():
        non_skewed_df = non_skewed_df.withColumns(
            _run_boundary_flags(key, column, distinct_measures, first="_at", last="_at")
        )
    result = non_skewed_df.select(
        *df.columns,
        *(
            _trailing_window_total(m, [key], include_end).alias(m.name)
            for m in measures
        ),
    )
    if not hot_keys:
        return result
    return result.unionByName(
        _with_salted_trailing_measures(
            checkpoint(hot_keys.hot_rows(df).distinct()), key, measures, include_end
        )
    )


def pair_consecutive_rows(
    df: DataFrame, hot_keys: HotKeys, tie_breaker: str = "transaction_id"
) -> DataFrame:
    """Deduplicate and pair each row with the next for its key, returning the key and structs `first` and `second`."""
    key = hot_keys.column
    event = F.struct(
        TIMESTAMP_COLUMN,
        tie_breaker,
        *(
            name
            for name in df.columns
            if name not in (key, TIMESTAMP_COLUMN, tie_breaker)
        ),
    )

    def pair_with_next(events: DataFrame, *partition_cols: str) -> DataFrame:
        next_event = F.lead(event).over(
            Window.partitionBy(*partition_cols).orderBy(TIMESTAMP_COLUMN, tie_breaker)
        )
        return events.select(key, event.alias("first"), next_event.alias("second"))

    pairs = pair_with_next(hot_keys.ordinary_rows_by_key(df).distinct(), key)
    if hot_keys:
        # Range partitioning on timestamp and tie-breaker splits a hot key even if all its rows share one timestamp.
        partitioned_df = with_range_partition_id(
            hot_keys.hot_rows(df)
            .distinct()
            .repartitionByRange(key, TIMESTAMP_COLUMN, tie_breaker)
        )
        partition_bounds = partitioned_df.groupBy(key, "_range").agg(
            F.min(event).alias("head"), F.max(event).alias("first")
        )
        cross_partition_pairs = partition_bounds.select(
            key, "first", F.lead("head").over(Window.partitionBy(key).orderBy("_range"))
        )
        pairs = pairs.union(pair_with_next(partitioned_df, key, "_range")).union(
            cross_partition_pairs
        )
    return pairs.filter(F.col("second").isNotNull())


def get_time_range(df: DataFrame) -> tuple[datetime, datetime] | None:
    """Return the min and max timestamps for pruning another scan, or None if there are no rows."""
    earliest, latest = df.agg(F.min(TIMESTAMP_COLUMN), F.max(TIMESTAMP_COLUMN)).first()
    return None if earliest is None else (earliest, latest)


def in_padded_time_range(
    time_range: tuple[datetime, datetime] | None,
    lookback: timedelta,
    lookahead: timedelta,
    column: str = TIMESTAMP_COLUMN,
) -> Column:
    """Build a predicate for `time_range` padded at both ends. The bounds are constant-folded, allowing pushdown."""
    if time_range is None:
        return F.lit(False)
    return F.col(column).between(
        timestamp_ntz_literal(time_range[0]) - F.lit(lookback),
        timestamp_ntz_literal(time_range[1]) + F.lit(lookahead),
    )


def _with_timestamp_micros(df: DataFrame) -> DataFrame:
    return df.withColumn("_at", to_time_units(TIMESTAMP_COLUMN, MICROSECOND))


def _group_distinct_measures(
    measures: Sequence[TrailingMeasure],
) -> dict[str, list[TrailingMeasure]]:
    distinct_measures = [m for m in measures if m.distinct]
    return {
        measure.column: [m for m in distinct_measures if m.column == measure.column]
        for measure in distinct_measures
    }


def _run_boundary_flags(
    key: str,
    column: str,
    distinct_measures: Sequence[TrailingMeasure],
    first: str,
    last: str,
) -> dict[str, Column]:
    """Build flags for whether a value's occurrences from `first` to `last` start a run and whether they end one."""
    value_window = Window.partitionBy(key, column).orderBy(first)
    gap_before = F.col(first) - F.lag(last).over(value_window)
    gap_after = F.lead(first).over(value_window) - F.col(last)
    return {
        name: flag(
            F.col(column).isNotNull() & F.coalesce(gap > measure.micros, F.lit(True))
        )
        for measure in distinct_measures
        for name, gap in ((measure.enters, gap_before), (measure.leaves, gap_after))
    }


def _trailing_window_total(
    measure: TrailingMeasure, partition_cols: Sequence[str], include_end: bool
) -> Column:
    time_window = Window.partitionBy(*partition_cols).orderBy("_at")
    entered_total = F.sum(measure.enters).over(
        time_window.rangeBetween(Window.unboundedPreceding, 0 if include_end else -1)
    )
    expired_total = F.sum(measure.leaves).over(
        time_window.rangeBetween(Window.unboundedPreceding, -measure.micros - 1)
    )
    return F.coalesce(entered_total, F.lit(0)) - F.coalesce(expired_total, F.lit(0))


def _with_time_buckets(events: DataFrame, key: str, period: int) -> DataFrame:
    """Add the salt as `_lane` and the start of the event's time bucket as `_cell`.

    More salts mean fewer rows per salt but more buckets per key. Using the square root of the key's events per period
    balances the two. The widths are safe to broadcast: there is one row per hot key, and their number is bounded.
    """
    num_periods = (F.max("_at") - F.min("_at")) / period + 1
    num_salts = F.floor(F.sqrt(F.count("*") / num_periods)) + 1
    bucket_widths = events.groupBy(key).agg(F.ceil(period / num_salts).alias("_width"))
    period_offset = F.col("_at") % period
    return events.join(F.broadcast(bucket_widths), key).withColumns(
        {
            "_lane": F.floor(period_offset / F.col("_width")),
            "_cell": F.col("_at") - period_offset % F.col("_width"),
        }
    )


def _build_run_boundary_events(
    df: DataFrame,
    key: str,
    column: str,
    distinct_measures: Sequence[TrailingMeasure],
    period: int,
) -> DataFrame:
    """Return the start and end of each run as separate event rows.

    A run cannot break within a period, so only the first and last occurrence per period are needed. Aggregating to
    those before the shuffle prevents a key's most frequent value, such as its home country, from skewing one task.
    """
    occurrence_bounds = df.groupBy(
        key, column, F.col("_at") - F.col("_at") % period
    ).agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    boundary_flags = _run_boundary_flags(
        key, column, distinct_measures, first="_first", last="_last"
    )
    endpoints = occurrence_bounds.withColumns(boundary_flags).select(
        "*", F.posexplode(F.array("_first", "_last")).alias("_is_last", "_at")
    )
    return endpoints.select(
        key,
        "_at",
        *(
            (F.col(measure.enters) * (1 - F.col("_is_last"))).alias(measure.enters)
            for measure in distinct_measures
        ),
        *(
            (F.col(measure.leaves) * F.col("_is_last")).alias(measure.leaves)
            for measure in distinct_measures
        ),
    ).filter(F.greatest(*boundary_flags) == 1)


def _with_salted_trailing_measures(
    df: DataFrame, key: str, measures: Sequence[TrailingMeasure], include_end: bool
) -> DataFrame:
    period = math.gcd(*(m.micros for m in measures))
    salted_key = [key, "_lane"]
    sum_exprs = [
        F.sum(name).alias(name)
        for name in sorted({name for m in measures for name in (m.enters, m.leaves)})
    ]

    events = _with_timestamp_micros(df)
    run_events = [
        _build_run_boundary_events(events, key, column, distinct_measures, period)
        for column, distinct_measures in _group_distinct_measures(measures).items()
    ]
    timestamp_totals = _with_time_buckets(
        checkpoint(
            union_by_name([events, *run_events]).groupBy(key, "_at").agg(*sum_exprs)
        ),
        key,
        period,
    )

    bucket_totals = timestamp_totals.groupBy(
        *salted_key, F.col("_cell").alias("_at")
    ).agg(*sum_exprs)
    other_salt_totals = bucket_totals.select(
        *salted_key,
        "_at",
        *(
            (
                _trailing_window_total(m, [key], include_end)
                - _trailing_window_total(m, salted_key, include_end)
            ).alias(f"_other_{m.name}")
            for m in measures
        ),
    )

    # The contribution from other salts is stored at each bucket's start and forward-filled to its timestamps.
    cumulative_window = (
        Window.partitionBy(*salted_key)
        .orderBy("_at")
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    measure_exprs = {
        m.name: _trailing_window_total(m, salted_key, include_end)
        + F.last(f"_other_{m.name}", ignorenulls=True).over(cumulative_window)
        for m in measures
    }
    measures_df = (
        union_by_name([timestamp_totals, other_salt_totals])
        .withColumns(measure_exprs)
        .filter(F.col("_cell").isNotNull())
    )
    return events.join(
        measures_df.select(key, "_at", *measure_exprs), [key, "_at"]
    ).select(*df.columns, *measure_exprs)
