"""Low-latency versions of the two card-testing rules.

These keep their working set in Spark's state store, so the cost of a micro-batch depends only on its size, and a
watermark bounds the state. The trade-off is that a transaction delayed by more than `lateness` may be missed unless a
backfill recovers it. The streams in `rules` never drop late data and remain the source of truth.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import flag
from txnrisk.functions.frames import union_by_name
from txnrisk.functions.signals import is_settled_or_pending
from txnrisk.functions.times import (
    MICROSECOND,
    MINUTE,
    count_time_boundaries,
    to_time_units,
    format_duration,
    timestamp_ntz_literal,
)
from txnrisk.operators import patterns
from txnrisk.operators.patterns import DEFAULT_RULE_SETTINGS, RuleSettings
from txnrisk.operators.timeline import TIMESTAMP_COLUMN
from txnrisk.sources.merge_table import MergeTable
from txnrisk.sources.schemas import TRANSACTIONS
from txnrisk.sources.storage import checkpoint
from txnrisk.sources.warehouse import Warehouse
from txnrisk.streaming.incremental import Footprint, EventHistory
from txnrisk.streaming.rules import (
    FREQUENCY_SLIDE,
    WINDOW_COLUMNS,
    assign_sliding_windows,
)
from txnrisk.streaming.runner import (
    CATCH_UP,
    Pace,
    RunningStream,
    append_to_table,
    for_each_batch,
    read_stream,
)

WATERMARK_DELAY = 10 * MINUTE
_EPOCH = datetime(1970, 1, 1)
_ON_TIME_COUNT = "on_time_count"


def high_frequency(
    warehouse: Warehouse,
    output: str,
    pace: Pace = CATCH_UP,
    settings: RuleSettings = DEFAULT_RULE_SETTINGS,
    lateness: timedelta = WATERMARK_DELAY,
) -> RunningStream:
    """Detect purchase bursts in one-hour sliding windows, emitting each alert once the watermark passes its window."""
    transactions = _with_watermark(
        read_stream(warehouse, TRANSACTIONS, pace).filter(is_settled_or_pending()),
        TIMESTAMP_COLUMN,
        "instant",
        lateness,
    )
    window = F.window(
        "instant",
        format_duration(settings.frequency_span),
        format_duration(FREQUENCY_SLIDE),
    )
    purchases = (
        transactions.dropDuplicates(["transaction_id", "instant"])
        .withColumn("window", window)
        .drop("instant")
    )
    alerts = patterns.detect_bursts(purchases, ["window"], settings)
    bounds = [
        _to_timestamp_ntz(f"window.{bound}").alias(f"window_{bound}")
        for bound in ("start", "end")
    ]
    return append_to_table(
        alerts.select("account_id", *bounds, *alerts.columns[2:]), output, pace
    )


def high_frequency_with_backfill(
    warehouse: Warehouse,
    output: str,
    pace: Pace = CATCH_UP,
    settings: RuleSettings = DEFAULT_RULE_SETTINGS,
    lateness: timedelta = WATERMARK_DELAY,
) -> RunningStream:
    """Detect bursts in one-hour sliding windows with state bounded by `lateness`, backfilling so none are missed.

    The state store holds one count of on-time purchases per open window. A purchase that was posted too late, or whose
    window has closed, goes to a late-events table. Windows that exceed the threshold or contain a late purchase are
    recomputed exactly from stored transactions; `raised_by` shows whether on-time purchases alone triggered the alert.
    """
    window_key = ["account_id", "window_start"]
    window_duration = settings.frequency_span
    is_on_time = F.col("posted_at") <= F.col(TIMESTAMP_COLUMN) + F.lit(lateness)
    late_history = EventHistory(warehouse.spark, f"{output}/late", "account_id")
    alerts = MergeTable(warehouse.spark, f"{output}/table", window_key)

    transactions = read_stream(warehouse, TRANSACTIONS, pace).filter(
        is_settled_or_pending()
    )
    window = F.window(
        "instant", format_duration(window_duration), format_duration(FREQUENCY_SLIDE)
    )
    counts = (
        _with_watermark(
            transactions.filter(is_on_time), TIMESTAMP_COLUMN, "instant", lateness
        )
        .groupBy("account_id", window)
        .count()
    )
    counts = counts.select(
        "account_id", _to_timestamp_ntz("window.start").alias("window_start"), "count"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = checkpoint(batch)
        window_counts = batch.dropna(subset="count")
        new_events = batch.filter(F.col("count").isNull()).select(transactions.columns)
        is_uncounted = is_on_time & _has_uncounted_window(
            window_counts, window_duration
        )
        late_history.append(
            new_events.filter(~is_on_time | is_uncounted).distinct(), batch_id
        )

        footprint = Footprint.of(new_events, "account_id")
        late_events = assign_sliding_windows(
            late_history.near(footprint, window_duration, transactions.schema),
            window_duration,
            FREQUENCY_SLIDE,
        )
        backfill_windows = late_events.filter(
            footprint.near(timedelta(0), window_duration, "window_end")
        ).select(window_key)
        candidate_windows = (
            window_counts.filter(F.col("count") > settings.max_transactions)
            .select(window_key)
            .union(backfill_windows)
        )
        stored_events = (
            warehouse.reopened()
            .transactions.filter(footprint.near(window_duration, window_duration))
            .withColumn(_ON_TIME_COUNT, flag(is_on_time))
        )
        # Repartition by window so that deduplication and both aggregation levels share a single shuffle.
        candidate_events = _join_to_windows(
            stored_events, candidate_windows, window_duration
        ).repartition(*window_key)
        purchases = patterns.get_settled_and_pending_purchases(
            candidate_events, "merchant_id", _ON_TIME_COUNT, *WINDOW_COLUMNS
        )
        bursts = patterns.detect_bursts(
            purchases, WINDOW_COLUMNS, settings, [_ON_TIME_COUNT]
        )
        raised_by = F.when(
            F.col(_ON_TIME_COUNT) > settings.max_transactions, "stream"
        ).otherwise("backfill")
        alerts.merge(
            bursts.select(
                *bursts.columns[:-2], raised_by.alias("raised_by"), *bursts.columns[-2:]
            ),
            batch_id,
        )

    return for_each_batch(
        union_by_name([counts, transactions]),
        process_batch,
        alerts.read,
        output,
        pace,
        output_mode="update",
    )


def probe_then_large(
    warehouse: Warehouse,
    output: str,
    pace: Pace = CATCH_UP,
    settings: RuleSettings = DEFAULT_RULE_SETTINGS,
    lateness: timedelta = WATERMARK_DELAY,
) -> RunningStream:
    """Match probe charges to large charges with a stream-stream join, emitting each pair as soon as both arrive."""
    probes, large_charges = patterns.select_probes_and_large_charges(
        read_stream(warehouse, TRANSACTIONS, pace), settings
    )
    probes = _with_watermark(probes, "probe_time", "probed", lateness).distinct()
    large_charges = _with_watermark(
        large_charges, "large_time", "charged", lateness
    ).distinct()
    # Defining the time range on the watermarked columns also lets Spark evict old charges from the join state.
    in_time_range = F.col("charged").between(
        F.col("probed"), F.col("probed") + F.lit(settings.probe_span)
    )
    candidate_pairs = large_charges.join(probes, ["account_id", "slot"]).filter(
        in_time_range
    )
    return append_to_table(
        patterns.detect_probe_escalations(candidate_pairs, settings), output, pace
    )


def _has_uncounted_window(
    window_counts: DataFrame, window_duration: timedelta
) -> Column:
    """Return a predicate for on-time purchases that belong to a window missing from the batch's counts.

    The watermark closes windows in order and for all accounts at once, so the missing windows are those that start
    before the earliest counted one. A purchase with a null account ID matches no account's window, so it is uncounted.
    """
    earliest_open_start = window_counts.agg(F.min("window_start")).first()[0]
    if earliest_open_start is None:
        return F.lit(True)
    return (
        F.col(TIMESTAMP_COLUMN)
        < timestamp_ntz_literal(earliest_open_start - FREQUENCY_SLIDE + window_duration)
    ) | F.col("account_id").isNull()


def _join_to_windows(
    events: DataFrame, windows: DataFrame, window_duration: timedelta
) -> DataFrame:
    """Join each event to every window in `windows` that has the same account and contains its timestamp.

    The range join uses buckets of `window_duration`. A window overlaps at most two, and events need not be exploded.
    """
    start, end = map(F.col, WINDOW_COLUMNS)
    window_bounds = windows.distinct().withColumn(
        "window_end", start + F.lit(window_duration)
    )
    overlapping_buckets = F.sequence(
        to_time_units(start, window_duration),
        to_time_units(end - F.lit(MICROSECOND), window_duration),
    )
    bucketed_windows = window_bounds.withColumn("slot", F.explode(overlapping_buckets))
    joined = events.withColumn(
        "slot", to_time_units(TIMESTAMP_COLUMN, window_duration)
    ).join(bucketed_windows, ["account_id", "slot"])
    return joined.filter(
        (F.col(TIMESTAMP_COLUMN) >= start) & (F.col(TIMESTAMP_COLUMN) < end)
    )


def _with_watermark(
    stream: DataFrame, time_column: str, watermark_column: str, lateness: timedelta
) -> DataFrame:
    """Add a watermark. It requires a TIMESTAMP, so TIMESTAMP_NTZ is read as UTC regardless of the session time zone."""
    event_time = F.timestamp_micros(
        count_time_boundaries(timestamp_ntz_literal(_EPOCH), time_column, MICROSECOND)
    )
    return stream.withColumn(watermark_column, event_time).withWatermark(
        watermark_column, format_duration(lateness)
    )


def _to_timestamp_ntz(time_column: str) -> Column:
    return timestamp_ntz_literal(_EPOCH) + F.lit(MICROSECOND) * F.unix_micros(
        time_column
    )
