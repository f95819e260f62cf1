"""Streaming versions of the six velocity rules, with exact results regardless of how late transactions arrive.

Each rule maintains an alert table under its output folder. An alert is inserted in the batch that satisfies the rule,
and is updated or retracted if a later batch changes the result.
"""

import math
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.money import to_cents
from txnrisk.functions.signals import booked_between, is_settled_or_pending, is_settled
from txnrisk.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    to_time_units,
    format_duration,
)
from txnrisk.operators import patterns
from txnrisk.operators.patterns import (
    DEVICE_COLUMN,
    DEFAULT_RULE_SETTINGS,
    RuleSettings,
)
from txnrisk.operators.skew import find_hot_keys, salted_join
from txnrisk.operators.timeline import TIMESTAMP_COLUMN, in_padded_time_range
from txnrisk.sources.merge_table import MergeTable
from txnrisk.sources.schemas import TRANSACTIONS
from txnrisk.sources.skipping import build_values_filter
from txnrisk.sources.storage import checkpoint
from txnrisk.sources.warehouse import Warehouse
from txnrisk.streaming.incremental import (
    MaterializedView,
    ViewDefinition,
    compute_changes,
)
from txnrisk.streaming.runner import (
    CATCH_UP,
    Pace,
    RunningStream,
    for_each_batch,
    read_stream,
)

WINDOW_COLUMNS = ("window_start", "window_end")
# Window slide intervals for the frequency, spend and device-sharing rules.
FREQUENCY_SLIDE = 15 * MINUTE
SPEND_SLIDE = 6 * HOUR
SHARING_SLIDE = 5 * DAY


def high_frequency(
    warehouse: Warehouse,
    output: str,
    pace: Pace = CATCH_UP,
    settings: RuleSettings = DEFAULT_RULE_SETTINGS,
) -> RunningStream:
    """Detect accounts with a burst of purchases in a one-hour sliding window."""

    def compute_alerts(events: DataFrame) -> DataFrame:
        purchases = patterns.get_settled_and_pending_purchases(
            _filter_burst_candidates(events, settings), "merchant_id"
        )
        return patterns.detect_bursts(
            assign_sliding_windows(purchases, settings.frequency_span, FREQUENCY_SLIDE),
            WINDOW_COLUMNS,
            settings,
        )

    view = ViewDefinition(
        compute_alerts, "account_id", "window_end", settings.frequency_span
    )
    return _start_view_stream(
        _read_event_stream(warehouse, pace, "merchant_id").filter(
            is_settled_or_pending()
        ),
        view,
        output,
        pace,
    )


def probe_then_large(
    warehouse: Warehouse,
    output: str,
    pace: Pace = CATCH_UP,
    settings: RuleSettings = DEFAULT_RULE_SETTINGS,
) -> RunningStream:
    """Detect small probe charges followed by large charges, regardless of arrival order."""
    is_probe_or_large = ~F.col("amount").between(
        settings.probe_below, settings.large_above
    )
    compute_alerts = partial(patterns.probe_pairs, settings=settings)
    view = ViewDefinition(
        compute_alerts,
        "account_id",
        "large_time",
        settings.probe_span,
        ["transaction_id", "probe_transaction_id"],
    )
    return _start_view_stream(
        _read_event_stream(warehouse, pace, "channel").filter(is_probe_or_large),
        view,
        output,
        pace,
    )


def impossible_travel(
    warehouse: Warehouse,
    output: str,
    pace: Pace = CATCH_UP,
    settings: RuleSettings = DEFAULT_RULE_SETTINGS,
) -> RunningStream:
    """Detect rapid country changes. A late transaction that falls between a flagged pair retracts that pair's alert."""
    compute_alerts = partial(patterns.impossible_trips, settings=settings)
    view = ViewDefinition(
        compute_alerts,
        "account_id",
        "second_txn_time",
        (settings.travel_hours + 1) * HOUR,
        ["transaction_id"],
    )
    return _start_view_stream(
        _read_event_stream(warehouse, pace, "merchant_country").filter(
            is_settled_or_pending()
        ),
        view,
        output,
        pace,
    )


def spend_spike(
    warehouse: Warehouse,
    output: str,
    pace: Pace = CATCH_UP,
    settings: RuleSettings = DEFAULT_RULE_SETTINGS,
) -> RunningStream:
    """Detect accounts whose spend in a 24-hour sliding window is far above their baseline.

    A settled purchase contributes to baselines for a month after booking, so a late one invalidates all those windows.
    They are recomputed from pre-aggregated totals, which have a few rows per account per day regardless of volume.
    """
    step = (
        math.gcd(settings.spend_span // MICROSECOND, SPEND_SLIDE // MICROSECOND)
        * MICROSECOND
    )
    view = ViewDefinition(
        partial(_aggregate_spend_by_bucket, step=step),
        "account_id",
        "window_end",
        step,
        ["transaction_date"],
    )
    totals = MaterializedView(warehouse.spark, f"{output}/spend", view)
    alerts = MergeTable(
        warehouse.spark, f"{output}/table", ["account_id", "window_end"]
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        totals.apply(events, batch_id)
        if alerts.batches.count() == 0:
            alerts.merge(_detect_spend_spikes(totals.read(), settings), batch_id)
        else:
            alerts.merge(
                _compute_spike_changes(events, totals.table, alerts, settings), batch_id
            )

    events = _read_event_stream(warehouse, pace, "transaction_date").filter(
        is_settled_or_pending()
    )
    return for_each_batch(events, process_batch, alerts.read, output, pace)


def new_device_high_value(
    warehouse: Warehouse,
    output: str,
    pace: Pace = CATCH_UP,
    settings: RuleSettings = DEFAULT_RULE_SETTINGS,
) -> RunningStream:
    """Detect large purchases from new devices. The stream is stateless: upserting by key deduplicates the alerts."""
    alerts = MergeTable(warehouse.spark, f"{output}/table", ["transaction_id"])

    def process_batch(large_purchases: DataFrame, batch_id: int) -> None:
        devices = warehouse.reopened().devices.filter(
            build_values_filter(large_purchases)
        )
        alerts.merge(
            patterns.detect_new_device_purchases(large_purchases, devices, settings),
            batch_id,
        )

    events = _read_event_stream(warehouse, pace, "channel").filter(
        F.col("amount") > settings.high_value_above
    )
    return for_each_batch(events, process_batch, alerts.read, output, pace)


def shared_device(
    warehouse: Warehouse,
    output: str,
    pace: Pace = CATCH_UP,
    settings: RuleSettings = DEFAULT_RULE_SETTINGS,
) -> RunningStream:
    """Detect devices used by multiple accounts within a 30-day sliding window."""

    def compute_alerts(device_events: DataFrame) -> DataFrame:
        # Most devices never reach the account threshold, so filter them out before expanding events into windows.
        account_counts = device_events.groupBy(DEVICE_COLUMN).agg(
            F.count_distinct("account_id").alias("accounts")
        )
        candidate_devices = account_counts.filter(
            F.col("accounts") >= settings.shared_by_accounts
        )
        candidate_events = salted_join(
            device_events,
            candidate_devices,
            find_hot_keys(device_events, DEVICE_COLUMN),
            "left_semi",
        ).distinct()
        return patterns.detect_shared_devices(
            assign_sliding_windows(
                candidate_events, settings.sharing_span, SHARING_SLIDE
            ),
            WINDOW_COLUMNS,
            settings,
        )

    alerts = MaterializedView(
        warehouse.spark,
        output,
        ViewDefinition(
            compute_alerts, DEVICE_COLUMN, "window_end", settings.sharing_span
        ),
    )

    def process_batch(transactions: DataFrame, batch_id: int) -> None:
        devices = warehouse.reopened().devices.filter(build_values_filter(transactions))
        alerts.apply(
            checkpoint(patterns.join_device_fingerprints(transactions, devices)),
            batch_id,
        )

    return for_each_batch(
        _read_event_stream(warehouse, pace), process_batch, alerts.read, output, pace
    )


def assign_sliding_windows(
    events: DataFrame, window_duration: timedelta, slide_duration: timedelta
) -> DataFrame:
    """Return one row per event and sliding window containing it, with the window bounds in `WINDOW_COLUMNS`."""
    windowed = events.withColumn(
        "window",
        F.window(
            TIMESTAMP_COLUMN,
            format_duration(window_duration),
            format_duration(slide_duration),
        ),
    )
    return windowed.withColumns(
        {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    )


def _read_event_stream(
    warehouse: Warehouse, pace: Pace, *extra_columns: str
) -> DataFrame:
    stream = read_stream(warehouse, TRANSACTIONS, pace)
    return stream.select(
        "transaction_id",
        "account_id",
        TIMESTAMP_COLUMN,
        "amount",
        "transaction_status",
        *extra_columns,
    )


def _filter_burst_candidates(events: DataFrame, settings: RuleSettings) -> DataFrame:
    """Keep events that could be in a burst. A window overlaps two buckets, so one has at least half its events."""
    bucketed = events.withColumn(
        "slot", to_time_units(TIMESTAMP_COLUMN, settings.frequency_span)
    )
    dense_buckets = (
        bucketed.groupBy("account_id", "slot")
        .count()
        .filter(F.col("count") * 2 > settings.max_transactions)
    )
    candidate_buckets = dense_buckets.select(
        "account_id",
        F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1)).alias("slot"),
    )
    return bucketed.join(candidate_buckets, ["account_id", "slot"], "left_semi")


def _aggregate_spend_by_bucket(events: DataFrame, step: timedelta) -> DataFrame:
    """Sum settled-or-pending and settled spend by account and booking date, in buckets aligned to the windows."""
    purchases = assign_sliding_windows(
        patterns.get_settled_and_pending_purchases(
            events, "transaction_date", "transaction_status"
        ),
        step,
        step,
    )
    settled_cents = F.sum(F.when(is_settled(), to_cents("amount"))).alias("cents")
    return purchases.groupBy("account_id", *WINDOW_COLUMNS, "transaction_date").agg(
        *patterns.spend_aggregates(), settled_cents
    )


def _detect_spend_spikes(totals: DataFrame, settings: RuleSettings) -> DataFrame:
    bucket_totals = totals.withColumn(TIMESTAMP_COLUMN, F.col("window_start"))
    windows = assign_sliding_windows(bucket_totals, settings.spend_span, SPEND_SLIDE)
    dated_windows = windows.withColumn(
        "baseline_date", F.col("window_end").cast("date")
    )
    sums = (F.sum(name).alias(name) for name in ("spend_cents", "txn_count_24h"))
    spend = dated_windows.groupBy("account_id", "baseline_date", *WINDOW_COLUMNS).agg(
        *sums
    )
    settled_totals = bucket_totals.dropna(subset="cents").withColumn(
        "day", F.col(TIMESTAMP_COLUMN).cast("date")
    )
    baselines = patterns.compute_spend_baselines_for_dates(
        settled_totals, dated_windows, settings
    )
    return patterns.detect_spend_spikes(
        spend.join(baselines, ["account_id", "baseline_date"]), WINDOW_COLUMNS, settings
    )


def _compute_spike_changes(
    events: DataFrame, totals: MergeTable, alerts: MergeTable, settings: RuleSettings
) -> DataFrame:
    """Return alert changes by recomputing each account's windows whose spend or baseline the batch affects."""
    booked_at = F.col("transaction_date").cast("timestamp_ntz")
    baseline_duration = settings.baseline_days * DAY
    affected_until = F.greatest(
        F.col(TIMESTAMP_COLUMN) + F.lit(settings.spend_span),
        booked_at + F.lit(baseline_duration + DAY),
    )
    range_bounds = F.min(F.least(TIMESTAMP_COLUMN, booked_at)).alias("first"), F.max(
        affected_until
    ).alias("last")
    affected_ranges = checkpoint(events.groupBy("account_id").agg(*range_bounds))
    overall_range = affected_ranges.agg(F.min("first"), F.max("last")).first()
    if overall_range[0] is None:
        return alerts.read(F.lit(False))

    def filter_affected_windows(windows: DataFrame) -> DataFrame:
        is_affected = F.col("window_end").between(F.col("first"), F.col("last"))
        return (
            windows.join(affected_ranges, "account_id")
            .filter(is_affected)
            .select(windows.columns)
        )

    account_filter = build_values_filter(affected_ranges, "account_id")
    time_filter = in_padded_time_range(
        overall_range, settings.spend_span, timedelta(0), "window_end"
    )
    required_totals = totals.read(
        account_filter
        & (
            time_filter
            | booked_between(
                overall_range[0].date() - baseline_duration, overall_range[1].date()
            )
        )
    )
    recomputed = _detect_spend_spikes(
        checkpoint(required_totals.join(affected_ranges, "account_id", "left_semi")),
        settings,
    )
    return compute_changes(
        filter_affected_windows(alerts.read(account_filter & time_filter)),
        filter_affected_windows(recomputed),
        list(alerts.key),
    )


def _start_view_stream(
    events: DataFrame, view: ViewDefinition, output: str, pace: Pace
) -> RunningStream:
    alerts = MaterializedView(events.sparkSession, output, view)
    return for_each_batch(events, alerts.apply, alerts.read, output, pace)
