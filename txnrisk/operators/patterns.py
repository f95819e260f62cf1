"""Detect the six fraud patterns behind the velocity rules in any set of transactions.

The point-in-time rules, historical backfill and streaming jobs share these operators, so each pattern is defined once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import first_match
from txnrisk.functions.money import Moments, to_cents, to_dollars
from txnrisk.functions.ratios import ratio
from txnrisk.functions.signals import booked_between, is_settled_or_pending, is_settled
from txnrisk.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    count_time_boundaries,
    to_time_units,
)
from txnrisk.operators.feeds import deduplicate_transactions
from txnrisk.operators.skew import HotKeys, find_hot_keys, salted_join
from txnrisk.operators.timeline import TIMESTAMP_COLUMN, pair_consecutive_rows

# Alert title for each rule ID.
RULE_TITLES = {
    "V-01": "High Frequency - 1H",
    "V-02": "Probe-to-Large Escalation",
    "V-03": "Impossible Travel",
    "V-04": "Spend Spike vs Baseline",
    "V-05": "New Device High Value",
    "V-06": "Device Shared Across Accounts",
}
# Thresholds for spike severity (standard deviations above mean daily spend) and risk level (IP risk score).
SPIKE_SEVERITIES = {"EXTREME": 4, "HIGH": 3, "MEDIUM": 2}
IP_RISK_LEVELS = {"HIGH": 75, "MEDIUM": 50}

DEVICE_COLUMN = "device_fingerprint_id"
DAILY_SPEND_MOMENTS = Moments("active_days", "baseline_cents", "baseline_squares")


@dataclass(frozen=True)
class RuleSettings:
    """Thresholds for the six rules, in rule order."""

    frequency_span: timedelta = HOUR
    max_transactions: int = 5

    probe_below: int = 5
    large_above: int = 500
    probe_span: timedelta = 2 * HOUR
    probe_lookback: timedelta = DAY

    travel_hours: int = 4
    travel_lookback: timedelta = 7 * DAY

    spend_span: timedelta = DAY
    spend_multiple: float = 3
    baseline_days: int = 31

    high_value_above: int = 1000
    new_device_days: int = 3
    new_device_lookback: timedelta = 7 * DAY

    shared_by_accounts: int = 3
    sharing_span: timedelta = 30 * DAY


DEFAULT_RULE_SETTINGS = RuleSettings()


def rule_code(rule_id: str) -> Column:
    return F.lit(f"{rule_id}: {RULE_TITLES[rule_id]}").alias("rule_code")


def high_risk_columns(rule_id: str) -> list[Column]:
    return [rule_code(rule_id), F.lit("HIGH").alias("risk_level")]


def get_settled_and_pending_purchases(
    transactions: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return deduplicated settled and pending transactions with only the columns a pattern needs."""
    return (
        transactions.filter(is_settled_or_pending())
        .select(
            "transaction_id", "account_id", TIMESTAMP_COLUMN, "amount", *extra_columns
        )
        .distinct()
    )


def detect_bursts(
    purchases: DataFrame,
    group_by: Sequence[str] = (),
    settings: RuleSettings = DEFAULT_RULE_SETTINGS,
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Find accounts over the purchase count limit, overall or per `group_by` group, and total any `sum_columns`.

    Pre-aggregating by merchant gives an exact distinct count without a set per account, and also works on streams.
    """
    totals = [F.sum(name).alias(name) for name in sum_columns]
    per_merchant = purchases.groupBy("account_id", *group_by, "merchant_id").agg(
        F.count("*").alias("count"),
        F.sum(to_cents("amount")).alias("cents"),
        F.min("amount").alias("min"),
        F.max("amount").alias("max"),
        *totals,
    )
    per_account = per_merchant.groupBy("account_id", *group_by).agg(
        F.sum("count").alias("txn_count_1h"),
        to_dollars(F.sum("cents")).alias("total_amount_1h"),
        F.min("min").cast("double").alias("min_txn_amount"),
        F.max("max").cast("double").alias("max_txn_amount"),
        F.count("merchant_id").alias("distinct_merchants_1h"),
        *totals,
    )
    return per_account.filter(F.col("txn_count_1h") > settings.max_transactions).select(
        "*", *high_risk_columns("V-01")
    )


def probe_pairs(
    transactions: DataFrame, settings: RuleSettings = DEFAULT_RULE_SETTINGS
) -> DataFrame:
    """Pair each large charge with every small probe charge on the same account in the preceding `probe_span`.

    Timestamps are bucketed into slots of `probe_span`, and each probe is replicated to its own slot and the next, so
    the join only compares charges that are close in time. Only slots with very many large charges are salted.
    """
    join_sides = select_probes_and_large_charges(transactions, settings)
    probes, large_charges = (
        side.withColumn("account_slot", F.struct("account_id", "slot"))
        for side in join_sides
    )
    hot_keys = find_hot_keys(large_charges, "account_slot")
    return detect_probe_escalations(
        salted_join(
            large_charges.distinct(),
            probes.drop("account_id", "slot").distinct(),
            hot_keys,
        ),
        settings,
    )


def select_probes_and_large_charges(
    transactions: DataFrame, settings: RuleSettings
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of the `probe_pairs` join, keyed by `account_id` and `slot`."""
    slot = to_time_units(TIMESTAMP_COLUMN, settings.probe_span)
    amount = F.col("amount")
    probes = transactions.filter(amount < settings.probe_below).select(
        "account_id",
        F.explode(F.array(slot, slot + 1)).alias("slot"),
        F.col("transaction_id").alias("probe_transaction_id"),
        amount.cast("double").alias("probe_amount"),
        F.col(TIMESTAMP_COLUMN).alias("probe_time"),
    )
    large_charges = transactions.filter(amount > settings.large_above).select(
        "account_id",
        slot.alias("slot"),
        "transaction_id",
        amount.cast("double").alias("large_amount"),
        F.col(TIMESTAMP_COLUMN).alias("large_time"),
        "channel",
    )
    return probes, large_charges


def detect_probe_escalations(
    candidate_pairs: DataFrame, settings: RuleSettings
) -> DataFrame:
    """Build alerts from the joined outputs of `select_probes_and_large_charges`."""
    probe_time = F.col("probe_time")
    return candidate_pairs.filter(
        F.col("large_time").between(probe_time, probe_time + F.lit(settings.probe_span))
    ).select(
        "transaction_id",
        "probe_transaction_id",
        "account_id",
        "probe_amount",
        "probe_time",
        "large_amount",
        "large_time",
        count_time_boundaries("probe_time", "large_time", MINUTE).alias(
            "minutes_between"
        ),
        "channel",
        *high_risk_columns("V-02"),
    )


def find_impossible_travel_pairs(
    transactions: DataFrame,
    hot_keys: HotKeys,
    settings: RuleSettings = DEFAULT_RULE_SETTINGS,
) -> DataFrame:
    """Find consecutive settled or pending transactions in different countries within `travel_hours`.

    Each pair is returned as the structs `first` and `second`.
    """
    purchases = transactions.filter(is_settled_or_pending()).select(
        "account_id", TIMESTAMP_COLUMN, "transaction_id", "merchant_country", "amount"
    )
    return pair_consecutive_rows(purchases, hot_keys).filter(
        (F.col("first.merchant_country") != F.col("second.merchant_country"))
        & (
            count_time_boundaries(
                f"first.{TIMESTAMP_COLUMN}", f"second.{TIMESTAMP_COLUMN}", HOUR
            )
            <= settings.travel_hours
        )
    )


def impossible_trips(
    transactions: DataFrame, settings: RuleSettings = DEFAULT_RULE_SETTINGS
) -> DataFrame:
    """Build an alert on the earlier transaction of each pair from `find_impossible_travel_pairs`."""
    return find_impossible_travel_pairs(
        transactions, find_hot_keys(transactions, "account_id"), settings
    ).select(
        "account_id",
        "first.transaction_id",
        F.col(f"first.{TIMESTAMP_COLUMN}").alias("first_txn_time"),
        F.col("first.merchant_country").alias("first_country"),
        F.col(f"second.{TIMESTAMP_COLUMN}").alias("second_txn_time"),
        F.col("second.merchant_country").alias("second_country"),
        count_time_boundaries(
            f"first.{TIMESTAMP_COLUMN}", f"second.{TIMESTAMP_COLUMN}", MINUTE
        ).alias("minutes_apart"),
        F.col("first.amount").cast("double").alias("first_amount"),
        F.col("second.amount").cast("double").alias("second_amount"),
        *high_risk_columns("V-03"),
    )


def aggregate_booked_spend(transactions: DataFrame) -> DataFrame:
    """Sum settled `cents` per account, booking date and purchase day; null if the group has no settled transactions.

    The row count per account is bounded by the number of dates, regardless of transaction volume.
    """
    booked = transactions.select(
        "transaction_id",
        "account_id",
        "transaction_date",
        F.col(TIMESTAMP_COLUMN).cast("date").alias("day"),
        F.when(is_settled(), F.col("amount")).alias("amount"),
    )
    per_day = booked.distinct().groupBy("account_id", "transaction_date", "day")
    return per_day.agg(F.sum(to_cents("amount")).alias("cents"))


def compute_spend_baselines_as_of(
    transactions: DataFrame,
    as_of_date: date,
    settings: RuleSettings = DEFAULT_RULE_SETTINGS,
) -> DataFrame:
    """Compute `DAILY_SPEND_MOMENTS` over each account's active days, from bookings in the month before `as_of_date`."""
    in_baseline_window = booked_between(
        as_of_date - settings.baseline_days * DAY, as_of_date - DAY
    )
    return _compute_daily_spend_moments(
        aggregate_booked_spend(transactions.filter(is_settled() & in_baseline_window)),
        ["account_id"],
    )


def compute_spend_baselines_for_dates(
    booked_spend: DataFrame,
    account_dates: DataFrame,
    settings: RuleSettings = DEFAULT_RULE_SETTINGS,
) -> DataFrame:
    """Compute a baseline for each requested `account_id` and `baseline_date` from `aggregate_booked_spend` output.

    Equivalent to `compute_spend_baselines_as_of` for each pair.
    """
    baseline_days = settings.baseline_days
    keys = ["account_id", "baseline_date"]
    start_date = F.date_sub("baseline_date", baseline_days)
    end_date = F.date_sub("baseline_date", 1)

    def to_date_bucket(day: Column | str) -> Column:
        return F.floor(F.unix_date(day) / baseline_days)

    bucketed_dates = (
        account_dates.select(keys)
        .distinct()
        .withColumn(
            "block",
            F.explode(F.sequence(to_date_bucket(start_date), to_date_bucket(end_date))),
        )
    )
    booked_spend = booked_spend.withColumn("block", to_date_bucket("transaction_date"))
    baseline_spend = bucketed_dates.join(booked_spend, ["account_id", "block"]).filter(
        F.col("transaction_date").between(start_date, end_date)
    )
    return _compute_daily_spend_moments(baseline_spend, keys)


def is_spike(
    spend_cents: str, settings: RuleSettings = DEFAULT_RULE_SETTINGS
) -> Column:
    """Check whether spend exceeds the allowed multiple of a positive daily mean, cross-multiplying to stay exact."""
    baseline = F.col(DAILY_SPEND_MOMENTS.cents)
    return (baseline > 0) & (
        F.col(spend_cents) * F.col(DAILY_SPEND_MOMENTS.count)
        > baseline * settings.spend_multiple
    )


def spend_aggregates() -> list[Column]:
    """Return the purchase aggregates required by `detect_spend_spikes`."""
    return [
        F.sum(to_cents("amount")).alias("spend_cents"),
        F.count("*").alias("txn_count_24h"),
    ]


def detect_spend_spikes(
    spend: DataFrame,
    group_by: Sequence[str] = (),
    settings: RuleSettings = DEFAULT_RULE_SETTINGS,
) -> DataFrame:
    """Build alerts from `spend_aggregates` results joined to their baselines."""
    severities = [
        (DAILY_SPEND_MOMENTS.exceeds("spend_cents", num_stddevs), name)
        for name, num_stddevs in SPIKE_SEVERITIES.items()
    ]
    spend_ratio = ratio(
        F.col("spend_cents") * F.col(DAILY_SPEND_MOMENTS.count),
        DAILY_SPEND_MOMENTS.cents,
    )
    return spend.filter(is_spike("spend_cents", settings)).select(
        "account_id",
        *group_by,
        to_dollars("spend_cents").alias("spend_24h"),
        "txn_count_24h",
        DAILY_SPEND_MOMENTS.mean.alias("avg_daily_spend_30d"),
        DAILY_SPEND_MOMENTS.stddev.alias("stddev_daily_spend_30d"),
        F.round(spend_ratio, 2).alias("spend_ratio_vs_baseline"),
        first_match(severities).alias("severity"),
        rule_code("V-04"),
    )


def detect_new_device_purchases(
    transactions: DataFrame,
    devices: DataFrame,
    settings: RuleSettings = DEFAULT_RULE_SETTINGS,
) -> DataFrame:
    """Find high-value settled or pending purchases from new devices and assign a risk level by IP risk score."""
    large_purchases = transactions.filter(
        is_settled_or_pending() & (F.col("amount") > settings.high_value_above)
    )
    new_devices = devices.filter(
        F.col("device_age_days") <= settings.new_device_days
    ).drop("account_id")
    risk_levels = [
        (F.col("ip_risk_score") > threshold, level)
        for level, threshold in IP_RISK_LEVELS.items()
    ]
    return deduplicate_transactions(
        large_purchases.join(deduplicate_transactions(new_devices), "transaction_id")
    ).select(
        "transaction_id",
        "account_id",
        F.col("amount").cast("double"),
        TIMESTAMP_COLUMN,
        "channel",
        DEVICE_COLUMN,
        "device_age_days",
        "ip_risk_score",
        "vpn_proxy_detected",
        "geo_ip_mismatch",
        rule_code("V-05"),
        first_match(risk_levels, "LOW").alias("risk_level"),
    )


def join_device_fingerprints(transactions: DataFrame, devices: DataFrame) -> DataFrame:
    """Join deduplicated transactions to non-null fingerprints, ignoring the device feed's `account_id`."""
    fingerprints = devices.filter(F.col(DEVICE_COLUMN).isNotNull()).select(
        "transaction_id", DEVICE_COLUMN
    )
    purchases = transactions.select(
        "transaction_id", "account_id", TIMESTAMP_COLUMN, "amount"
    )
    return deduplicate_transactions(purchases).join(
        deduplicate_transactions(fingerprints), "transaction_id"
    )


def detect_shared_devices(
    device_transactions: DataFrame,
    group_by: Sequence[str] = (),
    settings: RuleSettings = DEFAULT_RULE_SETTINGS,
) -> DataFrame:
    """Find devices used by at least `shared_by_accounts` accounts, overall or per `group_by` group.

    The alert lists every account, so a device's task collects one ID per account, but no transaction-level rows.
    """
    per_device = (
        _aggregate_account_activity(device_transactions, group_by)
        .groupBy(DEVICE_COLUMN, *group_by)
        .agg(
            F.count("*").alias("distinct_accounts"),
            F.sum("txn_count").alias("txn_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            to_dollars(F.sum("cents")).alias("total_amount"),
            F.array_join(F.sort_array(F.collect_list("account_id")), ", ").alias(
                "affected_accounts"
            ),
        )
    )
    return per_device.filter(
        F.col("distinct_accounts") >= settings.shared_by_accounts
    ).select("*", *high_risk_columns("V-06"))


def find_shared_device_accounts(
    device_transactions: DataFrame,
    hot_keys: HotKeys,
    settings: RuleSettings = DEFAULT_RULE_SETTINGS,
) -> DataFrame:
    """Return one row per shared device and account, with the account's activity on that device.

    Unlike `detect_shared_devices`, this does not collect a device's accounts in a single task.
    """
    account_activity = _aggregate_account_activity(device_transactions)
    account_counts = account_activity.groupBy(DEVICE_COLUMN).agg(
        F.count("*").alias("distinct_accounts")
    )
    shared_devices = account_counts.filter(
        F.col("distinct_accounts") >= settings.shared_by_accounts
    )
    return salted_join(
        account_activity, shared_devices, hot_keys, spread_by="account_id"
    ).select(
        *account_activity.drop("cents").columns,
        to_dollars("cents").alias("total_amount"),
        "distinct_accounts",
    )


def _aggregate_account_activity(
    device_transactions: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    return device_transactions.groupBy(DEVICE_COLUMN, *group_by, "account_id").agg(
        F.count("*").alias("txn_count"),
        F.min(TIMESTAMP_COLUMN).alias("first_seen"),
        F.max(TIMESTAMP_COLUMN).alias("last_seen"),
        F.sum(to_cents("amount")).alias("cents"),
    )


def _compute_daily_spend_moments(
    booked_spend: DataFrame, keys: Sequence[str]
) -> DataFrame:
    daily_spend = booked_spend.groupBy(*keys, "day").agg(F.sum("cents").alias("cents"))
    return daily_spend.groupBy(*keys).agg(*DAILY_SPEND_MOMENTS.aggregate("cents"))
