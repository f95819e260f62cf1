"""Per-account velocity features (activity preceding each transaction) and amount deviation features."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import flag
from txnrisk.functions.money import Moments, square_cents, to_cents, to_dollars
from txnrisk.functions.signals import booked_between, is_settled
from txnrisk.functions.times import DAY, HOUR
from txnrisk.operators.skew import HotKeys, find_hot_keys, salted_join
from txnrisk.operators.timeline import (
    TIMESTAMP_COLUMN,
    TrailingMeasure,
    in_padded_time_range,
    get_time_range,
    with_trailing_measures,
)

WINDOWS = {"1h": HOUR, "6h": 6 * HOUR, "24h": DAY, "7d": 7 * DAY}
VELOCITY_FEATURES = (
    "txn_count_1h",
    "amount_sum_1h",
    "distinct_merchants_1h",
    "txn_count_6h",
    "amount_sum_6h",
    "distinct_merchants_6h",
    "txn_count_24h",
    "amount_sum_24h",
    "distinct_merchants_24h",
    "distinct_countries_24h",
    "txn_count_7d",
    "amount_sum_7d",
    "avg_txn_amount_7d",
    "stddev_txn_amount_7d",
)
MODEL_VELOCITY_FEATURES = (
    "txn_count_1h",
    "amount_sum_1h",
    "txn_count_24h",
    "amount_sum_24h",
    "distinct_merchants_24h",
)
IDENTITY_COLUMNS = ("transaction_id", "account_id", TIMESTAMP_COLUMN)
BASELINE_SPAN = 30 * DAY
OUTLIER_ZSCORE_THRESHOLD = 3

_BASELINE_MOMENTS = Moments("history_count", "history_cents", "history_squares")


def with_velocity_features(
    transactions: DataFrame,
    features: Sequence[str],
    hot_keys: HotKeys,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per transaction with its identity columns, `passthrough_cols` and the requested features.

    A feature is named `<measure>_<window>` and covers the account's settled transactions in `[t - window, t)`.
    Transactions with any other status get features but do not contribute to the aggregates.
    """
    feature_specs = {name: _resolve_feature(name) for name in features}
    measures = list(
        dict.fromkeys(
            measure
            for required_measures, _ in feature_specs.values()
            for measure in required_measures
        )
    )
    measures_df = with_trailing_measures(
        transactions.select(
            *IDENTITY_COLUMNS, *passthrough_cols, *_measure_input_columns(measures)
        ),
        hot_keys,
        measures,
    )
    return measures_df.select(
        *IDENTITY_COLUMNS,
        *passthrough_cols,
        *(expr.alias(name) for name, (_, expr) in feature_specs.items()),
    )


def get_settled_history(
    transactions: DataFrame, start: date, end: date, features: Sequence[str]
) -> DataFrame:
    """Return the settled transactions booked in a date range, plus the lookback history their features need.

    Booking dates do not reliably bound timestamps, so the time range is computed from the data.
    """
    settled = transactions.filter(is_settled())
    lookback = max(WINDOWS[name.rpartition("_")[2]] for name in features)
    return settled.filter(
        in_padded_time_range(
            get_time_range(settled.filter(booked_between(start, end))),
            lookback,
            timedelta(0),
        )
    )


def build_velocity_features(
    transactions: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute the 1h, 6h, 24h and 7d velocity features for each settled transaction booked in a date range."""
    history = get_settled_history(transactions, start, end, VELOCITY_FEATURES)
    velocity = with_velocity_features(
        history,
        VELOCITY_FEATURES,
        find_hot_keys(history, "account_id"),
        ["transaction_date"],
    )
    return velocity.filter(booked_between(start, end)).select(
        "transaction_id", *VELOCITY_FEATURES
    )


def compute_amount_baselines(transactions: DataFrame, as_of: date) -> DataFrame:
    """Aggregate each account's settled amounts booked in `[as_of - 30 days, as_of]` for `amount_deviation_columns`."""
    history = transactions.filter(
        is_settled() & booked_between(as_of - BASELINE_SPAN, as_of)
    )
    amounts = history.select("transaction_id", "account_id", "amount").distinct()
    return amounts.groupBy("account_id").agg(
        *_BASELINE_MOMENTS.aggregate(to_cents("amount"))
    )


def amount_deviation_columns() -> list[Column]:
    """Return the baseline mean and stddev, and the amount's z-score and outlier flag. Only high amounts are flagged."""
    cents = to_cents("amount")
    is_outlier = flag(_BASELINE_MOMENTS.exceeds(cents, OUTLIER_ZSCORE_THRESHOLD))
    return [
        _BASELINE_MOMENTS.mean.alias("avg_amount_30d"),
        _BASELINE_MOMENTS.stddev.alias("stddev_amount_30d"),
        _BASELINE_MOMENTS.zscore(cents).alias("amount_zscore_30d"),
        F.when(F.col(_BASELINE_MOMENTS.count).isNotNull(), is_outlier).alias(
            "amount_outlier_flag"
        ),
    ]


def compute_amount_deviation_30d(
    transactions: DataFrame, accounts: DataFrame, start: date, end: date
) -> DataFrame:
    """Compare settled amounts in a date range with a fixed 30-day baseline per account, ending on `start`."""
    period_txns = transactions.filter(is_settled() & booked_between(start, end))
    amounts = period_txns.select("transaction_id", "account_id", "amount").distinct()
    baselines = compute_amount_baselines(transactions, start).join(
        accounts, "account_id", "left_semi"
    )
    return salted_join(
        amounts, baselines, find_hot_keys(period_txns, "account_id")
    ).select(
        "transaction_id",
        "account_id",
        F.col("amount").cast("double").alias("current_amount"),
        *amount_deviation_columns(),
    )


def compute_rolling_amount_zscore(transactions: DataFrame) -> DataFrame:
    """Compute each settled amount's z-score over its account's preceding 30 days, avoiding future data leakage."""
    settled = transactions.filter(is_settled())
    measures = _trailing_moments(_BASELINE_MOMENTS, BASELINE_SPAN)
    amounts = settled.select(
        *IDENTITY_COLUMNS, "amount", *_measure_input_columns(measures)
    )
    return with_trailing_measures(
        amounts, find_hot_keys(settled, "account_id"), measures
    ).select(
        "transaction_id",
        "account_id",
        F.col("amount").cast("double"),
        _BASELINE_MOMENTS.count,
        *amount_deviation_columns(),
    )


def _measure_input_columns(measures: Sequence[TrailingMeasure]) -> list[Column]:
    input_exprs = {
        "_one": F.lit(1),
        "_cents": to_cents("amount"),
        "_squares": square_cents(to_cents("amount")),
        "_merchant": F.col("merchant_id"),
        "_country": F.col("merchant_country"),
    }
    required_cols = {measure.column for measure in measures}
    return [
        F.when(is_settled(), expr).alias(name)
        for name, expr in input_exprs.items()
        if name in required_cols
    ]


def _trailing_moments(moments: Moments, span: timedelta) -> list[TrailingMeasure]:
    return [
        TrailingMeasure(moments.count, "_one", span),
        TrailingMeasure(moments.cents, "_cents", span),
        TrailingMeasure(moments.squares, "_squares", span),
    ]


def _resolve_feature(feature: str) -> tuple[list[TrailingMeasure], Column]:
    """Return the trailing measures a feature requires and the expression that computes it from them."""
    kind, _, window = feature.rpartition("_")
    span = WINDOWS[window]
    moments = Moments(f"_count_{window}", f"_cents_{window}", f"_squares_{window}")
    count, cents, squares = _trailing_moments(moments, span)
    match kind:
        case "txn_count":
            return [count], F.col(count.name)
        case "amount_sum":
            return [cents], to_dollars(cents.name)
        case "avg_txn_amount":
            return [count, cents], F.coalesce(moments.mean, F.lit(0.0))
        case "stddev_txn_amount":
            return [count, cents, squares], F.coalesce(moments.stddev, F.lit(0.0))
        case "distinct_merchants":
            return [TrailingMeasure(feature, "_merchant", span, distinct=True)], F.col(
                feature
            )
        case "distinct_countries":
            return [TrailingMeasure(feature, "_country", span, distinct=True)], F.col(
                feature
            )
    raise ValueError(f"Unknown velocity feature: {feature}")
