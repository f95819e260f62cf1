"""Build the 40 numeric model features from the modelling frame.

Category codes and account baselines are fitted from data. Both are DataFrames, so either can be fitted on the rows
being encoded or on earlier training data.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import flag, nan_to_null
from txnrisk.functions.ratios import feature_ratio
from txnrisk.functions.signals import bot_signal, is_night, new_device_high_ip_risk
from txnrisk.operators.ordering import with_position
from txnrisk.operators.skew import find_hot_keys, salted_join
from txnrisk.operators.velocity import OUTLIER_ZSCORE_THRESHOLD
from txnrisk.sources.schemas import MODELLING_FRAME, require_columns

CATEGORICAL_COLUMNS = ("merchant_category", "channel", "os_type")
# Feature names in model input order.
FEATURE_NAMES = (
    "amount",
    "amount_to_limit_ratio",
    "is_card_not_present",
    "account_age_days",
    "prior_disputes",
    "credit_limit",
    "hour_sin",
    "hour_cos",
    "is_night_txn",
    "is_business_hrs",
    "is_weekend",
    "amount_zscore",
    "amount_outlier_flag",
    "txn_count_1h",
    "amount_sum_1h",
    "txn_count_24h",
    "amount_sum_24h",
    "distinct_merchants_24h",
    "velocity_accel_1h_24h",
    "amount_accel_1h_24h",
    "merchant_diversity_ratio",
    "session_duration_sec",
    "typing_speed_wpm",
    "mouse_linearity_score",
    "copy_paste_detected",
    "login_attempt_count",
    "typing_speed_anomaly",
    "bot_signal",
    "login_stress_score",
    "device_age_days",
    "known_device",
    "ip_risk_score_norm",
    "vpn_proxy_detected",
    "new_device_high_ip_risk",
    "cnp_with_anonymizer",
    "ext_risk_score_norm",
    "geo_mismatch",
    *CATEGORICAL_COLUMNS,
)
INPUT_COLUMNS = tuple(
    name
    for name in MODELLING_FRAME.schema.names
    if name
    in (
        *FEATURE_NAMES,
        "transaction_id",
        "account_id",
        "transaction_hour",
        "ip_risk_score",
        "ext_risk_score",
    )
)
MISSING_CATEGORY = "unknown"
BUSINESS_HOURS = (9, 17)
HUMAN_TYPING_WPM = (15, 100)

_MAX_INLINE_CODES = 64


def category_codes(df: DataFrame) -> DataFrame:
    """Fit a label encoding: one row per `column` and `category`, with `code` assigned in code-point order."""
    categories = df.fillna(MISSING_CATEGORY, CATEGORICAL_COLUMNS).unpivot(
        [], list(CATEGORICAL_COLUMNS), "column", "category"
    )
    positions = with_position(categories.distinct(), ["column"], ["category"])
    return positions.select("column", "category", F.col("position").alias("code"))


def account_baselines(df: DataFrame) -> DataFrame:
    """Compute the amount mean and sample stddev per account. Identical amounts yield exactly that amount and 0."""
    amount = nan_to_null("amount")
    all_equal = (F.count(amount) > 1) & (F.min(amount) == F.max(amount))
    return df.groupBy("account_id").agg(
        F.when(all_equal, F.min(amount))
        .otherwise(F.avg(amount))
        .alias("baseline_mean"),
        F.when(all_equal, 0.0)
        .otherwise(F.stddev_samp(amount))
        .alias("baseline_stddev"),
    )


def with_amount_zscore(df: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add the account baseline, the amount's z-score against it, and a two-sided outlier flag."""
    zscore = feature_ratio(
        nan_to_null("amount") - F.col("baseline_mean"),
        F.coalesce("baseline_stddev", F.lit(0.0)),
        4,
    )
    return (
        salted_join(df, baselines, find_hot_keys(df, "account_id"), "left")
        .withColumn("amount_zscore", zscore)
        .withColumn(
            "amount_outlier_flag",
            flag(F.abs("amount_zscore") > OUTLIER_ZSCORE_THRESHOLD),
        )
    )


def time_features() -> dict[str, Column]:
    """Return a cyclical hour encoding, so 23:00 is adjacent to midnight, plus night and business-hours flags."""
    hour = F.col("transaction_hour")
    angle = 2 * math.pi * hour / 24
    return {
        "hour_sin": F.sin(angle),
        "hour_cos": F.cos(angle),
        "is_night_txn": is_night(hour),
        "is_business_hrs": flag(hour.between(*BUSINESS_HOURS)),
    }


def velocity_ratios() -> dict[str, Column]:
    """Return the 1h-to-24h count and amount ratios and the 24h merchant diversity ratio."""
    return {
        "velocity_accel_1h_24h": feature_ratio("txn_count_1h", "txn_count_24h", 4),
        "amount_accel_1h_24h": feature_ratio(
            nan_to_null("amount_sum_1h"), nan_to_null("amount_sum_24h"), 4
        ),
        "merchant_diversity_ratio": feature_ratio(
            "distinct_merchants_24h", "txn_count_24h", 4
        ),
    }


def session_signals() -> dict[str, Column]:
    """Return a flag for typing speeds outside the human range, and the session's login attempts per second."""
    duration_sec = F.col("session_duration_sec")
    return {
        "typing_speed_anomaly": flag(
            ~nan_to_null("typing_speed_wpm").between(*HUMAN_TYPING_WPM)
        ),
        "login_stress_score": feature_ratio(
            "login_attempt_count",
            F.when(duration_sec < 1, 1).otherwise(duration_sec),
            6,
        ),
    }


def risk_flags() -> dict[str, Column]:
    """Return interaction flags for pairs of signals that are weak predictors alone but strong in combination."""
    return {
        "bot_signal": bot_signal(
            "session_duration_sec", F.col("copy_paste_detected") == 1
        ),
        "new_device_high_ip_risk": new_device_high_ip_risk(),
        "cnp_with_anonymizer": flag(
            (F.col("vpn_proxy_detected") == 1) & (F.col("is_card_not_present") == 1)
        ),
    }


def normalised_scores() -> dict[str, Column]:
    """Scale the IP and external risk scores to [0, 1]."""
    return {
        "ip_risk_score_norm": feature_ratio(
            nan_to_null("ip_risk_score"), F.lit(100), 4
        ),
        "ext_risk_score_norm": feature_ratio("ext_risk_score", F.lit(1000), 4),
    }


def with_features(df: DataFrame, codes: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return each input row as a `source` struct, followed by the 40 feature columns.

    Nulls are filled with 0 only in the last step, so a missing value never sets a flag or contributes to a ratio.
    """
    require_columns(df.schema, INPUT_COLUMNS, "The modelling frame")
    enriched, derived_exprs = _encode_categories(
        with_amount_zscore(df, baselines), codes
    )
    derived_exprs |= (
        time_features()
        | velocity_ratios()
        | session_signals()
        | risk_flags()
        | normalised_scores()
    )
    exprs = {
        name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"
    } | derived_exprs
    features = [
        F.coalesce(exprs.get(name, name), F.lit(0)).cast("double").alias(name)
        for name in FEATURE_NAMES
    ]
    return enriched.select(F.struct(df.columns).alias("source"), *features)


def _encode_categories(
    df: DataFrame, codes: DataFrame
) -> tuple[DataFrame, dict[str, Column]]:
    """Return a DataFrame and the label-encoding expressions to select from it. Unseen categories map to -1.

    Small code tables are inlined as literals; larger ones are joined.
    """
    collected_codes = codes.take(_MAX_INLINE_CODES + 1)
    encoded = {}
    for name in CATEGORICAL_COLUMNS:
        category = F.coalesce(name, F.lit(MISSING_CATEGORY))
        if len(collected_codes) <= _MAX_INLINE_CODES:
            sorted_codes = sorted(
                (row.code, row.category)
                for row in collected_codes
                if row.column == name
            )
            encoded[name] = (
                F.array_position(F.lit([value for _, value in sorted_codes]), category)
                - 1
            )
        else:
            column_codes = codes.filter(F.col("column") == name).select(
                F.struct("category", "code").alias(f"_{name}")
            )
            df = df.join(column_codes, category == F.col(f"_{name}.category"), "left")
            encoded[name] = F.coalesce(f"_{name}.code", F.lit(-1))
    return df, encoded
