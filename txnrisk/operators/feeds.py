"""Per-transaction features from the session, device and bureau feeds. Each result has one row per transaction."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import flag
from txnrisk.functions.signals import (
    NEW_DEVICE_DAYS,
    bot_signal,
    external_risk_band,
    new_device_high_ip_risk,
)
from txnrisk.operators.skew import find_hot_keys, salted_join
from txnrisk.sources.schemas import SESSIONS

MAX_NORMAL_LOGINS = 2
CREDENTIAL_STUFFING_SESSION_SECONDS = 60
# Maps bureau column names to feature names.
EXTERNAL_RISK_COLUMN_MAPPING = {
    "composite_risk_score": "ext_composite_score",
    "identity_risk_indicator": "ext_identity_risk",
    "network_risk_indicator": "ext_network_risk",
    "velocity_risk_indicator": "ext_velocity_risk",
}


def deduplicate_transactions(df: DataFrame) -> DataFrame:
    """Deduplicate on `transaction_id`. The result is partitioned by that key, so joins on it need no extra shuffle."""
    return df.dropDuplicates(["transaction_id"])


def build_biometric_features(
    session_links: DataFrame,
    sessions: DataFrame,
    transaction_ids: DataFrame | None = None,
) -> DataFrame:
    """Build session metrics and two account takeover flags per transaction, optionally limited to `transaction_ids`."""
    hot_keys = find_hot_keys(session_links, "session_id")
    links_df = _filter_to_transactions(session_links, transaction_ids)
    joined_df = deduplicate_transactions(
        salted_join(links_df, sessions.dropDuplicates(["session_id"]), hot_keys)
    )
    is_short_session_with_paste = (F.col("copy_paste_event_count") > 0) & (
        F.col("session_duration_seconds") < CREDENTIAL_STUFFING_SESSION_SECONDS
    )
    return joined_df.select(
        "transaction_id",
        *(name for name in SESSIONS.schema.names if name not in SESSIONS.key),
        flag(F.col("login_attempt_count") > MAX_NORMAL_LOGINS).alias(
            "multiple_login_attempts"
        ),
        flag(is_short_session_with_paste).alias("credential_stuffing_signal"),
    )


def build_device_features(
    devices: DataFrame,
    account_countries: DataFrame,
    transaction_ids: DataFrame | None = None,
) -> DataFrame:
    """Build device features for accounts with a billing country, optionally limited to `transaction_ids`.

    The feed's own country mismatch flag is unreliable, so it is recomputed against the billing country.
    """
    joined_df = salted_join(
        _filter_to_transactions(devices, transaction_ids),
        account_countries,
        find_hot_keys(devices, "account_id"),
    )
    return deduplicate_transactions(joined_df).select(
        "transaction_id",
        "device_fingerprint_id",
        "device_type",
        "os_type",
        "browser_type",
        "device_age_days",
        flag(F.col("device_age_days") < NEW_DEVICE_DAYS).alias("is_new_device"),
        "ip_risk_score",
        "vpn_proxy_detected",
        "tor_exit_node_detected",
        "ip_country_code",
        flag(F.col("ip_country_code") != F.col("country_code")).alias(
            "geo_ip_mismatch"
        ),
        "device_blacklisted",
        "true_ip_address",
    )


def build_external_risk_features(risk_scores: DataFrame, score_date: date) -> DataFrame:
    """Return the bureau scores and risk bands for the `score_date` batch."""
    daily_scores_df = deduplicate_transactions(
        risk_scores.filter(F.col("score_date") == score_date)
    )
    return _to_risk_features(daily_scores_df).drop("score_date")


def get_latest_external_risk(risk_scores: DataFrame) -> DataFrame:
    """Return the latest bureau record and risk band for each transaction, preserving null values."""
    latest_df = risk_scores.groupBy("transaction_id").agg(
        F.max("score_date").alias("score_date"),
        *(
            F.max_by(name, "score_date").alias(name)
            for name in EXTERNAL_RISK_COLUMN_MAPPING
        ),
    )
    return _to_risk_features(latest_df)


def get_earliest_external_score(risk_scores: DataFrame) -> DataFrame:
    """Return each transaction's earliest bureau score, the best approximation of its point-in-time value."""
    earliest_score = F.min_by("composite_risk_score", "score_date")
    return risk_scores.groupBy("transaction_id").agg(
        earliest_score.alias("ext_risk_score")
    )


def enrich_transactions(
    transactions: DataFrame,
    devices: DataFrame,
    session_links: DataFrame,
    sessions: DataFrame,
) -> DataFrame:
    """Left join the device and session signals needed for scoring. Feed columns are null for unmatched transactions."""
    return (
        deduplicate_transactions(transactions)
        .join(
            deduplicate_transactions(devices.drop("account_id")),
            "transaction_id",
            "left",
        )
        .join(
            build_biometric_features(session_links, sessions), "transaction_id", "left"
        )
        .select(
            "transaction_id",
            "account_id",
            "transaction_timestamp",
            F.col("amount").cast("double"),
            "device_age_days",
            "ip_risk_score",
            "vpn_proxy_detected",
            "session_duration_seconds",
            "copy_paste_event_count",
            "login_attempt_count",
            bot_signal(
                "session_duration_seconds", F.col("copy_paste_event_count") > 0
            ).alias("bot_signal"),
            new_device_high_ip_risk().alias("new_device_high_ip_risk"),
        )
    )


def _filter_to_transactions(
    feed: DataFrame, transaction_ids: DataFrame | None
) -> DataFrame:
    return (
        feed
        if transaction_ids is None
        else feed.join(transaction_ids, "transaction_id", "left_semi")
    )


def _to_risk_features(risk_scores: DataFrame) -> DataFrame:
    renamed_df = risk_scores.withColumnsRenamed(EXTERNAL_RISK_COLUMN_MAPPING)
    return renamed_df.withColumn(
        "ext_risk_band", external_risk_band("ext_composite_score")
    )
