"""Shared business definitions that must stay consistent across operators."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.functions.columns import as_column, flag, label_by_threshold, nan_to_null
from txnrisk.functions.times import date_between

SETTLED = "SETTLED"
LIVE_STATUSES = ("SETTLED", "PENDING")
# Minimum bureau score for each risk band; anything else is LOW.
EXTERNAL_RISK_THRESHOLDS = {"HIGH": 700, "MEDIUM": 400}
NEW_DEVICE_DAYS = 7
HIGH_IP_RISK = 60
BOT_SESSION_SECONDS = 30


def is_settled() -> Column:
    return F.col("transaction_status") == SETTLED


def is_settled_or_pending() -> Column:
    """Check whether the transaction is settled or pending settlement."""
    return F.col("transaction_status").isin(*LIVE_STATUSES)


def booked_between(start_date: date, end_date: date) -> Column:
    return date_between("transaction_date", start_date, end_date)


def is_night(hour: Column | str) -> Column:
    """Return 1 from 23:00 to 04:59, otherwise 0."""
    return flag((as_column(hour) >= 23) | (as_column(hour) <= 4))


def account_age_at_purchase() -> Column:
    """Return the account age in days at purchase time; negative for purchases made before the account was reissued."""
    return F.datediff(F.col("transaction_timestamp").cast("date"), "account_open_date")


def external_risk_band(score: Column | str) -> Column:
    return label_by_threshold(score, EXTERNAL_RISK_THRESHOLDS, "LOW")


def bot_signal(session_seconds: Column | str, has_pasted_input: Column) -> Column:
    """Flag very short sessions with pasted input, which suggest bot activity."""
    return flag((as_column(session_seconds) < BOT_SESSION_SECONDS) & has_pasted_input)


def new_device_high_ip_risk() -> Column:
    """Flag a new device on a high-risk IP address, a common account takeover pattern."""
    return flag(
        (F.col("device_age_days") < NEW_DEVICE_DAYS)
        & (nan_to_null("ip_risk_score") > HIGH_IP_RISK)
    )
