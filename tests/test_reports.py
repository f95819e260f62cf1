"""Tests for the monitoring, false-positive and governance reports against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.tables import values
from txnrisk.operators import false_positives, monitoring
from txnrisk.operators.confusion import with_outcome_measures
from txnrisk.session import create_small_dataframe

SCHEMA = """transaction_id string, account_id string, transaction_date date, model_version string, model_score int,
    is_fraud int, amount decimal(18,2), merchant_category_code string, customer_segment string, is_known boolean,
    account_age_days int, tenure_days int"""


def make_scored_transaction(
    score: int,
    is_fraud: int = 0,
    month: int = 1,
    amount: str = "10",
    **overrides: object
) -> dict:
    defaults = {
        "transaction_date": date(2024, month, 15),
        "model_version": "v",
        "is_known": True,
    }
    return (
        defaults
        | {"model_score": score, "is_fraud": is_fraud, "amount": Decimal(amount)}
        | overrides
    )


def create_outcomes_df(spark, rows):
    return with_outcome_measures(
        create_small_dataframe(spark, rows, SCHEMA),
        F.col("is_fraud") == 1,
        F.col("amount"),
    )


def test_degradation_alert_requires_threshold_breach_and_previous_calendar_month(spark):
    detected_by_month = {1: 200, 2: 191, 3: 181, 5: 10}
    rows = [
        make_scored_transaction(900 * (n < detected), 1, month)
        for month, detected in detected_by_month.items()
        for n in range(300)
    ]

    alerts_df = monitoring.detect_degradation(create_outcomes_df(spark, rows))

    assert values(alerts_df, "month", "detection_drop", "fpr_rise") == [
        (date(2024, 3, 1), 1, 0)
    ]


def test_false_positive_summaries_label_and_sort_groups(spark):
    alerts_df = create_outcomes_df(
        spark,
        [
            make_scored_transaction(
                1000,
                amount="0.01",
                merchant_category_code="travel",
                account_age_days=90,
            ),
            make_scored_transaction(
                600, amount="2.00", merchant_category_code="travel", account_age_days=90
            ),
            make_scored_transaction(649, 1, merchant_category_code="atm"),
        ],
    )

    categories = values(
        false_positives.summarize_by_merchant_category(alerts_df),
        "mcc",
        "avg_fp_amount_usd",
    )
    age_buckets = values(
        false_positives.summarize_by_age_and_segment(alerts_df),
        "account_age_bucket",
        "fp_rate_pct",
    )
    score_buckets = values(
        false_positives.summarize_by_score_bucket(alerts_df),
        "score_range",
        "cum_tp_from_top",
        "cum_fp_from_top",
    )

    assert categories == [("travel", 1.01), ("atm", None)]
    assert age_buckets == [("91–365 days", 100.0), ("2+ years", 0.0)]
    assert score_buckets == [("1000–1049", 0, 1), ("600–649", 1, 2)]
