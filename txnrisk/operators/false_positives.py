"""False positive breakdowns and threshold sensitivity reports.

In the category and account reports, `total_alerts` counts every scored outcome, flagged or not, and is the denominator
of `fp_rate_pct`. In the score bucket report, the denominator is the alert count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import first_match, flag, label_by_threshold
from txnrisk.functions.frames import union_by_name
from txnrisk.functions.money import to_cents
from txnrisk.functions.ratios import percent, ratio
from txnrisk.operators.confusion import (
    REVIEW_COST_USD,
    compute_confusion_matrix,
    compute_confusion_at_thresholds,
)
from txnrisk.operators.outcomes import ALERT_THRESHOLD, is_alerted

# Account age buckets keyed by lower bound in days, and the default thresholds for the sweep.
AGE_BUCKETS = {
    0: "< 30 days",
    30: "30–90 days",
    90: "91–365 days",
    365: "1–2 years",
    730: "2+ years",
}
SWEEP_THRESHOLDS = (500, 550, 575, 600, 625, 650, 700, 750, 800)
BUCKET_WIDTH = 50


def classify_alert_outcomes(
    outcomes: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Flag each transaction-level outcome as a true positive, a false positive or neither."""
    return outcomes.select(
        "transaction_id",
        "model_version",
        "account_id",
        "transaction_date",
        F.col("amount").cast("double"),
        F.col("merchant_category_code").alias("mcc"),
        "channel",
        "model_score",
        (flag(is_alerted(threshold)) * F.col("frauds")).alias("is_true_positive"),
        (flag(is_alerted(threshold)) * F.col("legitimate")).alias("is_false_positive"),
    )


def account_age_bucket_start() -> Column:
    """Round the stored account age down to its bucket's lower bound. Null ages go in the oldest bucket."""
    age = F.coalesce("account_age_days", F.lit(max(AGE_BUCKETS)))
    return label_by_threshold(
        age, {min_age: min_age for min_age in AGE_BUCKETS}, min(AGE_BUCKETS)
    ).alias("account_age_days")


def summarize_by_merchant_category(
    outcomes: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Summarize false positive counts, amounts and review costs per merchant category, highest count first."""
    confusion_df = _confusion_by_category(outcomes, threshold)
    return confusion_df.orderBy(F.desc("fp"), "mcc").select(
        "mcc",
        *_alert_quality_columns(),
        F.col("held").cast("double").alias("fp_amount_usd"),
        F.round(ratio(to_cents("held"), F.col("fp") * 100), 2).alias(
            "avg_fp_amount_usd"
        ),
        (F.col("fp") * REVIEW_COST_USD).alias("estimated_fp_review_cost_usd"),
    )


def summarize_by_age_and_segment(
    outcomes: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Summarize false positives by account age and segment, highest rate first. Requires account holder columns."""
    age_bucket = first_match(
        (F.col("account_age_days") == min_age, label)
        for min_age, label in AGE_BUCKETS.items()
    )
    return (
        _confusion_by_age_and_segment(outcomes, threshold)
        .select(
            age_bucket.alias("account_age_bucket"),
            "customer_segment",
            *_alert_quality_columns(),
        )
        .orderBy(F.desc("fp_rate_pct"), "account_age_bucket", "customer_segment")
    )


def summarize_by_score_bucket(
    outcomes: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Summarize true and false positives per score bucket, with the totals retained if the threshold moved up to it."""
    score_floor = F.col("score_floor")
    cumulative_window = Window.orderBy(
        score_floor.desc()
    )  # Safe without partitioning: at most 21 score buckets.
    return (
        _confusion_by_score_bucket(outcomes, threshold)
        .withColumns(
            {
                f"cum_{metric}_from_top": F.sum(metric).over(cumulative_window)
                for metric in ("tp", "fp")
            }
        )
        .orderBy(score_floor.desc())
        .select(
            F.concat_ws("–", score_floor, score_floor + BUCKET_WIDTH - 1).alias(
                "score_range"
            ),
            F.col("alerts").alias("alert_count"),
            F.col("fp").alias("fp_count"),
            F.col("tp").alias("tp_count"),
            F.round(percent("fp", "alerts"), 2).alias("fp_rate_pct"),
            F.col("held").cast("double").alias("fp_amount_usd"),
            F.col("caught").cast("double").alias("tp_amount_usd"),
            "cum_tp_from_top",
            "cum_fp_from_top",
        )
    )


def sweep_thresholds(
    outcomes: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Compute the detection rate, false positives and fraud amounts per threshold, for choosing an operating point."""
    confusion_df = compute_confusion_at_thresholds(outcomes, "model_score", thresholds)
    return confusion_df.orderBy("threshold").select(
        F.col("threshold").alias("score_threshold"),
        F.col("rows").alias("total_transactions"),
        F.col("frauds").alias("total_fraud"),
        F.col("tp").alias("true_positives"),
        F.col("fp").alias("false_positives"),
        F.col("fn").alias("false_negatives"),
        F.round(percent("tp", "frauds"), 2).alias("detection_rate_pct"),
        F.round(percent("fp", "alerts"), 2).alias("fp_ratio_pct"),
        F.col("caught").cast("double").alias("fraud_dollars_caught"),
        F.col("escaped").cast("double").alias("fraud_dollars_escaped"),
        F.col("alerts").alias("alerts_generated"),
        F.round(percent("alerts", "rows"), 3).alias("alert_rate_pct"),
    )


def summarize_review_costs(
    outcomes: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Union the groups from all four reports, with the false positive review cost of each group."""
    sections = {
        "merchant_category": (_confusion_by_category(outcomes, threshold), "mcc"),
        "age_and_segment": (
            _confusion_by_age_and_segment(outcomes, threshold),
            "account_age_days",
        ),
        "score_bucket": (
            _confusion_by_score_bucket(outcomes, threshold),
            "score_floor",
        ),
        "threshold": (
            compute_confusion_at_thresholds(outcomes, "model_score", SWEEP_THRESHOLDS),
            "threshold",
        ),
    }
    null_segment = F.lit(None).cast("string").alias("customer_segment")
    section_dfs = [
        confusion_df.select(
            F.lit(section).alias("section"),
            F.col(label_col).cast("string").alias("group_label"),
            (
                "customer_segment"
                if "customer_segment" in confusion_df.columns
                else null_segment
            ),
            F.col("rows").alias("outcomes"),
            F.col("tp").alias("true_positives"),
            F.col("fp").alias("false_positives"),
            (F.col("fp") * REVIEW_COST_USD).alias("review_cost_usd"),
        )
        for section, (confusion_df, label_col) in sections.items()
    ]
    return union_by_name(section_dfs)


def _confusion_by_category(outcomes: DataFrame, threshold: int) -> DataFrame:
    return compute_confusion_matrix(
        outcomes, is_alerted(threshold), F.col("merchant_category_code").alias("mcc")
    )


def _confusion_by_age_and_segment(outcomes: DataFrame, threshold: int) -> DataFrame:
    return compute_confusion_matrix(
        outcomes.filter("is_known"),
        is_alerted(threshold),
        account_age_bucket_start(),
        "customer_segment",
    )


def _confusion_by_score_bucket(outcomes: DataFrame, threshold: int) -> DataFrame:
    score_floor = F.col("model_score") - F.col("model_score") % BUCKET_WIDTH
    return compute_confusion_matrix(
        outcomes.filter(is_alerted(threshold)),
        is_alerted(threshold),
        score_floor.alias("score_floor"),
    )


def _alert_quality_columns() -> list[Column]:
    return [
        F.col("rows").alias("total_alerts"),
        F.col("tp").alias("true_positives"),
        F.col("fp").alias("false_positives"),
        F.round(percent("fp", "rows"), 2).alias("fp_rate_pct"),
        F.round(percent("tp", "alerts"), 2).alias("precision_pct"),
    ]
