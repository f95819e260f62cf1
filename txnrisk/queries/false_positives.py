"""False-positive analysis for the reporting year. A transaction is counted once per model version that scored it."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.signals import booked_between
from txnrisk.operators import false_positives
from txnrisk.operators.outcomes import build_scored_outcomes, with_account_attributes
from txnrisk.operators.skew import find_hot_keys
from txnrisk.plans.reports import write_false_positive_report
from txnrisk.queries.defaults import START_DATE, END_DATE
from txnrisk.queries.sql_parts import (
    OUTCOMES_CTE,
    sum_amount_where,
    confusion_columns_sql,
    flag,
    ratio_half_up_sql,
    rounded_pct,
)
from txnrisk.sources.storage import new_shared_path
from txnrisk.sources.warehouse import Warehouse

_YEAR_OUTCOMES_CTE = f"{OUTCOMES_CTE}, in_year AS (SELECT * FROM outcomes WHERE transaction_date BETWEEN '{START_DATE}' AND '{END_DATE}')"
_CONFUSION_COLUMNS = f"{confusion_columns_sql('model_score >= 600')}, {sum_amount_where('NOT fraud AND model_score >= 600')} AS held"
_ALERT_QUALITY_COLUMNS = f"""n AS total_alerts, tp AS true_positives, fp AS false_positives,
    {rounded_pct("fp", "n", 2)} AS fp_rate_pct, {rounded_pct("tp", "tp + fp", 2)} AS precision_pct"""


def _load_outcomes(warehouse: Warehouse) -> DataFrame:
    year_transactions_df = warehouse.transactions.filter(
        booked_between(START_DATE, END_DATE)
    )
    return build_scored_outcomes(
        year_transactions_df, warehouse.model_scores, warehouse.labels
    )


def alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each score as a true positive, a false positive or neither, for analyst drill-down."""
    return false_positives.classify_alert_outcomes(
        _load_outcomes(Warehouse(spark, data_dir))
    )


ALERT_OUTCOMES_SQL = f"""
WITH {_YEAR_OUTCOMES_CTE}
SELECT transaction_id, model_version, account_id, transaction_date, amount::DOUBLE AS amount,
    merchant_category_code AS mcc, channel, model_score,
    {flag("model_score >= 600 AND fraud")} AS is_true_positive,
    {flag("model_score >= 600 AND NOT fraud")} AS is_false_positive
FROM in_year"""


def fp_by_merchant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate false positives and their review cost by merchant category."""
    return false_positives.summarize_by_merchant_category(
        _load_outcomes(Warehouse(spark, data_dir))
    )


FP_BY_MERCHANT_CATEGORY_SQL = f"""
WITH {_YEAR_OUTCOMES_CTE}
SELECT mcc, {_ALERT_QUALITY_COLUMNS}, held::DOUBLE AS fp_amount_usd, {ratio_half_up_sql("held", "fp", 2)} AS avg_fp_amount_usd,
    10 * fp AS estimated_fp_review_cost_usd
FROM (SELECT merchant_category_code AS mcc, {_CONFUSION_COLUMNS} FROM in_year GROUP BY mcc)"""


def fp_by_age_and_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate false positives by account age bucket and customer segment."""
    warehouse = Warehouse(spark, data_dir)
    hot_keys = find_hot_keys(warehouse.transactions, "account_id")
    return false_positives.summarize_by_age_and_segment(
        with_account_attributes(_load_outcomes(warehouse), warehouse.accounts, hot_keys)
    )


FP_BY_AGE_AND_SEGMENT_SQL = f"""
WITH {_YEAR_OUTCOMES_CTE}
SELECT account_age_bucket, customer_segment, {_ALERT_QUALITY_COLUMNS}
FROM (
    SELECT CASE WHEN account_age_days < 30 THEN '< 30 days' WHEN account_age_days < 90 THEN '30–90 days'
                WHEN account_age_days < 365 THEN '91–365 days' WHEN account_age_days < 730 THEN '1–2 years'
                ELSE '2+ years' END AS account_age_bucket,
        customer_segment, {_CONFUSION_COLUMNS}
    FROM in_year JOIN card_accounts USING (account_id) GROUP BY ALL)"""


def fp_score_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate true and false positives by 50-point score bucket."""
    return false_positives.summarize_by_score_bucket(
        _load_outcomes(Warehouse(spark, data_dir))
    )


FP_SCORE_BUCKETS_SQL = f"""
WITH {_YEAR_OUTCOMES_CTE}
SELECT low || '–' || low + 49 AS score_range, n AS alert_count, fp AS fp_count, tp AS tp_count,
    {rounded_pct("fp", "n", 2)} AS fp_rate_pct, held::DOUBLE AS fp_amount_usd, caught::DOUBLE AS tp_amount_usd,
    sum(tp) OVER (ORDER BY low DESC)::BIGINT AS cum_tp_from_top,
    sum(fp) OVER (ORDER BY low DESC)::BIGINT AS cum_fp_from_top
FROM (SELECT model_score // 50 * 50 AS low, {_CONFUSION_COLUMNS} FROM in_year WHERE model_score >= 600 GROUP BY low)"""


def score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detection rate, false positives and fraud amounts at nine score thresholds."""
    return false_positives.sweep_thresholds(_load_outcomes(Warehouse(spark, data_dir)))


SCORE_THRESHOLD_SWEEP_SQL = f"""
WITH {_YEAR_OUTCOMES_CTE}
SELECT score_threshold, n AS total_transactions, tp + fn AS total_fraud,
    tp AS true_positives, fp AS false_positives, fn AS false_negatives,
    {rounded_pct("tp", "tp + fn", 2)} AS detection_rate_pct, {rounded_pct("fp", "tp + fp", 2)} AS fp_ratio_pct,
    caught::DOUBLE AS fraud_dollars_caught, escaped::DOUBLE AS fraud_dollars_escaped,
    tp + fp AS alerts_generated, {rounded_pct("tp + fp", "n", 3)} AS alert_rate_pct
FROM (
    SELECT score_threshold, {confusion_columns_sql("model_score >= score_threshold")}
    FROM in_year, unnest([500, 550, 575, 600, 625, 650, 700, 750, 800]) cutoffs(score_threshold) GROUP BY ALL)"""


def false_positive_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the false-positive report tables and return each report group with its review cost."""
    output_dir = new_shared_path(spark, "false-positives")
    return write_false_positive_report(
        Warehouse(spark, data_dir), output_dir, START_DATE, END_DATE
    )


REVIEW_COST_OVERVIEW_SQL = f"""
SELECT *, 10 * false_positives AS review_cost_usd FROM (
    SELECT 'merchant_category' AS section, mcc AS group_label, NULL::VARCHAR AS customer_segment,
        total_alerts AS outcomes, true_positives, false_positives
    FROM ({FP_BY_MERCHANT_CATEGORY_SQL})
    UNION ALL
    SELECT 'age_and_segment',
        CASE account_age_bucket WHEN '< 30 days' THEN '0' WHEN '30–90 days' THEN '30' WHEN '91–365 days' THEN '90'
            WHEN '1–2 years' THEN '365' ELSE '730' END,
        customer_segment, total_alerts, true_positives, false_positives
    FROM ({FP_BY_AGE_AND_SEGMENT_SQL})
    UNION ALL
    SELECT 'score_bucket', split_part(score_range, '–', 1), NULL, alert_count, tp_count, fp_count
    FROM ({FP_SCORE_BUCKETS_SQL})
    UNION ALL
    SELECT 'threshold', score_threshold::VARCHAR, NULL, total_transactions, true_positives, false_positives
    FROM ({SCORE_THRESHOLD_SWEEP_SQL}))"""
