"""Queries for monitoring the performance and score drift of deployed models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.signals import booked_between
from txnrisk.functions.times import month_bounds
from txnrisk.operators import monitoring, stability
from txnrisk.operators.outcomes import join_scores, build_scored_outcomes
from txnrisk.plans.reports import run_model_monitoring, write_monthly_kpi_report
from txnrisk.queries.defaults import AS_OF, BASELINE_MONTH, REPORT_MONTH, VERSION
from txnrisk.queries.sql_parts import (
    OUTCOMES_CTE,
    confusion_columns_sql,
    flag,
    ratio_half_up_sql,
    pct,
    rounded_pct,
    count_where,
)
from txnrisk.sources.skipping import build_range_filter
from txnrisk.sources.storage import new_shared_path
from txnrisk.sources.warehouse import Warehouse

_CONFUSION_COLUMNS = confusion_columns_sql("model_score >= 600")
_REPORT_OUTCOMES = (
    f"outcomes WHERE month = '{REPORT_MONTH}-01' AND model_version = '{VERSION}'"
)
_SCORE_BAND_EXPR = """CASE WHEN model_score < 300 THEN 'Band 5: 0-299 (Lowest Risk)' WHEN model_score < 500 THEN 'Band 4: 300-499'
    WHEN model_score < 700 THEN 'Band 3: 500-699' WHEN model_score < 900 THEN 'Band 2: 700-899'
    ELSE 'Band 1: 900-1000 (Highest Risk)' END AS score_band"""
_FRAUD_AMOUNT_COLUMNS = """(caught + escaped)::DOUBLE AS total_fraud_exposure_usd,
    caught::DOUBLE AS fraud_detected_usd, escaped::DOUBLE AS fraud_escaped_usd"""


def _load_outcomes(
    spark: SparkSession, data_dir: str, date_filter: Column, version: str | None = None
) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    transactions_df = warehouse.transactions.filter(date_filter)
    scores_df = warehouse.model_scores.filter(build_range_filter(transactions_df))
    return build_scored_outcomes(transactions_df, scores_df, warehouse.labels, version)


def _booked_in_month(month: str) -> Column:
    return booked_between(*month_bounds(month))


def scored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report month's transactions with their score decile, band, alert flag and confirmed outcome."""
    return monitoring.rank_scored_transactions(
        _load_outcomes(spark, data_dir, _booked_in_month(REPORT_MONTH), VERSION)
    )


SCORED_TRANSACTIONS_SQL = f"""
WITH {OUTCOMES_CTE}
SELECT transaction_id, account_id, transaction_date, amount::DOUBLE AS amount, model_score, model_version,
    ntile(10) OVER (ORDER BY model_score DESC, transaction_id)::INT AS score_decile, {_SCORE_BAND_EXPR},
    {flag("model_score >= 600")} AS model_flagged, fraud::INT AS is_actual_fraud,
    fraud_type, chargeback_amount::DOUBLE AS chargeback_amount
FROM {_REPORT_OUTCOMES}"""


def confusion_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report month's confusion matrix metrics and fraud amounts by score band."""
    return monitoring.compute_confusion_by_band(
        _load_outcomes(spark, data_dir, _booked_in_month(REPORT_MONTH), VERSION)
    )


CONFUSION_BY_BAND_SQL = f"""
WITH {OUTCOMES_CTE}
SELECT score_band, n AS total_transactions, tp + fn AS actual_fraud_count,
    tp AS true_positives, fp AS false_positives, tn AS true_negatives, fn AS false_negatives,
    {rounded_pct("tp", "tp + fn", 2)} AS detection_rate_pct, {rounded_pct("tp", "tp + fp", 2)} AS precision_pct,
    {rounded_pct("fp", "fp + tn", 4)} AS false_positive_rate_pct, {ratio_half_up_sql("fp", "tp", 1)} AS fp_to_tp_ratio,
    {_FRAUD_AMOUNT_COLUMNS}, {rounded_pct("caught", "caught + escaped", 2)} AS dollar_detection_rate_pct
FROM (SELECT {_SCORE_BAND_EXPR}, {_CONFUSION_COLUMNS} FROM {_REPORT_OUTCOMES} GROUP BY score_band)"""


def monthly_kpi_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly performance report tables and return the summary."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_shared_path(spark, "monthly-report")
    return write_monthly_kpi_report(
        warehouse, output_dir, REPORT_MONTH, VERSION, AS_OF.date(), BASELINE_MONTH
    )


MONTHLY_SUMMARY_SQL = f"""
WITH {OUTCOMES_CTE}
SELECT '{REPORT_MONTH}' AS report_month, '{VERSION}' AS model_version,
    n AS total_transactions, tp + fn AS total_confirmed_fraud, {rounded_pct("tp + fn", "n", 4)} AS fraud_rate_pct,
    tp AS true_positives, fp AS false_positives, fn AS false_negatives,
    {rounded_pct("tp", "tp + fn", 2)} AS overall_detection_rate_pct,
    {rounded_pct("fp", "tp + fp", 2)} AS false_positive_ratio_pct,
    {_FRAUD_AMOUNT_COLUMNS}, tp + fp AS total_alerts_generated, {rounded_pct("tp + fp", "n", 3)} AS alert_rate_pct
FROM (SELECT {_CONFUSION_COLUMNS} FROM {_REPORT_OUTCOMES})"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly performance by model version over the trailing twelve months."""
    return monitoring.compute_monthly_trend(
        _load_outcomes(spark, data_dir, monitoring.in_trailing_year(AS_OF.date()))
    )


MONTHLY_TREND_SQL = f"""
WITH {OUTCOMES_CTE}
SELECT month, model_version, n AS total_txns, tp + fn AS fraud_count,
    {rounded_pct("tp + fn", "n", 4)} AS fraud_rate_pct, {rounded_pct("tp", "tp + fn", 2)} AS detection_rate_pct,
    {rounded_pct("fp", "fp + tn", 4)} AS false_positive_rate_pct,
    caught::DOUBLE AS fraud_dollars_detected, escaped::DOUBLE AS fraud_dollars_escaped
FROM (
    SELECT month, model_version, {_CONFUSION_COLUMNS} FROM outcomes
    WHERE transaction_date BETWEEN DATE '{AS_OF.date()}' - INTERVAL 1 YEAR AND '{AS_OF.date()}' GROUP BY ALL)"""


def psi_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PSI contributions by score decile for the report month against the baseline, binning each month separately."""
    warehouse = Warehouse(spark, data_dir)
    transactions_df = warehouse.transactions.filter(
        _booked_in_month(REPORT_MONTH) | _booked_in_month(BASELINE_MONTH)
    )
    return stability.psi_by_decile(
        join_scores(transactions_df, warehouse.model_scores, VERSION),
        REPORT_MONTH,
        BASELINE_MONTH,
    )


PSI_BY_DECILE_SQL = f"""
WITH {OUTCOMES_CTE}, deciles AS (
    SELECT month, score_decile, count(*) AS n, sum(count(*)) OVER (PARTITION BY month) AS total, n / total AS share
    FROM (
        SELECT month, ntile(10) OVER (PARTITION BY month ORDER BY model_score DESC)::INT AS score_decile
        FROM outcomes WHERE model_version = '{VERSION}')
    GROUP BY month, score_decile)
SELECT score_decile, c.n AS current_count, {rounded_pct("c.n", "c.total", 2)} AS current_pct,
    b.n AS baseline_count, {rounded_pct("b.n", "b.total", 2)} AS baseline_pct,
    round((c.share - b.share) * ln(c.share / b.share), 6) AS psi_contribution
FROM deciles c JOIN deciles b USING (score_decile)
WHERE c.month = '{REPORT_MONTH}-01' AND b.month = '{BASELINE_MONTH}-01'"""


def psi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's score drift (PSI) relative to the baseline month."""
    warehouse = Warehouse(spark, data_dir)
    return stability.psi_history(
        join_scores(warehouse.transactions, warehouse.model_scores, VERSION),
        BASELINE_MONTH,
    )


_PSI_BY_VERSION_SQL = f"""
WITH {OUTCOMES_CTE}, cuts AS (
    SELECT model_version, quantile_cont(model_score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
    FROM outcomes WHERE month = '{BASELINE_MONTH}-01' GROUP BY model_version),
shares AS (
    SELECT model_version, month, bin, count(*) AS txn_count,
        greatest(avg((len(list_filter(edges, lambda edge: round(edge, 6) < model_score)) = bin)::INT), 1e-6) AS share
    FROM outcomes JOIN cuts USING (model_version), range(10) bins(bin) GROUP BY model_version, month, bin)
SELECT model_version, c.month, c.txn_count, sum((c.share - b.share) * ln(c.share / b.share)) AS psi,
    CASE WHEN psi < 0.1 THEN 'Stable' WHEN psi <= 0.25 THEN 'Monitor' ELSE 'Retrain' END AS status
FROM shares c JOIN shares b USING (model_version, bin)
WHERE b.month = '{BASELINE_MONTH}-01' GROUP BY model_version, c.month, c.txn_count"""
PSI_HISTORY_SQL = f"SELECT * EXCLUDE (model_version) FROM ({_PSI_BY_VERSION_SQL}) WHERE model_version = '{VERSION}'"


def degradation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return months where a model version's detection rate drop or false positive rate increase exceeds its threshold."""
    return monitoring.detect_degradation(_load_outcomes(spark, data_dir, F.lit(True)))


DEGRADATION_ALERTS_SQL = f"""
WITH {OUTCOMES_CTE}, rates AS (
    SELECT model_version, month, {pct("tp", "tp + fn")} AS detection, {pct("fp", "fp + tn")} AS fpr
    FROM (SELECT model_version, month, {_CONFUSION_COLUMNS} FROM outcomes GROUP BY ALL))
SELECT c.model_version, c.month, c.detection AS detection_rate_pct, p.detection AS previous_detection_rate_pct,
    c.fpr AS fpr_pct, p.fpr AS previous_fpr_pct,
    {flag("p.detection - c.detection > 3")} AS detection_drop, {flag("c.fpr - p.fpr > 0.5")} AS fpr_rise
FROM rates c JOIN rates p ON p.model_version = c.model_version AND p.month + INTERVAL 1 MONTH = c.month
WHERE detection_drop + fpr_rise > 0"""


def model_monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor all model versions and return the log of detection rate, false positive rate and drift alerts."""
    return run_model_monitoring(
        Warehouse(spark, data_dir), new_shared_path(spark, "monitoring"), BASELINE_MONTH
    )


ALERT_LOG_SQL = f"""
WITH worse AS ({DEGRADATION_ALERTS_SQL})
SELECT model_version, month, 'detection_drop' AS alert, detection_rate_pct AS metric_value,
    previous_detection_rate_pct AS previous_value
FROM worse WHERE detection_drop = 1
UNION ALL SELECT model_version, month, 'fpr_rise', fpr_pct, previous_fpr_pct FROM worse WHERE fpr_rise = 1
UNION ALL SELECT model_version, month, 'psi_' || lower(status), psi, NULL
FROM ({_PSI_BY_VERSION_SQL}) WHERE status <> 'Stable' AND month > '{BASELINE_MONTH}-01'"""


def kpi_by_label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly detection rate and precision using the labels available after 30, 60 and 90 days."""
    return monitoring.compute_kpis_by_label_maturity(
        _load_outcomes(spark, data_dir, F.lit(True), VERSION)
    )


KPI_BY_LABEL_MATURITY_SQL = f"""
WITH {OUTCOMES_CTE}
SELECT month, wait_days, count(*) AS txn_count, {count_where("alert")} AS alerts, {count_where("fraud")} AS final_frauds,
    {count_where("known")} AS known_frauds, {count_where("known AND alert")} AS true_positives,
    {rounded_pct("true_positives", "known_frauds", 2)} AS detection_rate_pct,
    {rounded_pct("true_positives", "alerts", 2)} AS precision_pct,
    {rounded_pct("known_frauds", "final_frauds", 2)} AS label_maturity_pct
FROM (
    SELECT *, model_score >= 600 AS alert, fraud AND label_date - transaction_date <= wait_days AS known
    FROM outcomes, (VALUES (30), (60), (90)) waits(wait_days) WHERE model_version = '{VERSION}')
GROUP BY month, wait_days"""
