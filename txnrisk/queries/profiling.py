"""Data profiling queries for the modelling frame."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import profiling
from txnrisk.plans.study import summarise_features
from txnrisk.queries.preparation import FEATURE_MATRIX_SQL
from txnrisk.queries.sql_parts import FRAME_CTE, flag, count_where
from txnrisk.sources.warehouse import Warehouse

_QUARTILE_COLUMNS = "quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value, quantile_cont(x, 0.75) AS q3"
_SUMMARY_STATS_COLUMNS = f"""count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
    min(x) AS min_value, {_QUARTILE_COLUMNS}, max(x) AS max_value"""


def _unpivot_sql(columns: Iterable[str]) -> str:
    selects = [
        f"SELECT '{name}' AS column_name, is_fraud, {name}::DOUBLE AS x FROM frame"
        for name in columns
    ]
    return " UNION ALL ".join(selects)


def amount_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amount summary statistics by label, including exact quartiles."""
    return profiling.stats_by_label(Warehouse(spark, data_dir).modelling_frame)


AMOUNT_STATS_BY_LABEL_SQL = f"""
WITH {FRAME_CTE} SELECT is_fraud, {_SUMMARY_STATS_COLUMNS} FROM ({_unpivot_sql(["amount"])}) GROUP BY is_fraud"""


def box_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for capped amounts by label."""
    return profiling.box_stats_by_label(Warehouse(spark, data_dir).modelling_frame)


BOX_STATS_BY_LABEL_SQL = f"""
WITH {FRAME_CTE}, capped AS (SELECT is_fraud, least(amount, 3000) AS x FROM frame WHERE amount IS NOT NULL)
SELECT is_fraud, count(*) AS value_count, q1, median_value, q3,
    least(q1, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
    greatest(q3, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
    {count_where("x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)")} AS outlier_count
FROM capped JOIN (SELECT is_fraud, {_QUARTILE_COLUMNS} FROM capped GROUP BY is_fraud) USING (is_fraud)
GROUP BY is_fraud, q1, median_value, q3"""


def histograms_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of the amount and six session and device signals by label."""
    return profiling.histograms_by_label(Warehouse(spark, data_dir).modelling_frame)


HISTOGRAMS_BY_LABEL_SQL = f"""
WITH {FRAME_CTE}, capped AS (
    SELECT column_name, is_fraud, bins, least(x, cap) AS x
    FROM ({_unpivot_sql(profiling.HISTOGRAMS)})
    JOIN (VALUES ('amount', 60, 5000), ('session_duration_sec', 50, 300), ('typing_speed_wpm', 50, 120),
        ('mouse_linearity_score', 50, NULL), ('login_attempt_count', 50, NULL), ('ip_risk_score', 40, NULL),
        ('device_age_days', 40, 365)) charts(column_name, bins, cap) USING (column_name)
    WHERE x IS NOT NULL),
axes AS (
    SELECT column_name, is_fraud, bins, count(*) AS n, if(min(x) = max(x), 0.5, 0) AS margin,
        min(x) - margin AS low, max(x) + margin AS high, (high - low) / bins AS width
    FROM capped GROUP BY column_name, is_fraud, bins),
edges AS (
    SELECT *, low + (bin_no - 1) * width AS bin_low, if(bin_no = bins, high, low + bin_no * width) AS bin_high
    FROM (SELECT *, unnest(range(1, bins + 1))::INT AS bin_no FROM axes))
SELECT e.column_name, e.is_fraud, bin_no, bin_low, bin_high, count(x) AS value_count, count(x) / (n * width) AS density
FROM edges e LEFT JOIN capped c ON c.column_name = e.column_name AND c.is_fraud = e.is_fraud
    AND x >= bin_low AND (x < bin_high OR bin_no = e.bins)
GROUP BY e.column_name, e.is_fraud, bin_no, bin_low, bin_high, n, width"""


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate by hour of day, flagging above-average hours."""
    return profiling.fraud_rate_by_hour(Warehouse(spark, data_dir).modelling_frame)


FRAUD_RATE_BY_HOUR_SQL = f"""
SELECT *, avg(fraud_rate) OVER () AS mean_hourly_rate, {flag("fraud_rate > mean_hourly_rate")} AS above_average
FROM (
    SELECT transaction_hour, count(*) AS txn_count, avg(is_fraud) AS fraud_rate
    FROM training_frame WHERE transaction_hour IS NOT NULL GROUP BY transaction_hour)"""


def fraud_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction volume, fraud count and fraud rate by payment channel."""
    return profiling.fraud_rate_by_channel(Warehouse(spark, data_dir).modelling_frame)


FRAUD_RATE_BY_CHANNEL_SQL = f"""
SELECT channel, avg(is_fraud) AS fraud_rate, count(*) AS volume, {count_where("is_fraud = 1")} AS fraud_count
FROM training_frame WHERE channel IS NOT NULL GROUP BY channel"""


def signal_means_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each session measure and the VPN usage rate by label."""
    return profiling.signal_means_by_label(Warehouse(spark, data_dir).modelling_frame)


SIGNAL_MEANS_BY_LABEL_SQL = f"""
WITH {FRAME_CTE}
SELECT is_fraud, {", ".join(f"avg({name}) AS avg_{name}" for name in profiling.SESSION_MEASURES)},
    100 * avg(vpn_proxy_detected) AS vpn_rate_pct
FROM frame GROUP BY is_fraud"""


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 18 raw signals by their correlation with the label."""
    return profiling.label_correlations(Warehouse(spark, data_dir).modelling_frame)


LABEL_CORRELATIONS_SQL = f"""
WITH {FRAME_CTE}
SELECT *,
    CASE WHEN correlation IS NOT NULL
        THEN row_number() OVER (ORDER BY abs(correlation) DESC, column_name) END::INT AS magnitude_rank,
    CASE WHEN correlation <> 0
        THEN row_number() OVER (PARTITION BY sign(correlation) ORDER BY abs(correlation) DESC, column_name) END::INT
        AS sign_rank
FROM (
    SELECT column_name, count(x) AS pair_count, nullif(corr(x, is_fraud), 'NaN') AS correlation
    FROM ({_unpivot_sql(profiling.CORRELATED_SIGNALS)}) GROUP BY column_name)"""


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles for each of the 40 model features."""
    return summarise_features(Warehouse(spark, data_dir).modelling_frame)


FEATURE_SUMMARY_SQL = f"""
SELECT feature, {_SUMMARY_STATS_COLUMNS}
FROM (UNPIVOT ({FEATURE_MATRIX_SQL}) ON COLUMNS(* EXCLUDE (transaction_id, is_fraud)) INTO NAME feature VALUE x)
GROUP BY feature"""


def flag_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fraud rates of flagged and unflagged rows for each of three engineered risk flags."""
    return profiling.flag_fraud_rates(Warehouse(spark, data_dir).modelling_frame)


FLAG_FRAUD_RATES_SQL = f"""
WITH {FRAME_CTE}, flags AS (
    SELECT is_fraud, {flag("session_duration_sec < 30 AND copy_paste_detected = 1")} AS bot_signal,
        {flag("device_age_days < 7 AND ip_risk_score > 60")} AS new_device_high_ip_risk,
        {flag("vpn_proxy_detected = 1 AND is_card_not_present = 1")} AS cnp_with_anonymizer
    FROM frame)
SELECT flag_name, {count_where("raised = 0")} AS rows_off, {count_where("raised = 1")} AS rows_on,
    coalesce(100 * avg(is_fraud) FILTER (raised = 0), 0) AS fraud_pct_off,
    coalesce(100 * avg(is_fraud) FILTER (raised = 1), 0) AS fraud_pct_on
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (is_fraud)) INTO NAME flag_name VALUE raised) GROUP BY flag_name"""


def approx_signal_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the main signals by label in a single pass."""
    return profiling.approximate_quartiles(Warehouse(spark, data_dir).modelling_frame)
