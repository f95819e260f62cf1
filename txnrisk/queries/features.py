"""Feature extraction queries over the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import feeds, velocity, warehouse_features
from txnrisk.plans import features
from txnrisk.queries.defaults import BATCH_BOUNDARIES, START_DATE, END_DATE, SCORE_DATE
from txnrisk.queries.sql_parts import SETTLED, flag, ratio_half_up_sql
from txnrisk.sources.storage import new_shared_path
from txnrisk.sources.warehouse import Warehouse

_IN_PERIOD = f"transaction_date BETWEEN '{START_DATE}' AND '{END_DATE}'"
_RISK_COLUMNS = """composite_risk_score AS ext_composite_score, identity_risk_indicator AS ext_identity_risk,
    network_risk_indicator AS ext_network_risk, velocity_risk_indicator AS ext_velocity_risk,
    CASE WHEN composite_risk_score >= 700 THEN 'HIGH' WHEN composite_risk_score >= 400 THEN 'MEDIUM' ELSE 'LOW' END
        AS ext_risk_band"""
_ACTIVITY_CTE = """activity AS (
    SELECT id AS transaction_id,
        count(*) FILTER (age <= 1) AS txn_count_1h,
        coalesce(sum(amount) FILTER (age <= 1), 0)::DOUBLE AS amount_sum_1h,
        count(DISTINCT merchant_id) FILTER (age <= 1) AS distinct_merchants_1h,
        count(*) FILTER (age <= 6) AS txn_count_6h,
        coalesce(sum(amount) FILTER (age <= 6), 0)::DOUBLE AS amount_sum_6h,
        count(DISTINCT merchant_id) FILTER (age <= 6) AS distinct_merchants_6h,
        count(*) FILTER (age <= 24) AS txn_count_24h,
        coalesce(sum(amount) FILTER (age <= 24), 0)::DOUBLE AS amount_sum_24h,
        count(DISTINCT merchant_id) FILTER (age <= 24) AS distinct_merchants_24h,
        count(DISTINCT merchant_country) FILTER (age <= 24) AS distinct_countries_24h,
        count(amount) AS txn_count_7d,
        coalesce(sum(amount), 0)::DOUBLE AS amount_sum_7d,
        coalesce(avg(amount), 0) AS avg_txn_amount_7d,
        coalesce(stddev_samp(amount), 0) AS stddev_txn_amount_7d
    FROM (
        SELECT t.transaction_id AS id, h.amount, h.merchant_id, h.merchant_country,
            epoch(t.transaction_timestamp - h.transaction_timestamp) / 3600 AS age
        FROM settled t LEFT JOIN settled h ON h.account_id = t.account_id
            AND h.transaction_timestamp >= t.transaction_timestamp - INTERVAL 7 DAY
            AND h.transaction_timestamp < t.transaction_timestamp)
    GROUP BY id)"""
_DEVIATION_COLUMNS = f"""avg_amount_30d, stddev_amount_30d,
    CASE WHEN stddev_amount_30d = 0 THEN 0 ELSE (amount - avg_amount_30d) / stddev_amount_30d END AS amount_zscore_30d,
    {flag("amount > avg_amount_30d + 3 * stddev_amount_30d")} AS amount_outlier_flag"""


def base_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting year's settled transactions with account attributes and calendar features."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse_features.base_transactions(
        warehouse.transactions, warehouse.accounts, START_DATE, END_DATE
    )


BASE_TRANSACTIONS_SQL = f"""
WITH {SETTLED}
SELECT transaction_id, account_id, transaction_timestamp, t.amount::DOUBLE AS amount, merchant_category_code AS mcc,
    channel, is_card_not_present,
    (transaction_timestamp::DATE - account_open_date)::INT AS account_age_days,
    a.credit_limit::DOUBLE AS credit_limit,
    {ratio_half_up_sql("t.amount", "a.credit_limit", 4)} AS amount_to_limit_ratio,
    prior_dispute_count,
    hour(transaction_timestamp)::INT AS txn_hour,
    dayofweek(transaction_timestamp)::INT AS txn_day_of_week,
    {flag("txn_day_of_week IN (0, 6)")} AS is_weekend,
    {flag("txn_hour NOT BETWEEN 5 AND 22")} AS is_night_txn,
    {flag("month(transaction_timestamp) IN (11, 12, 1)")} AS is_holiday_season
FROM settled t JOIN card_accounts a USING (account_id)
WHERE {_IN_PERIOD}"""


def velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate account activity over the 1h, 6h, 24h and 7d windows preceding each settled transaction."""
    return velocity.build_velocity_features(
        Warehouse(spark, data_dir).transactions, START_DATE, END_DATE
    )


VELOCITY_FEATURES_SQL = f"""
WITH {SETTLED}, {_ACTIVITY_CTE}
SELECT activity.* FROM activity JOIN settled USING (transaction_id) WHERE {_IN_PERIOD}"""


def biometric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session metrics and account takeover signals for each transaction that has a session."""
    warehouse = Warehouse(spark, data_dir)
    return feeds.build_biometric_features(warehouse.session_links, warehouse.sessions)


BIOMETRIC_FEATURES_SQL = f"""
SELECT DISTINCT * EXCLUDE (session_id),
    {flag("login_attempt_count > 2")} AS multiple_login_attempts,
    {flag("copy_paste_event_count > 0 AND session_duration_seconds < 60")} AS credential_stuffing_signal
FROM session_txn_mapping JOIN session_features USING (session_id)"""


def device_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profiled transaction's device attributes, with new-device and IP/billing country mismatch flags."""
    warehouse = Warehouse(spark, data_dir)
    return feeds.build_device_features(warehouse.devices, warehouse.account_countries)


DEVICE_FEATURES_SQL = f"""
SELECT DISTINCT transaction_id, device_fingerprint_id, device_type, os_type, browser_type, device_age_days,
    {flag("device_age_days < 7")} AS is_new_device,
    ip_risk_score, vpn_proxy_detected, tor_exit_node_detected, ip_country_code,
    {flag("ip_country_code <> country_code")} AS geo_ip_mismatch,
    device_blacklisted, true_ip_address
FROM device_profiling JOIN account_country USING (account_id)"""


def external_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bureau risk scores for `SCORE_DATE`, with their risk bands."""
    return feeds.build_external_risk_features(
        Warehouse(spark, data_dir).risk_scores, SCORE_DATE
    )


EXTERNAL_RISK_FEATURES_SQL = f"""
SELECT DISTINCT transaction_id, {_RISK_COLUMNS} FROM risk_scores WHERE score_date = '{SCORE_DATE}'"""


def amount_deviation_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for the year's settled amounts against each account's 30-day baseline ending on `START_DATE`."""
    warehouse = Warehouse(spark, data_dir)
    return velocity.compute_amount_deviation_30d(
        warehouse.transactions, warehouse.accounts, START_DATE, END_DATE
    )


AMOUNT_DEVIATION_30D_SQL = f"""
WITH {SETTLED}, baselines AS (
    SELECT account_id, avg(amount) AS avg_amount_30d, stddev_samp(amount) AS stddev_amount_30d
    FROM settled WHERE transaction_date BETWEEN DATE '{START_DATE}' - 30 AND '{START_DATE}' GROUP BY account_id)
SELECT transaction_id, account_id, amount::DOUBLE AS current_amount, {_DEVIATION_COLUMNS}
FROM settled JOIN card_accounts USING (account_id) JOIN baselines USING (account_id)
WHERE {_IN_PERIOD}"""


def rolling_amount_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each settled amount against its account's preceding 30-day window."""
    return velocity.compute_rolling_amount_zscore(
        Warehouse(spark, data_dir).transactions
    )


ROLLING_AMOUNT_ZSCORE_SQL = f"""
WITH {SETTLED}, baselines AS (
    SELECT t.transaction_id, t.account_id, t.amount::DOUBLE AS amount, count(h.amount) AS history_count,
        avg(h.amount) AS avg_amount_30d, stddev_samp(h.amount) AS stddev_amount_30d
    FROM settled t LEFT JOIN settled h ON h.account_id = t.account_id
        AND h.transaction_timestamp >= t.transaction_timestamp - INTERVAL 30 DAY
        AND h.transaction_timestamp < t.transaction_timestamp
    GROUP BY ALL)
SELECT transaction_id, account_id, amount, history_count, {_DEVIATION_COLUMNS} FROM baselines"""


def feature_extraction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reporting year's 47-column feature table to the feature store and return it."""
    output_dir = new_shared_path(spark, "feature-store")
    return features.extract_features(
        Warehouse(spark, data_dir), output_dir, START_DATE, END_DATE, SCORE_DATE
    )


FEATURE_TABLE_SQL = f"""
SELECT base.*,
    txn_count_1h, amount_sum_1h, txn_count_6h, amount_sum_6h, txn_count_24h, amount_sum_24h,
    distinct_merchants_24h, distinct_countries_24h, avg_txn_amount_7d, stddev_txn_amount_7d,
    amount_zscore_30d, amount_outlier_flag,
    session_duration_seconds, typing_speed_wpm, mouse_linearity_score, copy_paste_event_count, login_attempt_count,
    multiple_login_attempts, credential_stuffing_signal,
    device_age_days, is_new_device, ip_risk_score, vpn_proxy_detected, tor_exit_node_detected, geo_ip_mismatch,
    device_blacklisted,
    ext_composite_score, ext_identity_risk, ext_network_risk, ext_velocity_risk, ext_risk_band
FROM ({BASE_TRANSACTIONS_SQL}) base
JOIN ({VELOCITY_FEATURES_SQL}) USING (transaction_id)
LEFT JOIN ({AMOUNT_DEVIATION_30D_SQL}) USING (transaction_id)
LEFT JOIN ({BIOMETRIC_FEATURES_SQL}) USING (transaction_id)
LEFT JOIN ({DEVICE_FEATURES_SQL}) USING (transaction_id)
LEFT JOIN ({EXTERNAL_RISK_FEATURES_SQL}) USING (transaction_id)"""


def modelling_frame_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reporting year's labelled modelling frame as CSV and return it."""
    output_dir = new_shared_path(spark, "modelling-frame")
    return features.export_modelling_frame(
        Warehouse(spark, data_dir), output_dir, START_DATE, END_DATE, SCORE_DATE
    )


MODELLING_FRAME_SQL = f"""
SELECT transaction_id, account_id, transaction_timestamp, transaction_timestamp::DATE AS transaction_date,
    txn_hour AS transaction_hour, is_weekend, is_night_txn AS is_night_transaction,
    amount, credit_limit, amount_to_limit_ratio, mcc AS merchant_category, channel,
    {flag("channel IN ('online', 'mobile_app', 'phone')")} AS is_card_not_present,
    session_duration_seconds AS session_duration_sec, typing_speed_wpm, mouse_linearity_score,
    CASE WHEN s.transaction_id IS NOT NULL THEN {flag("copy_paste_event_count > 0")} END AS copy_paste_detected,
    login_attempt_count, device_fingerprint_id AS device_fingerprint, device_age_days,
    CASE WHEN d.transaction_id IS NOT NULL THEN {flag("device_age_days > 30")} END AS known_device,
    os_type, ip_risk_score, vpn_proxy_detected, composite_risk_score AS ext_risk_score,
    txn_count_24h, distinct_merchants_24h, amount_sum_24h,
    account_age_days, prior_dispute_count AS prior_disputes, geo_ip_mismatch AS geo_mismatch,
    {flag("is_confirmed_fraud = 1")} AS is_fraud, txn_count_1h, amount_sum_1h
FROM ({BASE_TRANSACTIONS_SQL})
JOIN ({VELOCITY_FEATURES_SQL}) USING (transaction_id)
LEFT JOIN ({BIOMETRIC_FEATURES_SQL}) s USING (transaction_id)
LEFT JOIN ({DEVICE_FEATURES_SQL}) d USING (transaction_id)
LEFT JOIN (
    SELECT * FROM risk_scores WHERE score_date <= '{SCORE_DATE}'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY score_date) = 1) USING (transaction_id)
LEFT JOIN (SELECT DISTINCT * FROM confirmed_fraud_labels) USING (transaction_id)"""


def feature_store_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge transactions into the velocity store in four batches ordered by `posted_at`, and return the store."""
    batches = features.split_into_batches(
        Warehouse(spark, data_dir).transactions, "posted_at", BATCH_BOUNDARIES
    )
    return features.merge_velocity(
        spark, new_shared_path(spark, "velocity-store"), batches
    )


STORED_VELOCITY_SQL = f"""
WITH {SETTLED}, {_ACTIVITY_CTE}
SELECT transaction_id, account_id, transaction_timestamp,
    txn_count_1h, amount_sum_1h, txn_count_24h, amount_sum_24h, distinct_merchants_24h
FROM settled JOIN activity USING (transaction_id)"""


def risk_score_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bureau risk scores in four batches and return the latest score for each transaction."""
    boundary_dates = [boundary.date() for boundary in BATCH_BOUNDARIES]
    batches = features.split_into_batches(
        Warehouse(spark, data_dir).risk_scores, "score_date", boundary_dates
    )
    return features.merge_risk_scores(
        spark, new_shared_path(spark, "risk-scores"), batches
    )


CURRENT_RISK_SCORES_SQL = f"""
SELECT transaction_id, score_date, {_RISK_COLUMNS} FROM risk_scores
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY score_date DESC) = 1"""
