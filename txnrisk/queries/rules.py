"""Velocity rule queries: point-in-time evaluation and historical backfill."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.times import DAY, timestamp_ntz_literal
from txnrisk.operators import rule_history, rules
from txnrisk.plans.alerts import run_velocity_rules
from txnrisk.plans.features import read_rule_flags, refresh_rule_flags
from txnrisk.queries.defaults import AS_OF, VERSION
from txnrisk.queries.sql_parts import (
    DEVICE_USES_CTE,
    DEVICES_CTE,
    SETTLED_AND_PENDING_CTE,
    TRANSACTIONS_CTE,
    confusion_columns_sql,
    flag,
    ratio_half_up_sql,
    rounded_pct,
    count_where,
)
from txnrisk.sources.storage import new_shared_path
from txnrisk.sources.warehouse import Warehouse

_AS_OF_LITERAL = f"TIMESTAMP '{AS_OF}'"
_END_OF_DAY = datetime.combine(AS_OF.date() + DAY, time.min)

BURST_COLUMNS = """count(*) AS txn_count_1h, sum(amount)::DOUBLE AS total_amount_1h,
    min(amount)::DOUBLE AS min_txn_amount, max(amount)::DOUBLE AS max_txn_amount,
    count(DISTINCT merchant_id) AS distinct_merchants_1h,
    'V-01: High Frequency - 1H' AS rule_code, 'HIGH' AS risk_level"""
SPIKE_COLUMNS = f"""spend::DOUBLE AS spend_24h, txn_count_24h,
    avg(daily) AS avg_daily_spend_30d, stddev_samp(daily) AS stddev_daily_spend_30d,
    {ratio_half_up_sql("spend * count(*)", "sum(daily)", 2)} AS spend_ratio_vs_baseline,
    CASE WHEN spend > avg(daily) + 4 * stddev_samp(daily) THEN 'EXTREME'
         WHEN spend > avg(daily) + 3 * stddev_samp(daily) THEN 'HIGH'
         WHEN spend > avg(daily) + 2 * stddev_samp(daily) THEN 'MEDIUM' END AS severity,
    'V-04: Spend Spike vs Baseline' AS rule_code"""
IS_SPIKE = "sum(daily) > 0 AND spend * count(*) > 3 * sum(daily)"
SHARED_DEVICE_COLUMNS = """count(DISTINCT account_id) AS distinct_accounts, count(*) AS txn_count,
    min(transaction_timestamp) AS first_seen, max(transaction_timestamp) AS last_seen,
    sum(amount)::DOUBLE AS total_amount, string_agg(DISTINCT account_id, ', ' ORDER BY account_id) AS affected_accounts,
    'V-06: Device Shared Across Accounts' AS rule_code, 'HIGH' AS risk_level"""


def _occurred_within_hours(hours: int) -> str:
    return f"transaction_timestamp BETWEEN {_AS_OF_LITERAL} - INTERVAL {hours} HOUR AND {_AS_OF_LITERAL}"


def _booked_within_days(days: int) -> str:
    return f"transaction_date >= {_AS_OF_LITERAL}::DATE - {days} AND transaction_timestamp <= {_AS_OF_LITERAL}"


def probe_pairs_sql(condition: str) -> str:
    return f"""
WITH {TRANSACTIONS_CTE}, chosen AS (SELECT * FROM txns WHERE {condition})
SELECT l.transaction_id, p.transaction_id AS probe_transaction_id, l.account_id,
    p.amount::DOUBLE AS probe_amount, p.transaction_timestamp AS probe_time,
    l.amount::DOUBLE AS large_amount, l.transaction_timestamp AS large_time,
    date_diff('minute', probe_time, large_time) AS minutes_between,
    l.channel, 'V-02: Probe-to-Large Escalation' AS rule_code, 'HIGH' AS risk_level
FROM chosen p JOIN chosen l ON l.account_id = p.account_id
    AND l.transaction_timestamp - p.transaction_timestamp BETWEEN INTERVAL 0 HOUR AND INTERVAL 2 HOUR
WHERE p.amount < 5 AND l.amount > 500"""


def impossible_travel_sql(condition: str) -> str:
    return f"""
WITH {SETTLED_AND_PENDING_CTE}, stops AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY transaction_timestamp, transaction_id) AS stop
    FROM live WHERE {condition})
SELECT a.account_id, a.transaction_id,
    a.transaction_timestamp AS first_txn_time, a.merchant_country AS first_country,
    b.transaction_timestamp AS second_txn_time, b.merchant_country AS second_country,
    date_diff('minute', first_txn_time, second_txn_time) AS minutes_apart,
    a.amount::DOUBLE AS first_amount, b.amount::DOUBLE AS second_amount,
    'V-03: Impossible Travel' AS rule_code, 'HIGH' AS risk_level
FROM stops a JOIN stops b ON b.account_id = a.account_id AND b.stop = a.stop + 1
WHERE first_country <> second_country AND date_diff('hour', first_txn_time, second_txn_time) <= 4"""


def _spend_spikes_sql(condition: str) -> str:
    return f"""
WITH {SETTLED_AND_PENDING_CTE}, spending AS (
    SELECT account_id, sum(amount) AS spend, count(*) AS txn_count_24h FROM live WHERE {_occurred_within_hours(24)} GROUP BY ALL)
SELECT account_id, {SPIKE_COLUMNS}
FROM spending JOIN (
    SELECT account_id, transaction_timestamp::DATE, sum(amount) AS daily FROM settled
    WHERE {_AS_OF_LITERAL}::DATE - transaction_date BETWEEN 1 AND 31 AND {condition} GROUP BY ALL) USING (account_id)
GROUP BY account_id, spend, txn_count_24h HAVING {IS_SPIKE}"""


def new_device_purchases_sql(condition: str) -> str:
    return f"""
WITH {SETTLED_AND_PENDING_CTE}, {DEVICES_CTE}
SELECT transaction_id, live.account_id, amount::DOUBLE AS amount, transaction_timestamp, channel,
    device_fingerprint_id, device_age_days, ip_risk_score, vpn_proxy_detected, geo_ip_mismatch,
    'V-05: New Device High Value' AS rule_code,
    CASE WHEN ip_risk_score > 75 THEN 'HIGH' WHEN ip_risk_score > 50 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM live JOIN devices USING (transaction_id)
WHERE amount > 1000 AND device_age_days <= 3 AND {condition}"""


def rule_high_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with more than five purchases in the last hour."""
    return rules.high_frequency(Warehouse(spark, data_dir).transactions, AS_OF)


HIGH_FREQUENCY_SQL = f"""
WITH {SETTLED_AND_PENDING_CTE}
SELECT account_id, {BURST_COLUMNS} FROM live WHERE {_occurred_within_hours(1)} GROUP BY account_id HAVING count(*) > 5"""


def rule_probe_then_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return small probe charges in the last 24 hours that were followed by a large charge within two hours."""
    return rules.probe_then_large(Warehouse(spark, data_dir).transactions, AS_OF)


PROBE_THEN_LARGE_SQL = f"SELECT * EXCLUDE (probe_transaction_id) FROM ({probe_pairs_sql(_occurred_within_hours(24))})"


def rule_impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consecutive purchases in the last week made in different countries within a few hours."""
    return rules.impossible_travel(Warehouse(spark, data_dir).transactions, AS_OF)


IMPOSSIBLE_TRAVEL_SQL = impossible_travel_sql(_booked_within_days(7))


def rule_spend_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose spend in the last 24 hours exceeds three times their daily baseline."""
    return rules.spend_spike(Warehouse(spark, data_dir).transactions, AS_OF)


SPEND_SPIKE_SQL = _spend_spikes_sql("true")


def rule_new_device_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases over $1,000 in the last week from a device at most three days old."""
    warehouse = Warehouse(spark, data_dir)
    return rules.new_device_high_value(warehouse.transactions, warehouse.devices, AS_OF)


NEW_DEVICE_HIGH_VALUE_SQL = new_device_purchases_sql(_booked_within_days(7))


def rule_shared_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices used by three or more accounts in the last 30 days."""
    warehouse = Warehouse(spark, data_dir)
    return rules.shared_device(warehouse.transactions, warehouse.devices, AS_OF)


SHARED_DEVICE_SQL = f"""
WITH {TRANSACTIONS_CTE}, {DEVICES_CTE}, {DEVICE_USES_CTE}
SELECT device_fingerprint_id, {SHARED_DEVICE_COLUMNS}
FROM uses WHERE {_booked_within_days(30)} GROUP BY device_fingerprint_id HAVING distinct_accounts >= 3"""


def shared_device_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-account activity on each device used by three or more accounts in the last 30 days."""
    warehouse = Warehouse(spark, data_dir)
    return rules.shared_device_accounts(
        warehouse.transactions, warehouse.devices, AS_OF
    )


SHARED_DEVICE_ACCOUNTS_SQL = f"""
WITH {TRANSACTIONS_CTE}, {DEVICES_CTE}, {DEVICE_USES_CTE}
SELECT device_fingerprint_id, account_id, count(*) AS txn_count, min(transaction_timestamp) AS first_seen,
    max(transaction_timestamp) AS last_seen, sum(amount)::DOUBLE AS total_amount,
    count(*) OVER (PARTITION BY device_fingerprint_id) AS distinct_accounts
FROM uses WHERE {_booked_within_days(30)} GROUP BY device_fingerprint_id, account_id QUALIFY distinct_accounts >= 3"""


def velocity_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the alert tables for all six rules and return the subject IDs that triggered each rule."""
    return run_velocity_rules(
        Warehouse(spark, data_dir), new_shared_path(spark, "alerts"), AS_OF
    )


ALERT_SUBJECTS_SQL = f"""
SELECT 'V-01' AS rule_id, account_id AS subject_id FROM ({HIGH_FREQUENCY_SQL})
UNION SELECT 'V-02', transaction_id FROM ({PROBE_THEN_LARGE_SQL})
UNION SELECT 'V-03', transaction_id FROM ({IMPOSSIBLE_TRAVEL_SQL})
UNION SELECT 'V-04', account_id FROM ({_spend_spikes_sql(f"transaction_timestamp <= {_AS_OF_LITERAL}")})
UNION SELECT 'V-05', transaction_id FROM ({NEW_DEVICE_HIGH_VALUE_SQL})
UNION SELECT 'V-06', device_fingerprint_id FROM ({SHARED_DEVICE_SQL})"""


def rule_flags_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feature store with the six rule flags as of each transaction's timestamp and return them."""
    warehouse = Warehouse(spark, data_dir)
    store_path = new_shared_path(spark, "feature-store")
    return refresh_rule_flags(
        warehouse.transactions, warehouse.devices, store_path
    ).drop("transaction_date")


def _in_trailing_window(interval: str) -> str:
    return f"h.transaction_timestamp BETWEEN t.transaction_timestamp - INTERVAL {interval} AND t.transaction_timestamp"


RULE_FLAGS_SQL = f"""
WITH {SETTLED_AND_PENDING_CTE}, {DEVICES_CTE}, {DEVICE_USES_CTE},
frequent AS (
    SELECT t.transaction_id FROM txns t JOIN live h ON h.account_id = t.account_id AND {_in_trailing_window("1 HOUR")}
    GROUP BY ALL HAVING count(*) > 5),
probed AS (
    SELECT t.transaction_id FROM txns t JOIN txns h ON h.account_id = t.account_id AND {_in_trailing_window("2 HOUR")}
    WHERE t.amount > 500 AND h.amount < 5),
travelled AS (
    SELECT transaction_id FROM live WINDOW w AS (PARTITION BY account_id ORDER BY transaction_timestamp, transaction_id)
    QUALIFY lag(merchant_country) OVER w <> merchant_country
        AND date_diff('hour', lag(transaction_timestamp) OVER w, transaction_timestamp) <= 4),
spiked AS (
    SELECT transaction_id
    FROM (
        SELECT t.transaction_id, t.account_id, t.transaction_date, sum(h.amount) AS spend
        FROM txns t JOIN live h ON h.account_id = t.account_id AND {_in_trailing_window("24 HOUR")} GROUP BY ALL) t
    JOIN (SELECT account_id, transaction_date, sum(amount) AS daily FROM settled GROUP BY ALL) h
        ON h.account_id = t.account_id AND t.transaction_date - h.transaction_date BETWEEN 1 AND 31
    GROUP BY transaction_id, spend HAVING {IS_SPIKE}),
on_shared AS (
    SELECT t.transaction_id
    FROM uses t JOIN uses h ON h.device_fingerprint_id = t.device_fingerprint_id AND {_in_trailing_window("30 DAY")}
    GROUP BY ALL HAVING count(DISTINCT h.account_id) >= 3)
SELECT transaction_id,
    {flag("transaction_id IN (FROM frequent)")} AS high_frequency,
    {flag("transaction_id IN (FROM probed)")} AS probe_then_large,
    {flag("transaction_id IN (FROM travelled)")} AS impossible_travel,
    {flag("transaction_id IN (FROM spiked)")} AS spend_spike,
    {flag(f"transaction_id IN (SELECT transaction_id FROM ({new_device_purchases_sql('true')}))")}
        AS new_device_high_value,
    {flag("transaction_id IN (FROM on_shared)")} AS shared_device
FROM txns"""


def rule_flags_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rule flags after an end-of-day backfill and an incremental refresh from that date onward."""
    warehouse = Warehouse(spark, data_dir)
    store_path = new_shared_path(spark, "feature-store")
    posted_before_cutoff = warehouse.transactions.filter(
        F.col("posted_at") < timestamp_ntz_literal(_END_OF_DAY)
    )
    refresh_rule_flags(posted_before_cutoff, warehouse.devices, store_path)
    refresh_rule_flags(
        warehouse.transactions, warehouse.devices, store_path, start=AS_OF.date()
    )
    return read_rule_flags(spark, store_path)


REFRESHED_RULE_FLAGS_SQL = f"""
WITH posted AS (SELECT * FROM card_transactions WHERE posted_at < '{_END_OF_DAY}'),
dates AS (SELECT DISTINCT transaction_id, transaction_date FROM card_transactions)
SELECT * FROM dates JOIN ({RULE_FLAGS_SQL.replace("card_transactions", "posted")}) USING (transaction_id)
WHERE transaction_date < {_AS_OF_LITERAL}::DATE
UNION ALL SELECT * FROM dates JOIN ({RULE_FLAGS_SQL}) USING (transaction_id) WHERE transaction_date >= {_AS_OF_LITERAL}::DATE"""


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each rule against confirmed fraud, including how many frauds it detects that the model misses."""
    warehouse = Warehouse(spark, data_dir)
    flags = rule_history.rule_flags(warehouse.transactions, warehouse.devices)
    return rule_history.rule_backtest(
        flags, warehouse.transactions, warehouse.model_scores, warehouse.labels, VERSION
    )


RULE_BACKTEST_SQL = f"""
WITH flags AS (SELECT *, greatest(*COLUMNS(* EXCLUDE (transaction_id))) AS any_rule FROM ({RULE_FLAGS_SQL})),
judged AS (
    SELECT rule_name, raised = 1 AS alert, amount, model_score, coalesce(is_confirmed_fraud = 1, false) AS fraud
    FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (transaction_id)) INTO NAME rule_name VALUE raised)
    JOIN (SELECT DISTINCT * FROM card_transactions) USING (transaction_id)
    LEFT JOIN (SELECT DISTINCT * FROM model_scores WHERE model_version = '{VERSION}') USING (transaction_id)
    LEFT JOIN (SELECT DISTINCT * FROM confirmed_fraud_labels) USING (transaction_id))
SELECT rule_name, tp + fp AS alerts, tp AS true_positives, fp AS false_positives,
    {rounded_pct("tp", "tp + fp", 2)} AS precision_pct, {rounded_pct("tp", "tp + fn", 2)} AS detection_rate_pct,
    caught::DOUBLE AS fraud_caught_usd, missed_by_model
FROM (
    SELECT rule_name, {confusion_columns_sql("alert")}, {count_where("alert AND fraud AND model_score < 600")} AS missed_by_model
    FROM judged GROUP BY rule_name)"""
