"""Data quality checks for the warehouse and the modelling frame."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import quality
from txnrisk.queries.sql_parts import (
    FRAME_CTE,
    TRANSACTIONS_CTE,
    ratio_half_even_sql,
    rounded_pct,
    count_where,
)
from txnrisk.sources.warehouse import Warehouse


def data_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the modelling frame's size, date range, class balance, missing values, duplicate IDs and non-positive amounts."""
    return quality.frame_quality(Warehouse(spark, data_dir).modelling_frame)


FRAME_QUALITY_SQL = f"""
WITH {FRAME_CTE}, overall AS (
    SELECT count(*)::DOUBLE AS row_count, 34::DOUBLE AS column_count,
        {count_where("is_fraud = 0")}::DOUBLE AS legitimate_rows, {count_where("is_fraud = 1")}::DOUBLE AS fraud_rows,
        {ratio_half_even_sql("100 * fraud_rows", "row_count", 2)} AS fraud_pct,
        row_count - count(DISTINCT transaction_id) AS repeated_ids,
        {count_where("amount <= 0")}::DOUBLE AS non_positive_amounts
    FROM frame),
gaps AS (
    SELECT subject, row_count - filled AS missing, row_count
    FROM overall, (UNPIVOT (SELECT count(COLUMNS(*)) FROM frame) ON COLUMNS(*) INTO NAME subject VALUE filled)
    WHERE missing > 0)
SELECT 'table' AS subject, metric, metric_value, NULL::DATE AS date_value
FROM overall UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(*)))
UNION ALL SELECT 'table', 'first_date', NULL, min(transaction_date) FROM frame
UNION ALL SELECT 'table', 'last_date', NULL, max(transaction_date) FROM frame
UNION ALL SELECT subject, 'missing_count', missing, NULL FROM gaps
UNION ALL SELECT subject, 'missing_pct', {ratio_half_even_sql("100 * missing", "row_count", 2)}, NULL FROM gaps"""


def warehouse_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys and referential integrity violations in each of the nine warehouse tables."""
    return quality.warehouse_integrity(Warehouse(spark, data_dir))


_HAS_ACCOUNT = "account_id IN (SELECT account_id FROM card_accounts)"
_HAS_TRANSACTION = "transaction_id IN (SELECT transaction_id FROM card_transactions)"
_HAS_SESSION = (
    "coalesce(session_id IN (SELECT session_id FROM session_features), false)"
)

WAREHOUSE_INTEGRITY_SQL = "\nUNION ALL".join(
    f"""
SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count(DISTINCT ({primary_key})) AS repeated_keys,
    {count_where(f"NOT ({foreign_key_check})")} AS orphan_rows,
    {count_where("amount <= 0") if table == "card_transactions" else "NULL"} AS non_positive_amounts
FROM {table}"""
    for table, primary_key, foreign_key_check in (
        ("card_transactions", "transaction_id", _HAS_ACCOUNT),
        ("card_accounts", "account_id", "true"),
        ("account_country", "account_id", _HAS_ACCOUNT),
        (
            "session_txn_mapping",
            "transaction_id",
            f"{_HAS_TRANSACTION} AND {_HAS_SESSION}",
        ),
        ("session_features", "session_id", "true"),
        ("device_profiling", "transaction_id", _HAS_TRANSACTION),
        ("risk_scores", "transaction_id, score_date", _HAS_TRANSACTION),
        ("model_scores", "transaction_id, model_version", _HAS_TRANSACTION),
        ("confirmed_fraud_labels", "transaction_id", _HAS_TRANSACTION),
    )
)


def feed_coverage_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report session, device profile and score coverage of transactions by channel."""
    return quality.feed_coverage_by_channel(Warehouse(spark, data_dir))


FEED_COVERAGE_BY_CHANNEL_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT channel, count(*) AS txn_count,
    {count_where(f"transaction_id IN (SELECT transaction_id FROM session_txn_mapping WHERE {_HAS_SESSION})")}
        AS with_session,
    {count_where("transaction_id IN (SELECT transaction_id FROM device_profiling)")} AS with_device,
    {count_where("transaction_id IN (SELECT transaction_id FROM risk_scores)")} AS with_risk_score,
    {count_where("transaction_id IN (SELECT transaction_id FROM model_scores)")} AS with_model_score,
    {rounded_pct("txn_count - with_session", "txn_count", 2)} AS no_session_pct
FROM txns GROUP BY channel"""
