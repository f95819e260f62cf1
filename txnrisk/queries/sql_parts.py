"""DuckDB SQL fragments shared across queries."""

TRANSACTIONS_CTE = "txns AS (SELECT DISTINCT * FROM card_transactions)"
SETTLED = f"{TRANSACTIONS_CTE}, settled AS (SELECT * FROM txns WHERE transaction_status = 'SETTLED')"
SETTLED_AND_PENDING_CTE = f"{SETTLED}, live AS (SELECT * FROM txns WHERE transaction_status IN ('SETTLED', 'PENDING'))"
DEVICES_CTE = "devices AS (SELECT DISTINCT * FROM device_profiling)"
DEVICE_USES_CTE = """uses AS (
    SELECT t.*, d.device_fingerprint_id FROM txns t JOIN devices d USING (transaction_id)
    WHERE d.device_fingerprint_id IS NOT NULL)"""
OUTCOMES_CTE = f"""{TRANSACTIONS_CTE}, outcomes AS (
    SELECT *, coalesce(is_confirmed_fraud = 1, false) AS fraud, date_trunc('month', transaction_date)::DATE AS month
    FROM txns
    JOIN (SELECT DISTINCT * FROM model_scores) USING (transaction_id)
    LEFT JOIN (SELECT DISTINCT * FROM confirmed_fraud_labels) USING (transaction_id))"""
# Treat NaN as null. DuckDB can optimise away a direct NaN check because Parquet statistics exclude NaN.
FRAME_CTE = """frame AS (
    SELECT * REPLACE (
        if(isfinite(amount), amount, NULL) AS amount,
        if(isfinite(amount_to_limit_ratio), amount_to_limit_ratio, NULL) AS amount_to_limit_ratio,
        if(isfinite(typing_speed_wpm), typing_speed_wpm, NULL) AS typing_speed_wpm,
        if(isfinite(mouse_linearity_score), mouse_linearity_score, NULL) AS mouse_linearity_score,
        if(isfinite(ip_risk_score), ip_risk_score, NULL) AS ip_risk_score,
        if(isfinite(amount_sum_24h), amount_sum_24h, NULL) AS amount_sum_24h,
        if(isfinite(amount_sum_1h), amount_sum_1h, NULL) AS amount_sum_1h)
    FROM training_frame)"""


def flag(condition: str) -> str:
    return f"coalesce({condition}, false)::INT"


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def sum_amount_where(condition: str) -> str:
    return f"coalesce(sum(amount) FILTER ({condition}), 0)"


def ratio_half_up_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for the ratio of two counts or amounts in exact integer arithmetic, rounding half away from zero."""
    scaled_num = f"(({numerator}) * 100)::HUGEINT"
    scaled_den = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    magnitude = f"((abs({scaled_num}) * {2 * 10**scale} + abs({scaled_den})) // (2 * abs({scaled_den})))"
    return f"((sign({scaled_num}) * sign({scaled_den}) * {magnitude})::DOUBLE / {10**scale})"


def ratio_half_even_sql(numerator: str, denominator: str, scale: int) -> str:
    return f"(round_even(({numerator})::DOUBLE * {10**scale} / nullif({denominator}, 0), 0) / {10**scale})"


def rounded_pct(numerator: str, denominator: str, scale: int) -> str:
    return ratio_half_up_sql(f"100 * ({numerator})", denominator, scale)


def pct(numerator: str, denominator: str) -> str:
    return f"(100 * ({numerator})::DOUBLE / nullif({denominator}, 0))"


def confusion_columns_sql(alert: str) -> str:
    """Build SQL for the confusion matrix counts and fraud amounts. Requires `fraud` and `amount` columns."""
    return f"""count(*) AS n,
        {count_where(f"fraud AND {alert}")} AS tp, {count_where(f"NOT fraud AND {alert}")} AS fp,
        {count_where(f"NOT fraud AND NOT {alert}")} AS tn, {count_where(f"fraud AND NOT {alert}")} AS fn,
        {sum_amount_where(f"fraud AND {alert}")} AS caught, {sum_amount_where(f"fraud AND NOT {alert}")} AS escaped"""


def areas(relation: str, group_by: str, score: str) -> str:
    """Build SQL for per-group ROC-AUC (from the rank sum of fraud rows) and PR-AUC (as average precision)."""
    return f"""
    SELECT {group_by}, count(*) AS n, count(*) FILTER (fraud) AS frauds,
        (sum(midrank) FILTER (fraud) - frauds * (frauds + 1) / 2) / nullif(frauds * (n - frauds), 0) AS roc_auc,
        CASE WHEN frauds < n THEN avg(precision_here) FILTER (fraud) END AS pr_auc
    FROM (
        SELECT {group_by}, fraud,
            (rank() OVER rising + count(*) OVER rising) / 2 AS midrank,
            avg(fraud::INT) OVER (PARTITION BY {group_by} ORDER BY {score} DESC) AS precision_here
        FROM {relation} WINDOW rising AS (PARTITION BY {group_by} ORDER BY {score}))
    GROUP BY {group_by}"""
