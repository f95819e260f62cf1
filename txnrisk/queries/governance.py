"""Decision policy and validation queries for the deployed model."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import governance, policy
from txnrisk.operators.outcomes import (
    join_scores,
    build_scored_outcomes,
    with_account_attributes,
)
from txnrisk.operators.skew import find_hot_keys
from txnrisk.plans.decisions import run_decisions
from txnrisk.plans.reports import run_model_validation
from txnrisk.queries.defaults import (
    BASELINE_MONTH,
    OLD_VERSION,
    REPORT_MONTH,
    TRAINING_CUTOFF,
    VERSION,
)
from txnrisk.queries.monitoring import PSI_HISTORY_SQL
from txnrisk.queries.sql_parts import (
    OUTCOMES_CTE,
    sum_amount_where,
    areas,
    confusion_columns_sql,
    flag,
    pct,
    count_where,
)
from txnrisk.sources.storage import new_shared_path
from txnrisk.sources.warehouse import Warehouse

_DEPLOYED_CTE = f"""{OUTCOMES_CTE}, deployed AS (
    SELECT o.*, a.account_id IS NOT NULL AS known, a.customer_segment,
        (o.transaction_timestamp::DATE - a.account_open_date)::INT AS tenure
    FROM outcomes o LEFT JOIN card_accounts a USING (account_id) WHERE model_version = '{VERSION}')"""


def _load_deployed_outcomes(warehouse: Warehouse) -> DataFrame:
    return build_scored_outcomes(
        warehouse.transactions, warehouse.model_scores, warehouse.labels, VERSION
    )


def _with_account_attributes(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    return with_account_attributes(
        df, warehouse.accounts, find_hot_keys(warehouse.transactions, "account_id")
    )


def decision_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign decline, review, monitor or pass to each scored transaction, exempting new accounts from auto-decline."""
    warehouse = Warehouse(spark, data_dir)
    return policy.decide(
        _with_account_attributes(
            join_scores(warehouse.transactions, warehouse.model_scores, VERSION),
            warehouse,
        )
    )


DECISION_POLICY_SQL = f"""
WITH {_DEPLOYED_CTE}
SELECT transaction_id, account_id, model_score, tenure AS account_age_days,
    CASE WHEN model_score >= 800 AND coalesce(tenure >= 30, true) THEN 'auto_decline'
         WHEN model_score >= 500 THEN 'review' WHEN model_score >= 300 THEN 'monitor' ELSE 'pass' END AS decision,
    {flag("model_score >= 800 AND tenure < 30")} AS new_account_override
FROM deployed"""


def batch_decision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all decisions and the review queue, and return the daily workload and outcomes per decision."""
    return run_decisions(
        Warehouse(spark, data_dir), new_shared_path(spark, "decisions"), VERSION
    )


DAILY_WORKLOAD_SQL = f"""
WITH {_DEPLOYED_CTE}
SELECT transaction_date, decision, count(*) AS txn_count, sum(new_account_override)::BIGINT AS new_account_overrides,
    sum(amount)::DOUBLE AS amount_usd, {count_where("fraud")} AS fraud_count,
    {sum_amount_where("fraud")}::DOUBLE AS fraud_usd,
    10 * {count_where("decision = 'review' AND NOT fraud")} AS review_cost_usd
FROM deployed JOIN ({DECISION_POLICY_SQL}) USING (transaction_id) GROUP BY ALL"""


def threshold_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the impact of higher thresholds for two merchant categories and of tenure-based alert suppression."""
    warehouse = Warehouse(spark, data_dir)
    return policy.threshold_overrides(
        _with_account_attributes(_load_deployed_outcomes(warehouse), warehouse)
    )


THRESHOLD_OVERRIDES_SQL = f"""
WITH {_DEPLOYED_CTE}, counts AS (
    SELECT policy, {confusion_columns_sql("alert")}
    FROM (
        SELECT *, NOT (by_tenure AND coalesce(tenure > 730, false)) AND model_score >= CASE
            WHEN by_category AND merchant_category_code IN ('online_marketplace', 'electronics') THEN 600 ELSE 500 END
            AS alert
        FROM deployed, (VALUES ('baseline', false, false), ('category_override', true, false),
            ('tenure_suppression', false, true), ('combined', true, true)) policies(policy, by_category, by_tenure))
    GROUP BY policy)
SELECT c.policy, c.tp + c.fp AS alerts, c.tp AS true_positives, c.fp AS false_positives,
    c.caught::DOUBLE AS fraud_caught_usd, c.tp - b.tp AS tp_change, c.fp - b.fp AS fp_change
FROM counts c JOIN counts b ON b.policy = 'baseline'"""


def tier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, precision and cumulative detection rate for the four operational score tiers."""
    return governance.tier_performance(
        _load_deployed_outcomes(Warehouse(spark, data_dir))
    )


TIER_PERFORMANCE_SQL = f"""
WITH {_DEPLOYED_CTE}
SELECT *, {pct("fraud_count", "txn_count")} AS precision_pct,
    {pct("sum(fraud_count) OVER (ORDER BY tier_floor DESC)", "sum(fraud_count) OVER ()")} AS cum_detection_pct
FROM (
    SELECT tier, tier_floor, count(*) AS txn_count, {count_where("fraud")} AS fraud_count
    FROM deployed
    ASOF JOIN (VALUES ('High', 800), ('Med-High', 600), ('Medium', 400), ('Low', 0)) tiers(tier, tier_floor)
        ON model_score >= tier_floor
    GROUP BY ALL)"""


def segment_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare detection and false-positive rates of each customer segment, and of new accounts, to the mass market."""
    warehouse = Warehouse(spark, data_dir)
    return governance.segment_fairness(
        governance.with_new_account_mark(
            _with_account_attributes(_load_deployed_outcomes(warehouse), warehouse)
        )
    )


SEGMENT_FAIRNESS_SQL = f"""
WITH {_DEPLOYED_CTE}, members AS (
    SELECT 'segment' AS group_kind, customer_segment AS group_name, * FROM deployed WHERE known
    UNION ALL SELECT 'tenure', 'new_accounts', * FROM deployed WHERE tenure < 90),
rates AS (
    SELECT group_kind, group_name, n AS txn_count, tp + fn AS fraud_count,
        {pct("tp", "tp + fn")} AS detection_rate_pct, {pct("fp", "fp + tn")} AS fpr_pct
    FROM (SELECT group_kind, group_name, {confusion_columns_sql("model_score >= 500")} FROM members GROUP BY ALL))
SELECT *, {pct("fpr_pct", "(SELECT fpr_pct FROM rates WHERE group_name = 'mass')")} - 100 AS fp_burden_pct FROM rates"""


def compare_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deployed and earlier model versions on detection rate, false-positive rate and loss prevented."""
    warehouse = Warehouse(spark, data_dir)
    return governance.compare_versions(
        _load_deployed_outcomes(warehouse), warehouse.model_scores, OLD_VERSION, VERSION
    )


COMPARE_VERSIONS_SQL = f"""
WITH {OUTCOMES_CTE}, paired AS (
    SELECT n.fraud, n.amount, n.month, o.model_score >= 500 AS was, n.model_score >= 500 AS now
    FROM outcomes o JOIN outcomes n USING (transaction_id)
    WHERE o.model_version = '{OLD_VERSION}' AND n.model_version = '{VERSION}')
SELECT '{OLD_VERSION}' AS old_version, '{VERSION}' AS new_version,
    count(*) AS txn_count, {count_where("fraud")} AS fraud_count, count(DISTINCT month) AS month_count,
    100 * avg(was::INT) FILTER (fraud) AS old_detection_pct, 100 * avg(now::INT) FILTER (fraud) AS new_detection_pct,
    new_detection_pct - old_detection_pct AS detection_change_pp,
    100 * avg(was::INT) FILTER (NOT fraud) AS old_fpr_pct, 100 * avg(now::INT) FILTER (NOT fraud) AS new_fpr_pct,
    new_fpr_pct - old_fpr_pct AS fpr_change_pp,
    0.85 * {sum_amount_where("fraud AND was")}::DOUBLE AS old_loss_prevented_usd,
    0.85 * {sum_amount_where("fraud AND now")}::DOUBLE AS new_loss_prevented_usd,
    (new_loss_prevented_usd - old_loss_prevented_usd) / nullif(month_count, 0) AS monthly_gain_usd
FROM paired"""


def out_of_time_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model version's PR-AUC and ROC-AUC over the six months after the training cutoff."""
    warehouse = Warehouse(spark, data_dir)
    out_of_time_df = warehouse.transactions.filter(
        governance.booked_after(TRAINING_CUTOFF)
    )
    return governance.ranking_by_version(
        build_scored_outcomes(out_of_time_df, warehouse.model_scores, warehouse.labels)
    )


OUT_OF_TIME_METRICS_SQL = f"""
WITH {OUTCOMES_CTE}, later AS (
    SELECT * FROM outcomes WHERE date_diff('month', DATE '{TRAINING_CUTOFF}', month) BETWEEN 1 AND 6)
SELECT model_version, n AS txn_count, frauds AS fraud_count,
    round_even(pr_auc, 4) AS pr_auc, round_even(roc_auc, 4) AS roc_auc
FROM ({areas("later", "model_version", "model_score")})"""


def model_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sign-off tables and return the deployed model's results against its eight KPI targets."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_shared_path(spark, "validation")
    return run_model_validation(
        warehouse,
        output_dir,
        VERSION,
        REPORT_MONTH,
        BASELINE_MONTH,
        OLD_VERSION,
        TRAINING_CUTOFF,
    )


KPI_GATES_SQL = f"""
WITH {_DEPLOYED_CTE}, counts AS (SELECT {confusion_columns_sql("model_score >= 500")} FROM deployed),
ranking AS ({areas("deployed", "model_version", "model_score")}),
kpis(kpi, kpi_value, target, test) AS (
    SELECT 'detection_pct', {pct("tp", "tp + fn")}, 75::DOUBLE, 'at least' FROM counts
    UNION ALL SELECT 'precision_pct', {pct("tp", "tp + fp")}, 60, 'at least' FROM counts
    UNION ALL SELECT 'fpr_pct', {pct("fp", "fp + tn")}, 0.5, 'at most' FROM counts
    UNION ALL SELECT 'fp_per_tp', fp / nullif(tp, 0), 8, 'at most' FROM counts
    UNION ALL SELECT 'dollar_detection_pct', {pct("caught", "caught + escaped")}, 70, 'at least' FROM counts
    UNION ALL SELECT 'roc_auc', max(roc_auc), 0.93, 'at least' FROM ranking
    UNION ALL SELECT 'pr_auc', max(pr_auc), 0.8, 'at least' FROM ranking
    UNION ALL SELECT 'psi', max(psi), 0.1, 'below' FROM ({PSI_HISTORY_SQL}) WHERE month = '{REPORT_MONTH}-01')
SELECT kpi, kpi_value, target,
    coalesce(CASE test WHEN 'at least' THEN kpi_value >= target WHEN 'at most' THEN kpi_value <= target
        ELSE kpi_value < target END, false)::INT AS passed
FROM kpis"""
