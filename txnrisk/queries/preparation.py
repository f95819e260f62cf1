"""Queries that turn raw extracts into features, train/test splits and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.columns import nan_to_null
from txnrisk.operators import model_features, profiling, splitting
from txnrisk.operators.model_features import CATEGORICAL_COLUMNS, FEATURE_NAMES
from txnrisk.operators.profiling import SESSION_MEASURES
from txnrisk.plans import preparation
from txnrisk.queries.sql_parts import FRAME_CTE, flag, ratio_half_even_sql, count_where
from txnrisk.sources.storage import new_shared_path
from txnrisk.sources.warehouse import Warehouse

_SPLIT_CTE = f"""{FRAME_CTE}, split AS (
    SELECT *, CASE WHEN row_number() OVER (ORDER BY transaction_timestamp, transaction_id) <= count(*) OVER () * 4 // 5
        THEN 'train' ELSE 'test' END AS split_name
    FROM frame),
train AS (SELECT * FROM split WHERE split_name = 'train'), test AS (SELECT * FROM split WHERE split_name = 'test')"""
_BASELINES_SELECT = "SELECT account_id, avg(amount) AS baseline_mean, stddev_samp(amount) AS baseline_stddev"
_ZSCORE_EXPR = ratio_half_even_sql(
    "amount - baseline_mean", "coalesce(nullif(baseline_stddev, 0), 1)", 4
)


def _feature_matrix_sql(source_table: str, coded_by: str) -> str:
    def safe_ratio(numerator: str, denominator: str) -> str:
        return ratio_half_even_sql(
            numerator, f"CASE WHEN {denominator} = 0 THEN 1 ELSE {denominator} END", 4
        )

    derived_exprs = {
        "hour_sin": "sin(2 * pi() * transaction_hour / 24)",
        "hour_cos": "cos(2 * pi() * transaction_hour / 24)",
        "is_night_txn": flag("transaction_hour NOT BETWEEN 5 AND 22"),
        "is_business_hrs": flag("transaction_hour BETWEEN 9 AND 17"),
        "amount_zscore": _ZSCORE_EXPR,
        "amount_outlier_flag": flag(f"abs({_ZSCORE_EXPR}) > 3"),
        "velocity_accel_1h_24h": safe_ratio("txn_count_1h", "txn_count_24h"),
        "amount_accel_1h_24h": safe_ratio("amount_sum_1h", "amount_sum_24h"),
        "merchant_diversity_ratio": safe_ratio(
            "distinct_merchants_24h", "txn_count_24h"
        ),
        "typing_speed_anomaly": flag("typing_speed_wpm NOT BETWEEN 15 AND 100"),
        "bot_signal": flag("session_duration_sec < 30 AND copy_paste_detected = 1"),
        "login_stress_score": ratio_half_even_sql(
            "login_attempt_count",
            "if(session_duration_sec < 1, 1, session_duration_sec)",
            6,
        ),
        "ip_risk_score_norm": safe_ratio("ip_risk_score", "100"),
        "new_device_high_ip_risk": flag("device_age_days < 7 AND ip_risk_score > 60"),
        "cnp_with_anonymizer": flag(
            "vpn_proxy_detected = 1 AND is_card_not_present = 1"
        ),
        "ext_risk_score_norm": safe_ratio("ext_risk_score", "1000"),
    }
    for name in CATEGORICAL_COLUMNS:
        categories_sql = f"(SELECT list_sort(list(DISTINCT coalesce({name}, 'unknown'))) FROM {coded_by})"
        derived_exprs[name] = (
            f"coalesce(list_position({categories_sql}, coalesce({name}, 'unknown')), 0) - 1"
        )
    features_sql = ",\n    ".join(
        f"coalesce({derived_exprs.get(name, name)}, 0)::DOUBLE AS {name}"
        for name in FEATURE_NAMES
    )
    return f"""
SELECT transaction_id, is_fraud, {features_sql}
FROM {source_table} JOIN ({_BASELINES_SELECT} FROM {source_table} GROUP BY account_id) USING (account_id)"""


def load_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw CSV extracts into a typed DataFrame and quarantine malformed lines."""
    return preparation.load_csv_lines(
        Warehouse(spark, data_dir).csv_lines, new_shared_path(spark, "csv-load")
    )


def feature_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 40 model features for every row and save the category encodings."""
    modelling_df = Warehouse(spark, data_dir).modelling_frame
    return preparation.build_feature_matrix(
        modelling_df, new_shared_path(spark, "feature-matrix")
    )


FEATURE_MATRIX_SQL = (
    f"WITH {FRAME_CTE} {_feature_matrix_sql('frame', coded_by='frame')}"
)


def holdout_feature_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build test set features with an encoder fitted on the training set, saved and reloaded as at inference time."""
    train_df, test_df = splitting.split_train_test(
        Warehouse(spark, data_dir).modelling_frame
    )
    output_dir = new_shared_path(spark, "feature-matrix")
    preparation.fit_encoder(train_df, output_dir)
    return preparation.encode_with_saved_codes(test_df, output_dir)


HOLDOUT_FEATURES_SQL = (
    f"WITH {_SPLIT_CTE} {_feature_matrix_sql('test', coded_by='train')}"
)


def baseline_amount_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for test set amounts using each account's baseline from the training period."""
    train_df, test_df = splitting.split_train_test(
        Warehouse(spark, data_dir).modelling_frame
    )
    amounts_df = test_df.select(
        "transaction_id", "account_id", nan_to_null("amount").alias("amount")
    )
    zscores_df = model_features.with_amount_zscore(
        amounts_df, model_features.account_baselines(train_df)
    )
    return zscores_df.select(
        *amounts_df.columns,
        "baseline_mean",
        "baseline_stddev",
        "amount_zscore",
        "amount_outlier_flag",
    )


BASELINE_AMOUNT_ZSCORE_SQL = f"""
WITH {_SPLIT_CTE}
SELECT transaction_id, account_id, amount, baseline_mean, baseline_stddev,
    {_ZSCORE_EXPR} AS amount_zscore, {flag("abs(amount_zscore) > 3")} AS amount_outlier_flag
FROM test LEFT JOIN ({_BASELINES_SELECT} FROM train GROUP BY account_id) USING (account_id)"""


def impute_biometrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing session measures (e.g. on ATM and phone transactions) with the population median."""
    imputed_df = profiling.impute_medians(Warehouse(spark, data_dir).modelling_frame)
    return imputed_df.select("transaction_id", *SESSION_MEASURES, "missing_count")


IMPUTED_BIOMETRICS_SQL = f"""
WITH {FRAME_CTE}
SELECT transaction_id,
    {", ".join(f"coalesce({name}, median({name}::DOUBLE) OVER ()) AS {name}" for name in SESSION_MEASURES)},
    {" + ".join(flag(f"frame.{name} IS NULL") for name in SESSION_MEASURES)} AS missing_count
FROM frame"""


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the earliest 80% of rows to the training set and the latest 20% to the test set."""
    split_df = splitting.with_time_split(Warehouse(spark, data_dir).modelling_frame)
    return split_df.select(
        "transaction_id", "transaction_timestamp", "is_fraud", "split_name"
    )


TIME_SPLIT_SQL = f"WITH {_SPLIT_CTE} SELECT transaction_id, transaction_timestamp, is_fraud, split_name FROM split"


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance and class weights for the training and test sets."""
    return splitting.compute_class_balance(
        splitting.with_time_split(Warehouse(spark, data_dir).modelling_frame),
        "split_name",
    )


CLASS_BALANCE_SQL = f"""
WITH {_SPLIT_CTE}
SELECT split_name, count(*) AS row_count, {count_where("is_fraud = 1")} AS fraud_count,
    fraud_count / row_count AS fraud_rate, (row_count - fraud_count) / nullif(fraud_count, 0) AS scale_pos_weight,
    row_count / nullif(2 * (row_count - fraud_count), 0) AS weight_legitimate,
    row_count / nullif(2 * fraud_count, 0) AS weight_fraud
FROM split GROUP BY split_name"""


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to five shuffled folds, stratified by the fraud label."""
    return splitting.assign_stratified_folds(
        Warehouse(spark, data_dir).modelling_frame.select("transaction_id", "is_fraud")
    )
