"""Join transactions to deployed model scores and confirmed fraud labels for reporting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.signals import account_age_at_purchase
from txnrisk.operators.confusion import with_outcome_measures
from txnrisk.operators.feeds import deduplicate_transactions
from txnrisk.operators.skew import HotKeys, salted_join

# Minimum alert scores on the 0-1000 scale. Operations reports use the first; model validation uses the second.
ALERT_THRESHOLD = 600
REVIEW_THRESHOLD = 500


def is_alerted(threshold: int) -> Column:
    return F.col("model_score") >= threshold


def get_scores_for_version(scores: DataFrame, version: str) -> DataFrame:
    return deduplicate_transactions(scores.filter(F.col("model_version") == version))


def join_scores(
    transactions: DataFrame, scores: DataFrame, version: str | None = None
) -> DataFrame:
    """Join each transaction to its score from `version`, or return one row per scoring version if it is None."""
    if version is None:
        # Repartition by the join key alone so the join can reuse the deduplication shuffle.
        unique_scores = scores.repartition("transaction_id").dropDuplicates(
            ["transaction_id", "model_version"]
        )
    else:
        unique_scores = get_scores_for_version(scores, version)
    return (
        deduplicate_transactions(transactions)
        .join(unique_scores, "transaction_id")
        .withColumn("rows", F.lit(1))
    )


def join_labels(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Join dispute cases and add outcome measures. An undecided or missing case counts as legitimate."""
    with_cases = transactions.join(
        deduplicate_transactions(labels), "transaction_id", "left"
    )
    return with_outcome_measures(
        with_cases, F.col("is_confirmed_fraud") == 1, F.col("amount")
    )


def build_scored_outcomes(
    transactions: DataFrame,
    scores: DataFrame,
    labels: DataFrame,
    version: str | None = None,
) -> DataFrame:
    return join_labels(join_scores(transactions, scores, version), labels)


def with_account_attributes(
    transactions: DataFrame, accounts: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add account attributes, an `is_known` flag for matched accounts, and `tenure_days` as of the purchase."""
    joined = salted_join(
        transactions, accounts.withColumn("is_known", F.lit(True)), hot_keys, "left"
    )
    return joined.withColumns(
        {
            "is_known": F.col("is_known").isNotNull(),
            "tenure_days": account_age_at_purchase(),
        }
    )
