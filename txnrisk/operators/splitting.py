"""Chronological train/test split, stratified folds and class weights for the modelling frame."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from txnrisk.functions.ratios import ratio
from txnrisk.functions.times import timestamp_ntz_literal
from txnrisk.operators.ordering import (
    with_running_totals,
    ntile_from_position,
    with_position,
)
from txnrisk.operators.timeline import TIMESTAMP_COLUMN

TRAIN, TEST = "train", "test"
TEST_FRACTION = 0.2
NUM_FOLDS = 5
SEED = 42


def split_train_test(
    df: DataFrame, test_fraction: float = TEST_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Split into train and test sets by row count in (timestamp, id) order, so test rows never precede training rows.

    Only the boundary row is looked up. Both sets are then filters pushed down to the scan, avoiding a global sort.
    """
    if not 0 < test_fraction < 1:
        raise ValueError("test_share must lie strictly between 0 and 1")
    boundary = _find_split_boundary(df, 1 - Fraction(str(test_fraction)))
    if boundary is None:
        return df, df

    ts = F.col(TIMESTAMP_COLUMN)
    boundary_ts = timestamp_ntz_literal(boundary[TIMESTAMP_COLUMN])
    txn_id = F.col("transaction_id")
    before_df = df.filter(
        (ts < boundary_ts) | ((ts == boundary_ts) & (txn_id < boundary.transaction_id))
    )
    if boundary.training_copies == 0:
        return before_df, df.filter(
            (ts > boundary_ts)
            | ((ts == boundary_ts) & (txn_id >= boundary.transaction_id))
        )

    # The boundary falls within a group of duplicate rows, so divide them between the two sets.
    after_df = df.filter(
        (ts > boundary_ts) | ((ts == boundary_ts) & (txn_id > boundary.transaction_id))
    )
    boundary_row_df = (
        df.filter((ts == boundary_ts) & (txn_id == boundary.transaction_id))
        .select(F.struct("*"))
        .limit(1)
    )

    def replicate_boundary_row(count: int) -> DataFrame:
        return (
            df.sparkSession.range(count)
            .select(boundary_row_df.scalar().alias("copy"))
            .select("copy.*")
        )

    return before_df.union(
        replicate_boundary_row(boundary.training_copies)
    ), after_df.union(replicate_boundary_row(boundary.rows - boundary.training_copies))


def with_time_split(df: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add a `split_name` column marking each row as train or test."""
    train_df, test_df = split_train_test(df, test_fraction)
    return train_df.withColumn("split_name", F.lit(TRAIN)).union(
        test_df.withColumn("split_name", F.lit(TEST))
    )


def compute_class_balance(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the fraud rate, `scale_pos_weight` and balanced class weights (each class gets half the total)."""
    row_count = F.col("row_count")
    fraud_count = F.col("fraud_count")
    counts = df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_count"),
    )
    return counts.select(
        "*",
        ratio(fraud_count, row_count).alias("fraud_rate"),
        ratio(row_count - fraud_count, fraud_count).alias("scale_pos_weight"),
        ratio(row_count, 2 * (row_count - fraud_count)).alias("weight_legitimate"),
        ratio(row_count, 2 * fraud_count).alias("weight_fraud"),
    )


def assign_stratified_folds(
    df: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a zero-based `fold`. Each class is ordered by a seeded hash of the id and split into near-equal folds.

    Duplicate rows sort together, so they share a fold unless a fold boundary falls between them.
    """
    hash_order = [F.xxhash64(F.lit(seed), "transaction_id"), "transaction_id"]
    ranked = with_position(df, ["is_fraud"], hash_order)
    return ranked.select(
        *df.columns,
        (
            ntile_from_position(F.col("position"), F.col("group_size"), num_folds) - 1
        ).alias("fold")
    )


def _find_split_boundary(df: DataFrame, train_fraction: Fraction) -> Row | None:
    """Return the first test row's timestamp, id and occurrence counts: total (`rows`) and train (`training_copies`)."""
    ts = F.col(TIMESTAMP_COLUMN)
    daily_stats = df.groupBy(ts.cast("date")).agg(
        F.min(ts).alias("first"), F.max(ts).alias("last"), F.count("*").alias("rows")
    )
    days = sorted(daily_stats.collect())  # One row per calendar day.
    position = math.floor(sum(day.rows for day in days) * train_fraction)
    for day in days:
        if position < day.rows:
            day_df = df.filter(
                ts.between(
                    timestamp_ntz_literal(day.first), timestamp_ntz_literal(day.last)
                )
            )
            key_counts = day_df.groupBy(TIMESTAMP_COLUMN, "transaction_id").agg(
                F.count("*").alias("rows")
            )
            ranked = with_running_totals(
                key_counts, [], [TIMESTAMP_COLUMN, "transaction_id"], ["rows"]
            )
            training_copies = position - (F.col("running_rows") - F.col("rows"))
            boundary_df = ranked.filter(training_copies.between(0, F.col("rows") - 1))
            return boundary_df.withColumn("training_copies", training_copies).first()
        position -= day.rows
    return None
