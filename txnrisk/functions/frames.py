"""DataFrame union and join helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_transaction_details(
    transactions_df: DataFrame, *detail_dfs: DataFrame
) -> DataFrame:
    """Left join detail tables on `transaction_id`. Each must have at most one row per transaction."""
    return reduce(
        lambda acc, df: acc.join(df, "transaction_id", "left"),
        detail_dfs,
        transactions_df,
    )
