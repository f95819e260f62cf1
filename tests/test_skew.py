import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from txnrisk.operators.skew import broadcast_if_small, find_hot_keys, salted_join


@pytest.fixture(scope="module")
def facts(strained):
    owner = F.when(F.col("id") % 10 < 8, "hot").when(
        F.col("id") % 10 == 8, F.concat(F.lit("cold"), F.col("id") % 7)
    )
    return strained.range(1000).select(
        owner.alias("owner"), F.col("id").alias("transaction_id")
    )


def test_find_hot_keys_returns_only_high_frequency_keys(facts):
    assert [tuple(row) for row in find_hot_keys(facts, "owner").salts.collect()] == [
        ("hot", 20)
    ]
    assert not find_hot_keys(facts, "transaction_id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(strained, facts, how):
    lookup_df = strained.sql(
        "VALUES ('hot', 1), ('hot', 2), ('cold3', 3), ('absent', 4), (NULL, 5) AS t(owner, detail)"
    )

    joined_df = salted_join(facts, lookup_df, find_hot_keys(facts, "owner"), how)

    assert_same_rows(joined_df, facts.join(lookup_df, "owner", how))
    assert (
        joined_df.filter("owner = 'hot'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(strained):
    duplicates_df = strained.range(1000, numPartitions=20).selectExpr(
        "string(id div 1000) AS owner", "'t' AS transaction_id"
    )

    joined_df = salted_join(
        duplicates_df,
        strained.sql("VALUES ('0', 1) AS t(owner, detail)"),
        find_hot_keys(duplicates_df, "owner"),
    )

    assert joined_df.count() == 1000
    assert joined_df.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize(("rows", "is_broadcast"), [(10, True), (11, False)])
def test_broadcasts_only_tables_within_row_limit(strained, capsys, rows, is_broadcast):
    joined_df = strained.range(100).join(
        broadcast_if_small(strained.range(rows), max_rows=10), "id"
    )

    joined_df.explain()

    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert joined_df.count() == rows
