"""Tests for the physical plan properties that determine whether a job scales."""

import re
from datetime import date

import pytest
from txnrisk.queries import (
    evaluation,
    false_positives,
    features,
    governance,
    monitoring,
    preparation,
    quality,
    rules,
)


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    no_auto_broadcast_session = spark.newSession()
    no_auto_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    no_auto_broadcast_session.conf.set("spark.sql.maxMetadataStringLength", "2000")

    def explain(query) -> str:
        result_df = query(no_auto_broadcast_session, sample_dir)
        capsys.readouterr()
        result_df.explain()
        return capsys.readouterr().out

    return explain


def test_all_velocity_windows_share_one_scan_and_one_shuffle(plan_of):
    plan = plan_of(features.velocity_features)

    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_rule_pushes_down_time_filter_and_prunes_columns(plan_of):
    scan = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan_of(rules.rule_high_frequency)
    )

    assert "GreaterThanOrEqual(transaction_timestamp,2024-12-20T17:00)" in scan[1]
    assert "merchant_country" not in scan[2]


@pytest.mark.parametrize(
    "query",
    [monitoring.confusion_by_band, monitoring.monthly_trend],
    ids=["one", "all versions"],
)
def test_scores_and_labels_join_with_one_shuffle_per_table(plan_of, query):
    plan = plan_of(query)

    assert plan.count("Exchange hashpartitioning(transaction_id") == 3
    assert re.search(
        r"model_scores.*PushedFilters: .*GreaterThanOrEqual\(transaction_id", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        monitoring.scored_transactions,
        evaluation.roc_points,
        preparation.stratified_folds,
        preparation.time_split,
    ],
    ids=lambda query: query.__name__,
)
def test_global_ordering_avoids_single_partition_exchange(plan_of, query):
    assert "SinglePartition" not in plan_of(query)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [(monitoring.scored_transactions, 0), (evaluation.roc_points, 1)],
)
def test_range_partitioned_data_is_not_hash_repartitioned(plan_of, query, shuffles):
    exchanges = re.findall(r" Exchange (\w+)", plan_of(query))

    assert (len(exchanges), "hashpartitioning" in exchanges) == (shuffles, False)


@pytest.mark.parametrize(
    "query",
    [
        rules.rule_probe_then_large,
        rules.rule_backtest,
        features.amount_deviation_30d,
        false_positives.score_threshold_sweep,
        governance.segment_fairness,
        governance.threshold_overrides,
        quality.warehouse_integrity_checks,
    ],
    ids=lambda query: query.__name__,
)
def test_warehouse_queries_avoid_cross_joins_forced_broadcasts_and_python_udfs(
    plan_of, query
):
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python", plan_of(query))
