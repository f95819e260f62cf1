"""Tests that bulk scoring with saved tree models is batched and never uses Spark ML's row-by-row tree traversal."""

import pytest
from pyspark.ml.classification import GBTClassificationModel
from txnrisk.ml import encoder
from txnrisk.ml.training import TreeSettings
from txnrisk.queries import models
from txnrisk.sources.warehouse import Warehouse

ONE_TREE = TreeSettings(n_trees=1, max_depth=2)


@pytest.fixture(autouse=True)
def without_row_by_row_scoring(monkeypatch):
    monkeypatch.setattr(GBTClassificationModel, "transform", None)


@pytest.fixture
def warehouse(spark, awkward_dir):
    return Warehouse(spark, awkward_dir)


def test_retrained_model_is_evaluated_on_each_out_of_time_month(
    spark, small_sample_dir
):
    monthly_metrics = models.warehouse_retrain_out_of_time(
        spark, small_sample_dir, ONE_TREE
    ).collect()

    assert sorted(row.month.month for row in monthly_metrics) == [7, 8, 9, 10, 11, 12]


def test_challenger_is_evaluated_on_out_of_time_rows(spark, small_sample_dir):
    (comparison,) = models.challenger_retrain_job(
        spark, small_sample_dir, ONE_TREE
    ).collect()

    assert comparison.test_rows > 0
    assert 0 <= comparison.challenger_fpr_pct <= 100


def test_top_fraud_attributions_sum_to_log_odds(spark, small_sample_dir):
    attributions = models.explain_top_fraud(spark, small_sample_dir, ONE_TREE).collect()

    assert len(attributions) == 15
    assert attributions[0].base_value + sum(
        row.attribution for row in attributions
    ) == pytest.approx(attributions[0].log_odds)


def test_fits_and_explains_trees_without_vector_conversion(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(encoder, "array_to_vector", None)

    attributions = models.explain_top_fraud(spark, awkward_dir, ONE_TREE).collect()

    assert [row.reason_rank for row in attributions] == list(range(1, 16))
