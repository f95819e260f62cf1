"""Tests that retraining checkpoints only the data it uses downstream."""

from txnrisk.ml.training import TreeSettings
from txnrisk.plans import modelling
from txnrisk.queries import models
from txnrisk.sources.storage import checkpoint

ONE_TREE = TreeSettings(n_trees=1, max_depth=2)


def test_retraining_prunes_unused_columns_before_checkpoint(
    spark, small_sample_dir, monkeypatch
):
    checkpoints = []
    monkeypatch.setattr(
        modelling,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )

    monthly_metrics = models.warehouse_retrain_out_of_time(
        spark, small_sample_dir, ONE_TREE
    ).collect()

    assert not {"device_fingerprint", "transaction_timestamp"} & set(
        checkpoints[0].columns
    )
    assert checkpoints[0].count() >= monthly_metrics[0].train_rows + sum(
        row.txn_count for row in monthly_metrics
    )
