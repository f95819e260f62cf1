import random

import numpy as np
import pytest

from tests.tables import create_dataframe, index_by_key, values
from txnrisk.operators import evaluation
from txnrisk.queries.evaluation import approx_ranking_metrics
from txnrisk.queries.profiling import approx_signal_quartiles
from txnrisk.sources.schemas import PREDICTIONS
from txnrisk.sources.warehouse import Warehouse


def predictions(spark, rows, model_name="m"):
    fields = ("is_fraud", "probability", "amount")
    return create_dataframe(
        spark,
        PREDICTIONS,
        [{"model_name": model_name, **dict(zip(fields, row))} for row in rows],
    )


def test_pr_auc_uses_step_interpolation_and_amount_is_optional(spark):
    predictions_df = predictions(spark, [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)]).drop(
        "amount"
    )

    metrics = evaluation.model_metrics(evaluation.rank_predictions(predictions_df))

    assert values(metrics, "roc_auc", "pr_auc", "threshold_ks") == [(0.75, 0.8333, 0.5)]


def test_business_impact_nets_review_cost_against_recovered_fraud(spark):
    rows = [(1, 0.5, 1000.0), (1, 0.49, 250.0), *[(0, 0.9, 1.0)] * 5]

    impact = evaluation.business_impact(predictions(spark, rows))

    columns = (
        "caught_pct",
        "loss_prevented_usd",
        "review_cost_usd",
        "net_benefit_usd",
        "roi",
    )
    assert values(impact, *columns) == [(80.0, 850.0, 50.0, 800.0, 16.0)]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_approximate_auc_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_metrics = index_by_key(
        evaluation.compute_performance(
            evaluation.rank_predictions(Warehouse(spark, data_dir).predictions)
        ),
        "model_name",
    )

    estimates = index_by_key(approx_ranking_metrics(spark, data_dir), "model_name")

    assert estimates.keys() == exact_metrics.keys()
    for model_name, expected in exact_metrics.items():
        roc_auc = pytest.approx(expected.roc_auc, abs=0.002)
        pr_auc = pytest.approx(expected.pr_auc, abs=0.005)
        assert tuple(estimates[model_name]) == (
            model_name,
            expected.rows,
            expected.frauds,
            roc_auc,
            pr_auc,
        )


@pytest.mark.parametrize(
    ("folder", "groups"), [("sample_dir", 20), ("awkward_dir", 16)]
)
def test_approximate_quartiles_are_within_rank_error(spark, request, folder, groups):
    data_dir = request.getfixturevalue(folder)
    pandas_df = Warehouse(spark, data_dir).modelling_frame.toArrow().to_pandas()

    estimates = approx_signal_quartiles(spark, data_dir).collect()

    assert len(estimates) == groups
    for row in estimates:
        non_null_values = (
            pandas_df.loc[pandas_df.is_fraud == row.is_fraud, row.column_name]
            .dropna()
            .to_numpy()
        )
        rank_tolerance = 0.001 * len(non_null_values) + 1
        assert (row.value_count, row.min_value, row.max_value) == (
            len(non_null_values),
            non_null_values.min(),
            non_null_values.max(),
        )
        for quantile, estimate in (
            (0.25, row.q1),
            (0.5, row.median_value),
            (0.75, row.q3),
        ):
            assert (
                np.sum(non_null_values < estimate) - rank_tolerance
                <= quantile * len(non_null_values)
                <= np.sum(non_null_values <= estimate) + rank_tolerance
            )
