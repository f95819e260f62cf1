"""Tests for model training, tuning and explanation, using held-out data and brute-force reference results."""

import itertools
import math
import multiprocessing
from concurrent.futures import ProcessPoolExecutor

import numpy as np
import pytest

from tests.compare import assert_same_rows, roc_auc
from tests.tables import index_by_key, values
from txnrisk.ml.model import FraudModel
from txnrisk.ml.training import (
    TrainingSet,
    TreeSettings,
    logistic_coefficients,
    train_boosted_trees,
    train_logistic,
)
from txnrisk.operators.model_features import FEATURE_NAMES
from txnrisk.session import build_session
from txnrisk.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def logistic(training):
    return train_logistic(training)


@pytest.mark.parametrize("kind", ["logistic", "trees"])
def test_models_meet_holdout_auc_and_score_identically_after_reload(
    spark, request, later_rows, tmp_path, kind
):
    model = request.getfixturevalue(kind)
    model.save(str(tmp_path))

    scored_table = model.score(later_rows).toArrow()
    reloaded_model = FraudModel.load(spark.newSession(), str(tmp_path))

    scored_pdf = scored_table.to_pandas()
    assert len(scored_pdf) == later_rows.count()
    assert roc_auc(scored_pdf.is_fraud, scored_pdf.probability) > 0.8
    assert (scored_pdf.prediction == (scored_pdf.probability >= 0.5)).all()
    assert (scored_pdf.model_score == np.floor(1000 * scored_pdf.probability)).all()
    assert reloaded_model.settings == model.settings
    assert_same_rows(reloaded_model.score(later_rows), scored_table)


def test_logistic_fit_matches_newtons_method_minimum(training, logistic):
    examples = training.examples.vectors.collect()
    x = np.array([[*row.features, 1.0] for row in examples])
    y = np.array([row.is_fraud for row in examples])
    weights = 0.1 * len(y) / (2 * np.where(y == 1, y.sum(), len(y) - y.sum()))
    penalty_mask = np.append(np.ones(len(FEATURE_NAMES)), 0)

    def objective(beta: np.ndarray) -> float:
        return penalty_mask @ beta**2 / 2 + weights @ (
            np.logaddexp(0, x @ beta) - y * (x @ beta)
        )

    newton_beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = np.exp(-np.logaddexp(0, -x @ newton_beta))
        hessian = np.diag(penalty_mask) + (x.T * weights * p * (1 - p)) @ x
        newton_beta -= 0.5 * np.linalg.solve(
            hessian, penalty_mask * newton_beta + x.T @ (weights * (p - y))
        )

    coefficients = index_by_key(logistic_coefficients(logistic), "feature")
    fitted_beta = np.array(
        [coefficients[name].coefficient for name in (*FEATURE_NAMES, "intercept")]
    )
    assert objective(fitted_beta) == pytest.approx(objective(newton_beta), rel=0.001)
    ranked_features = sorted(
        FEATURE_NAMES, key=lambda name: -abs(coefficients[name].coefficient)
    )
    assert [coefficients[name][2:] for name in ranked_features] == [
        (rank, int(rank <= 15)) for rank in range(1, 41)
    ]


def test_seeded_fit_on_edge_cases_is_independent_of_partitioning(
    spark, strained, awkward_dir
):
    def fit_and_predict(df):
        model = train_boosted_trees(
            TrainingSet.of(df), TreeSettings(n_trees=2, max_depth=3)
        )
        return model.score(df).select("transaction_id", "probability")

    repartitioned_df = Warehouse(strained, awkward_dir).modelling_frame.repartition(5)

    assert_same_rows(
        fit_and_predict(repartitioned_df),
        fit_and_predict(Warehouse(spark, awkward_dir).modelling_frame),
    )


def _train_and_score(master: str, data_dir: str) -> dict[str, float]:
    spark = build_session(
        settings={"spark.master": master, "spark.sql.shuffle.partitions": "2"}
    )
    modelling_df = Warehouse(spark, data_dir).modelling_frame
    model = train_boosted_trees(
        TrainingSet.of(modelling_df), TreeSettings(n_trees=2, max_depth=3)
    )
    return dict(values(model.score(modelling_df), "transaction_id", "probability"))


def test_seeded_fit_is_independent_of_core_count(large_sample_dir):
    with ProcessPoolExecutor(2, multiprocessing.get_context("spawn")) as pool:
        two_core_scores, eight_core_scores = pool.map(
            _train_and_score, ["local[2]", "local[8]"], [large_sample_dir] * 2
        )

    assert two_core_scores == pytest.approx(eight_core_scores, abs=1e-9)
