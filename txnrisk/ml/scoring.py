"""Vectorized batch scoring for gradient-boosted trees, which is much faster than Spark ML's row-by-row traversal."""

from collections.abc import Mapping, Sequence
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from txnrisk.ml import tree_margins
from txnrisk.ml.tree_margins import Tree, margins

# Pickle the worker-side code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(tree_margins)

# Spark's GBT classifier converts a margin m to the probability 1 / (1 + exp(-2m)).
LOG_ODDS_PER_MARGIN = 2
NODE_SCHEMA = """treeID int, nodeData struct<id: int, prediction: double, impurity: double,
    impurityStats: array<double>, rawCount: long, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""

# Spark ML does not expose tree nodes to Python, so cache the parsed trees for the lifetime of each model.
_TREE_CACHE: WeakKeyDictionary[GBTClassificationModel, Sequence[Tree]] = (
    WeakKeyDictionary()
)


def load_trees(spark: SparkSession, path: str) -> GBTClassificationModel:
    """Load a saved GBT model. The node table collected to the driver scales with model size, not data size."""
    classifier = GBTClassificationModel.read().session(spark).load(path)
    node_rows = (
        spark.read.schema(NODE_SCHEMA).parquet(f"{path}/data").toArrow().to_pylist()
    )
    if all(row["nodeData"]["split"]["numCategories"] < 0 for row in node_rows):
        nodes_by_tree = [[] for _ in range(classifier.getNumTrees)]
        for row in sorted(node_rows, key=lambda row: row["nodeData"]["id"]):
            nodes_by_tree[row["treeID"]].append(row["nodeData"])
        _TREE_CACHE[classifier] = list(
            map(tree_of, nodes_by_tree, classifier.treeWeights)
        )
    return classifier


def supports_batch_scoring(classifier: object) -> bool:
    """Return whether `log_odds` supports the model: it must come from `load_trees` and have no categorical splits."""
    return classifier in _TREE_CACHE


def log_odds(classifier: GBTClassificationModel, features: Column | str) -> Column:
    """Compute the ensemble's log-odds for a column of feature arrays."""
    trees = _TREE_CACHE[classifier]
    num_features = classifier.numFeatures

    @F.arrow_udf("double")
    def margin(batch: pa.Array) -> pa.Array:
        return pa.array(
            margins(trees, batch.flatten().to_numpy().reshape(len(batch), num_features))
        )

    return margin(features) * LOG_ODDS_PER_MARGIN


def selected_ensemble_log_odds(
    ensembles: Sequence[Sequence[Tree]],
    ensemble_index: Column | str,
    features: Column | str,
) -> Column:
    """Compute each row's log-odds with the ensemble at its zero-based `ensemble_index`, in a single pass."""

    @F.arrow_udf("double")
    def margin(index_batch: pa.Array, batch: pa.Array) -> pa.Array:
        rows = batch.flatten().to_numpy().reshape(len(batch), -1)
        indices = index_batch.to_numpy()
        result = np.empty(len(rows))
        for index in np.unique(indices):
            result[indices == index] = margins(ensembles[index], rows[indices == index])
        return pa.array(result)

    return margin(ensemble_index, features) * LOG_ODDS_PER_MARGIN


def log_odds_to_probability(logit: Column | str) -> Column:
    """Convert log-odds to a fraud probability, computed as 1 - P(not fraud) to match Spark ML's rounding."""
    return 1 - 1 / (1 + F.exp(logit))


def tree_of(nodes: Sequence[Mapping], weight: float) -> Tree:
    """Build a `Tree` from `nodeData` records, which must be sorted by id."""

    def parse_split(node: Mapping) -> tuple[int, int, float, int, int]:
        feature, (threshold,) = (
            node["split"]["featureIndex"],
            node["split"]["leftCategoriesOrThreshold"],
        )
        return node["id"], feature, threshold, node["leftChild"], node["rightChild"]

    splits = [parse_split(node) for node in reversed(nodes) if node["leftChild"] >= 0]
    return Tree(splits, np.array([weight * node["prediction"] for node in nodes]))
