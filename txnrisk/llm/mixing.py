"""Stratified corpus sampling to meet target token shares along several dimensions at once.

Tokens are summed per cell, a combination such as one source, language and topic. Iterative proportional fitting, or
raking (Deming and Stephan, 1940), then scales the cells' sampling rates to each dimension's targets in turn until they
converge. Sampling is without replacement, so rates are capped at 1, and the other cells in a category compensate where
possible.
"""

import itertools
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.documents import get_unused_column_name, with_fields
from txnrisk.llm.text import Words, group_indices, make_text_udf
from txnrisk.operators.skew import Lookup
from txnrisk.sources.storage import checkpoint_as_table

_MIN_CONTENT_WORD_BYTES = 6
# Without this cap, the rate of a category that cannot reach its target would grow without bound.
_MAX_RATE = 1e6

Target = float | Mapping[str | None, float]


@dataclass(frozen=True)
class MixtureSettings:
    """Settings for a sample that contains `token_share` of all tokens and meets a target for each named column.

    A target is either a mapping of values to weights, where unlisted values get zero weight, or an exponent applied to
    the values' current token counts: 1 preserves their shares and 0 makes them uniform. Weights are normalized over the
    values that have tokens. Raking runs in memory for up to `max_local_cells` cells and in Spark above that, with the
    same result.
    """

    targets: Mapping[str, Target] = field(
        default_factory=lambda: {"source": 0.5, "lang": 0.7, "topic": 0.7}
    )
    token_share: float = 0.5
    seed: int = 0
    tolerance: float = 1e-9
    max_sweeps: int = 200
    max_local_cells: int = 200_000


def with_tokens_and_topic(
    docs: DataFrame, n_topics: int = 8, keep_given: bool = False
) -> DataFrame:
    """Add `n_tokens`, the whitespace-delimited word count, and a heuristic `topic` for a corpus without topic labels.

    Words are hashed into `n_topics` buckets, and a text's topic is the bucket with the most content words (those of at
    least `_MIN_CONTENT_WORD_BYTES` bytes), with ties going to the lowest bucket. A null or empty text has no tokens,
    and a text without content words has a null topic. With `keep_given`, existing columns of either name are preserved.
    """

    def extract_features(texts: list[bytes]) -> dict[str, object]:
        words = Words.of(texts)
        buckets = group_indices(words.counts) * n_topics + (
            words.hashes % np.uint64(n_topics)
        ).view(np.int64)
        is_content_word = words.ends - words.starts >= _MIN_CONTENT_WORD_BYTES
        topic_counts = np.bincount(
            buckets[is_content_word], minlength=len(texts) * n_topics
        ).reshape(-1, n_topics)
        return {
            "n_tokens": words.counts,
            "topic": pa.array(
                topic_counts.argmax(axis=1), mask=~topic_counts.any(axis=1)
            ),
        }

    features = make_text_udf("n_tokens long, topic long", extract_features)("text")
    output_columns = [
        name
        for name in ("n_tokens", "topic")
        if not (keep_given and name in docs.columns)
    ]
    return with_fields(
        docs, features, lambda result: {name: result[name] for name in output_columns}
    )


def mix(docs: DataFrame, mixture: MixtureSettings = MixtureSettings()) -> DataFrame:
    """Add each document's calibrated sampling `probability` and a `selected` flag, using `n_tokens` as its size.

    Values are compared as strings, null is its own category, and a null or negative size counts as 0. A cell without
    tokens is never sampled. If the targets cannot all be met, the rates from the last iteration are used. Sampling uses
    a hash of the seed, id and size, so it is deterministic across retries and duplicate rows get the same result. Other
    columns are preserved.
    """
    temp_col = get_unused_column_name(docs)
    rates = Lookup.of(compute_sampling_rates(docs, mixture), "cell", uses="documents")
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(mixture.seed), "doc_id", "n_tokens"), 11)
        / 2.0**53
    )
    joined = rates.join(
        docs.select(
            _cell(mixture), uniform_draw.alias("draw"), F.struct("*").alias("row")
        ),
        "draw",
    )
    selection = F.struct(
        "probability", (F.col("draw") < F.col("probability")).alias("selected")
    )
    unpacked = joined.select("row.*", selection.alias(temp_col))
    return unpacked.withColumns(
        {name: F.col(temp_col)[name] for name in ("probability", "selected")}
    ).drop(temp_col)


def compute_sampling_rates(
    docs: DataFrame, mixture: MixtureSettings = MixtureSettings()
) -> DataFrame:
    """Return each `cell` (an array of dimension values) with its `documents`, `tokens` and calibrated `probability`."""
    if not mixture.targets or not 0 < mixture.token_share <= 1:
        raise ValueError(
            "A mixture needs a target, and a token share above 0 and at most 1"
        )
    aggregates = F.count("*").alias("documents"), F.sum(
        F.greatest("n_tokens", F.lit(0))
    ).alias("tokens")
    cells = checkpoint_as_table(docs.groupBy(_cell(mixture)).agg(*aggregates))
    n_cells, total_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()

    rates_df = cells.withColumn(
        "rate", F.when(F.col("tokens") > 0, float(mixture.token_share)).otherwise(0.0)
    )
    for axis, target in enumerate(mixture.targets.values()):
        rates_df = _with_target_tokens(
            rates_df, cells, axis, target, mixture.token_share * (total_tokens or 0)
        )
    raked = (_rake_in_memory if n_cells <= mixture.max_local_cells else _rake_in_spark)(
        rates_df, mixture
    )
    return raked.select(
        "cell", "documents", "tokens", F.least("rate", F.lit(1.0)).alias("probability")
    )


def _cell(mixture: MixtureSettings) -> Column:
    return F.array(*(F.col(name).cast("string") for name in mixture.targets)).alias(
        "cell"
    )


def _category_key(axis: int) -> Column:
    """Return a cell's value along one axis, wrapped in an array to make a null-safe join key."""
    return F.slice("cell", axis + 1, 1).alias("category")


def _compute_marginal_totals(cells: DataFrame, axis: int, tokens: Column) -> Lookup:
    totals = cells.groupBy(_category_key(axis)).agg(
        F.sum(tokens).alias("margin"), F.count("*").alias("cells")
    )
    return Lookup.of(totals, "category", uses="cells")


def _with_target_tokens(
    rates_df: DataFrame,
    cells: DataFrame,
    axis: int,
    target: Target,
    token_budget: float,
) -> DataFrame:
    """Add `goal_<axis>`, the target number of sampled tokens for the cell's category."""
    if isinstance(target, Mapping):
        map_entries = (
            (F.array(F.lit(value).cast("string")), F.lit(float(share)))
            for value, share in target.items()
        )
        weight = F.create_map(*itertools.chain(*map_entries))[F.col("category")]
    else:
        weight = F.pow("margin", float(target))
    weight = F.coalesce(F.when(F.col("margin") > 0, weight), F.lit(0.0))
    marginals = _compute_marginal_totals(cells, axis, F.col("tokens"))
    total_weight = marginals.rows.agg(F.sum(weight)).first()[0]
    target_tokens = (
        weight * (token_budget / total_weight if total_weight else 0.0)
    ).alias(f"goal_{axis}")
    return marginals.join(rates_df.select("*", _category_key(axis)), "cell").select(
        *rates_df.columns, target_tokens
    )


def _rake_in_memory(cells: DataFrame, mixture: MixtureSettings) -> DataFrame:
    table = cells.orderBy("cell").limit(mixture.max_local_cells).toArrow()
    tokens = table["tokens"].to_numpy()
    rates = table["rate"].to_numpy()
    axes = []
    for axis in range(len(mixture.targets)):
        values = (
            pc.list_element(table["cell"], axis)
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        axes.append((values.indices.to_numpy(), table[f"goal_{axis}"].to_numpy()))
    for _ in range(mixture.max_sweeps):
        max_error = 0.0
        for categories, target_tokens in axes:
            marginals = np.bincount(categories, tokens * np.minimum(rates, 1))[
                categories
            ]
            factors = np.divide(
                target_tokens, marginals, out=np.ones(len(rates)), where=marginals > 0
            )
            rates = np.minimum(rates * factors, _MAX_RATE)
            max_error = np.abs(factors - 1).max(initial=max_error)
        if max_error <= mixture.tolerance:
            break
    return cells.sparkSession.createDataFrame(
        table.drop_columns("rate").append_column("rate", pa.array(rates))
    )


def _rake_in_spark(cells: DataFrame, mixture: MixtureSettings) -> DataFrame:
    cells = checkpoint_as_table(cells)
    for _ in range(mixture.max_sweeps):
        cells = cells.withColumn("miss", F.lit(0.0))
        for axis in range(len(mixture.targets)):
            marginals = _compute_marginal_totals(
                cells, axis, F.col("tokens") * F.least("rate", F.lit(1.0))
            )
            factor = F.coalesce(F.try_divide(f"goal_{axis}", "margin"), F.lit(1.0))
            rate = F.least(F.col("rate") * factor, F.lit(_MAX_RATE))
            max_error = F.greatest("miss", F.abs(factor - 1))
            raked = marginals.join(
                cells.select("*", _category_key(axis)), "cell"
            ).withColumns({"rate": rate, "miss": max_error})
            cells = checkpoint_as_table(raked.select(cells.columns))
        if cells.filter(F.col("miss") > mixture.tolerance).isEmpty():
            break
    return cells
