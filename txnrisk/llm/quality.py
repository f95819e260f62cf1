"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

Each rule has a grid of candidate cutoffs, fixed before any label is seen, so all labels act as a holdout set. In each
stratum, every combination of cutoffs is tested with an exact binomial bound on its false rejections, Bonferroni-
corrected over all combinations and strata. The best one that passes is used ("learn then test", Angelopoulos et al.,
2021). The guarantee assumes that the labelled documents are an independent sample of their stratum.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm import binomial
from txnrisk.llm.documents import with_fields, with_lookup_fields
from txnrisk.llm.text import Words, make_text_udf, sum_by_group
from txnrisk.session import create_small_dataframe
from txnrisk.sources.storage import checkpoint_as_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_punctuation",
    "n_capitals",
)

_REPEAT_WINDOW = 3
_SYMBOLS = b"#*$%&|<>"
_SPACE_OR_CONTINUATION = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_CUTOFFS_SCHEMA = """stratum string, cutoffs array<double>, good long, bad long, good_rejected long, bad_rejected long,
    risk_bound double"""


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document when the ratio of two `COUNT_COLUMNS`, `part` / `whole`, exceeds the cutoff.

    `ladder` lists the candidate cutoffs from strictest to most lenient.
    """

    name: str
    part: str
    whole: str
    ladder: tuple[float, ...]

    @property
    def ratio(self) -> Column:
        return F.col(self.part) / F.greatest(self.whole, F.lit(1))


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", (0.1, 0.25, 0.5, 1.0, 2.0)),
    QualityRule(
        "punctuation", "n_punctuation", "word_chars", (0.15, 0.2, 0.3, 0.4, 0.5)
    ),
    QualityRule("capitals", "n_capitals", "word_chars", (0.3, 0.45, 0.6, 0.75, 0.9)),
    QualityRule(
        "repeated_lines", "n_dup_lines", "n_lines", (0.3, 0.45, 0.6, 0.75, 0.9)
    ),
    QualityRule(
        "repeated_words", "n_repeat_words", "n_words", (0.25, 0.3, 0.35, 0.4, 0.45)
    ),
    QualityRule("word_length", "word_chars", "n_words", (10.0, 12.0, 15.0, 20.0, 30.0)),
)


@dataclass(frozen=True)
class RiskSettings:
    """With probability `confidence`, the rules reject at most `max_false_rejection` of every stratum's good documents.

    The `max_strata` largest strata with at least `min_good_labels` good labels are calibrated separately. All other
    strata, including null, are pooled into one.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"
    min_good_labels: int = 400
    max_strata: int = 1_000
    rules: tuple[QualityRule, ...] = RULES


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the `COUNT_COLUMNS` and a `base_failed` flag for texts that are too short or too repetitive.

    Words are split on ASCII whitespace. A null or empty text has all counts equal to 0, so it fails.
    """
    metrics = make_text_udf(
        ", ".join(f"{name} long" for name in COUNT_COLUMNS), _count
    )("text")
    metrics_df = with_fields(
        docs, metrics, lambda counts: {name: counts[name] for name in COUNT_COLUMNS}
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    metrics_df: DataFrame, labels: DataFrame, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Return one row per `stratum` (null for the pooled one) with its `cutoffs`, in rule order, and calibration stats.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). Null ids and labels are ignored, duplicate rows count
    once, and a document with conflicting labels counts as good. Documents that fail the base rules are excluded. If a
    stratum has too few labels to certify any combination, all its cutoffs are infinite.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good")).dropna()
    )
    bin_indices = F.array(*(_count_cutoffs_exceeded(rule) for rule in settings.rules))
    binned_df = metrics_df.filter(~F.col("base_failed")).select(
        "doc_id", _stratum(settings), bin_indices.alias("rungs")
    )
    histogram = checkpoint_as_table(
        binned_df.distinct()
        .join(doc_labels, "doc_id")
        .groupBy("stratum", "rungs", "good")
        .count()
    )

    good_counts = (
        histogram.filter("good")
        .dropna()
        .groupBy("stratum")
        .agg(F.sum("count").alias("labels"))
    )
    eligible_df = good_counts.filter(
        F.col("labels") >= settings.min_good_labels
    ).orderBy(F.desc("labels"), "stratum")
    top_strata = [row.stratum for row in eligible_df.take(settings.max_strata)]
    n_tests = (len(top_strata) + 1) * math.prod(
        len(rule.ladder) + 1 for rule in settings.rules
    )

    def calibrate_stratum(stratum: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [
                _select_best_cutoffs(
                    stratum, settings, (1 - settings.confidence) / n_tests
                )
            ]
        )

    pooled = histogram.groupBy(
        F.when(F.col("stratum").isin(top_strata), F.col("stratum")).alias("stratum"),
        "rungs",
        "good",
    )
    cutoffs = (
        pooled.agg(F.sum("count").alias("count"))
        .groupBy("stratum")
        .applyInArrow(calibrate_stratum, _CUTOFFS_SCHEMA)
    )
    return create_small_dataframe(
        metrics_df.sparkSession, cutoffs.toArrow().to_pylist(), _CUTOFFS_SCHEMA
    )


def apply_quality_rules(
    metrics_df: DataFrame, cutoffs: DataFrame, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Add the `failed_rules` array and the `kept` flag. A ratio equal to its cutoff passes.

    A stratum without its own cutoffs falls back to the pooled cutoffs. If there are none, only the base rules apply.
    """
    cutoff_rows = [row.asDict() for row in cutoffs.take(settings.max_strata + 2)]
    if len(cutoff_rows) > settings.max_strata + 1:
        raise ValueError(
            "The cutoffs have more strata than the settings allow; pass those they were calibrated with"
        )
    pooled_cutoffs = next(
        (row["cutoffs"] for row in cutoff_rows if row["stratum"] is None),
        [math.inf] * len(settings.rules),
    )

    def evaluate_rules(stratum_row: Column) -> dict[str, Column]:
        limits = F.coalesce(stratum_row["cutoffs"], F.lit(pooled_cutoffs))
        checks = (
            F.when(rule.ratio > limits[index], rule.name)
            for index, rule in enumerate(settings.rules)
        )
        failed_rules = F.array_compact(F.array(*checks))
        return {
            "kept": ~F.col("base_failed") & (F.size(failed_rules) == 0),
            "failed_rules": failed_rules,
        }

    lookup_df = F.broadcast(
        create_small_dataframe(
            metrics_df.sparkSession,
            cutoff_rows,
            "stratum string, cutoffs array<double>",
        )
    )
    return with_lookup_fields(metrics_df, _stratum(settings), lookup_df, evaluate_rules)


def _stratum(settings: RiskSettings) -> Column:
    return F.col(settings.stratum).cast("string").alias("stratum")


def _count_cutoffs_exceeded(rule: QualityRule) -> Column:
    return F.size(
        F.filter(F.lit(list(rule.ladder)), lambda cutoff: rule.ratio > cutoff)
    )


def _select_best_cutoffs(
    histogram: pa.Table, settings: RiskSettings, alpha: float
) -> dict[str, object]:
    """Select the certified combination that maximises bad minus good rejections, preferring the strictest on ties.

    A stratum's histogram has at most two rows per combination, regardless of its document count.
    """
    shape = [len(rule.ladder) + 1 for rule in settings.rules]
    bin_indices = np.array(histogram["rungs"].to_pylist())
    counts = histogram["count"].to_numpy()
    is_good = histogram["good"].to_numpy()

    def count_rejections(mask: np.ndarray) -> np.ndarray:
        pass_counts = np.zeros(shape, np.int64)
        np.add.at(pass_counts, tuple(bin_indices[mask].T), counts[mask])
        for axis in range(len(shape)):
            pass_counts = pass_counts.cumsum(axis)
        return counts[mask].sum() - pass_counts

    n_good = int(counts[is_good].sum())
    good_rejected = count_rejections(is_good)
    bad_rejected = count_rejections(~is_good)
    max_rejections = binomial.find_critical_value(
        n_good, settings.max_false_rejection, alpha
    )
    gains = np.where(
        good_rejected <= max_rejections, bad_rejected - good_rejected, -np.inf
    )
    best_index = np.unravel_index(
        gains.argmax() if max_rejections >= 0 else gains.size - 1, shape
    )
    return {
        "stratum": histogram["stratum"][0],
        "cutoffs": [
            float((*rule.ladder, math.inf)[index])
            for rule, index in zip(settings.rules, best_index)
        ],
        "good": n_good,
        "bad": int(counts.sum()) - n_good,
        "good_rejected": int(good_rejected[best_index]),
        "bad_rejected": int(bad_rejected[best_index]),
        "risk_bound": (
            binomial.clopper_pearson_upper_bound(
                int(good_rejected[best_index]), n_good, alpha
            )
            if max_rejections >= 0
            else 0.0
        ),
    }


def _count(texts: list[bytes]) -> dict[str, np.ndarray]:
    words = Words.of(texts, lower=False)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    byte_lengths = np.array([len(text) for text in texts], np.int64)

    def count_occurrences(characters: bytes) -> np.ndarray:
        return byte_lengths - np.array(
            [len(text.translate(None, characters)) for text in texts], np.int64
        )

    return {
        "n_words": words.counts,
        "word_chars": byte_lengths - count_occurrences(_SPACE_OR_CONTINUATION),
        "n_symbols": count_occurrences(_SYMBOLS),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text], np.int64
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": np.array([len(lines) for lines in lines_per_text], np.int64),
        "n_punctuation": count_occurrences(string.punctuation.encode()),
        "n_capitals": count_occurrences(string.ascii_uppercase.encode()),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by a shingle occurring more than once in that text."""
    text_indices, shingle_starts, hashes = words.shingles(_REPEAT_WINDOW)
    _, shingle_ids, counts = np.unique(
        hashes + text_indices.view(np.uint64), return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[
        shingle_starts[counts[shingle_ids] > 1, None] + np.arange(_REPEAT_WINDOW)
    ] = True
    return sum_by_group(is_repeated, words.bounds)
