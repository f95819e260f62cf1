import math
import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    split_on_whitespace,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)
from txnrisk.llm.documents import read_table
from txnrisk.llm.quality import (
    COUNT_COLUMNS,
    RiskSettings,
    QualityRule,
    calibrate_cutoffs,
    apply_quality_rules,
    with_quality_metrics,
)

LABELS_SCHEMA = "doc_id long, quality int"


def _compute_reference_metrics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeated_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_metrics_match_reference_and_only_base_rules_apply_without_labels(spark):
    edge_case_texts = [
        "a b c A b c\na b c",
        "x\n\nx\n \n \nx \nx",
        "<é> ## a|b",
        "go " * 60,
        generate_text(1, 49),
        "# " + generate_text(1, 49),
    ]
    rows = [*enumerate(edge_case_texts), *make_edge_case_documents()]
    metrics = with_quality_metrics(
        with_conflicting_columns(table(spark, rows)).withColumn("lang", F.lit(None))
    )

    actual = apply_quality_rules(
        metrics, calibrate_cutoffs(metrics, table(spark, [], LABELS_SCHEMA))
    )

    expected = [
        (doc_id, *(counts := _compute_reference_metrics(text)), not counts[-1])
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        actual.select("doc_id", *COUNT_COLUMNS[:5], "base_failed", "kept").collect()
    ) == to_sorted_tuples(expected)


def test_per_stratum_cutoffs_keep_true_risk_within_limit(spark):
    """Good documents have a uniform 0 to `spread` symbols per 100 words; the many bad ones favour a stricter cutoff."""
    rng = random.Random(5)
    spreads = {"prose": 20, "code": 80, None: 40}
    rows, labels = [], [(None, 1), (0, None)]
    for doc_id, lang in enumerate(["prose", "code", None] * 6000 + ["rare"] * 30):
        is_good = rng.random() < 0.5
        spread = spreads.get(lang, 40)
        rows.append(
            (
                doc_id,
                lang,
                False,
                100,
                spread * (rng.random() if is_good else rng.uniform(0.8, 1.2)),
            )
        )
        labels += [(doc_id, int(is_good))] * 2
    metrics = table(
        spark,
        rows,
        "doc_id long, lang string, base_failed boolean, n_words long, n_symbols double",
    )
    settings = RiskSettings(
        rules=(
            QualityRule(
                "symbols", "n_symbols", "n_words", tuple(n / 400 for n in range(400))
            ),
        )
    )

    cutoffs = calibrate_cutoffs(
        metrics, table(spark, labels, LABELS_SCHEMA), settings
    ).collect()

    assert {row.stratum for row in cutoffs} == set(spreads)
    assert sum(row.good + row.bad for row in cutoffs) == len(rows)
    for row in cutoffs:
        assert (
            0
            < 1 - 100 * row.cutoffs[0] / spreads[row.stratum]
            <= row.risk_bound
            <= 0.05
        )


def test_insufficient_labels_yield_infinite_cutoffs(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 60).replace(" ", " ### " if doc_id % 2 else " "),
            "en",
        )
        for doc_id in range(40)
    ]
    metrics = with_quality_metrics(
        table(spark, rows, "doc_id long, text string, lang string")
    )

    (pooled,) = calibrate_cutoffs(
        metrics,
        table(spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(40)], LABELS_SCHEMA),
    ).collect()

    assert (pooled.stratum, set(pooled.cutoffs), pooled.bad_rejected) == (
        None,
        {math.inf},
        0,
    )
    assert (
        apply_quality_rules(
            metrics.limit(0),
            calibrate_cutoffs(metrics.limit(0), table(spark, [], LABELS_SCHEMA)),
        ).collect()
        == []
    )


def test_cutoffs_generalise_to_held_out_labels(spark, large_sample_dir):
    metrics = with_quality_metrics(read_table(spark, large_sample_dir, "documents"))
    labels = read_table(spark, large_sample_dir, "labels")
    in_calibration_set = F.col("doc_id") % 2 == 0

    held_out = apply_quality_rules(
        metrics, calibrate_cutoffs(metrics, labels.filter(in_calibration_set))
    ).join(labels.filter(~in_calibration_set), "doc_id")

    pass_rates = dict(
        held_out.filter("not base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1
