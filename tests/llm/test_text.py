import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    to_ascii_lowercase,
    make_edge_case_documents,
    split_on_whitespace,
    table,
)
from txnrisk.llm import binomial, spans
from txnrisk.llm.text import Words, iter_chunks


def test_word_hashes_are_consistent_and_collision_free():
    texts = [text for _, text in make_edge_case_documents()] + [
        " ".join("a" * length + suffix for length in range(40) for suffix in "b\0")
    ]
    hashes = {}
    for chunk in iter_chunks(pa.array(texts)):
        words = Words.of(chunk)
        expected = [
            split_on_whitespace(to_ascii_lowercase(text.decode())) for text in chunk
        ]
        assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
        for word, word_hash in zip(sum(expected, []), words.hashes):
            assert hashes.setdefault(word, word_hash) == word_hash
    assert len(set(hashes.values())) == len(hashes)


def test_shingles_do_not_cross_document_boundaries():
    doc_indices, start_indices, hashes = Words.of(
        [b"a b c", b"", b"d", b"A b"]
    ).shingles(2)

    assert (doc_indices.tolist(), start_indices.tolist()) == ([0, 0, 3], [0, 1, 4])
    assert hashes[0] == hashes[2] != hashes[1]
    assert Words.of([b"a b"]).shingles(5)[2].size == 0


def test_merged_spans_are_disjoint_and_preserve_coverage(spark):
    rng = random.Random(1)
    cases = [
        [(start := rng.randrange(60), start + rng.randint(1, 9)) for _ in range(i % 20)]
        for i in range(80)
    ]
    df = table(
        spark, ([case] for case in cases), "spans array<struct<start int, end int>>"
    )

    for input_spans, merged in df.select(
        "spans", spans.merge_spans(F.col("spans"))
    ).collect():
        assert [offset for span in merged for offset in range(*span)] == sorted(
            {offset for span in input_spans for offset in range(*span)}
        )
        assert all(
            previous.end < current.start
            for previous, current in zip(merged, merged[1:])
        )


@pytest.mark.parametrize(
    ("events", "trials", "rate"), [(0, 10, 0.5), (7, 400, 0.05), (49, 96, 0.75)]
)
def test_binomial_lower_tail_matches_pmf_sum(events, trials, rate):
    terms = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )

    assert binomial.lower_tail_probability(events, trials, rate) == pytest.approx(
        sum(terms), rel=1e-9
    )


def test_clopper_pearson_upper_bound_is_consistent_with_critical_value():
    critical_value = binomial.find_critical_value(1000, 0.05, 1e-3)

    assert (
        binomial.clopper_pearson_upper_bound(critical_value, 1000, 1e-3)
        <= 0.05
        < binomial.clopper_pearson_upper_bound(critical_value + 1, 1000, 1e-3)
    )
    assert binomial.clopper_pearson_upper_bound(0, 100, 0.05) == pytest.approx(
        1 - np.exp(np.log(0.05) / 100)
    )
    assert binomial.find_critical_value(10, 0.05, 1e-3) == -1
