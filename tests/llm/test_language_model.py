import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    to_ascii_lowercase,
    make_edge_case_documents,
    generate_text,
    split_on_whitespace,
    table,
    with_conflicting_columns,
)
from txnrisk.llm.documents import read_table
from txnrisk.llm.language_model import score, train

END = 255


class ReferencePPMModel:
    """Byte-level reference implementation of prediction by partial matching (PPM) with an explicit exclusion set."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        self.tokens = Counter(
            token
            for text in texts
            for token in [*split_on_whitespace(to_ascii_lowercase(text)), END]
        )
        for context, byte in (event for text in texts for event in self.events(text)):
            for start in range(order + 1):
                self.followers[context[start:]][byte] += 1

    def events(self, text: str | None) -> list[tuple[bytes, int]]:
        data = (
            bytes([END] * self.order) + to_ascii_lowercase(text).encode() + bytes([END])
        )
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context: bytes, byte: int) -> float:
        excluded, escape_prob = set(), 1.0
        for start in range(self.order + 1):
            counts = {
                symbol: n
                for symbol, n in self.followers[context[start:]].items()
                if symbol not in excluded
            }
            if byte in counts:
                return escape_prob * counts[byte] / (sum(counts.values()) + len(counts))
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
            excluded.update(counts)
        return escape_prob / (256 - len(excluded))

    def scores(self, text: str | None) -> tuple:
        counts = [
            self.tokens[token]
            for token in [*split_on_whitespace(to_ascii_lowercase(text)), END]
        ]
        total = self.tokens.total()
        unigram_log_prob = sum(
            math.log10((count + 1) / (total + len(self.tokens) + 1)) for count in counts
        )
        ppm_log_prob = sum(
            n * math.log10(self.probability(*event))
            for event, n in Counter(self.events(text)).items()
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            total,
            unigram_log_prob,
            ppm_log_prob,
        )


def _assert_scores(actual, docs, reference_model):
    actual = sorted((row[1:6] for row in actual.collect()), key=lambda row: row[-1])
    expected = sorted(
        (reference_model.scores(text) for _, text in docs), key=lambda row: row[-1]
    )
    assert actual == [pytest.approx(row, rel=1e-9) for row in expected]


def test_reference_model_probabilities_sum_to_one():
    model = ReferencePPMModel([generate_text(1, 200)], order=3)

    for context in (b" ka", b"xka", b"???"):
        assert sum(
            model.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "shipped"), [(4, 500_000), (2, 60), (0, 0)])
def test_scores_match_reference_model_for_any_broadcast_limit(strained, order, shipped):
    train_docs = [
        *enumerate(generate_text(seed, 40) for seed in range(30)),
        (30, None),
        (31, "abracadabra"),
        (31, "abracadabra"),
    ]
    docs = [*train_docs[25:], (40, "Abrakadabra zoñax"), *make_edge_case_documents()]

    model = train(with_conflicting_columns(table(strained, train_docs)), order)
    result_df = score(with_conflicting_columns(table(strained, docs)), model, shipped)

    _assert_scores(
        result_df, docs, ReferencePPMModel([text for _, text in train_docs], order)
    )


def test_handles_empty_training_or_scoring_input(spark):
    model = train(table(spark, []), order=1)
    docs = [(1, "abc")]

    _assert_scores(
        score(table(spark, docs), model), docs, ReferencePPMModel([], order=1)
    )
    assert score(table(spark, []), model).collect() == []


def test_held_out_texts_have_lower_bits_per_byte_than_reversed_texts(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    held_out_df = docs_df.filter("doc_id % 7 = 1 and length(text) > 200")
    eval_df = held_out_df.union(held_out_df.select(-F.col("doc_id"), F.reverse("text")))

    bits = dict(
        score(eval_df, train(docs_df.filter("doc_id % 7 <> 1")))
        .select("doc_id", "bits_per_byte")
        .collect()
    )

    assert all(bits[doc_id] < bits[-doc_id] for doc_id in bits if doc_id > 0)
