import random
from collections import Counter
from dataclasses import replace

import pytest

from tests.llm.corpus import (
    make_edge_case_documents,
    split_on_whitespace,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)
from txnrisk.llm.mixing import (
    MixtureSettings,
    mix,
    compute_sampling_rates,
    with_tokens_and_topic,
)

SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"
MIXTURE = MixtureSettings(
    {"source": {"web": 2, "books": 1, None: 1, "absent": 9}, "lang": 0.0, "topic": 1.0},
    token_share=0.2,
)


def _generate_documents(count: int) -> list[tuple]:
    rng = random.Random(2)
    sources = rng.choices(["web", "books", None, "spam"], [6, 2, 1, 1], k=count)
    languages = [
        rng.choices(["en", "fr"], [5 if source == "web" else 1, 1])[0]
        for source in sources
    ]
    return [
        (i, sources[i], languages[i], rng.randrange(3), rng.randint(1, 400))
        for i in range(count)
    ]


def test_sample_matches_target_marginals(spark):
    rows = mix(table(spark, _generate_documents(30_000), SCHEMA), MIXTURE).collect()
    total_tokens = sum(row.n_tokens for row in rows)

    def get_shares(group_col: str, weight_col: str | None) -> dict:
        shares = Counter()
        for row in rows:
            shares[row[group_col]] += (
                row.n_tokens
                * (row[weight_col] / 0.2 if weight_col else 1)
                / total_tokens
            )
        return shares

    for weight_col, tol in (("probability", 1e-7), ("selected", 0.025)):
        assert get_shares("source", weight_col) == pytest.approx(
            {"web": 0.5, "books": 0.25, None: 0.25, "spam": 0}, abs=tol
        )
        assert get_shares("lang", weight_col) == pytest.approx(
            {"en": 0.5, "fr": 0.5}, abs=tol
        )
        assert get_shares("topic", weight_col) == pytest.approx(
            get_shares("topic", None), abs=tol
        )


def test_sampling_rate_is_capped_at_one_for_undersized_category(spark):
    docs_df = table(
        spark, [(1, "small", "en", 0, 10), (2, "large", "en", 0, 990)], SCHEMA
    )

    rates = compute_sampling_rates(docs_df, MixtureSettings({"source": 0.0})).collect()

    assert {row.cell[0]: row.probability for row in rates} == pytest.approx(
        {"small": 1, "large": 250 / 990}
    )


def test_distributed_raking_matches_local_raking(spark):
    docs_df = table(spark, _generate_documents(500), SCHEMA)
    mixture = MixtureSettings(
        {"source": MIXTURE.targets["source"], "lang": 0.0}, max_sweeps=2
    )

    local_rates, distributed_rates = (
        {
            tuple(row.cell): row.probability
            for row in compute_sampling_rates(docs_df, settings).collect()
        }
        for settings in (mixture, replace(mixture, max_local_cells=0))
    )

    assert distributed_rates == pytest.approx(local_rates)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = [(*doc, None, "en") for doc in make_edge_case_documents()]
    docs_df = with_conflicting_columns(
        table(spark, docs, "doc_id long, text string, source string, lang string")
    )

    rows = mix(with_tokens_and_topic(docs_df)).collect()

    expected = [
        (doc_id, len(split_on_whitespace(text)), "extra")
        for doc_id, text in make_edge_case_documents()
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.n_tokens, row.cell) for row in rows
    ) == to_sorted_tuples(expected)
    assert all(
        0 <= row.probability <= 1 and (row.topic is None) >= (row.n_tokens == 0)
        for row in rows
    )
    assert len({(row.doc_id, row.text, row.selected) for row in rows}) == len(
        set(make_edge_case_documents())
    )
    assert mix(table(spark, [], SCHEMA)).collect() == []
    assert mix(table(spark, [(None,) * 5], SCHEMA)).first()[-2:] == (0, False)
