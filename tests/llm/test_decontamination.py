import math
import random
import re

import pytest

from tests.llm.corpus import (
    to_ascii_lowercase,
    make_edge_case_documents,
    generate_text,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)
from txnrisk.llm.decontamination import (
    Windows,
    compute_benchmark_overlap,
    drop_contaminated,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def _tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", to_ascii_lowercase(text))


def _brute_force_overlap(
    text: str | None, items: list[tuple], min_percent: int
) -> tuple:
    words = _tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        for item_start in range(
            max(len(_tokenize(item_text)) - 9, 1) if _tokenize(item_text) else 0
        ):
            item_window = _tokenize(item_text)[item_start : item_start + 10]
            n_shingles = max(len(item_window) - 2, 1)
            for doc_start in range(len(words) - len(item_window) + 1):
                doc_window = words[doc_start : doc_start + len(item_window)]
                n_matches = sum(
                    doc_window[i : i + 3] == item_window[i : i + 3]
                    for i in range(n_shingles)
                )
                if n_matches >= math.ceil(n_shingles * min_percent / 100):
                    matched_positions.update(
                        range(doc_start, doc_start + len(item_window))
                    )
                    matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("percent", [100, 60])
def test_overlap_matches_brute_force(strained, percent):
    rng = random.Random(8)

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice(("a", "B", "é")) + rng.choice((" ", ", ", "_", "\n"))
            for _ in range(n_words)
        )

    items = [
        *enumerate(make_text(n) for n in (14, 12, 10, 6, 5)),
        (7, "Rare"),
        (8, "two words"),
        (9, "?"),
        (10, None),
    ]
    items += [items[0], (None, "no id")]
    docs = [
        (i, f"{make_text(i % 30)}{rng.choice(items)[1]} {make_text(i % 7)}")
        for i in range(120)
    ]

    result_df = compute_benchmark_overlap(
        table(strained, docs),
        table(strained, items, BENCHMARK_SCHEMA),
        Windows(min_percent=percent),
    )

    expected = [
        (doc_id, *_brute_force_overlap(text, items, percent)) for doc_id, text in docs
    ]
    assert to_sorted_tuples(result_df.drop("spans").collect()) == to_sorted_tuples(
        expected
    )


def test_keeps_edge_case_rows_unless_contaminated(spark):
    docs_df = with_conflicting_columns(table(spark, make_edge_case_documents()))
    items_df = table(
        spark,
        [(1, generate_text(902, 12)), (2, generate_text(903, 10))],
        BENCHMARK_SCHEMA,
    )

    overlap = compute_benchmark_overlap(docs_df, items_df).collect()
    clean_df = drop_contaminated(docs_df, items_df)

    matches = [
        (row.doc_id, [tuple(span) for span in row.spans], row.item_ids)
        for row in overlap
        if row.n_hit
    ]
    assert len(overlap) == len(make_edge_case_documents())
    assert to_sorted_tuples(matches) == [
        (9006, [(0, 12)], [1]),
        (9006, [(0, 12)], [1]),
        (None, [(0, 10)], [2]),
    ]
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == list(range(9000, 9007))


def test_handles_empty_documents_or_benchmark(spark):
    docs_df = table(spark, [(1, "some text")])
    items_df = table(spark, [(1, "some text")], BENCHMARK_SCHEMA)

    assert compute_benchmark_overlap(docs_df.limit(0), items_df).collect() == []
    assert to_sorted_tuples(
        compute_benchmark_overlap(docs_df, items_df.limit(0)).collect()
    ) == [(1, 2, 0, [], [])]
