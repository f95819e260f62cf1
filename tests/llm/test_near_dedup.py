import itertools
import random

import pytest

from tests.llm.corpus import (
    to_ascii_lowercase,
    make_edge_case_documents,
    generate_text,
    split_on_whitespace,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)
from txnrisk.llm import near_dedup
from txnrisk.llm.documents import read_table
from txnrisk.llm.near_dedup import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from txnrisk.llm.queries import minhash_dedup


def _brute_force_groups(docs: list[tuple[int, str | None]]) -> list[tuple]:
    shingles = {}
    for doc_id, text in docs:
        words = split_on_whitespace(to_ascii_lowercase(text))
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        } - {()}
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in itertools.combinations(shingles, 2):
        n_shared = len(shingles[left_id] & shingles[right_id])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingles[left_id]) + len(shingles[right_id]) - n_shared
        ):
            min_id, max_id = sorted((group_ids[left_id], group_ids[right_id]))
            group_ids = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, _ in docs
    ]


def _make_near_duplicate_documents() -> list[tuple[int, str | None]]:
    """Build a large group straddling the similarity threshold, a long transitive chain, duplicates and short texts."""
    rng = random.Random(6)
    base_words = generate_text(1, 150).split()
    chain_words = generate_text(2, 600).split()
    texts = [" ".join(base_words)] * 50 + [
        " ".join(chain_words[start : start + 150]) for start in range(0, 450, 15)
    ]
    for variant in range(120):
        changed_positions = rng.sample(range(150), rng.randint(1, 7))
        texts.append(
            " ".join(
                f"w{variant}" if i in changed_positions else word
                for i, word in enumerate(base_words)
            )
        )
        texts += [texts[-1] + " end"] * (variant % 3 == 0)
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "Two words",
        "two\nWORDS ",
        "words two",
        "É",
        "é",
        "",
        "",
        None,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -20))


@pytest.mark.parametrize(("session", "block"), [("spark", 1000), ("strained", 12)])
def test_groups_match_brute_force(request, session, block):
    docs = _make_near_duplicate_documents()

    result_df = find_near_duplicate_groups(
        table(request.getfixturevalue(session), docs),
        MinHashSettings(block_documents=block),
    )

    assert to_sorted_tuples(result_df.drop("document").collect()) == to_sorted_tuples(
        _brute_force_groups(docs)
    )


@pytest.mark.parametrize("bare_template", [False, True])
def test_groups_templated_pages_without_all_pairs_comparison(
    spark, monkeypatch, bare_template
):
    template = generate_text(1, 100)
    texts = [
        f"{template} {generate_text(10 + page, 20 if page % 9 == 0 else 40)}"
        for page in range(300)
    ]
    texts += [f"{text} and more" for text in texts[:8]] + [template] * bare_template
    docs = list(enumerate(texts))
    connect_tiles = near_dedup._connect_tiles
    input_counts = []

    def connect_tiles_spy(members, settings):
        input_counts.append(members.count())
        return connect_tiles(members, settings)

    monkeypatch.setattr(near_dedup, "_connect_tiles", connect_tiles_spy)
    result_df = find_near_duplicate_groups(
        table(spark, docs), MinHashSettings(block_documents=20)
    )

    assert to_sorted_tuples(result_df.drop("document").collect()) == to_sorted_tuples(
        _brute_force_groups(docs)
    )
    _, cross_block_count = input_counts
    assert cross_block_count < 2 * len(docs)


def test_finds_only_match_of_templated_text_in_another_large_group(spark):
    template = generate_text(1, 130)
    texts = [f"{template} {generate_text(10 + page, 30)}" for page in range(50)]
    for seed in range(100, 104):
        words = generate_text(seed, 400).split()
        texts += [
            " ".join([*words[:i], "changed", *words[i + 1 :]])
            for i in range(20, 380, 6)
        ]
        # With the template appended, the text is a near duplicate of the original, but not of any variant or page.
        texts += [" ".join(words), " ".join([*words, template])]
    docs = list(enumerate(texts))

    result_df = find_near_duplicate_groups(
        table(spark, docs), MinHashSettings(block_documents=12)
    )

    assert to_sorted_tuples(result_df.drop("document").collect()) == to_sorted_tuples(
        _brute_force_groups(docs)
    )


def test_minhash_query_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()

    assert to_sorted_tuples(
        minhash_dedup(spark, sample_dir).collect()
    ) == to_sorted_tuples(_brute_force_groups(docs))


def test_deduplicates_edge_case_rows_and_prefers_non_null_ids(spark):
    longest_text = max((text or "" for _, text in make_edge_case_documents()), key=len)
    docs_df = with_conflicting_columns(
        table(spark, [*make_edge_case_documents(), (None, longest_text + " more")])
    )

    result_df = drop_near_duplicates(docs_df)

    assert result_df.columns == docs_df.columns
    assert to_sorted_tuples(
        result_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(set(make_edge_case_documents()))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(table(spark, [])).collect() == []
