import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)
from txnrisk.llm.documents import document_key
from txnrisk.llm.token_counts import (
    PRE_TOKEN_PATTERN,
    VOCABULARY_FILE,
    Tokenizer,
    apply_edits,
    build_token_trees,
)

SCHEMA = "doc_id long, text string, edits array<struct<start int, end int, replacement string>>"
TEXT_FRAGMENTS = (
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1f",
    "\u00a0",
    "'s",
    "'",
    "ll",
    "word",
    "é",
    "文",
    "12",
    "!?",
    "<|endoftext|>",
)


@pytest.fixture(scope="module")
def whole_count():
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "whole", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


def test_incremental_counts_match_full_encoding_after_successive_edits(
    spark, whole_count
):
    rng = random.Random(4)
    tokenizer = Tokenizer(segment_chars=5)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=i % 70)) for i in range(1500)]
    trees = build_token_trees(table(spark, enumerate(texts)), tokenizer)
    for _ in range(2):
        rows, expected = [], []
        for doc_id, text in enumerate(texts):
            offsets = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randint(1, 4)))
            replacements = (
                "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice((0, 1, 2, 30))))
                for _ in offsets
            )
            edits = list(zip(offsets[::2], offsets[1::2], replacements))
            for start, end, replacement in reversed(edits):
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
            rows.append((doc_id, text, edits))
            expected.append(
                (doc_id, whole_count(text), whole_count(texts[doc_id]), texts[doc_id])
            )

        edited = apply_edits(table(spark, rows, SCHEMA), trees, tokenizer)

        actual = edited.select(
            "doc_id", "n_tokens", "n_tokens_edited", "edited_text"
        ).collect()
        assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
        trees = edited.withColumnRenamed("edited_text", "text").select(
            document_key(), "tree"
        )


def test_encodes_only_edited_segments_and_skips_invalid_edits(spark, whole_count):
    text = generate_text(1, 20_000)
    tokenizer = Tokenizer()
    edits = [
        (50_000, 50_010, None),
        (50_005, 50_020, "overlaps"),
        (-1, 2, "x"),
        (9, 10**7, "x"),
        (None, 3, "x"),
        None,
    ]
    docs = table(spark, [(1, text, edits)], SCHEMA)

    actual = apply_edits(docs, build_token_trees(docs, tokenizer), tokenizer).first()

    assert actual.edited_text == text[:50_000] + text[50_010:]
    assert (actual.n_edits, actual.n_tokens_edited) == (
        1,
        whole_count(actual.edited_text),
    )
    assert actual.n_encoded_chars < 600


def test_handles_edge_case_rows_and_empty_input(spark, whole_count):
    rows = [
        (*doc, edits)
        for doc in make_edge_case_documents()
        for edits in (None, [], [(0, 0, "new ")])
    ]
    docs = with_conflicting_columns(table(spark, rows, SCHEMA))
    tokenizer = Tokenizer()

    actual = apply_edits(docs, build_token_trees(docs, tokenizer), tokenizer).select(
        "doc_id", "n_tokens_edited"
    )

    expected = [
        (doc_id, whole_count("new " * bool(edits) + (text or "")))
        for doc_id, text, edits in rows
    ]
    assert to_sorted_tuples(actual.collect()) == to_sorted_tuples(expected)
    assert (
        apply_edits(
            docs.limit(0), build_token_trees(docs.limit(0), tokenizer), tokenizer
        ).collect()
        == []
    )


def test_very_long_segments_are_counted_exactly(whole_count):
    long_segment = "".join(random.Random(1).choices(TEXT_FRAGMENTS[5:], k=60_000))

    assert sum(Tokenizer().segments(long_segment)[1]) == whole_count(long_segment)
    assert (
        sum(Tokenizer().segments("x" + " " * 2_000_000 + "y")[1])
        == whole_count("x y") + 1_999_999
    )


def test_stale_token_tree_raises_error(spark):
    docs = table(spark, [(1, "old text", [(0, 0, "x")])], SCHEMA)
    tokenizer = Tokenizer()

    with pytest.raises(Exception, match="no token tree"):
        apply_edits(
            docs.withColumn("text", F.lit("new text")),
            build_token_trees(docs, tokenizer),
            tokenizer,
        ).collect()
