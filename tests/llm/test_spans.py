import random

from pyspark.sql import functions as F

from tests.llm.corpus import table
from txnrisk.llm.spans import total_span_length, merge_spans, remove_spans

SCHEMA = "text string, spans array<struct<start int, end int>>"


def test_remove_spans_matches_per_character_reference(spark):
    rng, rows = random.Random(3), []
    for length in (0, 1, 511, 512, 513, 1024, 3000) * 20:
        text = "".join(rng.choices("ab \n\r\x00\u2028é文😀", k=length))
        offsets = [
            offset
            for offset in (
                0,
                511,
                512,
                513,
                1024,
                length,
                *rng.choices(range(3001), k=6),
            )
            if offset <= length
        ]
        rows.append(
            (
                text,
                [
                    tuple(sorted(rng.choices(offsets, k=2)))
                    for _ in range(rng.randint(0, 3))
                ],
            )
        )
    merged_spans = merge_spans(F.col("spans"))

    actual = (
        table(spark, rows, SCHEMA)
        .select(
            "*",
            remove_spans(F.col("text"), merged_spans),
            total_span_length(merged_spans),
        )
        .collect()
    )

    assert len(actual) == len(rows)
    for text, input_spans, remaining_text, n_removed_chars in actual:
        assert remaining_text == "".join(
            char
            for offset, char in enumerate(text)
            if not any(start <= offset < end for start, end in input_spans)
        )
        assert n_removed_chars == len(text) - len(remaining_text)
