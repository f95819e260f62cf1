import random

import duckdb
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)
from txnrisk.llm.line_dedup import remove_near_duplicate_lines


def _generate_mutated_lines(count: int) -> list[str]:
    rng = random.Random(3)
    base_lines = [
        "".join(rng.choices("aab c", k=rng.randint(2, 45))) for _ in range(40)
    ]
    lines = []
    for line in rng.choices(base_lines, [20] + [1] * 39, k=count):
        for _ in range(rng.randrange(5)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", "a", "x", "y"])
                + line[pos + rng.randrange(2) :]
            )
        lines.append(line)
    return lines


@pytest.mark.parametrize("edits", [1, 2])
def test_removed_lines_match_brute_force(strained, edits):
    lines = _generate_mutated_lines(900)
    with duckdb.connect() as conn:
        conn.register(
            "lines",
            pa.table(
                {"n": range(len(lines)), "line": [line.strip() for line in lines]}
            ),
        )
        expected = conn.sql(
            f"""
            SELECT DISTINCT b.n FROM lines a JOIN lines b ON a.n < b.n WHERE b.line <> '' AND (a.line = b.line
                OR least(length(a.line), length(b.line)) >= 6 AND levenshtein(a.line, b.line) <= {edits})"""
        ).fetchall()
    docs = [
        (i, "\n".join(lines[6 * i : 6 * i + 6]).replace("b", "ß").replace("y", "😀"))
        for i in range(150)
    ]

    rows = remove_near_duplicate_lines(
        table(strained, docs), max_edits=edits, min_length=6
    ).collect()

    assert sorted(
        (6 * row.doc_id + line_idx,) for row in rows for line_idx in row.removed_lines
    ) == sorted(expected)
    assert sum(row.n_near_lines for row in rows) > 100


def test_removes_and_counts_exact_and_near_duplicate_lines(spark):
    docs = [
        (2, " Page 1 of 20\r\n\nNo.\nNo!\nPage 11 of 20\nPage 11 of 2\nNo."),
        (1, "Page 1 of 20\n\nbody"),
    ]

    result_df = remove_near_duplicate_lines(table(spark, docs))

    assert to_sorted_tuples(
        result_df.select(
            "text", "n_lines", "n_exact_lines", "n_near_lines", "removed_lines"
        ).collect()
    ) == [
        ("Page 1 of 20\n\nbody", 2, 0, 0, []),
        ("\nNo.\nNo!", 6, 2, 2, [0, 4, 5, 6]),
    ]


def test_keeps_edge_case_rows_and_removes_long_near_duplicate_line(spark):
    line = generate_text(5, 20_000)
    unchanged = [*make_edge_case_documents(), (1, line)]
    docs_df = with_conflicting_columns(
        table(spark, [*unchanged, (2, line[:70_001] + line[70_002:])])
    )

    rows = remove_near_duplicate_lines(docs_df).collect()

    assert to_sorted_tuples((row.doc_id, row.text) for row in rows) == to_sorted_tuples(
        [*unchanged, (2, "")]
    )
    assert {
        (row.n_lines, len(row.removed_lines))
        for row in rows
        if not (row.text or "").strip()
    } == {(0, 0), (1, 1)}
    assert {(row.line, row.document) for row in rows} == {("extra", "extra")}


def test_terminates_on_long_runs_of_one_character(spark):
    result_df = remove_near_duplicate_lines(
        table(spark, [(1, "=" * 100_000), (2, "=" * 100_001), (3, "=" * 100_003)])
    )

    assert dict(result_df.select("doc_id", "n_near_lines").collect()) == {
        1: 0,
        2: 1,
        3: 0,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_near_duplicate_lines(table(spark, [])).collect() == []
