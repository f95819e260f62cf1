from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)
from txnrisk.llm.passage_dedup import (
    PARAGRAPH_SEPARATOR,
    UnitSettings,
    remove_duplicate_passages,
)
from txnrisk.llm.queries import substring_dedup

LINES_ONLY = UnitSettings(min_words=1, passage_words=None)


def test_line_dedup_matches_sequential_reference(strained):
    docs = [
        (
            doc_id,
            "\n".join(
                generate_text((doc_id * 7 + i * i) % 23, 6) for i in range(doc_id % 9)
            ),
        )
        for doc_id in range(300)
    ]
    seen, expected = set(), []
    for doc_id, text in docs:
        unique_lines = [
            line
            for line in text.splitlines(True)
            if not (line.strip() in seen or seen.add(line.strip()))
        ]
        expected.append(
            (doc_id, "".join(unique_lines), len(text) - len("".join(unique_lines)))
        )

    actual = remove_duplicate_passages(table(strained, docs), LINES_ONLY).select(
        "doc_id", "text", "n_removed_chars"
    )

    assert to_sorted_tuples(actual.collect()) == to_sorted_tuples(expected)


def test_substring_dedup_removes_duplicate_lines_of_any_length(spark, tmp_path):
    lines = [generate_text(length, length) + "\n" for length in range(1, 26)]
    docs = [
        (
            doc_id,
            "".join(
                f"{doc_id} {i}\n{lines[(doc_id * 7 + i * i) % 25]}" for i in range(6)
            ),
        )
        for doc_id in range(40)
    ]
    table(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    seen, expected = set(), []
    for doc_id, text in docs:
        unique_lines = [
            line
            for line in text.splitlines(True)
            if not (line in seen or seen.add(line))
        ]
        expected.append((doc_id, "".join(unique_lines)))

    actual = substring_dedup(spark, str(tmp_path)).select("doc_id", "text")

    assert to_sorted_tuples(actual.collect()) == to_sorted_tuples(expected)


def test_keeps_top_ranked_paragraph_and_reports_original_offsets(spark):
    rows = [(1, "héad\n\nOne, two\nTHREE!\n\ntail", 9), (2, "one two  three", 5)]
    docs = table(spark, rows, "doc_id long, text string, crawled int")

    actual = (
        remove_duplicate_passages(
            docs, UnitSettings(PARAGRAPH_SEPARATOR, min_words=2), rank="crawled"
        )
        .orderBy("doc_id")
        .collect()
    )

    assert [row.text for row in actual] == ["héad\n\ntail", "one two  three"]
    assert [[tuple(span) for span in row.removed] for row in actual] == [
        [(6, 23, 2)],
        [],
    ]


def test_removes_embedded_passage_from_all_but_first_document(spark):
    passages = [generate_text(500 + i, 50 + i) for i in range(20)]
    docs = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {doc_id} {passages[doc_id % 20]} {doc_id} {generate_text(100 + doc_id, 30)}",
        )
        for doc_id in range(60)
    ]

    actual = remove_duplicate_passages(table(spark, docs)).orderBy("doc_id").collect()

    assert [(row.doc_id, row.text) for row in actual[:20]] == docs[:20]
    for row, (doc_id, text) in zip(actual[20:], docs[20:]):
        ((start, end, source_doc_id),) = row.removed
        assert row.text == text[:start] + text[end:] and source_doc_id in range(
            doc_id % 20, doc_id, 20
        )
        assert text[start:end] in passages[doc_id % 20]
        assert len(text[start:end].split()) >= max(
            40, len(passages[doc_id % 20].split()) - 20
        )


def test_removes_entire_passage_when_its_middle_occurs_in_earlier_document(strained):
    docs, expected = [], []
    for i in range(20):
        words = generate_text(500 + i, 62 + 5 * i).split()
        passage = " ".join(words)
        middle = " ".join(words[6:-6])
        doc_id = 3 * i
        docs += [
            (doc_id, middle),
            (doc_id + 1, f"a{doc_id} {passage} b{doc_id}"),
            (doc_id + 2, f"c{doc_id} {passage} d{doc_id}"),
        ]
        expected += [
            docs[doc_id],
            (doc_id + 1, docs[doc_id + 1][1].replace(middle, "")),
            (doc_id + 2, f"c{doc_id}  d{doc_id}"),
        ]

    actual = remove_duplicate_passages(table(strained, docs)).select("doc_id", "text")

    assert to_sorted_tuples(actual.collect()) == to_sorted_tuples(expected)


def test_single_repeated_word_keeps_only_first_window(spark):
    actual = remove_duplicate_passages(
        table(spark, [(1, " ".join(["spam"] * 500))])
    ).first()

    assert actual.text.split() == ["spam"] * 40


def test_removes_many_nonadjacent_duplicate_lines_from_large_document(spark):
    footer = generate_text(1, 25) + "\n"
    lines = [f"{i} {generate_text(i + 2, 20)}\n" for i in range(30_000)]
    docs = table(spark, [(1, footer), (2, footer.join(lines))])

    actual = remove_duplicate_passages(docs, LINES_ONLY).filter("doc_id = 2").first()

    assert (len(actual.removed), actual.text) == (len(lines) - 1, "".join(lines))


def test_preserves_edge_case_rows_and_extra_columns(spark):
    actual = remove_duplicate_passages(
        with_conflicting_columns(table(spark, make_edge_case_documents()))
    ).collect()

    assert to_sorted_tuples(
        (row.doc_id, row.text) for row in actual
    ) == to_sorted_tuples(make_edge_case_documents())
    assert {(row.n_removed_chars, len(row.removed)) for row in actual} == {(0, 0)}
    assert {(row.digest, row["_work"]) for row in actual} == {("extra", "extra")}


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(table(spark, [])).collect() == []
