import zlib

import pytest

from tests.compare import assert_same_rows, run_sql
from txnrisk.llm import queries
from txnrisk.llm.documents import read_table


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_filter, queries.URL_VERDICTS_SQL),
        (queries.decontamination, queries.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["url_filter", "decontamination"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    assert_same_rows(query(spark, sample_dir), run_sql(sql, sample_dir))


@pytest.mark.parametrize(
    ("query", "affected"),
    [
        (queries.substring_dedup, "n_removed_chars"),
        (queries.pii_pseudonyms, "n_pseudonyms"),
        (queries.source_mixing, "selected"),
        (queries.line_dedup, "removed_lines"),
        (queries.quality_rules, "failed_rules"),
    ],
)
def test_query_returns_all_documents_and_affects_subset(
    spark, sample_dir, query, affected
):
    rows = query(spark, sample_dir).collect()

    assert (
        len({row.doc_id for row in rows})
        == len(rows)
        == read_table(spark, sample_dir, "documents").count()
    )
    assert 0 < sum(bool(row[affected]) for row in rows) < len(rows)


def test_language_model_trains_on_all_but_held_out_fold(spark, sample_dir):
    rows = queries.lm_scoring(spark, sample_dir).collect()

    training_rows = [row for row in rows if not row.held_out]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in training_rows)
    }
    assert all(row.n_known == row.n_tokens for row in training_rows)
