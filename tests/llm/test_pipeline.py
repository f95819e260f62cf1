import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from txnrisk.llm.documents import COLUMNS, read_table
from txnrisk.sources.storage import checkpoint_as_table

FOOTER = "All rights reserved, page 1"


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write a corpus with clean documents (0-399), low-quality ones (400-439) and one per later filter (500-502)."""
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = [(doc_id, f"{generate_text(doc_id, 90)}\n{FOOTER}") for doc_id in range(400)]
    docs += [
        (doc_id, generate_text(doc_id, 90).replace(" ", "### "))
        for doc_id in range(400, 440)
    ]
    docs += [
        (500, f"{generate_text(7, 90)}\n{FOOTER}2"),
        (501, f"{generate_text(8, 90)} and more"),
        (502, f"Quote: {generate_text(700, 60)}"),
    ]
    documents = table(spark, docs + make_edge_case_documents()).withColumns(
        {
            "lang": F.lit("en"),
            "source": F.when(F.col("doc_id") % 3 > 0, "web"),
            "n_chars": F.lit(None).cast("long"),
        }
    )
    labels = table(
        spark,
        [(doc_id, int(doc_id < 400)) for doc_id in range(420)],
        "doc_id long, quality int",
    )
    benchmark = table(spark, [(1, generate_text(700, 15))], "item_id long, text string")
    for name, df in {
        "documents": with_conflicting_columns(documents),
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, corpus_dir):
    docs, dropped_ids = read_table(spark, corpus_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, checkpoint_as_table(stage(spark, docs, corpus_dir))
        dropped_ids[name] = sorted(
            row.doc_id
            for row in input_docs.select("doc_id")
            .exceptAll(docs.select("doc_id"))
            .collect()
        )
        assert tuple(docs.columns) == COLUMNS
    sample = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)

    assert dropped_ids == {
        "quality_rules": [*range(400, 440), *range(9000, 9005)],
        "line_dedup": [500],
        "minhash_dedup": [501, 9006],
        "decontamination": [502],
    }
    assert [
        row.doc_id for row in docs.filter(F.col("text").contains(FOOTER)).collect()
    ] == [0]
    assert docs.filter(~F.col("n_chars").eqNullSafe(F.length("text"))).isEmpty()
    assert 0 < sample.count() < docs.count()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, corpus_dir, stage):
    assert (
        stage(
            spark, read_table(spark, corpus_dir, "documents").limit(0), corpus_dir
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("stage", "staying"),
    list(zip(dict(corpus_pipeline.STAGES).values(), (0, 2, 1, 2, 0))),
)
def test_stage_handles_duplicate_all_null_rows(spark, corpus_dir, stage, staying):
    null_docs = table(
        spark,
        [(None,) * 5] * 2,
        "doc_id long, text string, lang string, source string, n_chars long",
    )

    assert (
        stage(spark, with_conflicting_columns(null_docs), corpus_dir).count() == staying
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus_dir, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage(name: str, condition: str) -> tuple:
        return name, lambda _, docs, __: started_stages.append(name) or docs.filter(
            condition
        )

    first_stage = make_stage("first", "doc_id < 3")
    failing_stage = make_stage("second", "assert_true(doc_id < 0, 'stopped') IS NULL")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage, failing_stage])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, make_stage("second", "doc_id > 0")]
    )

    resumed = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))

    assert started_stages == ["first", "second", "second"]
    assert sorted(row.doc_id for row in resumed.collect()) == [1, 2]


def test_end_to_end_run_returns_deduplicated_sample(spark, small_sample_dir):
    sample = corpus_pipeline.run(spark, small_sample_dir).collect()

    assert 40 < len({row.text for row in sample}) == len(sample) < 140
