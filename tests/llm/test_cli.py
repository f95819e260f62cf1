import itertools

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, table, to_sorted_tuples
from txnrisk import command_line
from txnrisk.llm import cli, language_model
from txnrisk.llm.pseudonyms import SECRET_KEY_CONF, pseudonymise
from txnrisk.llm.token_counts import Tokenizer
from txnrisk.llm.url_filter import RULES_SCHEMA

# The email address is synthetic.
TEXTS = {
    1: f"{generate_text(1, 90)}\nAll rights reserved, page 1",
    2: f"{generate_text(2, 90)} ada@example.com\nAll rights reserved, page 2",
    3: f"{generate_text(1, 90)}\nThe end",
    4: "Too short",
}


@pytest.fixture
def stored(spark, tmp_path):
    counter = itertools.count()

    def write_input(rows: list[tuple], schema: str) -> str:
        path = str(tmp_path / f"input{next(counter)}")
        table(spark, rows, schema).write.parquet(path)
        return path

    return write_input


@pytest.fixture
def documents(stored) -> str:
    rows = [
        (doc_id, text, "en" if doc_id < 3 else "de", len(text))
        for doc_id, text in TEXTS.items()
    ]
    return stored(rows, "doc_id long, text string, lang string, n_chars long")


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)

    def run_job(job: str, **options: object) -> str:
        output_dir = str(tmp_path / job)
        args = (
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        )
        cli.main([job, f"--output={output_dir}", *args])
        return output_dir

    return run_job


def _read_texts(spark, output_dir: str) -> dict[int, str]:
    df = spark.read.parquet(f"{output_dir}/documents")
    assert df.columns == ["doc_id", "text", "lang", "n_chars"]
    assert df.filter(F.col("n_chars") != F.length("text")).isEmpty()
    return dict(df.select("doc_id", "text").collect())


@pytest.mark.parametrize(
    ("job", "changed", "dropped"),
    [
        ("dedup-lines", {2: TEXTS[2].split("\n")[0], 3: "The end"}, None),
        ("dedup-passages", {3: "The end"}, None),
        ("dedup-documents", {}, 3),
    ],
)
def test_dedup_jobs_write_valid_input_for_downstream_jobs(
    spark, run, documents, job, changed, dropped
):
    expected = {
        doc_id: text for doc_id, text in (TEXTS | changed).items() if doc_id != dropped
    }

    assert _read_texts(spark, run(job, documents=documents)) == expected


def test_filter_jobs_can_be_chained(spark, run, stored, documents):
    filtered_dir = run(
        "filter-quality",
        documents=documents,
        labels=stored([(1, 1)], "doc_id long, quality int"),
    )
    benchmark_path = stored([(7, generate_text(2, 12))], "item_id long, text string")

    decontaminated_dir = run(
        "decontaminate", documents=f"{filtered_dir}/documents", benchmark=benchmark_path
    )

    assert spark.read.parquet(f"{filtered_dir}/cutoffs").first().good == 1
    assert _read_texts(spark, decontaminated_dir) == {1: TEXTS[1], 3: TEXTS[3]}


def test_filter_urls_partitions_output_by_verdict(spark, run, stored):
    pages_path = stored(
        [(1, "https://a.example.com/x"), (2, "https://example.org/")],
        "page_id long, url string",
    )
    rules_path = stored([("allow", "example.com", "/")], RULES_SCHEMA)

    output_dir = run("filter-urls", pages=pages_path, rules=rules_path, default="block")

    assert [
        row.page_id
        for row in spark.read.parquet(f"{output_dir}/pages/verdict=allow").collect()
    ] == [1]
    assert [
        row.page_id
        for row in spark.read.parquet(f"{output_dir}/pages/verdict=block").collect()
    ] == [2]


def test_pseudonymise_requires_key_and_does_not_overwrite_output(
    spark, run, documents, request
):
    with pytest.raises(SystemExit, match=SECRET_KEY_CONF):
        run("pseudonymise", documents=documents)
    spark.conf.set(SECRET_KEY_CONF, "made up for the test")
    request.addfinalizer(lambda: spark.conf.unset(SECRET_KEY_CONF))

    pseudonymised_texts = _read_texts(spark, run("pseudonymise", documents=documents))

    restored_df = pseudonymise(
        table(spark, pseudonymised_texts.items()), "made up for the test", reverse=True
    )
    assert (
        pseudonymised_texts
        != TEXTS
        == dict(restored_df.select("doc_id", "text").collect())
    )
    with pytest.raises(AnalysisException, match="already exists"):
        run("pseudonymise", documents=documents)


def test_saved_model_scores_match_newly_trained_model(spark, run, documents):
    model_path = run("train-language-model", documents=documents, order=1)

    scores_df = spark.read.parquet(
        f"{run('score', documents=documents, model=model_path)}/scores"
    )

    docs_df = spark.read.parquet(documents)
    expected_df = language_model.score(docs_df, language_model.train(docs_df, order=1))
    expected = pytest.approx(dict(expected_df.select("doc_id", "score").collect()))
    assert dict(scores_df.select("doc_id", "score").collect()) == expected


def test_apply_edits_to_saved_trees_ignores_duplicate_and_unmatched_edits(
    spark, run, stored, documents
):
    trees = f"{run('count-tokens', documents=documents)}/trees"
    edit_log = [
        (4, 0, 3, "Much too"),
        (4, 9, 9, "!"),
        (4, 9, 9, "!"),
        (None, 0, 1, "x"),
        (99, 0, 1, "x"),
    ]
    edits = stored(edit_log, "doc_id long, start int, end int, replacement string")

    edited_df = spark.read.parquet(
        f"{run('apply-edits', documents=documents, trees=trees, edits=edits)}/edited"
    )

    tokenizer = Tokenizer()
    texts = TEXTS | {4: "Much too short!"}
    expected = [
        (doc_id, sum(tokenizer.segments(text)[1]), 2 * (doc_id == 4))
        for doc_id, text in texts.items()
    ]
    assert to_sorted_tuples(
        edited_df.select("doc_id", "n_tokens_edited", "n_edits").collect()
    ) == to_sorted_tuples(expected)


def test_mix_uses_existing_topic_column(spark, run, stored):
    rows = [
        (doc_id, generate_text(doc_id, 10), "law" if doc_id % 2 else "sport")
        for doc_id in range(40)
    ]
    documents = stored(rows, "doc_id long, text string, topic string")

    output_dir = run(
        "mix", documents=documents, targets='{"topic": {"law": 1}}', token_share=0.5
    )

    assert to_sorted_tuples(
        spark.read.parquet(f"{output_dir}/documents").collect()
    ) == to_sorted_tuples(rows[1::2])
