"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import language_model, mixing, quality
from txnrisk.llm.decontamination import compute_benchmark_overlap
from txnrisk.llm.documents import read_table
from txnrisk.llm.line_dedup import remove_near_duplicate_lines
from txnrisk.llm.near_dedup import find_near_duplicate_groups
from txnrisk.llm.passage_dedup import remove_duplicate_passages
from txnrisk.llm.pseudonyms import SECRET_KEY_CONF, pseudonymise
from txnrisk.llm.url_filter import ALLOW, BLOCK, RULES_SCHEMA, apply_url_rules
from txnrisk.session import create_small_dataframe
from txnrisk.sources.storage import checkpoint_as_table

# Anyone can reverse pseudonyms generated with this key. Configure your own key before sharing the output.
PUBLIC_DEMO_KEY = "public trial key"

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
FOLDS, HELD_OUT_FOLD = 7, 2


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and passages from each document and report the removed spans."""
    return remove_duplicate_passages(_read_texts(spark, data_dir))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page."""
    rules = create_small_dataframe(
        spark,
        (dict(zip(("verdict", "host", "path"), rule)) for rule in URL_RULES),
        RULES_SCHEMA,
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms."""
    return pseudonymise(
        _read_texts(spark, data_dir), spark.conf.get(SECRET_KEY_CONF, PUBLIC_DEMO_KEY)
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and draw.

    The sample targets half the tokens and flattens the source, language and topic distributions.
    """
    annotated_df = mixing.with_tokens_and_topic(
        read_table(spark, data_dir, "documents")
    )
    return mixing.mix(
        checkpoint_as_table(
            annotated_df.select("doc_id", "source", "lang", "topic", "n_tokens")
        )
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    return remove_near_duplicate_lines(_read_texts(spark, data_dir))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, with a digest of the matched item ids."""
    overlap = compute_benchmark_overlap(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using cutoffs calibrated per language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    metrics_df = checkpoint_as_table(quality.with_quality_metrics(docs).drop("text"))
    result_df = quality.apply_quality_rules(
        metrics_df,
        quality.calibrate_cutoffs(metrics_df, read_table(spark, data_dir, "labels")),
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return result_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a byte-level language model and a word baseline, both trained on six of seven folds."""
    docs = _read_texts(spark, data_dir)
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    ).eqNullSafe(HELD_OUT_FOLD)
    scored_df = language_model.score(
        docs, language_model.train(docs.filter(~is_held_out))
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), *scored_df.columns[1:]
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return find_near_duplicate_groups(_read_texts(spark, data_dir)).drop("document")


_LOWER_ASCII_SQL = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN_SQL = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

URL_VERDICTS_SQL = f"""
    WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
    parts AS (SELECT page_id, regexp_extract(url, '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages),
    urls AS (SELECT page_id, {_LOWER_ASCII_SQL.format("part.host")} AS host, coalesce(part.path, '') AS path FROM parts)
    SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
    FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

BENCHMARK_OVERLAP_SQL = f"""
    WITH docs AS (SELECT doc_id, regexp_extract_all({_LOWER_ASCII_SQL.format("text")}, {_WORD_PATTERN_SQL}) AS words FROM documents),
    items AS (SELECT item_id, regexp_extract_all({_LOWER_ASCII_SQL.format("text")}, {_WORD_PATTERN_SQL}) AS words FROM benchmark),
    windows AS (
        SELECT item_id, unnest([words[i : i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS run
        FROM items WHERE len(words) > 0),
    runs AS (
        SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
            unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
        FROM docs, (SELECT DISTINCT len(run) AS size FROM windows)),
    hits AS (SELECT doc_id, item_id, unnest(range(start, start + len(run))) AS word FROM runs JOIN windows USING (run))
    SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
        n_hit > 0 AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""
