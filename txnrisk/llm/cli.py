"""CLI for the corpus operators: `python -m txnrisk.llm <job> --option value ...`.

Inputs and outputs are Parquet. Jobs write their tables under `--output` and never overwrite an existing table. Cleaning
jobs write a `documents` table with the same columns as their input, so it can be passed directly to the next job.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.command_line import CommandLine
from txnrisk.llm import (
    language_model,
    mixing,
    passage_dedup,
    pseudonyms,
    quality,
    token_counts,
    url_filter,
)
from txnrisk.llm.decontamination import Windows, drop_contaminated
from txnrisk.llm.line_dedup import remove_near_duplicate_lines
from txnrisk.llm.near_dedup import MinHashSettings, drop_near_duplicates

UNITS = {
    "lines": passage_dedup.LINE_SEPARATOR,
    "paragraphs": passage_dedup.PARAGRAPH_SEPARATOR,
}
OPTION_HELP = {
    "benchmark": "the items to keep out of the corpus, with item_id and text",
    "confidence": "the probability with which the limit holds in all strata at once",
    "default": "the verdict on a page that no rule fits",
    "documents": "the documents, with doc_id and text",
    "edits": "the edit log, with doc_id, start, end and replacement",
    "labels": "the judged documents, with doc_id and quality (1 for good, 0 for bad)",
    "max_edits": "how many characters a line may differ from an earlier one and still be removed",
    "max_false_rejection": "the largest share of a stratum's good documents that the rules may reject",
    "min_percent": "how many of 100 shingles must be shared",
    "model": "the output folder of train-language-model",
    "order": "how many bytes of context to count, from 0 to 6",
    "output": "folder for the results",
    "pages": "the pages, with url",
    "rules": "the URL rules, with verdict (allow or block), host and path",
    "seed": "a number that picks the sample",
    "stratum": "the column whose values each get their own cutoffs",
    "targets": 'JSON from column to weights or exponent, such as {"lang": {"en": 3, "de": 1}, "source": 0.5}',
    "token_share": "the share of all tokens to keep",
    "trees": "the trees that count-tokens wrote for these documents",
    "units": "what to compare, besides passages inside them",
    "vocabulary": "a tiktoken rank file on the submitting machine; by default the one in TOKENIZER_DIR",
    "window_words": "how many consecutive words of an item make a quotation",
}
_CHOICES = {"units": UNITS, "default": (url_filter.ALLOW, url_filter.BLOCK)}
_COMMAND_LINE = CommandLine(
    "txnrisk.llm", "Text corpus jobs on Apache Spark.", OPTION_HELP, _CHOICES
)
job, main = _COMMAND_LINE.job, _COMMAND_LINE.main


@job
def filter_urls(
    spark: SparkSession,
    pages: str,
    rules: str,
    output: str,
    default: str = url_filter.ALLOW,
) -> DataFrame:
    """Apply URL rules, write the pages partitioned by verdict, and count pages per verdict and rule."""
    verdicts_df = url_filter.apply_url_rules(
        spark.read.parquet(pages), spark.read.parquet(rules), default
    )
    return (
        _write_and_reload(verdicts_df, f"{output}/pages", "verdict")
        .groupBy("verdict", "rule")
        .count()
        .orderBy(F.desc("count"))
    )


@job
def filter_quality(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    stratum: str = quality.RiskSettings.stratum,
    max_false_rejection: float = quality.RiskSettings.max_false_rejection,
    confidence: float = quality.RiskSettings.confidence,
) -> DataFrame:
    """Drop low-quality documents and write each stratum's cutoffs with their calibration statistics."""
    docs_df = spark.read.parquet(documents)
    settings = quality.RiskSettings(max_false_rejection, confidence, stratum)
    metrics_df = quality.with_quality_metrics(docs_df)
    cutoffs_df = _write_and_reload(
        quality.calibrate_cutoffs(metrics_df, spark.read.parquet(labels), settings),
        f"{output}/cutoffs",
    )
    return _write_cleaned_corpus(
        docs_df,
        quality.apply_quality_rules(metrics_df, cutoffs_df, settings).filter("kept"),
        output,
    )


@job
def dedup_lines(
    spark: SparkSession, documents: str, output: str, max_edits: int = 1
) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line."""
    docs_df = spark.read.parquet(documents)
    return _write_cleaned_corpus(
        docs_df, remove_near_duplicate_lines(docs_df, max_edits), output
    )


@job
def dedup_passages(
    spark: SparkSession, documents: str, output: str, units: str = "lines"
) -> DataFrame:
    """Deduplicate lines or paragraphs, and passages within them, keeping the first occurrence."""
    docs_df = spark.read.parquet(documents)
    return _write_cleaned_corpus(
        docs_df,
        passage_dedup.remove_duplicate_passages(
            docs_df, passage_dedup.UnitSettings(UNITS[units])
        ),
        output,
    )


@job
def dedup_documents(
    spark: SparkSession,
    documents: str,
    output: str,
    min_percent: int = MinHashSettings.min_percent,
) -> DataFrame:
    """Deduplicate documents with MinHash, keeping one per cluster of near duplicates."""
    docs_df = spark.read.parquet(documents)
    return _write_cleaned_corpus(
        docs_df,
        drop_near_duplicates(docs_df, MinHashSettings(min_percent=min_percent)),
        output,
    )


@job
def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    window_words: int = Windows.window_words,
) -> DataFrame:
    """Drop documents that have word n-gram overlap with a benchmark item."""
    docs_df = spark.read.parquet(documents)
    return _write_cleaned_corpus(
        docs_df,
        drop_contaminated(
            docs_df, spark.read.parquet(benchmark), Windows(window_words)
        ),
        output,
    )


@job
def pseudonymise(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Pseudonymise PII using the secret key configured in spark.txnrisk.pseudonymSecret."""
    secret_key = spark.conf.get(pseudonyms.SECRET_KEY_CONF, None)
    if not secret_key:
        raise SystemExit(f"Set {pseudonyms.SECRET_KEY_CONF} to your secret key")
    docs_df = spark.read.parquet(documents)
    return _write_cleaned_corpus(
        docs_df, pseudonyms.pseudonymise(docs_df, secret_key), output
    )


@job
def train_language_model(
    spark: SparkSession, documents: str, output: str, order: int = language_model.ORDER
) -> DataFrame:
    """Train a byte-level language model on trusted documents, for scoring other documents."""
    model = language_model.train(spark.read.parquet(documents), order)
    model.save(output)
    return model.counts.agg(F.count("*").alias("entries"))


@job
def score(spark: SparkSession, documents: str, model: str, output: str) -> DataFrame:
    """Write each document's probability under a saved language model."""
    scores_df = language_model.score(
        spark.read.parquet(documents), language_model.LanguageModel.load(spark, model)
    )
    return (
        _write_and_reload(scores_df, f"{output}/scores")
        .select("bits_per_byte")
        .summary()
    )


@job
def count_tokens(
    spark: SparkSession, documents: str, output: str, vocabulary: str = ""
) -> DataFrame:
    """Write each document's token count and the token tree used to update it incrementally after edits."""
    trees_df = token_counts.build_token_trees(
        spark.read.parquet(documents), token_counts.Tokenizer(vocabulary)
    )
    return _write_and_reload(trees_df, f"{output}/trees").agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )


@job
def apply_edits(
    spark: SparkSession,
    documents: str,
    trees: str,
    edits: str,
    output: str,
    vocabulary: str = "",
) -> DataFrame:
    """Write the edited documents with updated token counts and trees, re-encoding only the affected text."""
    docs_df = token_counts.with_edit_log(
        spark.read.parquet(documents), spark.read.parquet(edits)
    )
    edited_df = token_counts.apply_edits(
        docs_df, spark.read.parquet(trees), token_counts.Tokenizer(vocabulary)
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("n_edits", "n_encoded_chars", "n_tokens", "n_tokens_edited")
    )
    return _write_and_reload(edited_df, f"{output}/edited").agg(*sum_exprs)


@job
def mix(
    spark: SparkSession,
    documents: str,
    output: str,
    targets: str = json.dumps(mixing.MixtureSettings().targets),
    token_share: float = mixing.MixtureSettings.token_share,
    seed: int = mixing.MixtureSettings.seed,
) -> DataFrame:
    """Sample documents to a target mixture. If missing, n_tokens falls back to a word count and topic to a heuristic."""
    docs_df = spark.read.parquet(documents)
    enriched_df = mixing.with_tokens_and_topic(docs_df, keep_given=True)
    mixture_df = mixing.mix(
        enriched_df, mixing.MixtureSettings(json.loads(targets), token_share, seed)
    )
    return _write_cleaned_corpus(docs_df, mixture_df.filter("selected"), output)


def _write_and_reload(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_cleaned_corpus(
    input_df: DataFrame, cleaned_df: DataFrame, output: str
) -> DataFrame:
    """Write `cleaned_df` with the input's columns, recomputing `n_chars`, and return corpus sizes before and after."""
    with_lengths_df = cleaned_df.withColumn("n_chars", F.length("text").cast("long"))
    output_df = _write_and_reload(
        with_lengths_df.select([f"`{name}`" for name in input_df.columns]),
        f"{output}/documents",
    )
    size_exprs = F.count("*").alias("documents"), F.sum(F.length("text")).alias(
        "characters"
    )
    return input_df.select(F.lit("before").alias("corpus"), *size_exprs).union(
        output_df.select(F.lit("after"), *size_exprs)
    )
