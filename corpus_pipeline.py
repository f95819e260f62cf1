"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the `labels` and `benchmark`
tables. It selects and returns the five document columns, dropping any other input column regardless of its name.
Every stage returns empty output for empty input, and none has a limit on text length.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import mixing, quality
from txnrisk.llm.decontamination import drop_contaminated
from txnrisk.llm.documents import COLUMNS, read_table, shuffle_cleanup
from txnrisk.llm.line_dedup import remove_near_duplicate_lines
from txnrisk.llm.near_dedup import drop_near_duplicates
from txnrisk.sources.storage import glob_paths, new_shared_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the calibrated quality rules, including null, empty and very short texts."""
    metrics_df = quality.with_quality_metrics(docs.select(*COLUMNS))
    cutoffs = quality.calibrate_cutoffs(metrics_df, read_table(spark, sf_dir, "labels"))
    return (
        quality.apply_quality_rules(metrics_df, cutoffs).filter("kept").select(*COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line and recompute `n_chars`.

    Documents with every line removed are dropped. Null or blank texts have no lines to remove and are kept.
    """
    deduped_df = remove_near_duplicate_lines(docs.select(*COLUMNS))
    all_removed = (F.col("n_lines") > 0) & (F.size("removed_lines") == F.col("n_lines"))
    return (
        deduped_df.filter(~all_removed)
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the lowest ID in each near-duplicate group. Texts with no words are kept."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a shorter item in full.

    Texts with no words are kept.
    """
    return drop_contaminated(
        docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target proportions, adding `topic`, `n_tokens` and `probability`.

    A null source or language is treated as its own category.
    """
    mixed_df = mixing.mix(mixing.with_tokens_and_topic(docs.select(*COLUMNS)))
    return mixed_df.filter("selected").select(
        *COLUMNS, "topic", "n_tokens", "probability"
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", sample_mixture),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir`, checkpointing each stage's output as Parquet.

    Output is written to `work_dir`, which defaults to a new directory in shared storage. Passing the directory of an
    interrupted run reuses its completed stages, so use a different directory for different input. Existing output is
    never overwritten.
    """
    docs = read_table(spark, sf_dir, "documents")
    work_dir = work_dir or new_shared_path(spark, "corpus")
    with shuffle_cleanup(spark):
        for name, stage in STAGES:
            markers = glob_paths(spark, f"{work_dir}/{name}/*/_SUCCESS")
            path = (
                min(markers).removesuffix("/_SUCCESS")
                if markers
                else f"{work_dir}/{name}/{uuid.uuid4().hex}"
            )
            if not markers:
                stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
