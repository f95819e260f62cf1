"""Text scoring with a byte-level prediction by partial matching (PPM) model and a word unigram baseline.

The model is a trie of byte contexts with the count of each byte that followed them in training. A byte is predicted in
its longest context. If it is unseen there, the model escapes to the next shorter context with probability
`distinct / (total + distinct)` (method C of Moffat, 1990), and excludes the bytes that the longer context has ruled
out. After the empty context, it falls back to a uniform distribution over the remaining bytes.

The trie and the vocabulary share one unpruned table that grows with the corpus. Its most frequent entries are broadcast
in the UDF closure and score most of each text during the scan; all other entries are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from txnrisk.llm.documents import shuffle_cleanup
from txnrisk.llm.text import (
    Words,
    iter_chunks,
    to_list_array,
    group_offsets,
    make_text_udf,
)
from txnrisk.operators.skew import Lookup
from txnrisk.sources.sinks import read_json, write_json
from txnrisk.sources.storage import checkpoint_as_table

ORDER = 4
MAX_BROADCAST_ENTRIES = 500_000

# This byte never occurs in UTF-8. It pads the context before a text, and is predicted once as the end-of-text marker.
_BOUNDARY = b"\xff"
_END_TOKEN = -1
_MAX_COUNTER_ENTRIES = 1_000_000
_TOTAL_COLUMNS = ("n_known", "base_score", "score")


@dataclass(frozen=True)
class LanguageModel:
    """The `count` per `key`. Negative keys are token hashes; the others pack `order` context bytes and the next byte."""

    counts: DataFrame
    order: int

    def save(self, path: str) -> None:
        """Save the model to a new directory. The order is written last, so an interrupted save cannot be loaded."""
        self.counts.write.parquet(f"{path}/counts")
        write_json(
            self.counts.sparkSession, {"order": self.order}, f"{path}/settings.json"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        return cls(
            spark.read.parquet(f"{path}/counts"),
            read_json(spark, f"{path}/settings.json")["order"],
        )


def train(docs: DataFrame, order: int = ORDER) -> LanguageModel:
    """Count the tokens and byte n-grams in `text`, with A-Z lowercased.

    Null is treated as empty text, and duplicate rows are counted each time.
    """
    if not 0 <= order <= 6:
        raise ValueError(
            "The order must be from 0 to 6, so that a context and its next byte fit a 64-bit key"
        )

    def merge_counts(count_tables: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(count_tables)
            .group_by("key", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return totals.rename_columns({"count_sum": "count"})

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_tables = []
        for texts in (
            chunk for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            for keys, _ in _extract_event_keys(texts, order):
                count_tables.append(
                    pa.table(
                        list(np.unique(keys, return_counts=True)), ["key", "count"]
                    )
                )
            if sum(map(len, count_tables)) > 2 * _MAX_COUNTER_ENTRIES:
                count_tables = [merge_counts(count_tables)]
                if len(count_tables[0]) > _MAX_COUNTER_ENTRIES:
                    yield from count_tables.pop().to_batches()
        if count_tables:
            yield from merge_counts(count_tables).to_batches()

    partial_counts = docs.select("text").mapInArrow(count_keys, "key long, count long")
    with shuffle_cleanup(docs.sparkSession):
        return LanguageModel(
            checkpoint_as_table(
                partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
            ),
            order,
        )


def score(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Return each row's `doc_id`, `score` (the log10 probability of its bytes and end marker) and `bits_per_byte`.

    Tokens are whitespace-delimited words plus one end token. `n_known` of the `n_tokens` were seen among the
    `train_tokens`, and `base_score` is the tokens' log10 probability under a unigram model with add-one smoothing. Null
    is treated as empty text, and duplicate rows each get the same result. An untrained model gives all bytes equal
    probability. `max_broadcast_entries` affects only the query plan.
    """
    is_token = F.col("key") < 0
    train_tokens, vocab_size = (
        model.counts.where(is_token)
        .agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*"))
        .first()
    )

    def build_score_table(entries: DataFrame, ngrams: DataFrame) -> DataFrame:
        unigram_score = F.log10((F.col("count") + 1) / (train_tokens + vocab_size + 1))
        words = entries.where(is_token).withColumns(
            {"n_known": F.signum("count"), "base_score": unigram_score}
        )
        return (
            words.unionByName(ngrams, allowMissingColumns=True)
            .fillna(0)
            .select(*entries.columns, *_TOTAL_COLUMNS)
        )

    with shuffle_cleanup(docs.sparkSession):
        seen_ngrams = _with_context_sums(model.counts.where(~is_token)).withColumn(
            "score", _byte_log_probability(F.lit(None))
        )
        broadcast_df = build_score_table(model.counts, seen_ngrams).where(
            F.col("count") >= _find_count_threshold(model.counts, max_broadcast_entries)
        )
        scanned = docs.select(
            "doc_id",
            _score_with_broadcast(broadcast_df.toArrow(), model.order).alias("scan"),
        )
        scanned = checkpoint_as_table(
            scanned.select(
                F.monotonically_increasing_id().alias("row"), "doc_id", "scan.*"
            )
        )

        unmatched_keys = scanned.select("row", F.explode("rest").alias("key"))
        all_keys = model.counts.withColumn("uses", F.lit(0)).union(
            unmatched_keys.select("key", F.lit(0), F.lit(1))
        )
        entries = checkpoint_as_table(
            all_keys.groupBy("key").sum("count", "uses").toDF("key", "count", "uses")
        )
        key_scores = build_score_table(
            entries, _with_escape_scores(entries.where(~is_token), model.order)
        ).where(F.col("uses") > 0)
        joined = Lookup.of(key_scores.drop("count"), "key", uses="uses").join(
            unmatched_keys, "row"
        )
        sums = joined.groupBy("row").agg(
            F.struct(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)).alias(
                "joined"
            )
        )
        sums = checkpoint_as_table(sums)

    n_known, base_score, ppm_score = (
        F.col(name) + F.coalesce(F.col("joined")[name], F.lit(0.0))
        for name in _TOTAL_COLUMNS
    )
    return scanned.join(sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        n_known.cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        ppm_score.alias("score"),
        (-ppm_score * F.log2(F.lit(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _extract_event_keys(
    texts: list[bytes], order: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the token keys and the byte n-gram keys, each paired with the number of keys per text."""
    words = Words.of(texts)
    tokens = np.insert(
        (words.hashes | np.uint64(1 << 63)).view(np.int64), words.bounds[1:], _END_TOKEN
    )

    sizes = np.array([len(text) + 1 for text in texts])
    data = b"".join(
        _BOUNDARY * order + text + _BOUNDARY for text in texts
    ).lower() + bytes(8)
    sliding_view = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    text_slices = [
        sliding_view[start : start + size]
        for start, size in zip(group_offsets(sizes + order), sizes)
    ]
    ngrams = np.concatenate(text_slices, dtype=np.uint64) >> np.uint64(8 * (7 - order))
    return [(tokens, words.counts + 1), (ngrams.view(np.int64), sizes)]


def _find_count_threshold(counts: DataFrame, max_entries: int) -> int:
    """Return the smallest power of two such that at most `max_entries` entries have a count at or above it."""
    n_entries = 0
    for bit_length, bucket_size in sorted(
        counts.groupBy(F.length(F.bin("count"))).count().take(64), reverse=True
    ):
        n_entries += bucket_size
        if n_entries > max_entries:
            return 1 << bit_length
    return 1


def _score_with_broadcast(broadcast_table: pa.Table, order: int) -> Column:
    """Return a text's token and byte counts, its totals over the broadcast entries, and its unmatched keys in `rest`."""
    index = pd.Index(broadcast_table["key"].to_numpy())
    # A key missing from the broadcast table gets position -1, which selects the appended zero.
    scores = {
        name: np.append(broadcast_table[name].to_numpy(), 0.0)
        for name in _TOTAL_COLUMNS
    }

    def score_texts(texts: list[bytes]) -> dict[str, object]:
        fields = {}
        unmatched_keys = []
        unmatched_text_idx = []
        field_specs = ("n_tokens", ("n_known", "base_score")), ("n_bytes", ("score",))
        for (keys, sizes), (size_name, total_names) in zip(
            _extract_event_keys(texts, order), field_specs
        ):
            positions, starts = index.get_indexer(keys), group_offsets(sizes)[:-1]
            fields |= {size_name: sizes} | {
                name: np.add.reduceat(scores[name][positions], starts)
                for name in total_names
            }
            missing = np.flatnonzero(positions < 0)
            unmatched_keys.append(keys[missing])
            unmatched_text_idx.append(
                np.searchsorted(starts, missing, side="right") - 1
            )
        text_idx = np.concatenate(unmatched_text_idx)
        keys_by_text = np.concatenate(unmatched_keys)[
            np.argsort(text_idx, kind="stable")
        ]
        return fields | {
            "rest": to_list_array(
                keys_by_text, np.bincount(text_idx, minlength=len(texts))
            )
        }

    schema = "n_tokens long, n_known double, base_score double, n_bytes long, score double, rest array<long>"
    return make_text_udf(schema, score_texts)("text")


def _with_escape_scores(ngrams: DataFrame, order: int) -> DataFrame:
    """Add the `score` of each n-gram, seen or unseen, by traversing the trie one level at a time.

    A row's `escaped` is the log probability of its byte after escaping from its context. A longer context's bytes are a
    subset of a shorter one's, so only those of the most recently escaped context need to be excluded. Every window
    partition and join key here has at most 256 rows.
    """
    level = None
    for depth in range(order + 1):
        edges = ngrams
        if depth < order:
            edges = ngrams.groupBy(_last_bytes(depth + 1).alias("key")).agg(
                F.sum("count").alias("count")
            )
        if level is None:
            level = _with_context_sums(edges).withColumn(
                "escaped", -F.log10(256 - F.col("distinct"))
            )
            continue
        parent = F.col("parent")
        edges = edges.join(
            level.select(F.struct("*").alias("parent")),
            _last_bytes(depth) == parent["key"],
        )
        excluded = F.sum(F.when(F.col("count") > 0, parent["count"]).otherwise(0)).over(
            _context_window()
        )
        remaining = parent["total"] - F.col("excluded"), parent["distinct"] - F.col(
            "distinct"
        )
        level = _with_context_sums(edges).withColumn("excluded", excluded)
        level = level.withColumn(
            "escaped",
            _byte_log_probability(parent["escaped"], parent["count"], *remaining),
        ).drop("parent")
    return level.withColumn("score", _byte_log_probability(F.col("escaped")))


def _byte_log_probability(backoff_log_prob: Column, *counts: Column) -> Column:
    """Compute a byte's log probability from `counts`, which default to the row's `count`, `total` and `distinct`."""
    count, total, distinct = counts or map(F.col, ("count", "total", "distinct"))
    escape_log_prob = F.when(
        distinct > 0, F.log10(F.try_divide(distinct, total + distinct))
    ).otherwise(0.0)
    return F.when(count > 0, F.log10(F.try_divide(count, total + distinct))).otherwise(
        escape_log_prob + backoff_log_prob
    )


def _with_context_sums(edges: DataFrame) -> DataFrame:
    total = F.sum("count")
    distinct = F.count_if(F.col("count") > 0)
    edges = edges.withColumn("context", F.shiftright("key", 8))
    return edges.withColumns(
        {
            "total": total.over(_context_window()),
            "distinct": distinct.over(_context_window()),
        }
    )


def _context_window() -> WindowSpec:
    return Window.partitionBy("context")


def _last_bytes(n_bytes: int) -> Column:
    return F.col("key").bitwiseAND(F.lit((1 << 8 * n_bytes) - 1).cast("long"))
