"""Benchmark decontamination using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles. A document that contains `n` of its `m` shingles must contain
at least one of any `m - n + 1`, so only that many are joined, choosing the rarest in the corpus. Each match determines
the window's start position in the document. If the window fits there, containment is verified on the actual words.

Documents are never shuffled: a size-bounded Bloom filter discards non-matching shingles during the scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.bloom import BloomFilter
from txnrisk.llm.documents import document_key, lower_ascii, get_unused_column_name
from txnrisk.llm.spans import total_span_length, merge_spans
from txnrisk.llm.text import (
    ALPHANUMERIC,
    Words,
    iter_chunks,
    to_list_array,
    make_text_udf,
)
from txnrisk.operators.skew import Lookup, find_hot_keys, salted_join
from txnrisk.sources.storage import checkpoint_as_table

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BLOOM_FILTER_FPP = 1e-5
# Size Bloom filters for at least this many keys, since a sparse filter rejects most shingles on the first probe.
_MIN_FILTER_KEYS = 100_000


@dataclass(frozen=True)
class Windows:
    """A window matches an equal-length span with `min_percent` of its shingles at the same offsets; 100 is verbatim."""

    window_words: int = 10
    shingle_words: int = 3
    min_percent: int = 100


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, settings: Windows = Windows()
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_hit` (words in matched windows), and matched `spans` and `item_ids`.

    `benchmark` must have `item_id` and `text`. Words are runs of ASCII letters, digits and any non-ASCII characters,
    with A-Z lowercased; spans are zero-based, end-exclusive word ranges. An item shorter than a window is treated as
    one window. Null texts have no words. Duplicate items count once, an item with a null id can match but is omitted
    from `item_ids`, and duplicate documents each get the same result.
    """
    probes, window_matches = _find_window_matches(docs, benchmark, settings)
    overlaps = window_matches.groupBy("document").agg(
        merge_spans(F.collect_set("span")).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    spans, item_ids = (
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")
    )
    joined = probes.select("document", "n_words").join(
        checkpoint_as_table(overlaps), "document", "left"
    )
    return joined.select(
        "document.doc_id",
        "n_words",
        total_span_length(spans).alias("n_hit"),
        spans,
        item_ids,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: Windows = Windows()
) -> DataFrame:
    """Return the rows that match no benchmark window, preserving all columns."""
    join_key = get_unused_column_name(docs)
    _, window_matches = _find_window_matches(docs, benchmark, settings)
    contaminated = Lookup.of(
        window_matches.select(F.col("document").alias(join_key)).distinct(), join_key
    )
    return contaminated.join(
        docs.withColumn(join_key, document_key()), join_key, "left_anti"
    ).drop(join_key)


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, settings: Windows
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: `document` and `n_words` per row, and `document`, `span` and `item_id` per match."""
    windows = checkpoint_as_table(_build_benchmark_windows(benchmark, settings))
    widths = [
        row.width
        for row in windows.select("width").distinct().take(settings.shingle_words)
    ]
    prefix_index = checkpoint_as_table(
        _build_prefix_index(windows, docs, widths, settings)
    )
    probe_col = _probe_prefix_index(
        _build_bloom_filter(prefix_index), widths, settings.window_words
    )
    probes = checkpoint_as_table(
        docs.select(document_key(), probe_col.alias("probe")).select(
            "document", "probe.*"
        )
    )

    matches = probes.select("document", "n_words", F.inline("matches"))
    candidates = salted_join(
        matches, prefix_index, find_hot_keys(matches, "shingle"), spread_by="document"
    )
    size = F.size("words")
    start = F.col("position") - F.col("offset")
    in_bounds = (F.col("n_words") >= size) & start.between(0, F.col("n_words") - size)
    span_words = F.when(
        in_bounds,
        F.slice(_tokenize("context"), F.col("lead") - F.col("offset") + 1, size),
    )

    def shingle_matches_at(position: Column) -> Column:
        return F.slice("stretch", position, F.col("width")) == F.slice(
            "words", position, F.col("width")
        )

    is_match = F.size(
        F.filter(F.sequence(F.lit(1), size - F.col("width") + 1), shingle_matches_at)
    ) >= F.col("needed")
    # Explode so the span's words are evaluated once; a plain column would be inlined into every comparison.
    verified = (
        candidates.filter(in_bounds)
        .withColumn("stretch", F.explode(F.array(span_words)))
        .filter(is_match)
    )
    span = F.struct(start.alias("start"), (start + size).alias("end"))
    return probes, verified.select("document", span.alias("span"), "item_id")


def _build_benchmark_windows(benchmark: DataFrame, settings: Windows) -> DataFrame:
    """Return one row per distinct `window` of each item, with its `words` and ordered `shingles` of `width` words."""
    items = benchmark.select(
        "item_id", _tokenize(lower_ascii("text")).alias("all")
    ).filter(F.size("all") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("all") - settings.window_words + 1, F.lit(1))
    )
    slices = F.transform(
        starts, lambda start: F.slice("all", start, settings.window_words)
    )
    windows = items.select("item_id", F.explode(slices).alias("words")).distinct()

    def hash_shingles(texts: list[bytes]) -> dict[str, object]:
        words = Words.of(texts, ALPHANUMERIC)
        window_idx, _, hashes, widths = _extract_shingles(
            words, range(1, settings.shingle_words + 1)
        )
        mask = widths == np.minimum(words.counts, settings.shingle_words)[window_idx]
        return {
            "shingles": to_list_array(
                hashes[mask].view(np.int64),
                np.bincount(window_idx[mask], minlength=len(texts)),
            )
        }

    return windows.select(
        F.monotonically_increasing_id().alias("window"),
        "*",
        F.least(F.size("words"), F.lit(settings.shingle_words)).alias("width"),
        make_text_udf("shingles array<long>", hash_shingles)(
            F.array_join("words", " ")
        )["shingles"].alias("shingles"),
    )


def _build_prefix_index(
    windows: DataFrame, docs: DataFrame, widths: list[int], settings: Windows
) -> DataFrame:
    """Return one row per window-prefix `shingle` found in the corpus, with its `offset` and the overlap `needed`."""
    window_shingles = windows.select(
        "window", F.posexplode("shingles").alias("offset", "shingle")
    )
    bloom_filter = _build_bloom_filter(window_shingles)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [
                _extract_shingles(Words.of(texts, ALPHANUMERIC), widths, bloom_filter)[
                    2
                ]
                for texts in iter_chunks(batch["text"])
            ]
            shingles, counts = np.unique(np.concatenate(hashes), return_counts=True)
            yield pa.record_batch({"shingle": shingles.view(np.int64), "count": counts})

    partial_counts = docs.select("text").mapInArrow(
        count_shingles, "shingle long, count long"
    )
    frequencies = checkpoint_as_table(
        partial_counts.groupBy("shingle").agg(F.sum("count").alias("frequency"))
    )
    rarest_first = F.sort_array(
        F.collect_list(F.struct("frequency", "offset", "shingle"))
    )
    ranked = (
        window_shingles.join(frequencies, "shingle")
        .groupBy("window")
        .agg(rarest_first.alias("present"))
    )
    # Shingles absent from the corpus rank as the rarest: they count toward the prefix length but can never match.
    min_overlap = F.greatest(
        F.ceil(F.size("shingles") * settings.min_percent / 100), F.lit(1)
    )
    prefix = F.slice(
        "present", 1, F.greatest(F.size("present") - min_overlap + 1, F.lit(0))
    )
    return windows.join(ranked, "window").select(
        "item_id", "words", "width", min_overlap.alias("needed"), F.inline(prefix)
    )


def _probe_prefix_index(
    prefix_filter: BloomFilter, widths: list[int], window_words: int
) -> Column:
    """Return a struct of each text's `n_words` and shingle `matches`.

    A match's `context` starts `lead` words before the shingle and covers every window that could contain it.
    """

    def probe(texts: list[bytes]) -> dict[str, object]:
        words = Words.of(texts, ALPHANUMERIC)
        text_idx, word_idx, hashes, _ = _extract_shingles(words, widths, prefix_filter)
        first_word = np.maximum(word_idx - window_words + 1, words.bounds[text_idx])
        last_word = np.minimum(word_idx + window_words, words.bounds[text_idx + 1]) - 1
        contexts = [
            words.data[start:end]
            for start, end in zip(words.starts[first_word], words.ends[last_word])
        ]
        matches = {
            "shingle": hashes.view(np.int64),
            "position": word_idx - words.bounds[text_idx],
            "lead": word_idx - first_word,
            "context": pa.array(contexts, pa.binary()).view(pa.string()),
        }
        match_counts = np.bincount(text_idx, minlength=len(texts))
        return {
            "n_words": words.counts,
            "matches": to_list_array(
                pa.record_batch(matches).to_struct_array(), match_counts
            ),
        }

    match_schema = "struct<shingle long, position long, lead long, context string>"
    return make_text_udf(f"n_words long, matches array<{match_schema}>", probe)("text")


def _extract_shingles(
    words: Words, widths: range | list[int], bloom_filter: BloomFilter | None = None
) -> list[np.ndarray]:
    """Return the text index, first word index, hash and width of each shingle passing the filter, in word order."""
    parts = []
    for width in widths or [1]:
        text_idx, word_idx, hashes = words.shingles(width)
        selected = (
            bloom_filter.passing(hashes) if bloom_filter else np.arange(len(hashes))
        )
        parts.append(
            (
                text_idx[selected],
                word_idx[selected],
                hashes[selected],
                np.full(len(selected), width),
            )
        )
    columns = [np.concatenate(column) for column in zip(*parts)]
    order = np.argsort(columns[1], kind="stable")
    return [column[order] for column in columns]


def _build_bloom_filter(df: DataFrame) -> BloomFilter:
    return BloomFilter.of(
        df.select("shingle"), max(df.count(), _MIN_FILTER_KEYS), _BLOOM_FILTER_FPP
    )


def _tokenize(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
