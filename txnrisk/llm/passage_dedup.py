"""Deduplicate passages across a corpus by hashing lines or paragraphs and keeping each digest's first occurrence.

A passage pasted into the middle of a line changes that line's digest, so line hashing alone cannot detect it. Word
shingles are therefore hashed as units too, and go through the same aggregation. They are selected by winnowing
(Schleimer, Wilkerson and Aiken, 2003), which picks the same shingles from a long enough passage at any position. These
may not cover the passage's ends, so a second pass compares every shingle around the outermost matches.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import as_column
from txnrisk.llm.documents import document_key, shuffle_cleanup, with_lookup_fields
from txnrisk.llm.spans import total_span_length, merge_spans, remove_spans
from txnrisk.llm.text import (
    ALPHANUMERIC,
    Words,
    iter_chunks,
    to_list_array,
    group_offsets,
    make_text_udf,
)
from txnrisk.operators.skew import Lookup
from txnrisk.sources.storage import checkpoint_as_table

LINE_SEPARATOR = rb"\n"
PARAGRAPH_SEPARATOR = rb"\n\s*\n"

# `word` is a shingle's zero-based word offset in its text, and null for a line or paragraph.
_UNITS_SCHEMA = "array<struct<digest long, start int, end int, word int>>"


@dataclass(frozen=True)
class UnitSettings:
    """Settings for splitting text into deduplication units.

    Units end at the `separator` pattern. Units with no words are always kept; raise `min_words` to preserve headings.

    A duplicate passage of at least `passage_words` words is fully covered by shingles of `stretch_words` words. A
    shorter duplicate is also removed if winnowing selects the same shingle in both occurrences. Set `passage_words` to
    None to hash only whole lines or paragraphs.
    """

    separator: bytes = LINE_SEPARATOR
    min_words: int = 1
    passage_words: int | None = 50
    stretch_words: int = 40

    @property
    def reach(self) -> int:
        """Maximum number of words a duplicate passage can extend beyond its outermost winnowed shingle."""
        return self.passage_words - self.stretch_words


def remove_duplicate_passages(
    docs: DataFrame,
    settings: UnitSettings = UnitSettings(),
    rank: Column | str = "doc_id",
) -> DataFrame:
    """Remove all but the first occurrence of each unit from `text`.

    Occurrences are ordered by `rank`, then `doc_id` (nulls first for both), then position. Units are compared by a
    64-bit digest of their words, ignoring whitespace, ASCII punctuation and the case of A-Z. A line or paragraph is
    removed together with its trailing separator.

    Adds `n_removed_chars` and the `removed` spans, as character offsets in the original text. Each span's `seen_in` is
    the id of an earlier document containing its first unit. Null and empty texts are unchanged. Duplicate rows count
    as one document and get the same result. Other columns are passed through.
    """
    units_udf = make_text_udf(
        f"units {_UNITS_SCHEMA}", lambda texts: _extract_units(texts, settings)
    )
    ranked = docs.select(as_column(rank).alias("rank"), document_key(), "text")
    with shuffle_cleanup(docs.sparkSession):
        duplicates, first_occurrences = _find_duplicate_units(
            ranked, units_udf("text")["units"]
        )
        removal_spans = _get_removal_spans(duplicates, first_occurrences)
        if settings.passage_words:
            boundaries = Lookup.of(
                _find_boundary_shingles(removal_spans, settings), "digest"
            )
            matches = Lookup(
                boundaries.rows, boundaries.size, first_occurrences.hot
            ).join(duplicates, "document")
            anchors = matches.groupBy("document").agg(
                F.collect_set("word").alias("anchors")
            )
            removal_spans = removal_spans.union(
                _get_removal_spans(
                    *_find_duplicate_units(
                        ranked.join(anchors, "document"),
                        _extract_shingles_near_anchors(settings),
                    )
                )
            )
        span = F.struct("start", "end", F.col("first.document.doc_id").alias("seen_in"))
        removals = checkpoint_as_table(
            removal_spans.groupBy("document").agg(
                merge_spans(F.collect_set(span)).alias("spans")
            )
        )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        spans = F.coalesce(removal["spans"], F.array())
        return {
            "text": remove_spans(F.col("text"), spans),
            "n_removed_chars": total_span_length(spans),
            "removed": spans,
        }

    return with_lookup_fields(docs, document_key(), removals, build_output_columns)


def _find_duplicate_units(ranked: DataFrame, units: Column) -> tuple[DataFrame, Lookup]:
    """Return all occurrences of duplicated units, and a lookup of the `first` occurrence by `digest`."""
    hashed = ranked.select("rank", "document", units.alias("units"))
    occurrences = checkpoint_as_table(hashed).select(
        "rank", "document", F.inline("units")
    )
    digests = Lookup.of(
        occurrences.groupBy("digest").count().filter(F.col("count") > 1),
        "digest",
        uses="count",
    )
    duplicates = checkpoint_as_table(
        digests.join(occurrences, "document").drop("count")
    )
    first_occurrences = duplicates.groupBy("digest").agg(
        F.min(F.struct("rank", "document", "start", "end")).alias("first")
    )
    return duplicates, Lookup(
        checkpoint_as_table(first_occurrences), digests.size, digests.hot
    )


def _get_removal_spans(duplicates: DataFrame, first_occurrences: Lookup) -> DataFrame:
    """Return the span to remove from each occurrence after the first, with `whole` set if it covers the entire unit."""
    # A duplicate can overlap the first occurrence in the same document, so remove only the part after that occurrence.
    start = F.greatest(
        "start",
        F.when(F.col("document") == F.col("first.document"), F.col("first.end")),
    )
    spans = (
        first_occurrences.join(duplicates, "document")
        .withColumn("whole", start == F.col("start"))
        .withColumn("start", start)
    )
    return spans.filter(F.col("start") < F.col("end"))


def _find_boundary_shingles(
    removal_spans: DataFrame, settings: UnitSettings
) -> DataFrame:
    """Return the `digest` of each removed shingle that may have a retained word within `settings.reach` words."""
    word_offset = F.col("word")
    window = Window.partitionBy("document").orderBy("word")
    removed_offset = F.when(F.col("whole"), word_offset)
    removed_before = word_offset - F.min(removed_offset).over(
        window.rangeBetween(-settings.stretch_words, 0)
    )
    removed_after = (
        F.max(removed_offset).over(window.rangeBetween(0, settings.stretch_words))
        - word_offset
    )
    is_interior = F.coalesce(
        (removed_before >= settings.reach) & (removed_after >= settings.reach),
        F.lit(False),
    )
    shingles = (
        removal_spans.filter(word_offset.isNotNull())
        .select("document", "word", "digest", "whole")
        .distinct()
    )
    return (
        shingles.withColumn("enclosed", is_interior)
        .filter(~F.col("enclosed"))
        .select("digest")
        .distinct()
    )


def _extract_shingles_near_anchors(settings: UnitSettings) -> Column:
    """Return every shingle of `text` that starts within `settings.reach` words of an offset in `anchors`."""

    def extract_from_chunk(texts: list[bytes], anchors: pa.ListArray) -> pa.ListArray:
        words = Words.of(texts, ALPHANUMERIC)
        anchor_indices = (
            np.repeat(words.bounds[:-1], anchors.value_lengths().to_numpy())
            + anchors.flatten().to_numpy()
        )
        is_near_anchor = np.zeros(len(words.starts), bool)
        for offset in range(-settings.reach, settings.reach + 1):
            is_near_anchor.put(anchor_indices + offset, True, mode="clip")
        _, first_word, digests = words.shingles(settings.stretch_words)
        selected = is_near_anchor[first_word]
        return _group_units_by_text(
            texts,
            words,
            [
                _locate_shingles(
                    words, first_word[selected], digests[selected], settings
                )
            ],
        )

    @F.arrow_udf(_UNITS_SCHEMA)
    def extract_shingles(texts: pa.Array, anchors: pa.Array) -> pa.Array:
        results = []
        for chunk in iter_chunks(texts):
            results.append(extract_from_chunk(chunk, anchors[: len(chunk)]))
            anchors = anchors[len(chunk) :]
        return pa.concat_arrays(results)

    return extract_shingles("text", "anchors")


def _extract_units(texts: list[bytes], settings: UnitSettings) -> dict[str, pa.Array]:
    words = Words.of(texts, ALPHANUMERIC)
    unit_batches = [_split_on_separator(texts, words, settings)]
    if settings.passage_words:
        unit_batches.append(_select_minimizers(words, settings))
    return {"units": _group_units_by_text(texts, words, unit_batches)}


def _get_text_offsets(texts: list[bytes]) -> np.ndarray:
    """Return the starting byte offset of each text in `Words.data`."""
    return group_offsets([len(text) + 1 for text in texts])[:-1] + 1


def _group_units_by_text(
    texts: list[bytes], words: Words, unit_batches: list[tuple[np.ndarray, ...]]
) -> pa.ListArray:
    """Return each text's units sorted by position, with byte offsets converted to character offsets in that text."""
    text_offsets = _get_text_offsets(texts)
    digests, starts, ends, word_offsets = (
        np.concatenate(column) for column in zip(*unit_batches)
    )
    order = np.argsort(starts)
    text_indices = np.searchsorted(text_offsets, starts[order], side="right") - 1
    continuation_offsets = np.flatnonzero(np.frombuffer(words.data, np.uint8) >> 6 == 2)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        ).astype(np.int32)

    base_offsets = to_char_offsets(text_offsets)[text_indices]
    fields = {
        "digest": digests[order].view(np.int64),
        "start": to_char_offsets(starts[order]) - base_offsets,
        "end": to_char_offsets(ends[order]) - base_offsets,
        "word": pa.array(
            word_offsets[order].astype(np.int32), mask=word_offsets[order] < 0
        ),
    }
    return to_list_array(
        pa.record_batch(fields).to_struct_array(),
        np.bincount(text_indices, minlength=len(texts)),
    )


def _split_on_separator(
    texts: list[bytes], words: Words, settings: UnitSettings
) -> tuple[np.ndarray, ...]:
    """Return the digest, start and end byte offsets, and a `word` of -1 for each line or paragraph with enough words."""
    starts, ends = [], []
    for text, text_offset in zip(texts, _get_text_offsets(texts).tolist()):
        split_offsets = [
            text_offset + separator.end()
            for separator in re.finditer(settings.separator, text)
        ]
        starts += [text_offset, *split_offsets]
        ends += [*split_offsets, text_offset + len(text)]
    bounds = np.searchsorted(words.starts, [*starts, len(words.data)])
    has_min_words = np.diff(bounds) >= max(settings.min_words, 1)
    columns = (
        words.digests(bounds),
        np.array(starts),
        np.array(ends),
        np.full(len(starts), -1),
    )
    return tuple(column[has_min_words] for column in columns)


def _select_minimizers(words: Words, settings: UnitSettings) -> tuple[np.ndarray, ...]:
    """Select the shingles with the minimum digest in each sliding window of `passage_words` words."""
    text_indices, first_word, digests = words.shingles(settings.stretch_words)
    window_size = settings.passage_words - settings.stretch_words + 1
    n_windows = max(len(digests) - window_size + 1, 0)
    min_digests = np.minimum.reduce(
        [digests[offset : offset + n_windows] for offset in range(window_size)]
    )
    in_same_text = text_indices[:n_windows] == text_indices[window_size - 1 :]
    selected = np.zeros(len(digests), bool)
    for offset in range(window_size):
        selected[offset : offset + n_windows] |= in_same_text & (
            digests[offset : offset + n_windows] == min_digests
        )
    return _locate_shingles(words, first_word[selected], digests[selected], settings)


def _locate_shingles(
    words: Words, first_word: np.ndarray, digests: np.ndarray, settings: UnitSettings
) -> tuple[np.ndarray, ...]:
    """Return the digest, start and end byte offsets, and `word` offset of the shingles starting at `first_word`."""
    word_offsets = (
        first_word
        - words.bounds[np.searchsorted(words.bounds, first_word, side="right") - 1]
    )
    return (
        digests,
        words.starts[first_word],
        words.ends[first_word + settings.stretch_words - 1],
        word_offsets,
    )
