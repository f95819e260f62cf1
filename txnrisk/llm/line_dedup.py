"""Near-duplicate line removal by edit distance, using a deletion-neighbourhood join.

A frame is the sequence of positions in an alignment of two lines. The lines are within `k` edits if and only if
deleting `k` positions of some frame makes them equal. Each line therefore emits a hashed variant for every choice of
`k` gaps, in each of which it either has or lacks a character (the position-tagged variants of Bocek, Hunt and Stiller,
2007). All lines that share a variant are within `k` edits of each other, so each is compared only with the earliest,
avoiding an all-pairs comparison.

Emitting every variant up front would produce hundreds of rows per line. Instead, gaps start as wide as possible and are
refined twice, and only variants shared with another line are refined. No matches are missed, because lines that share a
variant also share every coarser variant that contains it.

The implementation uses only built-in Spark expressions.
"""

import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.documents import (
    document_key,
    let,
    shuffle_cleanup,
    with_fields,
    with_lookup_fields,
)
from txnrisk.operators.skew import Lookup
from txnrisk.sources.storage import checkpoint_as_table

_PADDING = " \t\r"


class _Gap(NamedTuple):
    """Positions `start:end` of a frame. `lacks` is the number of them (0 or 1) where the line has no character."""

    start: Column
    end: Column
    lacks: Column


def remove_near_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_length: int = 10
) -> DataFrame:
    """Remove from `text` each line that is within `max_edits` character edits of any earlier line in the corpus.

    Lines are ordered by `doc_id`, nulls first, and then by position. Leading and trailing spaces, tabs and carriage
    returns are ignored when comparing. Lines shorter than `min_length` characters match only exact duplicates, and
    blank lines are kept.

    Adds `n_lines` (non-blank lines), `n_exact_lines` and `n_near_lines` (duplicates removed) and `removed_lines` (their
    zero-based line numbers in the original text). A null text stays null and has no lines. Duplicate rows are treated
    as one document and get the same result. Other columns are preserved.
    """
    if not 0 < max_edits < min_length:
        raise ValueError("max_edits must be at least 1 and below min_length")
    lines = docs.select(
        document_key(), F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.select(
        "document", "line_no", F.btrim("line", F.lit(_PADDING)).alias("line")
    )
    with shuffle_cleanup(docs.sparkSession):
        distinct_lines = checkpoint_as_table(_get_first_occurrences(lines, max_edits))
        near_duplicates = _find_near_duplicate_lines(
            distinct_lines.filter(F.col("length") >= min_length), lines, max_edits
        )
        flagged = distinct_lines.select("place.*", F.lit(False).alias("near")).union(
            near_duplicates.select("place.*", F.lit(True))
        )
        line_sets = checkpoint_as_table(
            flagged.groupBy("document").agg(
                F.collect_set("line_no").alias("first"),
                F.collect_set(F.when(F.col("near"), F.col("line_no"))).alias("near"),
            )
        )
    joined = with_lookup_fields(
        docs, document_key(), line_sets, lambda row: {"removed_lines": row}
    )
    output_columns = (
        "text",
        "n_lines",
        "n_exact_lines",
        "n_near_lines",
        "removed_lines",
    )
    deduplicated = let(
        F.split("text", "\n"),
        lambda doc_lines: _rebuild_text(doc_lines, F.col("removed_lines")),
    )
    return with_fields(
        joined,
        deduplicated,
        lambda result: {name: result[name] for name in output_columns},
    )


def _get_first_occurrences(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return each distinct line's first location (`place`), `digest`, `length` and coarsest `variants`.

    The variant hashes extend the digest as part of the deduplication key.
    """
    variants = F.array(
        *(_hash_variant(gaps) for gaps in _enumerate_initial_gaps(max_edits))
    )
    return (
        lines.withColumn("length", F.length("line"))
        .groupBy(
            F.xxhash64("line").alias("digest"), "length", variants.alias("variants")
        )
        .agg(F.min(F.struct("document", "line_no")).alias("place"))
    )


def _find_near_duplicate_lines(
    distinct_lines: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return the location (`place`) of each distinct line that is within `max_edits` edits of an earlier one."""
    initial_variants = distinct_lines.select(
        "digest", F.posexplode("variants").alias("shape", "variant")
    )
    shapes = (
        _filter_shared_variants(initial_variants)
        .groupBy("digest")
        .agg(F.collect_list("shape").alias("shapes"))
    )
    candidate_lookup = Lookup.of(
        shapes.join(distinct_lines.select("digest", "place"), "digest"), "place"
    )
    line_texts = lines.select(F.struct("document", "line_no").alias("place"), "line")
    candidates = checkpoint_as_table(
        candidate_lookup.join(line_texts, "line").dropDuplicates(["place"])
    )
    candidates = candidates.withColumn("length", F.length("line"))

    gaps_by_shape = F.array(
        *(_pack_gaps(gaps) for gaps in _enumerate_initial_gaps(max_edits))
    )
    coarse = candidates.withColumn("shape", F.explode("shapes")).withColumn(
        "gaps", gaps_by_shape[F.col("shape")]
    )
    refined = _filter_shared_variants(
        checkpoint_as_table(
            _refine_variants(
                coarse,
                max_edits,
                F.ceil(F.sqrt(_frame_length(_unpack_gaps(max_edits)))),
            )
        )
    )
    exact = checkpoint_as_table(
        _refine_variants(
            refined.join(candidates, "digest"), max_edits, F.lit(1), "place", "length"
        )
    )

    matches = _filter_shared_variants(exact, F.min("place").alias("earliest")).filter(
        F.col("place") != F.col("earliest")
    )
    gaps = _unpack_gaps(max_edits)
    affix_lengths = F.struct(
        gaps[0].start.alias("head"), (_frame_length(gaps) - gaps[-1].end).alias("tail")
    )
    pairs = matches.groupBy("place", "earliest").agg(
        F.min(affix_lengths).alias("margins")
    )
    earliest_lines = candidates.select(
        F.col("place").alias("earliest"), F.col("line").alias("other")
    )
    line_pairs = pairs.join(candidates, "place").join(earliest_lines, "earliest")
    return line_pairs.filter(
        _is_within_edit_distance(
            F.col("line"), F.col("other"), F.col("margins"), max_edits
        )
    ).select("place")


def _filter_shared_variants(variants: DataFrame, *aggregates: Column) -> DataFrame:
    """Keep the rows whose variant occurs more than once, adding `aggregates` computed per variant."""
    groups = (
        variants.groupBy("variant")
        .agg(F.count("*").alias("lines"), *aggregates)
        .filter(F.col("lines") > 1)
    )
    return (
        Lookup.of(groups, "variant", uses="lines")
        .join(variants, "digest")
        .drop("variant", "lines")
    )


def _refine_variants(
    variants: DataFrame, max_edits: int, width: Column, *passthrough_columns: str
) -> DataFrame:
    """Generate the variants whose gaps are at most `width` positions wide and nested, in order, in the input gaps.

    The text outside the input gaps is hashed once per input variant, so the cost of each refined variant does not scale
    with line length.
    """
    gaps, subgaps = _unpack_gaps(max_edits), []
    span_start, span_end = gaps[0].start, gaps[-1].end
    middle = F.substring(
        "line",
        span_start + 1,
        F.col("length") - span_start - (_frame_length(gaps) - span_end),
    )
    precomputed = F.array(
        F.struct(_hash_variant(gaps).alias("outside"), middle.alias("middle"))
    )
    variants = variants.select("*", F.inline(precomputed))
    for index, gap in enumerate(gaps):
        starts = F.sequence(gap.start, gap.end - 1, width.cast("int"))
        variants = variants.withColumn(f"start_{index}", F.explode(starts))
        start = F.col(f"start_{index}")
        subgaps.append(
            _Gap(start, F.least(start + width.cast("int"), gap.end), gap.lacks)
        )
    for left, right in zip(subgaps, subgaps[1:]):
        variants = variants.filter(
            (left.start < right.start) | ((left.start == right.start) & (width > 1))
        )
    variant = F.xxhash64(
        "outside", *_split_around_gaps(subgaps, "middle", span_start, span_end)
    )
    return variants.select(
        "digest",
        *passthrough_columns,
        _pack_gaps(subgaps).alias("gaps"),
        variant.alias("variant"),
    )


def _enumerate_initial_gaps(max_edits: int) -> list[list[_Gap]]:
    """List every assignment of gaps to `max_edits + 1` equal blocks of a frame; at least one block stays intact."""
    shapes = []
    for missing_flags in itertools.product((0, 1), repeat=max_edits):
        frame_length = F.col("length") + sum(missing_flags)
        bounds = [
            (frame_length.cast("long") * block / (max_edits + 1)).cast("int")
            for block in range(max_edits + 2)
        ]
        for blocks in itertools.combinations_with_replacement(
            range(max_edits + 1), max_edits
        ):
            shapes.append(
                [
                    _Gap(bounds[block], bounds[block + 1], F.lit(flag))
                    for block, flag in zip(blocks, missing_flags)
                ]
            )
    return shapes


def _hash_variant(gaps: Sequence[_Gap]) -> Column:
    return F.xxhash64(*_split_around_gaps(gaps, "line", F.lit(0), _frame_length(gaps)))


def _split_around_gaps(
    gaps: Sequence[_Gap], text_col: str, span_start: Column, span_end: Column
) -> list[Column]:
    """Return the end positions of the segments around the gaps, followed by the segments themselves.

    The text occupies positions `span_start:span_end` of its frame.
    """
    starts = [span_start, *(gap.end for gap in gaps)]
    ends = [*(gap.start for gap in gaps), span_end]
    offsets = itertools.accumulate((gap.lacks for gap in gaps), initial=span_start)
    segments = (
        F.substring(text_col, start - offset + 1, end - start)
        for start, end, offset in zip(starts, ends, offsets)
    )
    return [*ends, *segments]


def _frame_length(gaps: Sequence[_Gap]) -> Column:
    return sum((gap.lacks for gap in gaps), F.col("length"))


def _pack_gaps(gaps: Sequence[_Gap]) -> Column:
    return F.array(*itertools.chain(*gaps))


def _unpack_gaps(max_edits: int) -> list[_Gap]:
    return [
        _Gap(*(F.col("gaps")[3 * index + field] for field in range(3)))
        for index in range(max_edits)
    ]


def _is_within_edit_distance(
    line: Column, other: Column, affix_lengths: Column, max_edits: int
) -> Column:
    """Check for an edit distance of at most `max_edits`, skipping the common prefix and suffix to speed up long lines."""
    prefix_len = affix_lengths["head"]
    suffix_len = affix_lengths["tail"]
    middles = (
        F.substring(text, prefix_len + 1, F.length(text) - prefix_len - suffix_len)
        for text in (line, other)
    )
    affixes_match = (F.left(line, prefix_len) == F.left(other, prefix_len)) & (
        F.right(line, suffix_len) == F.right(other, suffix_len)
    )
    return affixes_match & (F.levenshtein(*middles, max_edits) >= 0)


def _rebuild_text(lines: Column, line_sets: Column) -> Column:
    empty = F.array().cast("array<int>")
    first_seen = F.coalesce(line_sets["first"], empty)
    near_duplicates = F.coalesce(line_sets["near"], empty)
    line_numbers = F.sequence(F.lit(0), F.array_size(lines) - 1)

    def build_result(non_blank: Column, removed: Column) -> Column:
        retained_lines = F.transform(
            F.array_except(line_numbers, removed), lambda line_no: lines[line_no]
        )
        return F.struct(
            F.array_join(retained_lines, "\n").alias("text"),
            F.size(non_blank).alias("n_lines"),
            (F.size(removed) - F.size(near_duplicates)).alias("n_exact_lines"),
            F.size(near_duplicates).alias("n_near_lines"),
            removed.alias("removed_lines"),
        )

    def deduplicate(non_blank: Column) -> Column:
        return let(
            F.array_except(non_blank, F.array_except(first_seen, near_duplicates)),
            lambda removed: build_result(non_blank, removed),
        )

    non_blank_numbers = F.filter(
        line_numbers, lambda line_no: F.ltrim(lines[line_no], F.lit(_PADDING)) != ""
    )
    return let(F.coalesce(non_blank_numbers, empty), deduplicate)
