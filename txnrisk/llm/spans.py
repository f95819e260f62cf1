"""Column functions for arrays of spans. A span is a struct with a zero-based `start` and an exclusive `end`."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.llm.documents import let

_BLOCK_CHARS = 512


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride at each step avoids copying the array per element."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def scan(array: Column) -> Column:
        max_exponent = F.floor(F.log2(F.greatest(F.size(array) - 1, F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), max_exponent), array, scan_step)

    return let(values, scan)


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge overlapping or adjacent ones. A merged span keeps the other fields of its first span."""

    def merge_overlapping(sorted_spans: Column, max_ends: Column) -> Column:
        indices = F.transform(sorted_spans, lambda _, i: i)
        first_indices = F.filter(
            indices,
            lambda i: F.coalesce(
                sorted_spans[i]["start"] > F.get(max_ends, i - 1), F.lit(True)
            ),
        )
        last_indices = F.filter(
            indices,
            lambda i: F.coalesce(
                F.get(sorted_spans, i + 1)["start"] > max_ends[i], F.lit(True)
            ),
        )
        return F.zip_with(
            first_indices,
            last_indices,
            lambda first, last: sorted_spans[first].withField("end", max_ends[last]),
        )

    def merge_sorted(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: merge_overlapping(sorted_spans, max_ends),
        )

    return let(F.sort_array(spans), merge_sorted)


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the spans from the text. The spans must be sorted and must not overlap.

    Spark locates a character by scanning from the start of the string. The text is therefore split into blocks once,
    and each substring is read from only the blocks it covers, so the cost is O(length) rather than O(length * spans).
    """
    keep_starts = F.concat(F.array(F.lit(0)), spans["end"])
    keep_ends = F.concat(spans["start"], F.array(F.length(text)))

    def extract_substring(blocks: Column, start: Column, end: Column) -> Column:
        first_block, last_block = (
            (offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
        )
        block_text = F.array_join(
            F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
        )
        return F.substring(block_text, start % _BLOCK_CHARS + 1, end - start)

    def concat_substrings(blocks: Column) -> Column:
        return F.array_join(
            F.zip_with(
                keep_starts,
                keep_ends,
                lambda start, end: extract_substring(blocks, start, end),
            ),
            "",
        )

    text_blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    return F.when(F.size(spans) > 0, let(text_blocks, concat_substrings)).otherwise(
        text
    )
