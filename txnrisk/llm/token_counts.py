"""Incremental token counting for edited documents, without re-encoding the full text.

A BPE tokenizer splits a text into pre-tokens and encodes each independently. No pre-token extends from a non-whitespace
character into the whitespace after it, so the token counts of segments split at those boundaries sum to the count of
the full text. Each document has a segment tree of per-segment character and token counts. An edit locates the affected
segments by the character sums, re-encodes only those segments, and updates their ancestors.
"""

import base64
import os
import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.documents import document_key, with_lookup_fields
from txnrisk.llm.text import make_text_udf
from txnrisk.sources.storage import checkpoint_as_table

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SEGMENT_CHARS = 256

# Pre-tokenization pattern used by the byte-level vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TREE_SCHEMA = "chars array<int>, tokens array<int>"
_SUMS_ARROW_TYPE = pa.list_(pa.int32())
_BATCH_SIZE = 256
# tiktoken's splitter overflows its stack on a million spaces, so segments longer than this are pre-tokenized first.
_MAX_SPLIT_CHARS = 100_000


class Tokenizer:
    """BPE tokenizer for a vocabulary in tiktoken's rank format, loaded from `TOKENIZER_DIR` by default.

    The file is read on the driver and shipped to the executors. Special token strings are encoded as ordinary text.
    """

    def __init__(self, path: str | None = None, segment_chars: int = SEGMENT_CHARS):
        self._ranks = Path(
            path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
        ).read_bytes()
        self._segment = re.compile(
            rf".{{1,{segment_chars}}}.*?(?:(?<=\S)(?=[ \t\r\n])|\Z)", re.DOTALL
        )
        self._encodings: dict[str, tiktoken.Encoding] = {}

    def segments(self, text: str) -> tuple[list[int], list[int]]:
        """Split the text into segments and return their character counts and token counts."""
        segments = self._segment.findall(text)
        return [len(segment) for segment in segments], [
            self._count(segment) for segment in segments
        ]

    def _count(self, text: str) -> int:
        if len(text) <= _MAX_SPLIT_CHARS:
            return len(self._encoding(PRE_TOKEN_PATTERN).encode_ordinary(text))
        no_split_encoding = self._encoding(r"(?s).+")
        return sum(
            len(no_split_encoding.encode_ordinary(pre_token))
            for pre_token in regex.findall(PRE_TOKEN_PATTERN, text)
        )

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, self._ranks.splitlines())
            }
            encoding = tiktoken.Encoding(
                "vocabulary", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            self._encodings[pattern] = encoding
        return self._encodings[pattern]


class SegmentTree:
    """Character and token sums stored in heap order: node 1 is the root, and the second half holds the leaves."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, *leaves: list[int]) -> "SegmentTree":
        def build_nodes(level: list[int]) -> list[int]:
            nodes = level = level + [0] * (
                (1 << max(len(level) - 1, 0).bit_length()) - len(level)
            )
            while len(level) > 1:
                level = [left + right for left, right in zip(level[::2], level[1::2])]
                nodes = level + nodes
            return [0, *nodes]

        return cls(*map(build_nodes, leaves))

    def locate(self, offset: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at `offset`."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(self, first: int, last: int, *leaves: list[int]) -> None:
        """Replace leaves `first` through `last` with new segments, rebuilding the tree only if they do not fit."""
        sum_arrays = (self.chars, self.tokens)
        free_slots = last - first + 1 - len(leaves[0])
        if free_slots < 0:
            spliced = (
                sums[len(sums) // 2 : first] + new_leaves + sums[last + 1 :]
                for sums, new_leaves in zip(sum_arrays, leaves)
            )
            rebuilt_tree = self.over(
                *([count for count in counts if count] for counts in spliced)
            )
            self.chars, self.tokens = rebuilt_tree.chars, rebuilt_tree.tokens
            return
        for sums, new_leaves in zip(sum_arrays, leaves):
            sums[first : last + 1] = new_leaves + [0] * free_slots
            for height in range(1, first.bit_length()):
                for node in range(first >> height, (last >> height) + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]


def build_token_trees(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each row's `document` key, `n_tokens` and segment `tree`.

    The result omits the text and is meant to be stored alongside the corpus. A null or empty text has no tokens.
    """

    def build_trees(texts: list[bytes]) -> dict[str, pa.Array]:
        trees = [
            SegmentTree.over(*tokenizer.segments(text.decode(errors="replace")))
            for text in texts
        ]
        return {
            name: pa.array([getattr(tree, name) for tree in trees], _SUMS_ARROW_TYPE)
            for name in ("chars", "tokens")
        }

    trees_df = docs.select(
        document_key(), make_text_udf(_TREE_SCHEMA, build_trees)("text").alias("tree")
    )
    return trees_df.select(
        "document", _total_tokens(F.col("tree")).alias("n_tokens"), "tree"
    )


def with_edit_log(docs: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Add each row's `edits` from a log that has a `doc_id`, `start`, `end` and `replacement` per edit.

    Entries are deduplicated, and insertions at the same offset are ordered by their text. Entries with a null or
    unknown id are ignored, and a document without entries gets null.
    """
    edit = F.struct("start", "end", "replacement")
    edits_by_doc = (
        edit_log.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set(edit)).alias("edits"))
    )
    return with_lookup_fields(
        docs, F.col("doc_id"), edits_by_doc, lambda row: {"edits": row["edits"]}
    )


def count_tokens_before_and_after(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Run `apply_edits` on documents without stored trees, first building and checkpointing trees to shared storage."""
    return apply_edits(
        docs, checkpoint_as_table(build_token_trees(docs, tokenizer)), tokenizer
    )


def apply_edits(docs: DataFrame, trees: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply each row's `edits`, an array of `start`, `end` and `replacement`, and update its token count via its tree.

    Offsets are zero-based character positions in the original text, with an exclusive end. Edits are applied in
    position order, with ties in input order. An edit that is null, out of range or overlaps an earlier one is skipped,
    and a null replacement deletes the range.

    Returns `doc_id`, `n_tokens` (before), `n_tokens_edited` (after), `n_edits` applied, `n_encoded_chars`, the updated
    `tree` and `edited_text`. Rows without edits get a null `edited_text`, and their text is neither shuffled nor
    encoded. A null text is treated as empty, and duplicate rows are preserved. A document without a tree fails the job.
    """
    schema = f"struct<tree struct<{_TREE_SCHEMA}>, edited_text string, n_edits int, n_encoded_chars long>"
    fields = {
        "tree": pa.struct({"chars": _SUMS_ARROW_TYPE, "tokens": _SUMS_ARROW_TYPE}),
        "edited_text": pa.string(),
    }
    result_type = pa.struct(
        fields | {"n_edits": pa.int32(), "n_encoded_chars": pa.int64()}
    )

    @F.arrow_udf(schema)
    def edit_texts(rows: pa.Array) -> pa.Array:
        batches = (
            rows[start : start + _BATCH_SIZE].to_pylist()
            for start in range(0, len(rows), _BATCH_SIZE)
        )
        results = (
            [row and _apply_text_edits(tokenizer, **row) for row in batch]
            for batch in batches
        )
        return pa.concat_arrays([pa.array(batch, result_type) for batch in results])

    has_edits = F.size("edits") > 0
    df = docs.select(
        document_key(),
        F.when(has_edits, F.coalesce("text", F.lit(""))).alias("text"),
        "edits",
    )
    df = df.join(
        trees.select("document", "tree").dropDuplicates(["document"]),
        "document",
        "left",
    )
    tree = F.coalesce(
        "tree",
        F.raise_error(
            "A document has no token tree; build trees from the same texts first"
        ),
    )
    df = df.withColumn(
        "new",
        edit_texts(F.when(has_edits, F.struct("text", tree.alias("sums"), "edits"))),
    )
    return df.select(
        "document.doc_id",
        _total_tokens(tree).alias("n_tokens"),
        _total_tokens(F.coalesce("new.tree", tree)).alias("n_tokens_edited"),
        *(
            F.coalesce(f"new.{name}", F.lit(0)).alias(name)
            for name in ("n_edits", "n_encoded_chars")
        ),
        F.coalesce("new.tree", tree).alias("tree"),
        "new.edited_text",
    )


def _total_tokens(tree: Column) -> Column:
    return tree["tokens"][1].cast("long")


def _apply_text_edits(
    tokenizer: Tokenizer, text: str, sums: dict, edits: Sequence[dict | None]
) -> dict[str, object]:
    tree = SegmentTree(**sums)
    parts = []
    cursor = len(text)
    n_edits = 0
    n_encoded_chars = 0
    # Process regions in reverse so that the offsets of the remaining regions stay valid.
    for start, end, region_edits in reversed(
        _find_edit_regions(tree, _iter_valid_edits(edits, len(text)))
    ):
        keep_starts = [start, *(edit_end for _, edit_end, _ in region_edits)]
        region_text = "".join(
            text[keep_start:edit_start] + replacement
            for keep_start, (edit_start, _, replacement) in zip(
                keep_starts, [*region_edits, (end, end, "")]
            )
        )
        tree.replace(
            tree.locate(start)[0],
            tree.locate(max(end - 1, 0))[0],
            *tokenizer.segments(region_text),
        )
        parts += [text[end:cursor], region_text]
        cursor = start
        n_edits = n_edits + len(region_edits)
        n_encoded_chars = n_encoded_chars + len(region_text)
    edited_text = text[:cursor] + "".join(reversed(parts))
    return {
        "tree": vars(tree),
        "edited_text": edited_text,
        "n_edits": n_edits,
        "n_encoded_chars": n_encoded_chars,
    }


def _iter_valid_edits(
    edits: Sequence[dict | None], text_length: int
) -> Iterator[tuple[int, int, str]]:
    edits_with_offsets = (
        edit for edit in edits if edit and None not in (edit["start"], edit["end"])
    )
    previous_end = 0
    for edit in sorted(
        edits_with_offsets, key=lambda edit: (edit["start"], edit["end"])
    ):
        if previous_end <= edit["start"] <= edit["end"] <= text_length:
            previous_end = edit["end"]
            yield edit["start"], edit["end"], edit["replacement"] or ""


def _find_edit_regions(
    tree: SegmentTree, edits: Iterator[tuple[int, int, str]]
) -> list[list]:
    """Group edits into regions of whole segments. A region includes the character on either side of each edit, so the
    two characters around each region boundary are unchanged and the boundary remains a valid split point.
    """
    regions = []
    for edit in edits:
        _, start = tree.locate(max(edit[0] - 1, 0))
        last_leaf, last_leaf_start = tree.locate(
            max(min(edit[1], tree.chars[1] - 1), 0)
        )
        if not regions or start >= max(regions[-1][1], 1):
            regions.append([start, start, []])
        regions[-1][1] = last_leaf_start + tree.chars[last_leaf]
        regions[-1][2].append(edit)
    return regions
