"""Vectorised word splitting and hashing for batches of texts, computed on UTF-8 bytes inside Spark tasks."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Lookup tables marking word bytes: anything except ASCII whitespace, or ASCII alphanumerics plus all non-ASCII bytes.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# Intermediate arrays are tens of times larger than the input text. This chunk size keeps them in the CPU cache.
_CHUNK_BYTES = 1 << 19
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Words in a batch of texts. Word `i` is `data[starts[i]:ends[i]]`; text `t` has words `bounds[t]:bounds[t+1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(
        cls, texts: list[bytes], word_bytes: bytes = NOT_SPACE, lower: bool = True
    ) -> "Words":
        """Split the texts into words, lowercasing A-Z if `lower` is set."""
        data = b"\n".join([b"", *texts, b""])
        data = data.lower() if lower else data
        is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
        starts, ends = (
            (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1)
            .reshape(-1, 2)
            .T.copy()
        )
        bounds = np.searchsorted(
            starts, group_offsets([len(text) + 1 for text in texts])
        )
        return cls(data, starts, ends, bounds, hash_spans(data, starts, ends))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of every `width`-word shingle within a text."""
        text_indices = group_indices(self.counts)
        n_windows = max(len(text_indices) - width + 1, 0)
        window_hashes = self.hashes[:n_windows]
        for offset in range(1, width):
            window_hashes = (
                window_hashes * _GOLDEN_RATIO + self.hashes[offset : offset + n_windows]
            )
        shingle_starts = np.flatnonzero(
            text_indices[:n_windows] == text_indices[width - 1 :]
        )
        return (
            text_indices[shingle_starts],
            shingle_starts,
            splitmix64(window_hashes[shingle_starts]),
        )

    def digests(self, bounds: np.ndarray) -> np.ndarray:
        """Hash each word sequence `bounds[i]:bounds[i + 1]`. The bounds must cover all words."""
        positions = np.arange(len(self.hashes)) - np.repeat(
            bounds[:-1], np.diff(bounds)
        )
        return sum_by_group(rehash(self.hashes, positions), bounds)


def make_text_udf(
    schema: str, compute: Callable[[list[bytes]], Mapping[str, object]]
) -> Callable[[Column | str], Column]:
    """Create a text-to-struct Arrow UDF. `compute` takes a batch of texts (null as empty) and returns their fields."""

    @F.arrow_udf(f"struct<{schema}>")
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.record_batch(compute(chunk)).to_struct_array()
                for chunk in iter_chunks(texts)
            ]
        )

    # Stop the optimizer from inlining the UDF into every filter on its result, which would process the texts twice.
    return apply.asNondeterministic()


def iter_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield the texts in order, in chunks of about 512 KiB. A text is never split, and null is treated as empty."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64)
        // _CHUNK_BYTES
    )
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    for start, end in zip(bounds, bounds[1:]):
        yield [
            text or b"" for text in texts[start:end].cast(pa.large_binary()).to_pylist()
        ]


def hash_spans(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each `data[start:end]` by summing position-keyed hashes of its 8-byte blocks."""
    block_counts = (ends - starts) // 8 + 1
    block_bounds = group_offsets(block_counts)
    byte_offsets = np.repeat(starts - 8 * block_bounds[:-1], block_counts) + np.arange(
        0, 8 * block_bounds[-1], 8
    )
    remaining_bytes = np.repeat(ends, block_counts) - byte_offsets
    sliding_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    blocks = sliding_view[byte_offsets] & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
    return sum_by_group(
        rehash(splitmix64(blocks), remaining_bytes + (seed + 1 << 32)), block_bounds
    )


def rehash(hashes: np.ndarray, keys: np.ndarray | int) -> np.ndarray:
    """Derive new hashes from existing ones, independent for each key."""
    return splitmix64(hashes + np.atleast_1d(keys).view(np.uint64) * _GOLDEN_RATIO)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def group_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def sum_by_group(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers in each `values[bounds[i]:bounds[i + 1]]`. An empty group sums to 0."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[bounds])


def to_list_array(
    values: np.ndarray | pa.Array, sizes: np.ndarray | list[int]
) -> pa.ListArray:
    """Split the values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(group_offsets(sizes).astype(np.int32), values)
