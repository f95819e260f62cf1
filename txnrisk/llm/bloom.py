"""Bloom filters built with Spark, and filter cascades for exact membership tests over a known universe of keys."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.text import iter_chunks, hash_spans, group_offsets, rehash
from txnrisk.sources.storage import checkpoint_as_table

MAX_BYTES = 128 << 20

_INNER_LEVEL_FPP = 1 / 64


@dataclass(frozen=True)
class BloomFilter:
    """Probabilistic set membership test that allows false positives but no false negatives."""

    bits: int
    probes: int
    seed: int
    words: np.ndarray | None = None

    @classmethod
    def of(
        cls,
        keys_df: DataFrame,
        n_keys: int,
        fpp: float,
        seed: int = 0,
        max_bytes: int = MAX_BYTES,
    ) -> "BloomFilter":
        """Build a filter from a single-column DataFrame of `n_keys` strings or 64-bit hashes.

        The size is capped at `max_bytes`, in which case the false positive probability may exceed the target `fpp`.
        """
        n_keys = max(n_keys, 1)
        n_words = min(
            math.ceil(-n_keys * math.log(fpp) / math.log(2) ** 2 / 64), max_bytes // 8
        )
        n_probes = min(
            math.ceil(-math.log2(fpp)), math.ceil(64 * n_words / n_keys * math.log(2))
        )
        empty_filter = cls(64 * n_words, n_probes, seed)

        def compute_bit_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hashes = empty_filter.hashed(batch.column(0))
                for probe in range(n_probes):
                    word_indices, masks = empty_filter._bit(hashes, probe)
                    yield pa.record_batch(
                        {"word": word_indices, "mask": masks.view(np.int64)}
                    )

        word_masks = (
            keys_df.mapInArrow(compute_bit_masks, "word long, mask long")
            .groupBy("word")
            .agg(F.bit_or("mask"))
            .toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[word_masks.column(0).to_numpy()] = word_masks.column(1).to_numpy()
        return replace(empty_filter, words=words.view(np.uint64))

    def hashed(self, keys: pa.Array) -> np.ndarray:
        if pa.types.is_int64(keys.type):
            return keys.to_numpy().view(np.uint64)
        buffers = (
            (b"".join(chunk), group_offsets([len(key) for key in chunk]))
            for chunk in iter_chunks(keys)
        )
        return np.concatenate(
            [
                hash_spans(data, offsets[:-1], offsets[1:], self.seed)
                for data, offsets in buffers
            ]
        )

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        candidate_indices = np.arange(len(hashes))
        for probe in range(self.probes):
            word_indices, masks = self._bit(hashes[candidate_indices], probe)
            candidate_indices = candidate_indices[
                np.flatnonzero(self.words[word_indices] & masks)
            ]
        return candidate_indices

    def filter(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose `key` may be in the set."""

        @F.arrow_udf("boolean")
        def might_contain(batch: pa.Array) -> pa.Array:
            return pa.array(
                np.bincount(self.passing(self.hashed(batch)), minlength=len(batch)) > 0
            )

        return keys_df.filter(might_contain("key"))

    def _bit(self, hashes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        bit_indices = (rehash(hashes, probe) if probe else hashes) % np.uint64(
            self.bits
        )
        return (bit_indices >> np.uint64(6)).view(np.int64), np.uint64(1) << (
            bit_indices & np.uint64(63)
        )


@dataclass(frozen=True)
class BloomFilterCascade:
    """Exact membership test for keys in the universe the cascade was built from (Larisch et al., 2017).

    The first level encodes the members, the second encodes the first level's false positives, the third encodes the
    members that match the second, and so on until a level has no false positives. Keys outside the universe may still
    produce false positives.
    """

    levels: tuple[BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a boolean membership mask. A key is a member if it passes an odd number of levels."""
        is_member = np.zeros(len(keys), bool)
        candidate_indices = np.arange(len(keys))
        for level in self.levels:
            candidate_indices = candidate_indices[
                level.passing(level.hashed(keys.take(candidate_indices)))
            ]
            is_member[candidate_indices] = ~is_member[candidate_indices]
        return is_member


def build_cascade(
    members_df: DataFrame,
    universe_df: DataFrame,
    first_level_fpp: float | None = None,
    max_bytes: int = MAX_BYTES,
) -> BloomFilterCascade:
    """Build a Bloom filter cascade. Both inputs must have only a non-null string `key` column; duplicates are allowed.

    By default, the first level yields about as many false positives as there are members, so the cascade takes a few
    bytes per member regardless of the size of the universe. Raises `ValueError` if the cascade exceeds `max_bytes`.
    """
    encoded_df = checkpoint_as_table(members_df.distinct())
    n_keys = encoded_df.count()
    fpp = first_level_fpp or min(
        (n_keys + 1) / (universe_df.count() + 1), _INNER_LEVEL_FPP
    )
    levels = [BloomFilter.of(encoded_df, n_keys, fpp, max_bytes=max_bytes)]
    false_positives_df = checkpoint_as_table(levels[0].filter(universe_df).distinct())
    false_positives_df = checkpoint_as_table(
        false_positives_df.join(encoded_df, "key", "left_anti")
    )
    while n_keys := false_positives_df.count():
        levels.append(
            BloomFilter.of(
                false_positives_df, n_keys, _INNER_LEVEL_FPP, len(levels), max_bytes
            )
        )
        if sum(level.words.nbytes for level in levels) > max_bytes:
            raise ValueError(
                f"The cascade needs more than {max_bytes} bytes; allow more, or split the list"
            )
        encoded_df, false_positives_df = false_positives_df, checkpoint_as_table(
            levels[-1].filter(encoded_df)
        )
    return BloomFilterCascade(tuple(levels))
