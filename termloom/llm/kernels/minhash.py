"""MinHash sketches of shingle sets, LSH bucket keys, and filters for candidate pairs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa

from termloom.llm.kernels.words import (
    TextBuffer,
    Words,
    to_list_array,
    distinct,
    mix64,
    ngram_hashes,
    offsets,
)

_PARITY_WORDS = 32
_PAIRS_PER_CHUNK = 1 << 14


@dataclass(frozen=True)
class MinHash:
    """Compare documents by the Jaccard similarity of their word shingle sets.

    A signature has ``chunks * chunk_size`` MinHash values of ``bits`` bits each (Li and König,
    2010). By the pigeonhole principle, two signatures within Hamming distance :attr:`max_distance`
    have a chunk with at most ``chunk_errors`` mismatches (Norouzi, Punjani and Fleet, 2012).
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bits: int = 16
    chunks: int = 21
    chunk_size: int = 6
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 1 <= self.bits <= 16):
            raise ValueError("threshold must be within (0, 1], and bits within 1 to 16")
        if (
            min(self.shingle_words, self.chunks) < 1
            or not 0 <= self.chunk_errors < self.chunk_size
        ):
            raise ValueError(
                "shingles and signatures can't be empty, nor a chunk all errors"
            )

    @property
    def n_hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.chunks * self.chunk_size

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair of this similarity is within :attr:`max_distance`."""
        p_mismatch = (1 - similarity) * (1 - 2.0**-self.bits)
        n = self.n_hashes
        distances = range(self.max_distance + 1)
        return sum(
            comb(n, d) * p_mismatch**d * (1 - p_mismatch) ** (n - d) for d in distances
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``n_shingles``, set ``digest`` (null if empty) and ``sketch``."""
        shingle_sets = self._sets(texts)
        sizes = np.array([len(s) for s in shingle_sets])
        shingles = np.concatenate(shingle_sets)

        sketches = np.zeros(len(texts), self._layout)
        sketches["size"] = sizes
        sketches["signature"][sizes > 0] = self._signatures(shingles, sizes[sizes > 0])
        sketches["parities"] = _parity_sketches(shingles, sizes)
        digests = [
            hashlib.sha256(s).digest()[:16] if len(s) else None for s in shingle_sets
        ]
        columns = {
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "sketch": pa.array([row.tobytes() for row in sketches], pa.binary()),
        }
        return pa.record_batch(columns).to_struct_array()

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set as a list of 64-bit hashes."""
        shingle_sets = self._sets(texts)
        return to_list_array(
            np.array([len(s) for s in shingle_sets]),
            np.concatenate(shingle_sets).view(np.int64),
        )

    def unpack(self, sketches: pa.Array) -> np.ndarray:
        """Deserialize a column of sketches into a NumPy structured array."""
        return np.frombuffer(b"".join(sketches.to_pylist()), self._layout)

    def keys(self, sketches: np.ndarray) -> np.ndarray:
        """Return a row of LSH keys per sketch, one per chunk and choice of ignored positions.

        A key modulo the number of keys gives its column index.
        """
        positions = self._key_places()
        keys = np.zeros((len(sketches), len(positions)), np.uint64)
        for position in positions.T:
            keys = mix64(keys + sketches["signature"][:, position])
        return (keys >> 2).astype(np.int64) // len(positions) * len(
            positions
        ) + np.arange(len(positions))

    def close_pairs(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of pairs within :attr:`max_distance` that may meet the threshold.

        The threshold filter has no false negatives: the symmetric difference of two sets is at
        least their size difference, and at least the number of hash buckets whose parities differ.
        """
        candidates = [np.empty(0, np.int64)]
        sizes = sketches["size"]
        max_diff = (sizes[left] + sizes[right]) * (1 - self.threshold) / (
            1 + self.threshold
        ) + 1e-6
        size_filtered = np.flatnonzero(np.abs(sizes[left] - sizes[right]) <= max_diff)
        parities = sketches["parities"]
        signatures = sketches["signature"]
        for start in range(0, len(size_filtered), _PAIRS_PER_CHUNK):
            pairs = size_filtered[start : start + _PAIRS_PER_CHUNK]
            min_diff = np.bitwise_count(
                parities[left[pairs]] ^ parities[right[pairs]]
            ).sum(axis=1)
            pairs = pairs[min_diff <= max_diff[pairs]]
            distance = (signatures[left[pairs]] != signatures[right[pairs]]).sum(axis=1)
            candidates.append(pairs[distance <= self.max_distance])
        return np.concatenate(candidates)

    def is_first_key(
        self, left: np.ndarray, right: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Check whether each key is the first one shared by its pair of signatures."""
        positions = self._key_places()
        return (left == right)[:, positions].all(axis=2).argmax(axis=1) == keys % len(
            positions
        )

    def are_similar(self, left: list[bytes], right: list[bytes]) -> Iterator[bool]:
        """Yield whether each UTF-8 text pair's exact Jaccard similarity meets the threshold."""
        threshold = Fraction(str(self.threshold))

        @lru_cache(maxsize=4)
        def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            return set(
                zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
            )

        for a, b in zip(map(get_shingles, left), map(get_shingles, right)):
            overlap = len(a & b)
            yield overlap * threshold.denominator >= (
                len(a) + len(b) - overlap
            ) * threshold.numerator

    @property
    def _layout(self) -> np.dtype:
        fields = [("size", "<i8"), ("parities", "<u8", (_PARITY_WORDS,))]
        return np.dtype([*fields, ("signature", "<u2", (self.n_hashes,))], align=True)

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = Words.of(TextBuffer.of(texts, fold_case=True))
        return list(
            map(
                distinct, ngram_hashes(words.hashes(), words.bounds, self.shingle_words)
            )
        )

    def _signatures(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        # An odd multiplier permutes the odd integers. The lowest bit is always 1, so it is dropped.
        values = (shingles >> 32).astype(np.uint32) | 1
        starts = offsets(sizes)[:-1]
        multipliers = (
            mix64(np.arange(self.n_hashes, dtype=np.uint64)).astype(np.uint32) | 1
        )
        minima = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers
        ]
        return np.column_stack(minima) >> 1 & (1 << self.bits) - 1

    def _key_places(self) -> np.ndarray:
        """Return the signature positions hashed into each key."""
        chunks = np.arange(self.n_hashes).reshape(self.chunks, self.chunk_size)
        key_size = self.chunk_size - self.chunk_errors
        return np.array(
            [
                positions
                for chunk in chunks
                for positions in combinations(chunk, key_size)
            ]
        )


def _parity_sketches(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a bitmap per set holding the parity of the shingle count in each hash bucket."""
    bitmaps = np.zeros(len(sizes) * _PARITY_WORDS, np.uint64)
    bitmap_starts = np.repeat(np.arange(len(sizes)) * _PARITY_WORDS, sizes)
    word_idx = bitmap_starts + (shingles >> 6 & _PARITY_WORDS - 1).view(np.int64)
    np.bitwise_xor.at(bitmaps, word_idx, 1 << (shingles & 63))
    return bitmaps.reshape(-1, _PARITY_WORDS)
