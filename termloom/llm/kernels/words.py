"""Tokenize and hash batches of texts without allocating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# This byte never occurs in valid UTF-8, so it is a safe delimiter between texts.
SEPARATOR = 0xFF

# The increment and the multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def byte_class(pattern: bytes, flags: int = 0) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``pattern`` to 1, others to 0."""
    matches = re.compile(pattern, flags).fullmatch
    return bytes(
        byte != SEPARATOR and bool(matches(bytes([byte]))) for byte in range(256)
    )


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + _GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ values >> 31


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the group sizes."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - offsets(counts)[group_ids]


def to_list_array(counts: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Split ``values`` into an Arrow list array with list lengths given by ``counts``."""
    return pa.ListArray.from_arrays(offsets(counts).astype(np.int32), values)


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated UTF-8 texts, each surrounded by separators. Nulls are treated as empty.

    Text ``i`` begins at ``starts[i]``; a final entry marks the end of the buffer.
    """

    data: bytes
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold_case: bool = False) -> TextBuffer:
        """Concatenate texts into a buffer, lowercasing ASCII letters if ``fold_case`` is set."""
        parts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = bytes([SEPARATOR]).join([b"", *parts, b""])
        starts = 1 + offsets(np.array([len(part) + 1 for part in parts], np.int64))
        return cls(data.lower() if fold_case else data, starts)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains or ends at each byte position."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def code_points_before(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in the buffer to code point offsets within each text."""
        if not len(positions):
            return positions
        continuations = np.flatnonzero(np.frombuffer(self.data, np.uint8) >> 6 == 0b10)
        starts = self.starts[self.text_at(positions)]
        skipped = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, starts
        )
        return positions - starts - skipped


@dataclass(frozen=True)
class Words:
    """Byte ranges of the words in a buffer. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    buffer: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, buffer: TextBuffer, word_bytes: bytes = NON_SPACE) -> Words:
        """Tokenize the buffer into maximal runs of bytes in the given :func:`byte_class`."""
        in_word = np.frombuffer(buffer.data.translate(word_bytes), bool)
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        return cls(buffer, starts, ends, np.searchsorted(starts, buffer.starts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning collision-free word ids and the vocabulary."""
        edges = np.append(
            np.column_stack((self.starts, self.ends)), len(self.buffer.data)
        )
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(self.buffer.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(edges) - 1, buffers
        )
        encoded = words_and_gaps.take(
            np.arange(0, len(edges) - 1, 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Hash each word to 64 bits in 8-byte chunks. Hashes are stable across batches."""
        data = self.buffer.data
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
        n_chunks = (lengths + 7) // 8
        word_idx, chunk_idx = enumerate_groups(n_chunks)
        excess_bits = 8 * np.maximum(8 * (chunk_idx + 1) - lengths[word_idx], 0)
        chunks = uint64_view[self.starts[word_idx] + 8 * chunk_idx] << excess_bits.view(
            np.uint64
        )
        chunk_hashes = mix64(chunks ^ chunk_idx.view(np.uint64) * _GOLDEN_RATIO_64)
        return np.add.reduceat(chunk_hashes, offsets(n_chunks)[:-1]) + lengths.view(
            np.uint64
        )


def ngram_hashes(hashes: np.ndarray, bounds: np.ndarray, n: int) -> list[np.ndarray]:
    """Hash the token n-grams of each text. A text with 1 to ``n - 1`` tokens yields one n-gram."""
    counts = np.diff(bounds)
    ngram_counts = np.maximum(counts - n + 1, np.minimum(counts, 1))
    text_idx, position = enumerate_groups(ngram_counts)
    start = bounds[text_idx] + position
    end = bounds[text_idx + 1]
    ngrams = mix64(hashes[start])
    for step in range(1, n):
        ngrams = mix64(
            ngrams + hashes.take(start + step, mode="clip") * (start + step < end)
        )
    return np.split(ngrams, offsets(ngram_counts)[1:-1])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Faster than ``np.unique`` on short arrays."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values.compress(is_first)
