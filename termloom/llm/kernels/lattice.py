"""Marginalize over all segmentations of words into subword pieces (Kudo, 2018).

Sums are computed in log space to support words of any length. Every byte of a word must itself be
a piece in the vocabulary.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termloom.llm.batches import chunk_slices
from termloom.llm.kernels.words import SEPARATOR, TextBuffer, enumerate_groups

WORD_START = b" "

_LATTICE_BYTES = 1 << 15
# Limits the size (nodes x languages) of each forward pass.
_MAX_CELLS = 1 << 19


class PieceTrie:
    """A byte-level trie of vocabulary pieces, rooted at node 0."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        internal = sorted(
            {piece[:size] for piece in pieces for size in range(len(piece))}
        )
        leaves = sorted({*pieces} - {*internal})
        node_ids = {prefix: node for node, prefix in enumerate(internal + leaves)}
        edges = [
            (node_ids[x[:-1]] << 8 | x[-1], node) for x, node in node_ids.items() if x
        ]
        self.n_pieces = len(pieces)
        self.n_inner = len(internal)
        self.piece_at = np.full(len(node_ids), -1, np.int32)
        self.piece_at[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))
        self._links = np.array(edges, np.int32).T
        self._children: np.ndarray | None = None

    def find(self, data: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
        """Return the starts, ends and IDs of the pieces in ``data`` that end within ``limits``."""
        starts = ends = np.arange(len(data), dtype=np.int32)
        nodes, matches = np.zeros_like(starts), []
        while len(starts):
            nodes, ends = self._child(nodes, data.take(ends)), ends + 1
            pieces = self.piece_at.take(nodes)
            matches.append(
                [column.compress(pieces >= 0) for column in (starts, ends, pieces)]
            )
            is_active = (
                (nodes > 0) & (nodes < self.n_inner) & (ends < limits.take(starts))
            )
            starts, ends, nodes = (
                column.compress(is_active) for column in (starts, ends, nodes)
            )
        return list(map(np.concatenate, zip(*matches)))

    def _child(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each internal node's child for the given byte, or 0 if there is none."""
        # The dense table is large, so build it lazily in the task to avoid serializing it.
        if self._children is None:
            self._children = np.zeros(self.n_inner << 8, np.int32)
            self._children[self._links[0]] = self._links[1]
        return self._children.take(nodes << 8 | next_bytes)


def log_likelihoods(
    words: pa.Array, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Return the log probability of each word under each column of piece ``probabilities``."""
    log_probs = np.log(probabilities.T, order="C")
    result = np.empty((len(log_probs), len(words)))
    for chunk, lattice in _iter_lattices(words, trie):
        block_size = 1 + _MAX_CELLS // len(lattice.depths)
        for start in range(0, len(log_probs), block_size):
            block = slice(start, start + block_size)
            span_log_probs = lattice.forward(log_probs[block]).take(
                lattice.last_nodes, axis=1
            )
            result[block, chunk] = np.add.reduceat(
                span_log_probs, lattice.first_stretches, axis=1
            )
    return result.T


def expected_counts(
    words: pa.Array, counts: np.ndarray, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Return each piece's expected count over all segmentations, weighted by word ``counts``."""
    result = np.zeros(trie.n_pieces)
    log_probs = np.log(probabilities)
    for chunk, lattice in _iter_lattices(words, trie):
        (alpha,), (beta,) = lattice.forward(log_probs[None]), lattice.backward(
            log_probs[None]
        )
        edge_log_probs = (
            alpha[lattice.tails] + log_probs[lattice.pieces] + beta[lattice.heads]
        )
        marginals = np.exp(
            edge_log_probs - alpha[lattice.last_nodes][lattice.stretches]
        )
        result += np.bincount(
            lattice.pieces, marginals * counts[chunk][lattice.words], len(result)
        )
    return result


class _Lattice:
    """A segmentation lattice of ``words``, with ``pieces`` as edges from ``tails`` to ``heads``.

    A position that no piece crosses is a boundary in every segmentation. These boundaries split a
    word into independent spans (``stretches``) whose likelihoods multiply, so all spans are
    processed together. Each span has its own nodes, with ``depths`` measured from its start.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie) -> None:
        buffer = TextBuffer.of(words)
        data = np.frombuffer(
            buffer.data.replace(bytes([SEPARATOR]), WORD_START), np.uint8
        )[:-1]
        bounds = buffer.starts - 1
        word_ids = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(bounds))
        starts, ends, self.pieces = trie.find(data, bounds[1:][word_ids])

        n_crossing = np.cumsum(np.bincount(starts + 1) - np.bincount(ends))
        span_ids = np.cumsum(n_crossing == 0, dtype=np.int32) - 1
        lengths = np.diff(np.flatnonzero(n_crossing == 0))
        self.words = word_ids[starts]
        self.stretches = span_ids[starts]
        self.tails, self.heads = starts + self.stretches, ends + self.stretches
        self.first_stretches = span_ids[bounds[:-1]]
        self.last_nodes = np.cumsum(lengths + 1) - 1
        node_span_ids, self.depths = enumerate_groups(lengths + 1)
        self._heights = lengths[node_span_ids] - self.depths

    def forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each node's log-sum-exp over incoming paths, per row of ``log_probs``."""
        return self._sweep(self.tails, self.heads, self.depths, log_probs)

    def backward(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each node's log-sum-exp over outgoing paths, per row of ``log_probs``."""
        return self._sweep(self.heads, self.tails, self._heights, log_probs)

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        levels: np.ndarray,
        log_probs: np.ndarray,
    ) -> np.ndarray:
        order = np.argsort(levels[targets] * len(levels) + targets)
        sources = sources[order]
        targets = targets[order]
        pieces = self.pieces[order]
        edge_offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
        nodes = targets[edge_offsets[:-1]]
        log_sums = np.zeros((len(log_probs), len(levels)))
        for start, stop in pairwise(
            np.flatnonzero(np.diff(levels[nodes], prepend=0, append=0))
        ):
            edges = slice(edge_offsets[start], edge_offsets[stop])
            scores = log_sums.take(sources[edges], axis=1) + log_probs.take(
                pieces[edges], axis=1
            )
            group_starts = edge_offsets[start:stop] - edges.start
            log_sums[:, nodes[start:stop]] = np.logaddexp.reduceat(
                scores, group_starts, axis=1
            )
        return log_sums


def _iter_lattices(
    words: pa.Array, trie: PieceTrie
) -> Iterator[tuple[slice, _Lattice]]:
    for chunk in chunk_slices(pc.binary_length(words).to_numpy() + 1, _LATTICE_BYTES):
        yield chunk, _Lattice(words[chunk], trie)
