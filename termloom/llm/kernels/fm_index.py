"""A word-level FM-index (Ferragina and Manzini, 2000) with batched phrase search."""

import numpy as np

END_OF_TEXT = 0


class FmIndex:
    """The Burrows-Wheeler transform of texts of positive symbols, each ending in ``END_OF_TEXT``.

    Rows are the suffixes in sorted order. Positions are stored only for suffixes that begin at the
    start of a text or at a multiple of ``sample_rate``.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16) -> None:
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        is_sampled = (suffixes % sample_rate == 0) | (bwt == END_OF_TEXT)
        self._n_rows = len(symbols)
        self._preceding = WaveletTree(bwt)
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row range of each phrase ``symbols[end - length:end]`` using backward search.

        Phrases must use the index's symbols, with ``END_OF_TEXT`` for out-of-vocabulary words.
        """
        ranges = np.tile([[0], [self._n_rows]], len(ends))
        active, n_matched = np.arange(len(ends)), 0
        while len(active):
            n_matched += 1
            query_symbols = symbols[ends[active] - n_matched]
            low, high = self._preceding.sorted_rank(query_symbols, ranges[:, active])
            high = np.where(query_symbols == END_OF_TEXT, low, high)
            ranges[:, active] = low, high
            active = active[(low < high) & (lengths[active] > n_matched)]
        return ranges[0], ranges[1]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's suffix position by following the LF mapping to the nearest sample."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            done = self._sampled.get(rows)
            positions[pending[done]] = (
                self._samples[self._sampled.rank(rows[done])] + steps
            )
            pending = pending[~done]
            rows = self._preceding.sorted_position(rows[~done])
            steps += 1
        return positions


class WaveletTree:
    """A wavelet tree stored level by level, as a wavelet matrix (Claude and Navarro, 2012).

    Levels run from the least to the most significant bit, so the leaves are in sorted order.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate((symbols.compress(~bits), symbols.compress(bits)))

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each symbol's count before a position plus the total count of smaller symbols."""
        for level, bits in enumerate(self._levels):
            positions = bits.partitioned(positions, symbols >> level & 1)
        return positions

    def sorted_position(self, positions: np.ndarray) -> np.ndarray:
        """Return the :meth:`sorted_rank` of the symbol stored at each position."""
        for bits in self._levels:
            positions = bits.partitioned(positions, bits.get(positions))
        return positions


class BitVector:
    """Packed bits with a cumulative popcount per 64-bit word for constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self._n_zeros = len(bits) - popcounts.sum()

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 != 0
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & mask
        )

    def partitioned(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map ``bits`` at ``positions`` to their indices after a stable, zeros-first partition."""
        n_ones = self.rank(positions)
        return np.where(bits, self._n_zeros + n_ones, positions - n_ones)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties (Larsson and Sadakane).

    End-of-text markers are ordered by position, so comparisons never cross text boundaries.
    """
    n, is_end = len(symbols), symbols == END_OF_TEXT
    end_counts = np.cumsum(is_end)
    rank = np.where(is_end, end_counts, symbols + end_counts[-1])
    base = max(n, rank.max() + 1)
    order = np.arange(n)
    tied = np.arange(n)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * base + rank.take(suffixes + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1, append=-1) != 0
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied.compress(~(is_group_start[:-1] & is_group_start[1:]))
        prefix_length *= 2
    return order
