"""Compile regular expressions into a single minimal DFA over bytes.

Supports literals, escapes, character classes, ``.``, groups, ``|`` and the greedy quantifiers
``?``, ``*``, ``+`` and ``{m,n}``, with the same semantics as Python's bytes patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np

from termloom.llm.kernels.words import byte_class

_TOKEN_PATTERN = re.compile(
    rb"""(?P<bytes>\[\^?\]?(?:\\.|[^]\\])*\] | \\x[0-9A-Fa-f]{2} | \\[^0-9AbBZ] | [^][(){}|?*+^$\\])
    | (?P<open>\((?:\?:)?) | (?P<close>\)) | (?P<bar>\|)""",
    re.VERBOSE | re.DOTALL,
)
_QUANTIFIER_PATTERN = re.compile(rb"[?*+]|\{(\d+)(,?)(\d*)\}")
_SHORTHAND_QUANTIFIERS = {b"?": (0, 1), b"*": (0, None), b"+": (1, None)}
_MAX_STATES = 50_000
_LANE_BYTES = 1024


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA with start state 0. ``accepts[state]`` holds one flag per pattern.

    ``columns`` maps each byte to its equivalence class, which is a column of ``transitions``.
    """

    columns: bytes
    transitions: np.ndarray
    accepts: np.ndarray

    @classmethod
    def compile(
        cls,
        patterns: Sequence[tuple[str, int]],
        search: bool = False,
        backwards: bool = False,
    ) -> Automaton:
        """Compile patterns and their ``re`` flags using subset construction and minimisation.

        With ``search``, a match may start at any offset. ``backwards`` matches the reversed text.
        """
        nfa = _GlushkovAutomaton(backwards)
        exprs = [nfa.parse(pattern.encode(), flags) for pattern, flags in patterns]
        nfa.follow[0] = reduce(or_, (expr.first for expr in exprs), int(search))
        byte_masks = [
            sum(table[byte] << position for position, table in enumerate(nfa.tables))
            for byte in range(256)
        ]
        alphabet = list(dict.fromkeys(byte_masks))

        subsets, state_ids, transitions = [1], {1: 0}, []
        for subset in subsets:
            reachable = reduce(
                or_, (nfa.follow[member] for member in _iter_set_bits(subset)), 0
            )
            for target in (reachable & mask for mask in alphabet):
                if state_ids.setdefault(target, len(subsets)) == len(subsets):
                    subsets.append(target)
                transitions.append(state_ids[target])
            if len(subsets) > _MAX_STATES:
                raise ValueError(
                    "the patterns need too many states; use fewer counted repeats"
                )
        accepts = [
            [bool(s & (expr.last | expr.nullable)) for expr in exprs] for s in subsets
        ]
        table = np.array(transitions).reshape(len(subsets), -1)
        return cls(
            bytes(map(alphabet.index, byte_masks)), *_minimise(table, np.array(accepts))
        )

    def states(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte.

        The data is split into lanes that run speculatively from the start state in one vectorized
        pass. Each lane is then replayed from its actual initial state until the two runs converge.
        """
        columns = (data + bytes(-len(data) % _LANE_BYTES)).translate(self.columns)
        lanes = np.frombuffer(columns, np.uint8).reshape(-1, _LANE_BYTES).T.copy()
        speculative = np.empty(lanes.shape, np.int32)
        state = np.zeros(lanes.shape[1], np.int32)
        for step in range(min(_LANE_BYTES, len(data))):
            state = self.transitions.take(
                state * self.transitions.shape[1] + lanes[step]
            )
            speculative[step] = state
        states = speculative.T.ravel()[: len(data)]

        view = memoryview(states)
        table = memoryview(self.transitions)
        pos = 0
        for lane_start in range(_LANE_BYTES, len(data), _LANE_BYTES):
            pos = max(pos, lane_start)
            while (
                pos < len(data)
                and (actual := table[view[pos - 1], columns[pos]]) != view[pos]
            ):
                view[pos] = actual
                pos += 1
        return states

    def match_ends(self, data: bytes, start: int) -> list[int]:
        """Return the end offsets of the first pattern's matches at ``start``, shortest first."""
        table = memoryview(self.transitions)
        accepts = memoryview(self.accepts)
        # No pattern matches byte 0xFF, so its transition leads to the dead state.
        state, dead_state = 0, table[0, self.columns[-1]]
        ends = [start] if accepts[0, 0] else []
        for pos in range(start, len(data)):
            state = table[state, self.columns[data[pos]]]
            if state == dead_state:
                break
            if accepts[state, 0]:
                ends.append(pos + 1)
        return ends


class _Subexpression(NamedTuple):
    """A subexpression's first and last position bitsets and whether it matches the empty string."""

    nullable: bool = True
    first: int = 0
    last: int = 0


class _GlushkovAutomaton:
    """A Glushkov NFA with one position per byte class in the patterns, plus start position 0."""

    def __init__(self, backwards: bool) -> None:
        self.backwards = backwards
        self.tables = [bytes([1] * 256)]
        self.follow = [0]

    def parse(self, pattern: bytes, flags: int) -> _Subexpression:
        expr, end = self._alternatives(pattern, flags, 0)
        if end != len(pattern):
            raise ValueError(f"unbalanced or unsupported syntax in {pattern!r}")
        return expr

    def _alternatives(
        self, pattern: bytes, flags: int, pos: int
    ) -> tuple[_Subexpression, int]:
        branches = [_Subexpression()]
        while (token := _TOKEN_PATTERN.match(pattern, pos)) and not token["close"]:
            if token["bar"]:
                branches.append(_Subexpression())
                pos = token.end()
            else:
                expr, pos = self._repeated(token, flags)
                branches[-1] = self._concatenate(branches[-1], expr)
        return _Subexpression(*(reduce(or_, values) for values in zip(*branches))), pos

    def _repeated(self, token: re.Match, flags: int) -> tuple[_Subexpression, int]:
        atom, pos = self._item(token, flags)
        if not (quantifier := _QUANTIFIER_PATTERN.match(token.string, pos)):
            return atom, pos
        min_count, max_count = _parse_quantifier(quantifier)
        n_copies = max(min_count, 1) if max_count is None else max_count
        copies = [atom, *(self._item(token, flags)[0] for _ in range(n_copies - 1))][
            :n_copies
        ]
        if max_count is None:
            self._link(copies[-1], copies[-1])
        optional = [copy._replace(nullable=True) for copy in copies[min_count:]]
        return (
            reduce(self._concatenate, copies[:min_count] + optional, _Subexpression()),
            quantifier.end(),
        )

    def _item(self, token: re.Match, flags: int) -> tuple[_Subexpression, int]:
        if token["open"]:
            inner, pos = self._alternatives(token.string, flags, token.end())
            if not token.string.startswith(b")", pos):
                raise ValueError(
                    f"unbalanced or unsupported syntax in {token.string!r}"
                )
            return inner, pos + 1
        position_bit = 1 << len(self.tables)
        self.tables.append(byte_class(token["bytes"], flags))
        self.follow.append(0)
        return _Subexpression(False, position_bit, position_bit), token.end()

    def _concatenate(
        self, left: _Subexpression, right: _Subexpression
    ) -> _Subexpression:
        if self.backwards:
            left, right = right, left
        self._link(left, right)
        return _Subexpression(
            left.nullable and right.nullable,
            left.first | (right.first if left.nullable else 0),
            right.last | (left.last if right.nullable else 0),
        )

    def _link(self, left: _Subexpression, right: _Subexpression) -> None:
        for position in _iter_set_bits(left.last):
            self.follow[position] |= right.first


def _parse_quantifier(quantifier: re.Match) -> tuple[int, int | None]:
    if quantifier[0] in _SHORTHAND_QUANTIFIERS:
        return _SHORTHAND_QUANTIFIERS[quantifier[0]]
    min_count, comma, max_count = quantifier.groups()
    return int(min_count), (
        None if comma and not max_count else int(max_count or min_count)
    )


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield (highest_bit := bitset.bit_length() - 1)
        bitset ^= 1 << highest_bit


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states using Moore's partition refinement."""

    def factorize_rows(rows: np.ndarray) -> np.ndarray:
        row_ids: dict[bytes, int] = {}
        return np.array(
            [row_ids.setdefault(row.tobytes(), len(row_ids)) for row in rows], np.int32
        )

    blocks = factorize_rows(accepts)
    while (
        refined := factorize_rows(np.column_stack((blocks, blocks[transitions])))
    ).max() > blocks.max():
        blocks = refined
    representatives = np.unique(blocks, return_index=True)[1]
    return blocks[transitions[representatives]], accepts[representatives]
