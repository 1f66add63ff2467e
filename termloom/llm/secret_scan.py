"""Detect credentials in text using a single automaton for all rules.

The rules are compiled once into a deterministic finite automaton (DFA) that scans a batch of texts
in reverse and flags every byte offset where a match starts. The cost per byte is independent of the
number of rules, and there is no backtracking. Per-rule automata then run forward from only those
few offsets to find the boundaries of each secret.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from termloom.llm.batches import map_texts
from termloom.llm.kernels.automaton import Automaton
from termloom.llm.kernels.words import TextBuffer, to_list_array
from termloom.llm.spans import replace_spans


@dataclass(frozen=True)
class SecretRule:
    """A ``secret`` pattern of at least ``min_length`` bytes, directly after a ``context`` pattern.

    Both patterns match greedily. Prefer ``min_length`` to counted repetition, which multiplies the
    number of automaton states. The span covers only the secret, or the full match if
    ``with_context`` is set.
    """

    kind: str
    secret: str
    context: str = ""
    min_length: int = 1
    flags: int = 0
    with_context: bool = False


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        context=r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        secret=r"[A-Za-z0-9+/_.=-]+",
        min_length=6,
        flags=re.IGNORECASE,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus the published formats of common keys and tokens.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=30),
    SecretRule(
        "bearer",
        context=r"bearer +",
        secret=r"[\w.~+/-]+=*",
        min_length=32,
        flags=re.IGNORECASE,
    ),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]+", min_length=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", min_length=24),
    SecretRule("google", r"AIza[\w-]+", min_length=39),
)


def find_secrets(
    text: Column | str, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> Column:
    """Return a text's secrets as ``array<struct<kind, start, end>>``, sorted by start, then rule.

    Offsets are in code points, and the end is exclusive. Each rule yields its leftmost
    non-overlapping matches; a match that is too short is dropped, but still consumes its input.
    Matches of different rules may overlap. Null or empty text has no secrets, and there is no limit
    on text length.
    """
    scanner = SecretScanner.of(rules)
    return map_texts(
        text, scanner.scan, "array<struct<kind: string, start: int, end: int>>"
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Redact secrets in ``text`` and record their original spans in the ``secrets`` column.

    All rows, including duplicates, and all other columns are preserved. Null text stays null, and
    empty input returns no rows.
    """
    scanned = documents.withColumn("secrets", find_secrets("text", rules))
    return scanned.withColumn(
        "text", replace_spans(col("text"), col("secrets"), replacement)
    )


@dataclass(frozen=True)
class SecretScanner:
    """Compiled rules: the ``combined`` automaton, plus one for each context and secret pattern."""

    rules: Sequence[SecretRule]
    combined: Automaton
    contexts: list[Automaton]
    secrets: list[Automaton]

    @classmethod
    def of(cls, rules: Sequence[SecretRule]) -> SecretScanner:
        """Compile one or more rules into a scanner."""
        secrets = [Automaton.compile([(rule.secret, rule.flags)]) for rule in rules]
        if not rules or any(secret.accepts[0, 0] for secret in secrets):
            raise ValueError("there must be a rule, and no secret may be empty")
        contexts = [Automaton.compile([(rule.context, rule.flags)]) for rule in rules]
        full_patterns = [
            (f"({rule.context})({rule.secret})", rule.flags) for rule in rules
        ]
        return cls(
            rules,
            Automaton.compile(full_patterns, search=True, backwards=True),
            contexts,
            secrets,
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the list of secret spans for each text."""
        buffer = TextBuffer.of(texts)
        states = self.combined.states(buffer.data[::-1])[::-1]
        starts = np.flatnonzero(self.combined.accepts.any(axis=1)[states])
        matches = sorted(
            (start, rule_index, end)
            for rule_index, is_match_start in enumerate(
                self.combined.accepts[states[starts]].T
            )
            for start, end in self._matches(
                rule_index, buffer.data, starts[is_match_start]
            )
        )
        start, rule_index, end = np.array(matches, np.int64).reshape(-1, 3).T
        spans = pa.record_batch(
            {
                "kind": pa.array([rule.kind for rule in self.rules]).take(rule_index),
                "start": buffer.code_points_before(start).astype(np.int32),
                "end": buffer.code_points_before(end).astype(np.int32),
            }
        )
        counts = np.bincount(buffer.text_at(start), minlength=len(texts))
        return to_list_array(counts, spans.to_struct_array())

    def _matches(
        self, rule_index: int, data: bytes, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the byte spans of one rule's leftmost matches, given all match start offsets."""
        rule = self.rules[rule_index]
        while len(starts):
            for start in reversed(
                self.contexts[rule_index].match_ends(data, int(starts[0]))
            ):
                if ends := self.secrets[rule_index].match_ends(data, start):
                    break
            if ends[-1] - start >= rule.min_length:
                yield int(starts[0]) if rule.with_context else start, ends[-1]
            starts = starts[np.searchsorted(starts, ends[-1]) :]
