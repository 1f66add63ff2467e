"""Identify languages with unigram models over a fixed, public vocabulary of subword pieces.

Each language has its own distribution over pieces. The forward algorithm sums a word's probability
over all segmentations, which avoids bias from any one tokenizer's segmentation. The probabilities
are fitted by expectation-maximisation (EM) on a distributed table of word counts.

Two background models are scored alongside the languages so that out-of-distribution text gets a low
score. One is uniform over all pieces, approximating an unknown script, and the other is uniform
over ASCII letters.
"""

from __future__ import annotations

import os
import warnings
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    floor,
    lit,
    log2,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from termloom.llm.batches import map_texts, text_chunk_slices
from termloom.llm.kernels.lattice import (
    WORD_START,
    PieceTrie,
    expected_counts,
    log_likelihoods,
)
from termloom.llm.kernels.words import TextBuffer, Words, byte_class
from termloom.llm.rows import unique_column_name
from termloom.runtime import materialize, partition_by

UNDETERMINED = "und"

_DEFAULT_VOCABULARY = "piece_bpe_32k.model"
_LETTER_PATTERN = r"\p{L}"
_WORD_BYTES = byte_class(rb"[a-z\x80-\xFF]")
_SMOOTHING = 0.01
_BACKGROUND_PRIOR = 1e-3
_BINS_PER_BIT = 8
_LANGUAGES_PER_CHUNK = 32


def load_pieces(path: str | None = None) -> list[bytes]:
    """Load the lowercase pieces of a SentencePiece model, plus all single bytes as a fallback.

    ``path`` defaults to ``piece_bpe_32k.model`` in the ``TOKENIZER_DIR`` directory.
    """
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {_DEFAULT_VOCABULARY}"
        )
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    piece_ids = (
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    )
    decoded = (
        model.id_to_piece(i).replace("▁", WORD_START.decode()) for i in piece_ids
    )
    pieces = {piece.encode() for piece in decoded if piece == piece.lower()}
    return sorted(pieces | {bytes([byte]) for byte in range(256)})


@dataclass(frozen=True)
class LanguageModel:
    """Unigram piece ``probabilities``, with one column per language, then per background model."""

    languages: list[str]
    log_priors: np.ndarray
    trie: PieceTrie
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        pieces: Sequence[bytes],
        max_rows: int = 4_000,
        iterations: int = 3,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on ``text`` and ``lang``, using at most ``max_rows`` distinct texts per language.

        Supports any number of languages. Priors count all rows, including duplicates. Other columns
        are ignored, as are rows with no language or no letters. If no usable rows remain, as with
        empty input, the model labels every text as undetermined.
        """
        usable = (
            labelled.select("lang", "text")
            .filter(col("text").rlike(_LETTER_PATTERN))
            .dropna()
        )
        hashed = usable.withColumn(
            "lot", shiftrightunsigned(xxhash64(lit(seed), "text"), 1)
        )
        row_counts, cutoffs = _sizes_and_cutoffs(hashed, max_rows)
        languages = list(row_counts)
        trie = PieceTrie(pieces)
        probabilities = np.full((len(pieces), len(languages)), 1 / len(pieces))
        if languages:
            word_counts = materialize(_count_words(_sample_texts(hashed, cutoffs)))
            for _ in range(iterations):
                probabilities = _run_em_step(word_counts, trie, probabilities)
        backgrounds = _background_distributions(pieces)
        priors = [n_rows / row_counts.total() for n_rows in row_counts.values()]
        log_priors = np.log(priors + [_BACKGROUND_PRIOR] * len(backgrounds))
        return cls(
            languages, log_priors, trie, np.column_stack([probabilities, *backgrounds])
        )

    def identify(self, text: Column | str) -> Column:
        """Predict the most likely language and its posterior, as ``struct<lang, score>``.

        Texts and words are never truncated. Text in an unseen language gets the closest known
        language with a score near 0. Null text or text with no letters gets ``und`` with score 0.
        Ties are broken by language sort order.
        """
        kernel = partial(
            _predict_languages,
            self.languages,
            self.log_priors,
            self.trie,
            self.probabilities,
        )
        return map_texts(make_valid_utf8(text), kernel, "lang string, score double")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Rows are returned unchanged, and
    duplicates get the same result. Null texts and texts with no letters are dropped. If the model
    has no trained languages, a warning is issued and every text containing a letter is kept.
    """
    if not model.languages:
        warnings.warn(
            "no text had a language to learn from; none is filtered by it", stacklevel=2
        )
        return documents.filter(col("text").rlike(_LETTER_PATTERN))
    temp_col = unique_column_name(documents, "language")
    is_target = col(temp_col).lang.isin(
        list(model.languages if languages is None else languages)
    )
    identified = documents.withColumn(temp_col, model.identify("text"))
    return identified.filter(is_target & (col(temp_col).score >= min_score)).drop(
        temp_col
    )


def _background_distributions(pieces: Sequence[bytes]) -> list[np.ndarray]:
    is_letter = [
        len(piece) == 1 and (piece.islower() or piece == WORD_START) for piece in pieces
    ]
    return [
        _smoothed_probabilities(np.ones(len(pieces))),
        _smoothed_probabilities(np.array(is_letter)),
    ]


def _smoothed_probabilities(counts: np.ndarray) -> np.ndarray:
    return (1 - _SMOOTHING) * counts / counts.sum(axis=0) + _SMOOTHING / len(counts)


def _words(texts: pa.Array) -> Words:
    return Words.of(TextBuffer.of(pc.utf8_lower(texts)), _WORD_BYTES)


def _predict_languages(
    languages: list[str],
    log_priors: np.ndarray,
    trie: PieceTrie,
    probabilities: np.ndarray,
    texts: pa.Array,
) -> pa.Array:
    best_idx = np.full(len(texts), len(languages))
    score = np.zeros(len(texts))
    has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
    if languages and has_letter.true_count:
        text_log_probs = _text_log_likelihoods(
            texts.filter(has_letter), trie, probabilities
        )
        log_joint = np.column_stack(list(text_log_probs)) + log_priors
        row_idx = np.flatnonzero(has_letter)
        lang_log_joint = log_joint[:, : len(languages)]
        best_idx[row_idx] = lang_log_joint.argmax(axis=1)
        score[row_idx] = np.exp(
            lang_log_joint.max(axis=1) - np.logaddexp.reduce(log_joint, axis=1)
        )
    lang = pa.array([*languages, UNDETERMINED]).take(best_idx)
    return pa.record_batch({"lang": lang, "score": score}).to_struct_array()


def _text_log_likelihoods(
    texts: pa.Array, trie: PieceTrie, probabilities: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the texts' log-likelihoods under each model, scoring each distinct word only once."""
    words = _words(texts)
    word_ids, vocabulary = words.encode()
    for start in range(0, probabilities.shape[1], _LANGUAGES_PER_CHUNK):
        chunk = probabilities[:, start : start + _LANGUAGES_PER_CHUNK]
        for word_log_probs in log_likelihoods(vocabulary, trie, chunk).T:
            yield np.add.reduceat(word_log_probs.take(word_ids), words.bounds[:-1])


def _sizes_and_cutoffs(
    hashed: DataFrame, max_rows: int
) -> tuple[Counter[str], dict[str, int]]:
    """Return per-language row counts and hash cutoffs that sample at most ``max_rows`` texts.

    Both are ordered by language and come from a log-scale histogram of the sampling hash (``lot``).
    It has at most a few hundred rows per language, so no task has to sort all of a language's rows.
    """
    bins = (
        hashed.groupBy("lang", floor(_BINS_PER_BIT * log2(col("lot") + 1.0)))
        .agg(F.min("lot"), F.max("lot"), count_distinct("lot"), count("*"))
        .collect()
    )
    row_counts = Counter()
    text_counts = Counter()
    cutoffs = {}
    for lang, _, min_hash, max_hash, n_distinct, n_rows in sorted(bins):
        row_counts[lang] += n_rows
        text_counts[lang] += n_distinct
        cutoffs[lang] = (
            max_hash if text_counts[lang] <= max_rows else cutoffs.get(lang, min_hash)
        )
    return row_counts, cutoffs


def _sample_texts(hashed: DataFrame, cutoffs: dict[str, int]) -> DataFrame:
    """Select distinct texts within the hash cutoffs, as ``language`` (an index) and ``text``."""
    lang_id = array_position(lit(list(cutoffs)), col("lang")) - 1
    cutoff = lit(list(cutoffs.values()))[lang_id.cast("int")]
    return (
        hashed.filter(col("lot") <= cutoff)
        .select(lang_id.alias("language"), "text")
        .distinct()
    )


def _count_words(sample: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"]):
                words = _words(batch["text"][chunk])
                word_ids, vocabulary = words.encode()
                lang_ids = np.repeat(batch["language"][chunk].to_numpy(), words.counts)
                packed_keys, counts = np.unique(
                    lang_ids << 32 | word_ids, return_counts=True
                )
                decoded = vocabulary.take(packed_keys & 0xFFFFFFFF).cast(pa.binary())
                yield pa.record_batch(
                    {"language": packed_keys >> 32, "word": decoded, "n": counts}
                )

    partials = sample.mapInArrow(
        count_partition, "language bigint, word binary, n bigint"
    )
    return (
        partition_by(partials, "word")
        .groupBy("language", "word")
        .agg(F.sum("n").alias("n"))
    )


def _run_em_step(
    word_counts: DataFrame, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Run one EM iteration, collecting only the totals per language and piece to the driver."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(probabilities.shape)
        for batch in batches:
            for lang_id in batch["language"].unique().to_pylist():
                lang_rows = batch.filter(pc.equal(batch["language"], lang_id))
                counts = lang_rows["n"].to_numpy()
                lang_probs = probabilities[:, lang_id].copy()
                totals[:, lang_id] += expected_counts(
                    lang_rows["word"], counts, trie, lang_probs
                )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch({"cell": flat_indices, "uses": totals.take(flat_indices)})

    partials = word_counts.mapInArrow(run_e_step, "cell bigint, uses double")
    aggregated = partials.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(probabilities.shape)
    counts.put(aggregated["cell"].to_numpy(), aggregated["uses"].to_numpy())
    return _smoothed_probabilities(counts)
