"""Score text quality with a support vector machine on naive Bayes features (NBSVM).

Each text is represented as a set of hashed n-grams, scaled by their log-count ratios between
high- and low-quality texts. Training examples stay on the executors in blocks. In each round, every
block runs dual coordinate descent on its local examples, and the weight updates are summed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from termloom.llm.batches import map_texts
from termloom.llm.kernels.svm import (
    Examples,
    fit_sigmoid,
    log_count_ratios,
    logistic,
    margins,
)
from termloom.llm.kernels.words import TextBuffer, Words, distinct, mix64, ngram_hashes
from termloom.runtime import materialize, materialize_with_metrics

N_FEATURES = 1 << 20

_WORD_NGRAM_SIZES = (1, 2)
_SHAPE_NGRAM_SIZES = (1, 2, 3, 5)
# Maps a word's first and last byte to a character class for its shape. Punctuation maps to itself.
_BYTE_TO_SHAPE = np.arange(256, dtype=np.uint64)
_BYTE_TO_SHAPE[ord("0") : ord("9") + 1] = ord("0")
_BYTE_TO_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_TO_SHAPE[ord("a") : ord("z") + 1] = _BYTE_TO_SHAPE[0x80:] = ord("a")
# One in this many examples is held out from SVM training to calibrate margins into probabilities.
_CALIBRATION_INTERVAL = 8
# Above this many blocks, vectors are summed per slice on the executors before being collected.
_GATHERED_BLOCKS = 8
_SLICE_LENGTH = 1 << 16
_SLICE_SCHEMA = "name string, start bigint, block bigint, values binary"


def ngram_features(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's feature indices: word n-grams, word shape n-grams and a length bucket.

    A shape encodes the class of a word's first and last character, and whether it repeats the
    previous word. Shapes generalize all-caps text, symbol noise and repetition to unseen words.
    """
    words = Words.of(TextBuffer.of(texts))
    data = np.frombuffer(words.buffer.data, np.uint8)
    hashes = words.hashes()
    is_repeat = hashes == np.roll(hashes, 1)
    is_repeat[words.bounds[:-1][words.counts > 0]] = False
    first = _BYTE_TO_SHAPE[data[words.starts]]
    last = _BYTE_TO_SHAPE[data[words.ends - 1]]
    shapes = mix64(first << 9 | last << 1 | is_repeat)
    feature_groups = [
        *(ngram_hashes(hashes, words.bounds, n) for n in _WORD_NGRAM_SIZES),
        *(ngram_hashes(shapes, words.bounds, n) for n in _SHAPE_NGRAM_SIZES),
        np.log2(words.counts + 1).astype(np.uint64)[:, None],
    ]
    return [
        distinct(np.concatenate(arrays).astype(np.int32) & N_FEATURES - 1)
        for arrays in zip(*feature_groups)
    ]


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios and SVM weights per hashed feature, with sigmoid calibration parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_rows: int = 20_000,
        cost: float = 1.0,
        rounds: int = 6,
        block_bytes: int = 16 << 20,
        seed: int = 0,
    ) -> QualityModel:
        """Train on the ``documents`` labelled 0 or 1 in ``labels`` (``doc_id, label``).

        Samples at most ``max_rows`` labelled documents. ``cost`` trades off the hinge loss against
        the weight norm, and each task holds about ``block_bytes`` of features.

        Null ids and other label values are ignored. Duplicate ids count once, with their lowest
        label. Texts are never truncated, and other columns are ignored. With no training examples,
        such as for an empty table, the model scores every text 0.5.
        """
        blocks, n_blocks = _build_example_blocks(
            documents, labels, max_rows, block_bytes, seed
        )
        training = blocks.filter("block >= 0")
        calibration = blocks.filter("block < 0")
        ratios = _fit_ratios(training, n_blocks)
        weights = _fit_weights(training, n_blocks, ratios, cost, rounds)

        def compute_margins(block_id: int, examples: Examples) -> dict[str, np.ndarray]:
            values = margins(examples.features, ratios, weights)
            return {
                f"margins {block_id}": np.column_stack((values, examples.signs)).ravel()
            }

        pairs = np.concatenate(
            [[], *_map_reduce_blocks(calibration, n_blocks, compute_margins).values()]
        )
        return cls(ratios, weights, *fit_sigmoid(*pairs.reshape(-1, 2).T))

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. Null is treated as empty."""
        ratios = self.ratios
        weights = self.weights
        slope = self.slope
        intercept = self.intercept

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            values = margins(ngram_features(texts), ratios, weights)
            return pa.array(logistic(slope * values + intercept))

        return map_texts(text, predict_probabilities, "double")


def _build_example_blocks(
    documents: DataFrame, labels: DataFrame, max_rows: int, block_bytes: int, seed: int
) -> tuple[DataFrame, int]:
    """Return one row of ``examples`` per ``block``, and the number of training blocks.

    Blocks with a negative id are held out for calibration.
    """
    id_hash = xxhash64(lit(seed), "doc_id")
    sampled_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )

    def encode_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [features.tobytes() for features in ngram_features(texts)], pa.binary()
        )

    labelled = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples, metrics = materialize_with_metrics(
        labelled.withColumn("features", map_texts("text", encode_features, "binary"))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features")),
        n_bytes=coalesce(F.sum(length("features")), lit(0)),
    )
    n_blocks = max(ceil(metrics["n_bytes"] / block_bytes), 1)
    block_id = pmod(id_hash, lit(n_blocks))
    # Split by feature hash so duplicate texts cannot leak into calibration and inflate its margins.
    is_calibration = pmod(xxhash64("features"), lit(_CALIBRATION_INTERVAL)) == 0
    blocks = examples.groupBy(
        when(is_calibration, -1 - block_id).otherwise(block_id).alias("block")
    ).agg(sort_array(collect_list(struct("features", "label"))).alias("examples"))
    return materialize(blocks), n_blocks


def _map_reduce_blocks(
    blocks: DataFrame,
    n_blocks: int,
    map_fn: Callable[[int, Examples], dict[str, np.ndarray]],
) -> dict[str, np.ndarray]:
    """Apply ``map_fn`` to each block on its executor, and sum the resulting vectors by name.

    Vectors are summed in block order, so the result is the same on the driver and on executors.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, rows in zip(batch["block"].to_pylist(), batch["examples"]):
                packed, label = rows.values.flatten()
                features = [
                    np.frombuffer(buffer, np.int32) for buffer in packed.to_pylist()
                ]
                results = map_fn(
                    block_id, Examples(features, 2.0 * label.to_numpy() - 1)
                )
                for name, vector in results.items():
                    for start in range(0, len(vector), _SLICE_LENGTH):
                        yield _make_slice_batch(
                            name, start, block_id, vector[start : start + _SLICE_LENGTH]
                        )

    slices = blocks.mapInArrow(map_partition, _SLICE_SCHEMA)
    sort_keys = ["name", "start", "block"]
    if n_blocks > _GATHERED_BLOCKS:
        sorted_slices = slices.repartition("name", "start").sortWithinPartitions(
            sort_keys
        )
        slices = sorted_slices.mapInArrow(_sum_slices, _SLICE_SCHEMA)
    collected = slices.toArrow().sort_by([(name, "ascending") for name in sort_keys])
    sums = groupby(
        _iter_records(_sum_slices(collected.to_batches())), itemgetter("name")
    )
    return {
        name: np.frombuffer(b"".join(part["values"] for part in parts), np.float32)
        for name, parts in sums
    }


def _sum_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (name, start), parts in groupby(
        _iter_records(batches), itemgetter("name", "start")
    ):
        yield _make_slice_batch(
            name, start, 0, sum(np.frombuffer(x["values"], np.float32) for x in parts)
        )


def _make_slice_batch(
    name: str, start: int, block: int, values: np.ndarray
) -> pa.RecordBatch:
    packed = values.astype(np.float32).tobytes()
    return pa.record_batch(
        {"name": [name], "start": [start], "block": [block], "values": [packed]}
    )


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (record for batch in batches for record in batch.to_pylist())


def _fit_ratios(blocks: DataFrame, n_blocks: int) -> np.ndarray:
    def count_features(_: int, examples: Examples) -> dict[str, np.ndarray]:
        counts = np.zeros((2, N_FEATURES), np.float32)
        for features, sign in zip(examples.features, examples.signs):
            counts[int(sign < 0), features] += 1
        return {"counts": counts.ravel()}

    totals = np.zeros(2 * N_FEATURES) + _map_reduce_blocks(
        blocks, n_blocks, count_features
    ).get("counts", 0)
    return log_count_ratios(*totals.reshape(2, N_FEATURES))


def _fit_weights(
    blocks: DataFrame, n_blocks: int, ratios: np.ndarray, cost: float, rounds: int
) -> np.ndarray:
    """Fit the SVM weights. Weights and duals are resent each round, so tasks are safe to retry."""
    weights = np.zeros(N_FEATURES + 1, np.float32)
    duals: dict[str, np.ndarray] = {}

    def train_block(block_id: int, examples: Examples) -> dict[str, np.ndarray]:
        n_examples = len(examples.signs)
        rng = np.random.default_rng([block_id, round_index])
        order = np.concatenate([rng.permutation(n_examples) for _ in range(2)])
        block_duals = duals.get(f"duals {block_id}", np.zeros(n_examples, np.float32))
        delta, block_duals = examples.descend(
            ratios, weights, block_duals, cost, n_blocks, order
        )
        return {"change": delta, f"duals {block_id}": block_duals}

    for round_index in range(rounds):
        duals = _map_reduce_blocks(blocks, n_blocks, train_block)
        weights += duals.pop("change", 0)
    return weights
