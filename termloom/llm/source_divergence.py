"""Compare term distributions across each language's sources and find their distinctive terms.

Texts are deduplicated first and tokenized once; their term counts and document frequencies are
weighted by each source's number of copies. Sources are then compared on the terms they contain,
in bounded-size tiles that emit only partial sums. Nothing is collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from termloom.llm.batches import CHUNK_BYTES, chunk_slices
from termloom.llm.copies import DeduplicatedTexts
from termloom.llm.kernels.chi_square import SparseDistributions, chi_square_divergences
from termloom.llm.kernels.words import (
    TextBuffer,
    Words,
    byte_class,
    enumerate_groups,
    offsets,
)
from termloom.operators.ranking import top_k_per_group
from termloom.operators.skew import Lookup
from termloom.runtime import materialize_as_table, partition_by

# Probabilities are fixed-point integers in billionths, so their squares fit in 64 bits.
SCALE = 10**9

_TERM_BYTES = byte_class(rb"[A-Za-z\x80-\xFF]")
_COUNTS_SCHEMA = "lang string, source string, term binary, count bigint, df bigint"
_TILE_KEYS = ("lang", "slice", "left_block", "right_block")


def audit_sources(
    documents: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    smoothing: int = 1,
    tile_sources: int = 128,
    tile_terms: int = 4096,
) -> DataFrame:
    """Rank the most divergent other sources and the distinctive terms per language and source.

    Terms are runs of ASCII letters and non-ASCII characters, with A to Z lowercased. Texts are
    never truncated. A language's vocabulary is the ``V`` terms found in at least ``min_documents``
    of its rows. For a source, or the whole language, with ``N`` occurrences of those terms, a
    term's scaled probability is ``1 + floor(SCALE * (count + smoothing) / (N + smoothing * V))``.
    The chi-square contribution of a source's probability ``p`` against another probability ``q``
    is ``floor((p - q)^2 / q)``. All arithmetic is exact.

    Returns ``lang, source, part, item, value, rank``, where ``part`` is one of:

    ``pair``
        ``item`` is another source in the language, and ``value`` is the sum of contributions over
        the vocabulary, or 0 if the vocabulary is empty.
    ``term``
        ``item`` is one of the ``top_terms`` terms that occur in the source and are overrepresented
        relative to its language; ``value`` is its contribution against the language.

    ``rank`` starts at 1 and orders by descending value, then ascending item. A null ``text``,
    ``lang`` or ``source`` is treated as an empty string, and sources without terms are still
    compared. Duplicate rows all count, other columns are ignored, and empty input returns no rows.
    ``tile_sources`` and ``tile_terms`` bound task memory and do not affect the result.
    """
    if min(smoothing, tile_sources, tile_terms) < 1:
        raise ValueError("smoothing and the sizes of a tile must be at least 1")
    names = ("lang", "source", "text")
    filled = (coalesce(col(name).cast("string"), lit("")).alias(name) for name in names)
    deduplicated = DeduplicatedTexts.of(documents.select(*filled))
    counts = materialize_as_table(
        _count_frequent_terms(deduplicated.texts, min_documents)
    )
    groups = Lookup.of(_with_totals(deduplicated.groups, counts))

    def smoothed_prob(count: Column, total_col: str) -> Column:
        numerator = (count + smoothing).cast("decimal(20)") * SCALE
        denominator = greatest(col(total_col) + smoothing * col("n_terms"), lit(1))
        return 1 + call_function("div", numerator, denominator)

    keyed = counts.withColumn("group", struct("lang", "source")).drop("lang", "source")
    probs = groups.join(keyed, "group").withColumn(
        "p", smoothed_prob(col("count"), "total")
    )
    defaults = groups.table.withColumn("p", smoothed_prob(lit(0), "total"))

    order = [desc("value"), "item"]
    rank = row_number().over(Window.partitionBy("lang", "source").orderBy(*order))
    pairs = _pairwise_divergences(probs, defaults, tile_sources, tile_terms).withColumn(
        "rank", rank
    )
    overrepresented = (
        probs.withColumn("q", smoothed_prob(col("lang_count"), "lang_total"))
        .filter("p > q")
        .selectExpr(
            "lang", "source", "string(term) AS item", "(p - q) * (p - q) DIV q AS value"
        )
    )
    terms = top_k_per_group(overrepresented, ["lang", "source"], order, top_terms)
    return (
        pairs.withColumn("part", lit("pair"))
        .unionByName(terms.withColumn("part", lit("term")))
        .select("lang", "source", "part", "item", "value", "rank")
    )


def _count_frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return the per-source ``count`` and the ``lang_count`` of terms meeting ``min_documents``.

    ``leads`` flags one row per term and language. Counts are aggregated first, so each window
    partition has only one row per source.
    """
    term_window = Window.partitionBy("term", "lang")
    term_stats = {
        "df": F.sum("df").over(term_window),
        "lang_count": F.sum("count").over(term_window),
        "leads": col("source") == F.min("source").over(term_window),
    }
    return (
        texts.withColumn("text", col("text").cast("binary"))
        .mapInArrow(_count_batches, _COUNTS_SCHEMA)
        .groupBy("lang", "source", "term")
        .agg(F.sum("count").alias("count"), F.sum("df").alias("df"))
        .withColumns(term_stats)
        .filter(col("df") >= min_documents)
        .drop("df")
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # A text's terms are replicated per source, so scale its size by the number of sources.
        n_sources = batch["copies"].value_lengths().to_numpy().astype(np.int64)
        sizes = pc.binary_length(batch["text"]).to_numpy() * n_sources
        yield from (
            _count_terms(batch[chunk]) for chunk in chunk_slices(sizes, CHUNK_BYTES)
        )


def _count_terms(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Tokenize each text once and count its terms per source, weighted by the number of copies."""
    words = Words.of(TextBuffer.of(texts["text"], fold_case=True), _TERM_BYTES)
    term_ids, vocabulary = words.encode()
    word_text_idx = np.repeat(np.arange(len(texts)), words.counts)
    postings, tf = np.unique(word_text_idx << 32 | term_ids, return_counts=True)
    n_terms = np.bincount(postings >> 32, minlength=len(texts))

    text_idx = pc.list_parent_indices(texts["copies"]).to_numpy()
    lang, (source, n_copies) = (
        texts["lang"].take(text_idx),
        texts["copies"].flatten().flatten(),
    )
    codes = np.column_stack(
        [column.dictionary_encode().indices for column in (lang, source)]
    )
    _, first_idx, group_ids = np.unique(
        codes, axis=0, return_index=True, return_inverse=True
    )

    copy_idx, pos = enumerate_groups(n_terms[text_idx])
    posting_idx = offsets(n_terms)[text_idx][copy_idx] + pos
    weight = n_copies.to_numpy()[copy_idx]
    keys = (
        first_idx[group_ids.ravel()][copy_idx] << 32
        | postings[posting_idx] & 0xFFFFFFFF
    )
    weighted = pa.table({"cell": keys, "count": tf[posting_idx] * weight, "df": weight})
    sums = weighted.group_by("cell", use_threads=False).aggregate(
        [("count", "sum"), ("df", "sum")]
    )
    keys, count, doc_freq = (
        sums[name].to_numpy() for name in ("cell", "count_sum", "df_sum")
    )
    term = vocabulary.take(keys & 0xFFFFFFFF).cast(pa.binary())
    columns = [lang.take(keys >> 32), source.take(keys >> 32), term, count, doc_freq]
    return pa.record_batch(columns, ["lang", "source", "term", "count", "df"])


def _with_totals(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each source's token ``total`` and index (``number``), and its language-level totals."""
    source_totals = counts.groupBy("lang", "source").agg(
        F.sum("count").alias("total"), count_if("leads").alias("n_led")
    )
    lang_window = Window.partitionBy("lang")
    joined = groups.join(source_totals, ["lang", "source"], "left").fillna(0)
    return joined.select(
        struct("lang", "source").alias("group"),
        "lang",
        "source",
        "total",
        (row_number().over(lang_window.orderBy("source")) - 1).alias("number"),
        F.sum("total").over(lang_window).alias("lang_total"),
        F.sum("n_led").over(lang_window).alias("n_terms"),
        F.count("*").over(lang_window).alias("n_sources"),
    )


def _pairwise_divergences(
    probs: DataFrame, defaults: DataFrame, tile_sources: int, tile_terms: int
) -> DataFrame:
    """Return ``lang, source, item, value`` for every ordered pair of sources in a language.

    A tile covers one vocabulary slice for two blocks of sources. It receives the probabilities
    ``p`` of their observed terms, plus one null-term row per source with the default probability
    for unseen terms.
    """
    n_slices = greatest(ceil(col("n_terms") / tile_terms), lit(1))
    observed = probs.withColumn("slice", pmod(xxhash64("term"), n_slices))
    unseen = defaults.withColumn("slice", explode(sequence(lit(0), n_slices - 1)))
    block = expr(f"number DIV {tile_sources}")

    def block_pairs(other: Column) -> Column:
        pairs = (block, other), (other, block)
        return array(
            *(struct(a.alias("left_block"), b.alias("right_block")) for a, b in pairs)
        )

    blocks = expr(f"sequence(0L, (n_sources - 1) DIV {tile_sources})")
    tiles = inline(array_distinct(flatten(transform(blocks, block_pairs))))
    source_name = when(col("term").isNull(), col("source")).alias("source")
    tiled = (
        observed.unionByName(unseen, allowMissingColumns=True)
        .filter("n_sources > 1")
        .withColumn("block", block)
        .select(
            "lang",
            "slice",
            tiles,
            "block",
            "number",
            source_name,
            "term",
            "p",
            "n_terms",
        )
    )
    return (
        partition_by(tiled, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            _compare_tile, "lang string, source string, item string, value bigint"
        )
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )


def _compare_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
    lang, term_slice, left_block, right_block = key
    defaults = tile.filter(tile["term"].is_null()).sort_by("number")
    probs = tile.filter(tile["term"].is_valid())
    term_ids = probs["term"].combine_chunks().dictionary_encode().indices
    probs = (
        probs.select(["block", "number", "p"])
        .append_column("term", term_ids)
        .sort_by("term")
    )

    def load_block(block: pa.Scalar) -> tuple[pa.ChunkedArray, SparseDistributions]:
        sources, terms = (
            rows.filter(pc.equal(rows["block"], block)) for rows in (defaults, probs)
        )
        source_idx = np.searchsorted(
            sources["number"].to_numpy(), terms["number"].to_numpy()
        )
        distributions = SparseDistributions(
            sources["p"].to_numpy(),
            source_idx,
            terms["term"].to_numpy(),
            terms["p"].to_numpy(),
        )
        return sources["source"], distributions

    (sources, left), (items, right) = load_block(left_block), load_block(right_block)
    sums = chi_square_divergences(
        left, right, 0 if term_slice.as_py() else defaults["n_terms"][0].as_py()
    )
    i, j = np.indices(sums.shape).reshape(2, -1)
    columns = [pa.repeat(lang, sums.size), sources.take(i), items.take(j), sums.ravel()]
    divergences = pa.table(columns, ["lang", "source", "item", "value"])
    return divergences.filter(pc.not_equal(divergences["source"], divergences["item"]))
