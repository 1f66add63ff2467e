"""Mix sources to target weights by balanced sampling.

A source with a sampling rate of 2.4 emits each document twice, and a third time with probability
0.4. The cube method samples those extra copies so that both their token and document counts closely
match the expected values. The flight phase runs on blocks of a source in parallel, and only each
block's few undecided units are merged for the next pass, so no task has to hold a whole source.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    expr,
    floor,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    nvl2,
    pmod,
    struct,
    to_json,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from termloom.llm.batches import map_texts
from termloom.llm.kernels.cube import (
    DOMINANT_FRACTION,
    LANDING_UNITS,
    draw_balanced_sample,
    run_flight_phase,
    round_large_units,
)
from termloom.llm.kernels.words import TextBuffer, Words
from termloom.llm.rows import KeyBloomFilter, document_key, pack_documents
from termloom.operators.ranking import with_row_index
from termloom.operators.skew import KeyCounts, Lookup
from termloom.runtime import materialize, materialize_with_metrics

Weights = Mapping[str | None, float] | Sequence[float]

# Maximum relative deviation from a source's target before sampling is retried.
_TOLERANCE = 0.005


def count_words(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return map_texts(
        text, lambda texts: pa.array(Words.of(TextBuffer.of(texts)).counts), "bigint"
    )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    size: Column | None = None,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_rows: int = 10_000,
) -> DataFrame:
    """Compute how many copies of each ``doc_id, text, source`` document to include in the mix.

    ``weights`` maps sources to weights, with 0 for unlisted sources. A sequence is instead assigned
    round-robin to the sorted sources, with the null source last. The total target is ``budget``
    times the corpus's total ``size``, which defaults to :func:`count_words`. Each source's target
    is capped at ``max_repeats`` times its size, and the excess is redistributed by weight. A source
    comes within 1% of its target whenever its document sizes, however large, make that feasible.

    Returns ``doc_id, source, size, source_size, target, repeats`` and a join ``key`` for
    :func:`apply_mix`. Rows with the same id, text and source share one plan row. Of these
    ``n_rows`` duplicates, ``n_extra`` get an extra copy, so even a source made up of one duplicated
    row meets its target. Null sizes count as 0, and a source of size 0 contributes no rows. Ids may
    be null, other columns are ignored, and empty input returns an empty plan. The plan depends only
    on the rows and the parameters, not on partitioning.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_repeats) < 0:
        raise ValueError(
            "weights are needed; like budget and max_repeats they can't be negative"
        )
    if block_rows < 2 * LANDING_UNITS:
        raise ValueError(f"block_rows must be at least {2 * LANDING_UNITS}")
    size = coalesce(count_words("text") if size is None else size, lit(0)).cast(
        "bigint"
    )
    units = materialize(
        documents.select(_sampling_key().alias("key"), size.alias("size"))
        .groupBy("key")
        .agg(F.max("size").alias("size"), count("*").alias("n_rows"))
        .withColumn("stratum", col("key.stratum"))
    )
    sources = units.groupBy("stratum").agg(
        F.sum(col("size") * col("n_rows")).alias("source_size"),
        ceil(count("*") / block_rows).alias("n_blocks"),
        F.max("size").alias("largest"),
    )
    weighted = with_row_index(sources, ["stratum"], "number").withColumn(
        "weight", _source_weight(weights)
    )
    targets = Lookup.of(_with_targets(weighted, budget, max_repeats))

    # The integer part of the expected copy count is guaranteed; only the fraction is sampled.
    copies = coalesce(try_divide("target", "source_size"), lit(0.0)) * col("n_rows")
    candidates = targets.join(units, "stratum").withColumn(
        "chance", copies - floor(copies)
    )
    if not targets.table.filter(_is_dominant("largest")).isEmpty():
        candidates = _round_dominant_units(candidates, seed)
    sampled = _sample_units(candidates, seed, block_rows)
    return sampled.withColumn(
        "n_taken", floor(copies) + col("chance").cast("bigint")
    ).selectExpr(
        "key.document.doc_id",
        "stratum.source",
        "size",
        "source_size",
        "target",
        "int(n_taken DIV n_rows) AS repeats",
        "n_rows",
        "n_taken % n_rows AS n_extra",
        "key",
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by replicating rows according to ``plan``, preserving all columns."""
    rows = pack_documents(documents, _sampling_key())
    duplicates = plan.filter("n_rows > 1")
    duplicate_keys = KeyCounts.from_table(duplicates, "key", "n_rows")
    selected = duplicate_keys.salted_join(
        rows, plan.filter("repeats > 0").select("key", "repeats")
    )
    mixed = selected.select(inline(array_repeat("document", "repeats")))
    if not duplicate_keys.n_keys:
        return mixed
    return mixed.union(
        _allocate_extra_copies(
            rows, duplicates.filter("n_extra > 0").select("key", "n_extra")
        )
    )


def _allocate_extra_copies(rows: DataFrame, quotas: DataFrame) -> DataFrame:
    """Select ``n_extra`` documents for each ``key`` in ``quotas`` using a global row index."""
    candidates = KeyBloomFilter.of(quotas, "key").possible(rows, "key")
    tiebreakers = {
        "lot": xxhash64(to_json("document")),
        "row": monotonically_increasing_id(),
    }
    indexed = with_row_index(
        materialize(candidates.withColumns(tiebreakers)), ["key", *tiebreakers], "place"
    )
    key_offsets = (
        indexed.groupBy("key").agg(F.min("place").alias("first")).join(quotas, "key")
    )
    joined = Lookup.of(key_offsets).join(indexed, "key")
    return joined.filter("place < first + n_extra").select("document.*")


def _sampling_key() -> Column:
    stratum = struct(col("source").isNull().alias("lacks_source"), "source")
    return struct(document_key().alias("document"), stratum.alias("stratum"))


def _source_weight(weights: Weights) -> Column:
    """Return the source's weight as a decimal, so that sums don't depend on aggregation order."""
    if isinstance(weights, Mapping):
        entries = (
            lit(x)
            for name in weights
            if name is not None
            for x in (name, weights[name])
        )
        source = col("stratum.source")
        mapped_weight = try_element_at(
            create_map(*entries).cast("map<string, double>"), source
        )
        weight = coalesce(nvl2(source, mapped_weight, lit(weights.get(None))), lit(0))
    else:
        weight = lit([float(x) for x in weights])[
            (col("number") % len(weights)).cast("int")
        ]
    return weight.cast("decimal(28, 12)")


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add ``target``, raising the size per unit of weight until no more sources reach their cap."""
    cap = col("source_size") * max_repeats
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * scale > cap
        total, capped_size, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            target = least(col("weight") * scale, cap)
            return sources.withColumn("target", target).drop("weight")
        scale = max(scale, (budget * total - capped_size) / float(uncapped_weight))
        prev_n_capped = n_capped


def _is_dominant(size_col: str) -> Column:
    """Check if a document may be too large a share of its source to balance within one block."""
    return (col("n_blocks") > 1) & (
        col(size_col) > DOMINANT_FRACTION * col("source_size")
    )


def _round_dominant_units(units: DataFrame, seed: int) -> DataFrame:
    """Round dominant units' inclusion probabilities and rescale the source's other units to fit."""

    def round_source(pools: pa.Table) -> pa.Table:
        pools = pools.sort_by("lot")
        rng = np.random.default_rng([seed % 2**64, pools["number"][0].as_py()])
        is_large = pools["lot"].is_valid().to_numpy()
        new_probs = round_large_units(
            pools["before"].to_numpy(), pools["tokens"].to_numpy(), is_large, rng
        )
        return pools.drop_columns("tokens").append_column("after", pa.array(new_probs))

    dominant_hash = when(_is_dominant("size"), xxhash64("key")).alias("lot")
    adjustments = (
        units.filter("chance > 0 AND size > 0")
        .groupBy("number", dominant_hash)
        .agg(
            F.sum("size").alias("tokens"),
            expr("sum(size * chance) / sum(size) AS before"),
        )
        .withColumn("before", F.round("before", 9))
        .groupBy("number")
        .applyInArrow(
            round_source, "number bigint, lot bigint, before double, after double"
        )
        .selectExpr("struct(number, lot) AS pool", "before", "after")
    )
    prob, before, after = map(col, ("chance", "before", "after"))
    adjusted_prob = (
        when(after < before, prob * after / before)
        .when(
            (after > before) & (prob > 0), 1 - (1 - prob) * (1 - after) / (1 - before)
        )
        .otherwise(prob)
    )
    pooled = units.withColumn("pool", struct("number", dominant_hash))
    joined = Lookup.of(adjustments).join(pooled, "pool", "left")
    return joined.withColumn("chance", adjusted_prob).select(units.columns)


def _sample_units(units: DataFrame, seed: int, block_rows: int) -> DataFrame:
    """Round every inclusion probability (``chance``) to 0 or 1 using the cube method.

    Each pass merges blocks. The landing phase runs once a source is down to a single block.
    """

    def balance_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("lot", "ascending")])
        balancing_vars = np.array([block["size"], np.ones(len(block))], float)
        hashes = block["lot"].to_numpy().view(np.uint64)
        rng = np.random.default_rng([hashes.sum(), block["n_blocks"][0].as_py()])
        probs = block["chance"].to_numpy()
        if block["n_blocks"][0].as_py() == 1:
            probs = draw_balanced_sample(
                probs, balancing_vars, _TOLERANCE * block["target"][0].as_py(), rng
            )
        else:
            probs = run_flight_phase(probs, balancing_vars, LANDING_UNITS, rng)
        return block.set_column(
            block.column_names.index("chance"), "chance", pa.array(probs)
        )

    key_hash = xxhash64(lit(seed), "key")
    units = units.withColumns({"lot": key_hash, "block": pmod(key_hash, "n_blocks")})
    is_undecided = ~col("chance").isin(0, 1)
    fan_in = block_rows // LANDING_UNITS
    merged_block_cols = {
        "block": floor(col("block") / fan_in),
        "n_blocks": ceil(col("n_blocks") / fan_in),
    }
    decided = []
    while True:
        balanced = units.groupBy("number", "block").applyInArrow(
            balance_block, units.schema
        )
        balanced, metrics = materialize_with_metrics(
            balanced, n_open=count_if(is_undecided)
        )
        decided.append(balanced.filter(~is_undecided))
        if not metrics["n_open"]:
            return reduce(DataFrame.union, decided)
        units = balanced.filter(is_undecided).withColumns(merged_block_cols)
