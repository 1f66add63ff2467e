"""A distributed sparse document-term matrix for models that need linear algebra.

There is a row for every document and a column for every term. A model is a table of ``term,
vector`` and is never collected to the driver. In each pass, a block of rows is joined with only the
vectors of the terms it uses, so even the most frequent term is shuffled just once per block.
Rows and models keep their partitioning; only those vectors and the per-block results are shuffled.

Singleton terms (those that occur once in the corpus) from the same document always have identical
vectors. They make up most of a large vocabulary, so a *folded* model stores only the first term of
each such group as its representative.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    expr,
    get,
    inline,
    lit,
    pmod,
    posexplode_outer,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from termloom.functions import kernels
from termloom.functions.arrays import let
from termloom.functions.weights import sum_squares
from termloom.operators.skew import Lookup
from termloom.operators.tfidf import VectorSpace
from termloom.runtime import (
    materialize,
    materialize_with_layout,
    materialize_with_metrics,
)

# Terms repeat within a block, so larger blocks shuffle fewer vectors per entry.
_MIN_BLOCK_ENTRIES = 200_000
_MAX_BLOCK_ENTRIES = 6_000_000
# A task holds one dense vector in memory for each row and each term of its block.
_MAX_BLOCK_VECTORS = 125_000
_TERM_COLUMNS = ("member", "term", "df")


@dataclass(frozen=True)
class TermMatrix:
    """L2-normalized rows in bounded-size blocks, with one block per partition.

    ``rows`` has ``block``, the ``key`` and the arrays ``terms`` and ``values``. ``members`` has one
    ``block, member, term, df`` row per word in a block, mapping it to its representative term.
    ``uses`` has the distinct ``block, term, df`` of those, and is partitioned by term like a model.
    """

    key: str
    rows: DataFrame
    members: DataFrame
    uses: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, weights: DataFrame, key: str) -> TermMatrix:
        """Build a matrix from the positive weights in rows of ``key`` and ``term, df, weight``."""
        entry = struct(col("term").alias("member"), "term", "df", "weight")
        bags = materialize(
            weights.filter("weight > 0")
            .groupBy(key)
            .agg(
                sort_array(collect_list(entry)).alias("bag"),
                sqrt(sum_squares()).alias("norm"),
            )
        )
        return cls._lay_out(bags, key, col("bag"))

    @classmethod
    def of_corpus(cls, space: VectorSpace) -> TermMatrix:
        """Build a matrix from a corpus's positive weights. Models of this matrix are folded."""

        def is_singleton(entry: Column) -> Column:
            return (entry.df == 1) & (entry.tf == 1)

        def build_entries(first_term: Column) -> Column:
            def build_entry(entry: Column) -> Column:
                term = (
                    when(is_singleton(entry), first_term)
                    .otherwise(entry.term)
                    .alias("term")
                )
                weight = space.model.weight(entry).alias("weight")
                return struct(
                    entry.term.alias("member"), term, entry.df.alias("df"), weight
                )

            return transform(
                F.filter("bag", lambda x: x.df < space.model.n_docs), build_entry
            )

        entries = let(get(F.filter("bag", is_singleton), 0).term, build_entries)
        return cls._lay_out(space.bags.filter("norm > 0"), space.key, entries)

    @classmethod
    def _lay_out(cls, bags: DataFrame, key: str, entries: Column) -> TermMatrix:
        n_blocks = _block_count(bags, entries)
        partitioned = _partition_into_blocks(bags, key, n_blocks)
        values = let(
            col("norm"), lambda norm: transform("entries.weight", lambda x: x / norm)
        )
        arrays = (f"entries.{name}" for name in _TERM_COLUMNS)
        blocks = materialize_with_layout(
            partitioned.sortWithinPartitions("block")
            .withColumn("entries", entries)
            .select("block", key, *arrays, values.alias("values"))
        )
        words = blocks.select("block", inline(arrays_zip(*_TERM_COLUMNS)))
        members = materialize_with_layout(words.distinct())
        block_terms = members.filter("member = term").drop("member").repartition("term")
        rows = blocks.selectExpr(
            "block AS block", f"`{key}`", "term AS terms", "`values`"
        )
        return cls(key, rows, members, materialize_with_layout(block_terms), n_blocks)

    def random_model(self, rank: int, seed: int) -> DataFrame:
        """Initialize term vectors with values in [-1, 1], generated locally in each ``block``.

        A representative term gets the mean of its members' vectors, which is equivalent in a
        linear step.
        """
        exprs = (
            f"sum(xxhash64({seed}, {i}, member) / pow(2, 63)) / count(*)"
            for i in range(rank)
        )
        vector = expr(f"array({', '.join(exprs)}) AS vector")
        return self.members.groupBy("block", "term", "df").agg(vector)

    @property
    def folds(self) -> DataFrame:
        """The mapping from each distinct word (``member``) to its representative ``term``."""
        return self.members.select("term", "member").distinct()

    def unfold(self, model: DataFrame) -> DataFrame:
        """Expand a folded model of this matrix to one row per word."""
        expanded = model.join(self.folds.hint("shuffle_hash"), "term")
        return expanded.select(col("member").alias("term"), "vector")

    def used_part(self, model: DataFrame) -> DataFrame:
        """Filter another matrix's model to the terms present in this matrix."""
        terms = Lookup.of(self.uses.select("term").distinct())
        return model.join(terms.hinted, "term", "left_semi")

    def per_row(self, model: DataFrame, step: kernels.Step) -> DataFrame:
        """Apply a step that produces one vector per row, and return the key and ``vector``."""
        task = kernels.block_task(step, self.key, per_term=False)
        return self._apply(
            model, task, f"{self.key} {dict(self.rows.dtypes)[self.key]}"
        )

    def per_term(
        self, model: DataFrame, rank: int, step: kernels.Step, power: int = 1
    ) -> tuple[DataFrame, np.ndarray]:
        """Apply a step that produces one vector per term, and sum the results across blocks.

        Returns the new model and, per dimension, the sum of ``value ** power`` over all terms.
        """
        task = kernels.block_task(step, self.key, per_term=True)
        vector = expr(_vector_sum_sql("vector[{}]", rank)).alias("vector")
        summed, metrics = materialize_with_metrics(
            self._apply(model, task, "term string, n_members bigint")
            # A block emits each term once, so map-side aggregation would not reduce the shuffle.
            .repartition("term")
            .groupBy("term")
            .agg(F.max("n_members").alias("n_members"), vector),
            materialize_with_layout,
            totals=expr(
                _vector_sum_sql(f"n_members * pow(vector[{{}}], {power})", rank)
            ),
        )
        return summed.drop("n_members"), np.array(
            [total or 0.0 for total in metrics["totals"]]
        )

    def _apply(
        self, model: DataFrame, task: kernels.PairTask, schema_prefix: str
    ) -> DataFrame:
        if "block" not in model.columns:
            block_vectors = model.join(self.uses.hint("shuffle_hash"), "term")
            model = block_vectors.repartition(self.n_blocks, "block")
        rows, vectors = (side.groupBy("block") for side in (self.rows, model))
        return rows.cogroup(vectors).applyInArrow(
            task, f"{schema_prefix}, vector array<double>"
        )


def _block_count(bags: DataFrame, entries: Column) -> int:
    """Return the smallest block count that uses all cores and fits each block in task memory."""
    n_entries, n_vectors = (
        bags.select(posexplode_outer(entries["term"]).alias("place", "term"))
        .agg(count("term"), expr("count_if(place = 0) + approx_count_distinct(term)"))
        .first()
    )
    cores = bags.sparkSession.sparkContext.defaultParallelism
    waves = math.ceil(
        max(n_entries / _MAX_BLOCK_ENTRIES, n_vectors / _MAX_BLOCK_VECTORS, 1) / cores
    )
    return min(waves * cores, n_entries // _MIN_BLOCK_ENTRIES + 1)


def _partition_into_blocks(bags: DataFrame, key: str, n_blocks: int) -> DataFrame:
    """Hash-partition rows into blocks, choosing block IDs that map to distinct partitions."""
    candidate_ids = bags.sparkSession.range(32 * n_blocks)
    block_ids = (
        candidate_ids.groupBy(pmod(F.hash("id"), lit(n_blocks))).min("id").collect()
    )
    id_literals = ", ".join(f"{block_id}L" for _, block_id in sorted(block_ids))
    block = expr(
        f"array({id_literals})[int(pmod(xxhash64(`{key}`), {len(block_ids)}))]"
    )
    return bags.withColumn("block", block).repartition(n_blocks, "block")


def _vector_sum_sql(element_template: str, rank: int) -> str:
    return (
        f"array({', '.join(f'sum({element_template.format(i)})' for i in range(rank))})"
    )
