"""Look up a document's terms in the vocabulary without exploding its row.

A join needs one row per term, and regrouping those rows would shuffle all postings. Instead, the
common terms are broadcast as a hash table, which an expression probes for each bag entry. Only the
entries that miss are joined, and the results are shuffled back to the partition holding their bag.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    first,
    flatten,
    inline,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
)

from termloom.operators.skew import KeyCounts
from termloom.runtime import materialize_bucketed_by_task, partition_by


@dataclass(frozen=True)
class TermHashTable:
    """A hash table mapping a bounded number of terms to their value columns (``facts``).

    It is stored as a single value: an array of ``n_slots`` buckets.
    """

    slots: DataFrame
    n_slots: int
    facts: list[str]

    @classmethod
    def of(cls, terms: DataFrame) -> TermHashTable:
        """Build a hash table keyed by ``term``. The input must be small enough to broadcast."""
        rows = terms.withColumn("slot", F.hash("term")).toArrow()
        n_slots = len(rows) + 1
        slot_ids = rows["slot"].to_numpy() % n_slots
        offsets = np.append(0, np.bincount(slot_ids, minlength=n_slots)).cumsum(
            dtype=np.int32
        )
        sorted_rows = rows.drop_columns("slot").take(np.argsort(slot_ids))
        columns = [column.combine_chunks() for column in sorted_rows.columns]
        buckets = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, terms.columns)
        )
        arrow_table = pa.table(
            {"slots": pa.ListArray.from_arrays([0, n_slots], buckets)}
        )
        return cls(
            terms.sparkSession.createDataFrame(arrow_table),
            n_slots,
            terms.drop("term").columns,
        )

    def probe(self, bags: DataFrame) -> DataFrame:
        """Add the value columns to each ``bag`` entry, with nulls if its ``term`` is not found."""
        # Bind the match in a one-element array so the table is referenced once for all values.
        first_match = f"array(get({self._matches}, 0))"
        entry = f"transform({first_match}, found -> {self._extended(bags, 'found')})[0]"
        return self._with_bag(bags, f"transform(bag, entry -> {entry})")

    def annotate(self, bags: DataFrame) -> DataFrame:
        """Add the value columns with inner join semantics: one entry per match on ``term``."""
        entries = (
            f"transform({self._matches}, found -> {self._extended(bags, 'found')})"
        )
        return self._with_bag(bags, f"flatten(transform(bag, entry -> {entries}))")

    @property
    def is_found(self) -> str:
        """SQL predicate that is true if a probed ``entry`` matched a term."""
        return f"entry.{self.facts[0]} IS NOT NULL"

    @property
    def _matches(self) -> str:
        bucket = f"_slots[pmod(hash(entry.term), {self.n_slots})]"
        return f"filter({bucket}, known -> known.term = entry.term)"

    def _extended(self, bags: DataFrame, match_var: str) -> str:
        entry_fields = [f"entry.{name} AS {name}" for name in _entry_fields(bags)]
        value_fields = [f"{match_var}.{name} AS {name}" for name in self.facts]
        return f"struct({', '.join(entry_fields + value_fields)})"

    def _with_bag(self, bags: DataFrame, bag_sql: str) -> DataFrame:
        # Each column is referenced once, so Spark inlines the table instead of copying it per row.
        columns = [
            expr(bag_sql).alias(name) if name == "bag" else name
            for name in bags.columns
        ]
        return bags.withColumn("_slots", self.slots.scalar()).select(*columns)


@dataclass(frozen=True)
class TermDictionary:
    """A vocabulary of any size: a ``table`` of non-null ``term``, ``df`` and other statistics.

    ``counts`` holds the same document frequencies, along with the vocabulary's measured size.
    """

    table: DataFrame
    counts: KeyCounts

    def annotate(self, bags: DataFrame) -> DataFrame:
        """Add term statistics to each ``bag`` entry and drop out-of-vocabulary entries.

        An entry's first field is ``term``, and any other fields are kept. All rows and their other
        columns are preserved, and bags stay sorted by term. The input is read once.
        """
        if self.counts.is_small:
            return self._common.annotate(bags)
        is_found = self._common.is_found
        unmatched = expr(f"filter(bag, entry -> NOT {is_found})")
        probed = self._common.probe(bags).select(
            monotonically_increasing_id().alias("number"),
            struct(*bags.drop("bag").columns).alias("row"),
            expr(f"filter(bag, entry -> {is_found})").alias("entries"),
            transform(
                unmatched, lambda entry: entry.dropFields(*self._common.facts)
            ).alias("rare"),
        )
        bucketed = materialize_bucketed_by_task(probed, "task")

        min_common_count = self.counts.least_common_count
        rare_entries = bucketed.select("task", "number", inline("rare"))
        rare_matches = self.counts.rare.salted_join(
            rare_entries, self.table.filter(col("df") < min_common_count)
        )
        entry = array(struct(*_entry_fields(bags), *self._common.facts)).alias(
            "entries"
        )
        repartitioned = partition_by(
            rare_matches.select("task", "number", entry), "task"
        )
        bag = sort_array(flatten(collect_list("entries")))
        return (
            bucketed.drop("rare")
            .unionByName(repartitioned, allowMissingColumns=True)
            .groupBy("task", "number")
            .agg(first("row", ignorenulls=True).alias("row"), bag.alias("bag"))
            .select("row.*", "bag")
            .select(bags.columns)
        )

    @cached_property
    def _common(self) -> TermHashTable:
        min_common_count = 0 if self.counts.is_small else self.counts.least_common_count
        return TermHashTable.of(self.table.filter(col("df") >= min_common_count))


def _entry_fields(bags: DataFrame) -> list[str]:
    return bags.schema["bag"].dataType.elementType.names
