"""Infer the narrowest schema that fits a collection of JSON objects.

Spark's built-in inference drops empty objects and collects the whole schema in one place. When
objects use data values as keys, that schema grows as large as the data. Here the objects are
variants, flattened level by level into a table with one row per path. Only the paths that become
columns are collected.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode_outer,
    expr,
    isnull,
    lit,
    map_entries,
    map_from_arrays,
    nvl2,
    regexp_replace,
    schema_of_variant,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from termloom.functions.arrays import string_array
from termloom.operators.skew import Lookup
from termloom.runtime import materialize, materialize_with_metrics

MAX_COLUMNS = 1000

_MAX_COLUMN_DEPTH = 16
_LEVELS_PER_SCAN = 5
# A path is a list of steps: this marker for array elements, or a dot followed by a field name.
_ARRAY_ELEMENT_STEP = "[]"
_MEMBERS_SCHEMA = "array<struct<name: string, value: variant>>"
_SCALAR_KINDS = {
    "VOID": "null",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "BIGINT": "bigint",
}
# Maps the sorted kinds of a path's non-null values to its type. Anything else falls back to string.
_COMMON_TYPE_BY_KINDS = {
    "boolean": "boolean",
    "bigint": "bigint",
    "double": "double",
    "bigint double": "double",
    "array": "array",
    "object": "struct",
    "empty object": "struct",
}
_SCALAR_TYPES = {
    "string": StringType(),
    "boolean": BooleanType(),
    "bigint": LongType(),
    "double": DoubleType(),
}


@dataclass(frozen=True)
class JsonPaths:
    """All paths found in a collection of JSON objects, with no limit on count or depth.

    A path with incompatible value types is typed as a string and has no child paths. Besides the
    columns of :meth:`describe`, ``table`` has each path's ``steps`` and its ``crowding``, the
    field count of its widest enclosing object.
    """

    table: DataFrame

    @classmethod
    def of(cls, df: DataFrame, record: Column) -> JsonPaths:
        """Find the paths in a variant column of objects. Null records are skipped."""
        roots = df.select(string_array([]).alias("steps"), record.alias("value"))
        paths = materialize(_resolve_path_types(_aggregate_path_stats(roots)))
        non_root_paths = paths.filter("size(steps) > 0")
        child_counts = non_root_paths.groupBy(
            expr("slice(steps, 1, size(steps) - 1) AS steps")
        ).count()
        containers = paths.join(child_counts, "steps").selectExpr(
            "steps AS above", "data_type != 'string' AS is_open", "count AS width"
        )
        ancestors = expr(
            "explode(transform(steps, (step, depth) -> slice(steps, 1, depth)))"
        )
        return cls(
            Lookup.of(containers)
            .join(non_root_paths.withColumn("above", ancestors), "above")
            .groupBy(*paths.columns)
            .agg(
                bool_and("is_open").alias("is_reached"),
                F.max("width").alias("crowding"),
            )
            .filter("is_reached")
        )

    def describe(self) -> DataFrame:
        """Return ``path, data_type``, the count of non-null values, and their ``total`` if numeric.

        Paths are formatted like ``related.also_bought[]``. Dots, brackets and backslashes in a
        field name are escaped with a backslash.
        """

        def format_step(step: Column) -> Column:
            escaped = regexp_replace(step, r"(?<!\A)[.\[\]\\]", r"\\$0")
            return when(step == _ARRAY_ELEMENT_STEP, step).otherwise(escaped)

        path = substr(array_join(transform("steps", format_step), ""), lit(2))
        return self.table.select(path.alias("path"), "data_type", "n_values", "total")

    def record_type(self, max_columns: int = MAX_COLUMNS) -> StructType | VariantType:
        """Build a schema of at most ``max_columns`` paths that every object casts to losslessly.

        Paths in objects with fewer fields take priority. An object whose fields exceed the column
        limit stays a variant, as does anything nested too deeply for a Parquet schema.
        """
        ranked = (
            self.table.filter(size("steps") <= _MAX_COLUMN_DEPTH)
            .select(
                "steps", "data_type", struct("crowding", size("steps")).alias("turn")
            )
            .orderBy("turn")
            .take(max_columns + 1)
        )
        # Sibling fields share a priority (``turn``), so either all or none of them become columns.
        excluded_priorities = [row.turn for row in ranked[max_columns:]]
        children_by_path: dict[tuple[str, ...], list[Row]] = defaultdict(list)
        for row in sorted(row for row in ranked if row.turn not in excluded_priorities):
            children_by_path[tuple(row.steps[:-1])].append(row)

        def build_type(steps: list[str], data_type: str) -> DataType:
            child_types = {
                child.steps[-1]: build_type(child.steps, child.data_type)
                for child in children_by_path[tuple(steps)]
            }
            if not child_types:
                return _SCALAR_TYPES.get(data_type, VariantType())
            if data_type == "array":
                return ArrayType(child_types[_ARRAY_ELEMENT_STEP])
            return StructType(
                [
                    StructField(step[1:], field_type)
                    for step, field_type in child_types.items()
                ]
            )

        return build_type([], "struct")


def _aggregate_path_stats(roots: DataFrame) -> DataFrame:
    """Aggregate ``n_values, total`` by ``steps, kind`` over the roots and all nested values."""
    stats_by_scan = []
    while True:
        nodes = roots.selectExpr("*", "string(NULL) AS kind", "double(NULL) AS number")
        for _ in range(_LEVELS_PER_SCAN):
            nodes = _expand_nodes(nodes)
        aggregates = count("*").alias("n_values"), F.sum("number").alias("total")
        path_stats, metrics = materialize_with_metrics(
            nodes.groupBy("steps", "kind").agg(*aggregates),
            n_deeper=count_if(isnull("kind")),
        )
        stats_by_scan.append(path_stats.filter("kind IS NOT NULL"))
        if not metrics["n_deeper"]:
            return reduce(DataFrame.union, stats_by_scan)
        roots = materialize(nodes.filter("kind IS NULL").select("steps", "value"))


def _expand_nodes(nodes: DataFrame) -> DataFrame:
    """Resolve each ``value`` to its ``kind`` and ``number``, and add a row for each of its members.

    Members are extracted by casting their container. ``variant_explode`` would copy all of the
    record's field names into every member, which is quadratic in the object's field count.
    """
    array_entries = arrays_zip(
        string_array([]), col("value").try_cast("array<variant>")
    )
    object_entries = map_entries(col("value").try_cast("map<string, variant>"))
    fields = col("fields")
    elements = col("elements")
    kind = (
        when(isnull("value"), coalesce("kind", lit("null")))
        .when(elements.isNotNull(), "array")
        .when(fields.isNotNull(), when(size(fields) > 0, "object").otherwise("empty"))
        .otherwise(_map_value(schema_of_variant("value"), _SCALAR_KINDS, "double"))
    )
    number = when(col("kind").isin("bigint", "double"), col("value").try_cast("double"))
    # Prepend a null member to keep a row for the node itself.
    member = explode_outer(array_prepend(coalesce(fields, elements), None))
    step = coalesce(concat(lit("."), "member.name"), lit(_ARRAY_ELEMENT_STEP))
    return (
        nodes.withColumns(
            {
                "fields": object_entries.cast(_MEMBERS_SCHEMA),
                "elements": array_entries.cast(_MEMBERS_SCHEMA),
            }
        )
        .withColumn("kind", kind)
        .withColumn("number", coalesce("number", number))
        .select("steps", "kind", "number", member.alias("member"))
        .select(
            nvl2("member", array_append("steps", step), "steps").alias("steps"),
            "member.value",
            *(
                when(isnull("member"), col(name)).alias(name)
                for name in ("kind", "number")
            ),
        )
    )


def _resolve_path_types(path_stats: DataFrame) -> DataFrame:
    """Resolve each path's common type, returning ``steps, data_type, n_values, total``."""
    # An array gets an element path even if it is always empty.
    element_placeholders = path_stats.filter("kind = 'array'").withColumns(
        {"steps": array_append("steps", _ARRAY_ELEMENT_STEP), "kind": lit("null")}
    )
    is_non_null = col("kind") != "null"
    kinds = array_join(sort_array(collect_set(when(is_non_null, col("kind")))), " ")
    return (
        path_stats.union(element_placeholders)
        .groupBy("steps")
        .agg(
            _map_value(kinds, _COMMON_TYPE_BY_KINDS, "string").alias("data_type"),
            F.sum(when(is_non_null, col("n_values")).otherwise(0)).alias("n_values"),
            F.sum("total").alias("total"),
        )
        .withColumn("total", when(col("data_type") != "string", col("total")))
    )


def _map_value(value: Column, mapping: dict[str, str], default: str) -> Column:
    map_col = map_from_arrays(string_array(mapping), string_array(mapping.values()))
    return coalesce(try_element_at(map_col, value), lit(default))
