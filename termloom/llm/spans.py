"""Expressions over arrays of spans: structs with a 0-based ``start`` and an exclusive ``end``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    get,
    lit,
    sort_array,
    struct,
    substr,
    when,
    zip_with,
)

from termloom.functions.arrays import let


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted ``array<struct<start, end>>``.

    Starts and ends are sorted independently; a gap occurs where a start exceeds the previous end.
    """

    def merge(bounds: Column) -> Column:
        lower = F.filter(
            bounds.starts, lambda start, i: (i == 0) | (start > get(bounds.ends, i - 1))
        )
        upper = F.filter(
            bounds.ends,
            lambda end, i: coalesce(get(bounds.starts, i + 1) > end, lit(True)),
        )
        return zip_with(
            lower, upper, lambda a, b: struct(a.alias("start"), b.alias("end"))
        )

    sorted_bounds = struct(
        sort_array(starts).alias("starts"), sort_array(ends).alias("ends")
    )
    return let(sorted_bounds, merge)


def map_span_gaps(
    spans: Column, length: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(1-based position, size)`` to each gap around sorted, disjoint spans."""

    def map_gaps(sorted_spans: Column) -> Column:
        starts = concat(array(lit(0)), sorted_spans["end"])
        ends = concat(sorted_spans["start"], array(length))
        return zip_with(starts, ends, lambda start, end: func(start + 1, end - start))

    return let(spans, map_gaps)


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace the given spans in ``text``. Offsets are in code points, and spans may overlap."""
    merged = merge_spans(spans["start"], spans["end"])
    segments = map_span_gaps(
        merged, F.length(text), lambda pos, size: substr(text, pos, size)
    )
    return when(text.isNotNull(), array_join(segments, replacement))
