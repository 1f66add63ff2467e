"""Deduplicate runs of lines across a corpus using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum line hash of each window as a
fingerprint. Identical windows select the same line, so any duplicate run at least one window long
shares a fingerprint with its earlier occurrence. All steps use built-in Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    crc32,
    element_at,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from termloom.functions.arrays import let
from termloom.llm.rows import (
    KeyBloomFilter,
    document_key,
    pack_documents,
    bloom_left_join,
    unpack_documents,
)
from termloom.llm.spans import map_span_gaps, merge_spans
from termloom.operators.skew import KeyCounts
from termloom.runtime import materialize, materialize_as_table

_TRIM_CHARS = " \t\x0b\x0c\r"


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = 3, min_chars: int = 200
) -> DataFrame:
    """Remove duplicate runs of at least ``min_lines`` lines or ``min_chars`` characters.

    The first occurrence, by ``doc_id`` and then by position in the text, is kept, so every distinct
    line remains in the corpus. Lines are split on LF and compared after trimming ASCII whitespace.
    Blank lines neither count towards nor break a run, and belong to the preceding line.

    Returns all rows and columns with ``text`` rewritten, plus ``n_lines`` (the original count),
    ``n_removed`` and ``removed`` (the deleted runs as line number spans). These overwrite input
    columns with the same names. Null text stays null and, like empty text, has no lines. Null ids
    sort last. Rows with the same id and text are treated as one document and get the same result.
    Texts are never truncated, and empty input returns no rows.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("a run needs at least one line and one character")
    hashed = materialize_as_table(
        documents.select(
            document_key().alias("key"), _hash_lines(col("text")).alias("lines")
        )
    )
    anchors = hashed.select(
        "key", inline(_select_anchors(col("lines"), min_lines, min_chars))
    )
    matches = materialize(
        _shared(anchors).select("key", inline(_extend_anchor(min_lines, min_chars)))
    )
    runs = (
        _find_repeat_occurrences(matches)
        .groupBy("key")
        .agg(collect_set(struct("start", "end")).alias("runs"))
        .select("key", merge_spans(col("runs.start"), col("runs.end")).alias("runs"))
    )
    duplicate_keys = KeyCounts.of(hashed, "key", at_least=2)
    return _remove_line_runs(
        bloom_left_join(pack_documents(documents), materialize(runs), duplicate_keys)
    )


def _split_lines(text: Column) -> Column:
    return when(text != "", split(text, "\n")).otherwise(array())


def _hash_lines(text: Column) -> Column:
    """Return the hashed ``content`` and line number span of each non-blank line."""

    def hash_content(line: Column) -> Column:
        return struct(
            xxhash64(line).alias("hash"),
            crc32(line).alias("crc"),
            length(line).alias("chars"),
        )

    def hash_line(line: Column, line_number: Column) -> Column:
        trimmed = btrim(line, lit(_TRIM_CHARS))
        return struct(
            let(trimmed, hash_content).alias("content"), line_number.alias("start")
        )

    def build_spans(raw: Column) -> Column:
        def add_ends(lines: Column) -> Column:
            def get_end(i: Column) -> Column:
                return coalesce(get(lines, i + 1).start, F.size(raw))

            return transform(lines, lambda line, i: line.withField("end", get_end(i)))

        return let(
            F.filter(transform(raw, hash_line), lambda x: x.content.chars > 0), add_ends
        )

    return let(_split_lines(text), build_spans)


def _meets_min_length(lines: Column, min_lines: int, min_chars: int) -> Column:
    n_chars = aggregate(lines, lit(0), lambda acc, line: acc + line.content.chars)
    return (F.size(lines) >= min_lines) | (n_chars >= min_chars)


def _select_anchors(lines: Column, min_lines: int, min_chars: int) -> Column:
    """Return each window minimum's ``fingerprint``, ``context`` and offset in it (``at``).

    A line's window is the shortest run starting there that meets the minimum length, so a long line
    forms a window by itself.
    """

    def find_argmin(_: Column, start: Column) -> Column:
        slices = transform(
            sequence(lit(1), lit(min_lines)),
            lambda size: F.slice(lines, start + 1, size),
        )
        window = get(
            F.filter(slices, lambda run: _meets_min_length(run, min_lines, min_chars)),
            0,
        )
        min_position = let(
            window.content.hash, lambda h: array_position(h, array_min(h))
        )
        return (start + min_position - 1).cast("int")

    def build_anchor(position: Column) -> Column:
        offset = least(position, lit(min_lines - 1))
        return struct(
            lines[position].content.hash.alias("fingerprint"),
            offset.alias("at"),
            F.slice(lines, position - offset + 1, offset + min_lines).alias("context"),
        )

    return transform(
        array_distinct(array_compact(transform(lines, find_argmin))), build_anchor
    )


def _shared(anchors: DataFrame) -> DataFrame:
    """Keep anchors whose fingerprint occurs more than once."""
    counts = KeyCounts.of(anchors, "fingerprint", at_least=2)
    candidates = KeyBloomFilter.of(counts.table, "fingerprint").possible(
        anchors, "fingerprint"
    )
    return counts.join(candidates, counts.table, "left_semi")


def _extend_anchor(min_lines: int, min_chars: int) -> Column:
    """Extend an anchor in both directions to each enclosing run of up to ``min_lines`` lines.

    Occurrences match where their extensions have equal ``content``, so all occurrences of a
    fingerprint are compared at once rather than pairwise. Longer matches are chains of these runs.
    """

    def slice_from(start: Column) -> Column:
        sizes = sequence(col("at") - start + 1, lit(min_lines))
        return transform(sizes, lambda size: F.slice("context", start + 1, size))

    def hash_run(run: Column) -> Column:
        return struct(
            struct(xxhash64(run.content), F.hash(run.content)).alias("content"),
            run[0].start.alias("start"),
            element_at(run, -1).end.alias("end"),
        )

    slices = flatten(transform(sequence(lit(0), "at"), slice_from))
    runs = F.filter(slices, lambda run: _meets_min_length(run, min_lines, min_chars))
    return array_distinct(transform(runs, hash_run))


def _find_repeat_occurrences(matches: DataFrame) -> DataFrame:
    position = struct("key", "start")
    earliest = matches.groupBy("content").agg(F.min(position).alias("earliest"))
    return (
        KeyCounts.of(matches, "content")
        .join(matches, earliest)
        .filter(position > col("earliest"))
    )


def _remove_line_runs(joined: DataFrame) -> DataFrame:
    text = col("document.text")
    runs = coalesce("runs", array())

    def rebuild_text(lines: Column) -> Column:
        segments = map_span_gaps(
            runs, F.size(lines), lambda pos, size: F.slice(lines, pos, size)
        )
        return array_join(flatten(segments), "\n")

    return unpack_documents(
        joined,
        text=when(F.size(runs) > 0, let(_split_lines(text), rebuild_text)).otherwise(
            text
        ),
        n_lines=F.size(_split_lines(text)),
        n_removed=aggregate(runs, lit(0), lambda acc, run: acc + run.end - run.start),
        removed=runs,
    )
