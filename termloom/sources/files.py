"""Read corpora, dumps, stopwords and queries.

Readers accept text files, and line-based readers also support compressed files. A path ending in
``.parquet`` is read as a table with the equivalent content.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from termloom.functions import text
from termloom.functions.arrays import is_in
from termloom.operators.corpus import drop_null_tokens, document_lines
from termloom.operators.skew import Lookup
from termloom.operators.stopwords import Stopwords
from termloom.runtime import (
    get_conf_bytes,
    has_few_splits,
    materialize,
    partition_by,
    repartition_if_few_splits,
)
from termloom.sources.folders import read_folder
from termloom.sources.tables import is_table, read_table

Names = Sequence[str] | DataFrame

STOPWORDS_IN_MEMORY = 10_000

# File extensions of the compression formats that Spark can read but not split.
_UNSPLITTABLE_FILE_PATTERN = r"\.(gz|gzip|zst|zstd|deflate|lz4|snappy)\z"
_TYPICAL_COMPRESSION_RATIO = 4


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files or a corpus table as one ``line`` per row, stripping LF, CR or CRLF."""
    if is_table(path):
        return document_lines(read_corpus(spark, path)).select("line")
    return _scan_lines(spark, path).select("line")


def read_corpus(
    spark: SparkSession, path: str, names: Names | None = None, with_times: bool = False
) -> DataFrame:
    """Read one ``file_name, text`` row per document from a directory of UTF-8 files or a table.

    If ``names`` is given, as a list or single-column DataFrame of any size, only those documents
    are read; duplicate and missing names are ignored. ``with_times`` adds ``modified_at``. See
    :func:`termloom.sources.folders.read_folder` for which files in a directory are included.
    """
    if isinstance(names, DataFrame):
        docs_df = _read_listed(spark, path, names)
    elif not is_table(path):
        docs_df = read_folder(spark, path, None if names is None else set(names))
    elif names is None:
        docs_df = repartition_if_few_splits(
            read_table(spark, path, "news_files"), "file_name"
        )
    else:
        docs_df = read_table(spark, path, "news_files").filter(
            is_in("file_name", names)
        )
    return docs_df if with_times else docs_df.drop("modified_at")


def read_names(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name`` values from text files, one per line, or from that column of any table."""
    if is_table(path):
        return spark.read.schema("file_name string").parquet(path)
    return spark.read.text(path).toDF("file_name")


def read_token_docs(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of ``doc_id, tokens`` as a tokenized corpus."""
    return drop_null_tokens(
        repartition_if_few_splits(read_table(spark, path, "token_docs"), "doc_id")
    )


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``line`` column of a JSON Lines dump from text files or a dump table."""
    if is_table(path):
        return repartition_if_few_splits(
            read_table(spark, path, "review_lines"), "line_id"
        ).select("line")
    return read_lines(spark, path)


def read_named_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump as ``file_name, line``."""
    if is_table(path):
        return read_numbered_dump(spark, path).drop("line_id")
    return _scan_lines(spark, path).select("file_name", "line")


def read_numbered_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump as ``line_id, file_name, line``.

    For text files, ``line_id`` is the zero-based line number. A large file is read in several
    splits, so lines are numbered within their split and offset by the line counts of the preceding
    splits. This avoids sorting the lines.
    """
    if is_table(path):
        return repartition_if_few_splits(
            read_table(spark, path, "review_lines"), "line_id"
        )
    lines_df = materialize(_scan_lines(spark, path))
    last_line_id = (
        F.sum("n_lines").over(Window.partitionBy("file").orderBy("split")) - 1
    )
    split_offsets = Lookup.of(
        lines_df.groupBy("file", "split")
        .agg(count("*").alias("n_lines"), F.max("row").alias("last_row"))
        .select("file", "split", (last_line_id - col("last_row")).alias("shift"))
    )
    joined_df = lines_df.join(split_offsets.hinted, ["file", "split"])
    return joined_df.selectExpr("row + shift AS line_id", "file_name", "line")


def read_stopwords(spark: SparkSession, path: str) -> Stopwords:
    """Read stopwords from a text file, one per line, or from a table. Entries are not trimmed.

    Returns a set for up to ``STOPWORDS_IN_MEMORY`` entries, and a lookup table for longer lists.
    """
    stopwords_df = (
        read_table(spark, path, "stopwords")
        if is_table(path)
        else spark.read.text(path)
    )
    rows = stopwords_df.take(STOPWORDS_IN_MEMORY + 1)
    if len(rows) > STOPWORDS_IN_MEMORY:
        return Lookup.of(stopwords_df.toDF("word").dropna().distinct())
    return frozenset(row[0] for row in rows if row[0] is not None)


def read_query(spark: SparkSession, query: str | Sequence[str]) -> list[str]:
    """Read the words on the first line of a query file. A list of words is passed through."""
    if not isinstance(query, str):
        return list(query)
    query_df = spark.read.text(query, wholetext=True)
    row = query_df.select(text.split_on_whitespace(text.first_line("value"))).first()
    return row[0] if row else []


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` of text files with its ``file`` and ``file_name``, balanced across tasks.

    ``row`` is consecutive within each ``split`` of a file. An unsplittable compressed file is
    decompressed by a single task; if it is large, its lines are repartitioned immediately so they
    are parsed in parallel. Other files are shuffled only if the scan has too few splits.
    """
    scan_df = spark.read.text(path)
    columns = (
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
        # The file name is percent-encoded, but plus signs are literal.
        expr("url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"),
        col("value").alias("line"),
    )
    max_compressed_bytes = (
        get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
        // _TYPICAL_COMPRESSION_RATIO
    )
    is_unsplittable = col("_metadata.file_name").rlike(_UNSPLITTABLE_FILE_PATTERN)
    # Filters on these metadata fields prune whole files at planning time, so none is read twice.
    needs_shuffle = (
        is_unsplittable & (col("_metadata.file_size") > max_compressed_bytes)
    ) | has_few_splits(scan_df)
    repartitioned_df = partition_by(
        scan_df.filter(needs_shuffle).select(*columns), "row"
    )
    return scan_df.filter(~needs_shuffle).select(*columns).union(repartitioned_df)


def _read_listed(spark: SparkSession, path: str, listed: DataFrame) -> DataFrame:
    names = Lookup.of(listed.toDF("file_name").dropna().distinct())
    if not is_table(path):
        return read_folder(
            spark, path, (name for (name,) in names.table.toLocalIterator())
        )
    candidates_df = names.prune(read_table(spark, path, "news_files"), "file_name")
    return repartition_if_few_splits(candidates_df, "file_name").join(
        names.hinted, "file_name", "left_semi"
    )
