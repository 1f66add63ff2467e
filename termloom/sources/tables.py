"""Read the Parquet tables in a data directory using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from termloom.sources.paths import escape_glob

_DUMP_SCHEMA = "line_id bigint, file_name string, line string"

# Timestamps are timezone-naive UTC values, so results don't depend on the session's time zone.
SCHEMAS = {
    "reviews": (
        "review_id bigint, asin string, overall double, reviewer_id string, reviewer_name string,"
        " helpful array<bigint>, summary string, review_text string, reviewed_at timestamp_ntz,"
        " loaded_at timestamp_ntz"
    ),
    "products": (
        "asin string, price double, title string, brand string, categories array<array<string>>,"
        " related struct<also_bought: array<string>, also_viewed: array<string>>,"
        " description string"
    ),
    "review_lines": _DUMP_SCHEMA,
    "product_lines": _DUMP_SCHEMA,
    "news_files": "file_name string, text string, modified_at timestamp_ntz",
    "news_changes": (
        "change_id bigint, file_name string, text string, changed_at timestamp_ntz,"
        " loaded_at timestamp_ntz"
    ),
    "news_labels": "file_name string, section string",
    "token_docs": "doc_id bigint, tokens array<string>",
    "judgments": "query_id bigint, file_name string, grade int",
    "stopwords": "word string",
    "query_files": "query_id bigint, text string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def is_table(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet table rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the schema for ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def stream_table(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive at ``path`` using the schema for ``table_name``."""
    return stream_files(spark, path, "parquet", SCHEMAS[table_name], files_per_batch)


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    files_per_batch: int | None,
) -> DataFrame:
    """Stream a single file or a directory. Late-arriving files are read regardless of their age."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxFileAge", "36500d")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source only accepts a single file as a glob pattern.
    parent, sep, basename = escape_glob(path.rstrip("/")).rpartition("/")
    return reader.load(f"{parent}{sep}{{{basename}}}")
