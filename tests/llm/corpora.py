"""Helpers for building small synthetic test corpora."""

import random
import zlib

import duckdb

from termloom.sources.tables import table_path
from tests.helpers import make_df

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMN_NAMES = (
    "key",
    "document",
    "row",
    "lot",
    "size",
    "count",
    "found",
    "language",
    "word",
    "a.b",
)


def make_documents_df(spark, rows):
    return make_df(spark, "doc_id bigint, text string", rows)


def with_clashing_columns(documents):
    """Add columns that could cause name collisions or type errors in an operator."""
    literal_exprs = [f"'{name}' AS `{name}`" for name in CLASHING_COLUMN_NAMES]
    return documents.selectExpr("*", *literal_exprs, "map('k', 1) AS settings")


def has_clashing_columns(row):
    return all(row[name] == name for name in CLASHING_COLUMN_NAMES) and row[
        "settings"
    ] == {"k": 1}


def random_words(seed, n_words, n_distinct=100_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(n_distinct)}" for _ in range(n_words)]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "conversations", "embeddings"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()
