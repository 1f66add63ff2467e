"""Write results to output directories and read them back."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from termloom.sources.paths import FilePath, escape_glob

# Per-format options that preserve nulls, empty strings, and leading and trailing whitespace.
FORMAT_OPTIONS = {
    "json": {"ignoreNullFields": "false"},
    "csv": {
        "header": "true",
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "parquet": {},
}


@contextmanager
def output_folder(
    spark: SparkSession, path: str, replace: bool = False
) -> Iterator[str]:
    """Yield a staging directory to write to, and rename it to ``path`` if the block succeeds.

    Fails before any work is done if ``path`` exists. With ``replace``, the existing output is
    backed up as ``<path>.replaced-<id>`` instead, so a failed run or wrong path loses no data.
    """
    target = FilePath(spark, path)
    run_id = uuid.uuid4().hex[:12]
    if target.exists() and not replace:
        raise FileExistsError(f"output folder {path} exists")
    staging = target.with_suffix(f".staging-{run_id}")
    yield str(staging)
    if replace and target.exists():
        target.rename(target.with_suffix(f".replaced-{run_id}"))
    staging.rename(target)


def write_rows(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write one file per task to a new directory; ``json`` and ``csv`` use one line per row."""
    df.write.format(file_format).options(**FORMAT_OPTIONS[file_format]).save(path)


def write_ranking(ranked_df: DataFrame, path: str, file_format: str = "json") -> None:
    """Write a top-k result to a single file, sorted by ``rank``."""
    write_rows(ranked_df.repartition(1).sortWithinPartitions("rank"), path, file_format)


def read_back(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Read back the output of ``df`` from ``path``, using the same schema."""
    reader = df.sparkSession.read.schema(df.schema).options(
        **FORMAT_OPTIONS[file_format]
    )
    return reader.load(escape_glob(path), file_format)
