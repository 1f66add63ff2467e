"""Convert a directory's ``documents`` table into shuffled training shards.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the full output of the previous one. Results are materialized as Parquet
between stages to avoid recomputation. Each stage can also be run independently.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from termloom.llm.batches import use_small_batches
from termloom.llm.decontamination import decontaminate
from termloom.llm.language_id import filter_by_language
from termloom.llm.mixing import apply_mix, plan_mix
from termloom.llm.near_dedup import drop_near_duplicates
from termloom.llm.queries import N_SHARDS, SOURCE_WEIGHTS, fit_language_model, read
from termloom.llm.sharding import shuffle_into_shards, write_shards
from termloom.runtime import SESSION_SETTINGS, materialize_as_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or do not confidently match a trained language.

    This removes null and empty texts, unseen scripts and gibberish. The filter depends only on the
    text, so other columns may be null and duplicate rows are preserved. If no row has a ``lang``
    label to train on, all texts containing a letter are kept and a warning is issued.
    """
    use_small_batches(spark)
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles.

    Each group keeps the row with the smallest id (nulls last), and duplicate rows collapse to one.
    Texts with no words are never treated as duplicates and are all kept.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item in ``sf_dir``.

    The filter depends only on each row's full text. Null and empty texts are kept, as are
    uncontaminated duplicate rows.
    """
    use_small_batches(spark)
    return decontaminate(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so that word counts match the source weights.

    Null is treated as a separate source, ordered last. Duplicate rows are all counted. Null and
    empty texts count as zero words, and a source with only such texts produces no rows.
    """
    use_small_batches(spark)
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents and add ``shard`` and ``slot`` columns.

    All rows are kept, including those with nulls, and duplicates are shuffled independently.
    Existing ``shard`` and ``slot`` columns are overwritten.
    """
    use_small_batches(spark)
    return shuffle_into_shards(docs, N_SHARDS)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Every stage preserves its input columns, regardless of name, and accepts empty input. See each
    operator's documentation for how it handles nulls and duplicate rows.
    """
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write one directory per shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    spark = SparkSession.builder.config(map=SESSION_SETTINGS).getOrCreate()
    write_shards(run(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
