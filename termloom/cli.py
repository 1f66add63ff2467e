"""Command-line interface: one subcommand per job, with the job's parameters as its arguments."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from termloom.jobs import corpus, history, index, learning, reviews, search, vectors
from termloom.plans.catalog import named_queries
from termloom.runtime import SESSION_SETTINGS
from termloom.sources.sinks import output_folder, read_back, write_rows
from termloom.streaming import corpus as corpus_streams
from termloom.streaming import reviews as review_streams
from termloom.streaming import search as search_streams


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    file_format: str = "parquet",
    replace: bool = False,
) -> DataFrame:
    """Run a named query over a directory of tables, and optionally write its result."""
    query_fn = named_queries()[name]
    if output is None:
        return query_fn(spark, data_dir)
    with output_folder(spark, output, replace) as staging_dir:
        result = query_fn(spark, data_dir)
        write_rows(result, staging_dir, file_format)
    return read_back(result, output, file_format)


JOBS: tuple[Callable[..., DataFrame | tuple[DataFrame, ...]], ...] = (
    corpus.word_count,
    corpus.ingest_corpus,
    corpus.clean_corpus,
    corpus.merge_cleaned_corpus,
    history.merge_history,
    history.corpus_as_of,
    search.search_documents,
    search.search_with_snippets,
    search.search_one_hot,
    search.search_named_documents,
    search.search_listed_documents,
    search.compare_searches,
    vectors.sparse_vectors,
    vectors.dense_vectors,
    vectors.fit_idf,
    vectors.vectorize_changes,
    index.build_index,
    index.refresh_index,
    index.search_index,
    index.audit_index,
    index.build_completions,
    index.complete_word,
    reviews.top_reviewed_products,
    reviews.ingest_reviews,
    reviews.ingest_products,
    reviews.ingest_json,
    reviews.upsert_products,
    reviews.merge_reviews,
    learning.predict_ratings,
    learning.classify_sections,
    learning.rank_candidates,
    learning.cluster_documents,
    learning.learn_topics,
    corpus_streams.stream_word_count,
    corpus_streams.stream_document_frequency,
    review_streams.stream_top_reviewed_products,
    review_streams.stream_daily_review_stats,
    search_streams.stream_query_alerts,
    search_streams.stream_search_requests,
    query,
)

_ARGUMENT_OPTIONS_BY_TYPE: dict[Any, dict[str, Any]] = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    Sequence[str]: {"nargs": "+"},
    Sequence[str] | None: {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, mapping required job parameters to positionals and the rest to options."""
    parser = argparse.ArgumentParser(prog="termloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        command.set_defaults(job=job)
        for name, param in list(inspect.signature(job).parameters.items())[1:]:
            options = _ARGUMENT_OPTIONS_BY_TYPE.get(param.annotation, {})
            if job is query and name == "name":
                options = {
                    "choices": sorted(named_queries()),
                    "metavar": name,
                    "help": "%(choices)s",
                }
            if param.default is param.empty:
                command.add_argument(name, **options)
            else:
                command.add_argument(
                    f"--{_to_kebab_case(name)}", default=param.default, **options
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in the session configured by ``spark-submit``, and show its first rows."""
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    spark = (
        SparkSession.builder.appName("termloom")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    result = job(spark, **args)
    for df in result if isinstance(result, tuple) else [result]:
        df.show(truncate=80)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
