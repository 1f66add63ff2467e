"""Queries that split, tokenize, clean and compute statistics for the corpora."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from termloom.jobs import corpus as jobs
from termloom.jobs import history
from termloom.operators import corpus, sketches, term_stats
from termloom.plans import inputs
from termloom.runtime import new_scratch_path


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the news corpus, write the counts to text files and read them back."""
    (news_path,) = inputs.paths(data_dir, "news_files")
    return jobs.word_count(spark, news_path, new_scratch_path(spark, "word-counts"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each news file into lines with zero-based line numbers."""
    return corpus.document_lines(inputs.load_news(spark, data_dir))


def validate_news_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each news file has the excerpt, text and comment lines required for cleaning."""
    return corpus.validate_layout(inputs.load_news(spark, data_dir))


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each news file into search terms, preserving their order."""
    return corpus.with_token_count(inputs.load_news_tokens(spark, data_dir))


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies for each news file."""
    return corpus.bags_of_words(inputs.load_news_tokens(spark, data_dir))


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove punctuation and stopwords from each news file's body and return the stored result."""
    paths = inputs.paths(data_dir, "news_files", "stopwords")
    return jobs.clean_corpus(spark, *paths, new_scratch_path(spark, "cleaned"))


def merge_cleaned_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all changes into the stored cleaned corpus and return the result."""
    paths = inputs.paths(data_dir, "news_files", "news_changes", "stopwords")
    return jobs.merge_cleaned_corpus(spark, *paths, new_scratch_path(spark, "cleaned"))


def corpus_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all changes and return every version of each news file with its validity period."""
    paths = inputs.paths(data_dir, "news_files", "news_changes")
    return history.merge_history(spark, *paths, new_scratch_path(spark, "history"))


def distinct_terms_per_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct terms of each tokenized document."""
    return corpus.distinct_terms(inputs.token_docs(spark, data_dir))


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary of the tokenized corpus, indexed in sorted order."""
    return term_stats.vocabulary(inputs.token_docs(spark, data_dir))


def stopword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the news tokens matching each stopword, as listed and with punctuation stripped."""
    stopwords = inputs.table(spark, data_dir, "stopwords")
    return term_stats.audit_stopwords(inputs.load_news(spark, data_dir), stopwords)


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent bigrams within news lines and score them by pointwise mutual information."""
    lines = corpus.document_lines(inputs.load_news(spark, data_dir)).selectExpr(
        "line AS text"
    )
    return term_stats.frequent_phrases(
        corpus.tokenize(lines, inputs.load_stopwords(spark, data_dir))
    )


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most overrepresented terms per month."""
    trends = term_stats.trending_terms(_monthly_tokens(spark, data_dir), "month")
    return trends.withColumnRenamed("period_df", "month_df")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct term counts."""
    growth = sketches.vocabulary_growth(_monthly_tokens(spark, data_dir), "month")
    return growth.toDF("month", "n_files", "month_terms", "total_terms")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words make up at least 0.1% of the news corpus, and flag stopwords."""
    return sketches.frequent_words(
        inputs.load_news(spark, data_dir), inputs.load_stopwords(spark, data_dir)
    )


def _monthly_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    tokenized = inputs.load_news_tokens(spark, data_dir, with_times=True)
    return tokenized.select(trunc("modified_at", "month").alias("month"), "tokens")
