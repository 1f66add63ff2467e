"""Jobs that store TF-IDF vectors and IDF models."""

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import vectors
from termloom.operators.corpus import tokenize
from termloom.operators.tfidf import IdfModel
from termloom.sources.files import read_corpus, read_stopwords, read_token_docs
from termloom.sources.sinks import output_folder, read_back, write_rows
from termloom.sources.store import Store, Update, updating
from termloom.sources.tables import read_table


def sparse_vectors(
    spark: SparkSession, token_docs: str, output: str, replace: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Write a tokenized corpus's sparse, L2-normalized TF-IDF ``vectors`` and its ``idf`` table."""
    with output_folder(spark, output, replace) as staging_dir:
        doc_vectors, idf = vectors.sparse_vectors(
            read_token_docs(spark, token_docs), "doc_id"
        )
        write_rows(doc_vectors, f"{staging_dir}/vectors")
        write_rows(idf, f"{staging_dir}/idf")
    return read_back(doc_vectors, f"{output}/vectors"), read_back(idf, f"{output}/idf")


def dense_vectors(
    spark: SparkSession,
    token_docs: str,
    output: str,
    width: int = 128,
    replace: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Write dense ``vectors`` and their ``dimensions``, the top terms by document frequency."""
    with output_folder(spark, output, replace) as staging_dir:
        tokenized = read_token_docs(spark, token_docs)
        doc_vectors, terms = vectors._keep(tokenized, "doc_id", width)
        write_rows(doc_vectors, f"{staging_dir}/vectors")
        write_rows(terms, f"{staging_dir}/dimensions")
    return read_back(doc_vectors, f"{output}/vectors"), read_back(
        terms, f"{output}/dimensions"
    )


def fit_idf(spark: SparkSession, corpus: str, stopwords: str, store: str) -> DataFrame:
    """Fit and store a corpus's IDF table for weighting future documents."""
    model = IdfModel.fit(
        tokenize(read_corpus(spark, corpus), read_stopwords(spark, stopwords))
    )
    with updating(spark, store) as txn:
        save_idf(txn, model)
    return Store(spark, store).read("idf")


def vectorize_changes(
    spark: SparkSession, changes: str, stopwords: str, store: str
) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each incoming document using a stored IDF table.

    Out-of-vocabulary terms are dropped, which keeps the vectors comparable with those of the
    original corpus.
    """
    records = (
        read_table(spark, changes, "news_changes").select("change_id", "text").dropna()
    )
    model = load_idf(Store(spark, store))
    weighted = model.weigh_documents(
        tokenize(records.distinct(), read_stopwords(spark, stopwords))
    )
    return model.spell_out(weighted).selectExpr(
        "change_id", "term", "tf", "unit_weight AS weight"
    )


def save_idf(txn: Update, model: IdfModel) -> None:
    """Save an IDF model to a store."""
    txn.write("idf", model.table)
    txn.properties["n_docs"] = model.n_docs


def load_idf(store: Store) -> IdfModel:
    """Load the IDF model from a store or a search index."""
    return IdfModel.from_table(store.read("idf"), store.properties["n_docs"])
