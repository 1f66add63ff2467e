"""Classify news articles into editorial sections using naive Bayes over hashed terms."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from termloom.runtime import materialize


def fit(labelled: DataFrame, n_features: int = 1 << 16) -> PipelineModel:
    """Fit on tokenized documents with a ``section``; if there are none, the model predicts null.

    Complement naive Bayes (Rennie et al., 2003) avoids a bias towards large sections.
    """
    examples = materialize(
        labelled.select("section", "tokens").filter(col("section").isNotNull())
    )
    indexer = StringIndexer(inputCol="section", outputCol="label").fit(examples)
    if not indexer.labels:
        statement = "SELECT *, CAST(NULL AS STRING) AS section FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=statement)])
    hashing_tf = HashingTF(
        numFeatures=n_features, binary=True, inputCol="tokens", outputCol="features"
    )
    classifier = NaiveBayes(modelType="complement").fit(
        hashing_tf.transform(indexer.transform(examples))
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="section", labels=indexer.labels
    )
    return PipelineModel([hashing_tf, classifier, label_decoder])


def predict(model: PipelineModel, tokenized: DataFrame, key: str) -> DataFrame:
    """Return each document's key and most likely ``section``."""
    return model.transform(tokenized.select(key, "tokens")).select(key, "section")
