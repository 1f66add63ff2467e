"""Text search and product review analytics on Apache Spark.

The package is layered; each layer depends only on those listed before it:

``runtime``    checkpoints and partitioning
``functions``  column expressions
``operators``  DataFrame transformations
``sources``    readers, writers and the snapshot store
``models``     machine learning models
``jobs``       batch entry points that take paths
``streaming``  entry points that incrementally update a store from a stream
``plans``      named queries over a directory of Parquet tables
``llm``        optional: training data preparation for language models
"""

__version__ = "0.1.0"
