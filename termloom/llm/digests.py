"""Incrementally hash texts too long for the single value that Spark's ``sha2`` requires."""

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema


def digest_parts(parts: DataFrame, key: str) -> DataFrame:
    """Aggregate rows of ``key``, ``part`` and non-null strings and numbers to one row per key.

    Numeric columns are summed. String columns become the hex SHA-256 of their values concatenated
    in ``part`` order. Hashing is sequential, so a key's parts are streamed through a single task,
    but are never collected into one value.
    """
    schema = parts.drop("part").schema
    dtypes = dict(parts.drop(key, "part").dtypes)
    string_cols = [name for name in dtypes if dtypes[name] == "string"]
    numeric_cols = [name for name in dtypes if name not in string_cols]

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for key_value, group in groupby(rows, itemgetter(key)):
            hashes, sums = {name: hashlib.sha256() for name in string_cols}, Counter()
            for row in group:
                sums.update({name: row[name] for name in numeric_cols})
                for name in string_cols:
                    hashes[name].update(row[name].encode())
            result = {
                key: key_value,
                **sums,
                **{name: hashes[name].hexdigest() for name in string_cols},
            }
            yield pa.RecordBatch.from_pylist([result], to_arrow_schema(schema))

    return (
        parts.repartition(key)
        .sortWithinPartitions(key, "part")
        .mapInArrow(digest_partition, schema)
    )
