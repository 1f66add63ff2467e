"""Pass texts to NumPy code in chunks of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2 << 20
# Per-row overhead added to the text size, so that chunks of very short texts are also bounded.
_ROW_BYTES = 256
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size to two chunks, unless a size is already configured.

    Each task holds several off-heap copies of a batch, totaling about 150 MB per core at Spark's
    default batch size. The batch size does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 2 * CHUNK_BYTES)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``limit``. An oversized item gets its own slice."""
    cum_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        limit_index = np.searchsorted(
            cum_sizes, cum_sizes[start] - sizes[start] + limit, "right"
        )
        stop = max(int(limit_index), start + 1)
        yield slice(start, stop)
        start = stop


def text_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return :func:`chunk_slices` for an Arrow string array. Individual texts are never split."""
    return chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, max_bytes
    )


def map_texts(
    text: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel``, which returns one value per text, to a string column."""

    @arrow_udf(result_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in text_chunk_slices(texts, max_bytes)]
        )

    # Mark the UDF nondeterministic, or filtering on its result makes Spark run the kernel twice.
    return apply.asNondeterministic()(text)
