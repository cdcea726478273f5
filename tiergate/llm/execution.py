"""Helpers that limit the memory use of Python tasks and the disk use of multi-step jobs."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiergate.sources.scratch import materialize

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Vectorized code uses tens of bytes per character; this size keeps the working set in CPU cache.
CHUNK_BYTES = 256 << 10


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, cleaning up upstream shuffle files."""
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None:
        return materialize(df)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_KEY)


class _PickleByValue:
    """Wrapper that unpickles as its value. A plain broadcast would pickle the class by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, even to executors that cannot import this library."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set an Arrow batch size suited to documents rather than short rows, unless already set."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(4 << 20))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that the task functions expect."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings; nulls become empty and invalid UTF-8 becomes U+FFFD."""
    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") if text else "" for text in encoded_texts]


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``chunk_bytes`` of ``text`` each, never splitting a text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        _, start_indices, row_counts = np.unique(
            np.cumsum(sizes) // chunk_bytes, return_index=True, return_counts=True
        )
        yield from map(batch.slice, start_indices, row_counts)


def map_chunks(
    df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``function`` to each chunk of ``df``, which must have a ``text`` column."""
    configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(lambda batches: map(function, chunks(batches)), schema)


def make_text_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``function`` to a text column in chunks."""
    configure_arrow_batch_size(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        text_chunks = chunks([pa.record_batch({"text": texts})])
        return pa.concat_arrays([function(chunk["text"]) for chunk in text_chunks])

    return lambda text: F.arrow_udf(apply_in_chunks, result_type)(text.cast("string"))
