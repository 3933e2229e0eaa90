"""Vectorised text handling inside Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

# Most bytes that travel to a Python worker at once.
BATCH_BYTES = 8 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def release_memory() -> None:
    """Return freed memory to the machine. Python workers live on after their task, and what the C
    library and Arrow keep for later use would add up over the workers of an executor."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU systems only
    if trim is not None:
        trim(0)


def map_texts(docs: DataFrame, function: Callable, schema: T.StructType | str) -> DataFrame:
    """``docs.mapInArrow`` for tables with texts, in batches of at most ``BATCH_BYTES``.

    Spark's own limits let a batch of texts take 64 MB in the executor and again in its Python
    worker. Unless the session sets a limit, it gets this one.
    """
    conf = docs.sparkSession.conf
    conf.set(BATCH_SETTING, conf.get(BATCH_SETTING, str(BATCH_BYTES)))

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    return docs.mapInArrow(mapped, schema)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes`` together, so that the
    memory of a step does not depend on how many rows a batch happens to carry."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    part = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[s:s + n]`` for every start ``s`` and length ``n``."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the n + 1 offsets of the texts in it.
    Null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][: len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def append(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """``batch`` with further columns at the end."""
    return pa.RecordBatch.from_arrays(
        [*batch.columns, *columns.values()], names=[*batch.schema.names, *columns])


def _table(kept, lower: bool) -> np.ndarray:
    table = np.array([b if kept(b) else 32 for b in range(256)], np.uint8)
    if lower:
        table[65:91] = table[97:123]
    return table


# How bytes are read before texts are split at white space (space and characters 9 to 13).
AS_IS = _table(lambda b: True, lower=False)
LOWER = _table(lambda b: True, lower=True)
# Letters, digits and everything beyond ASCII form words; all else separates them.
LOWER_ALPHANUMERIC = _table(lambda b: b >= 128 or chr(b).isalnum(), lower=True)


def hashed_words(column: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, and each text's number of words.

    Words are told apart exactly first, so every distinct one is hashed once.
    """
    data, offsets = text_bytes(column)
    read = pa.LargeStringArray.from_buffers(
        len(column), pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(table[data]))
    split = pc.ascii_split_whitespace(read)
    words = split.flatten()
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(real)])[split.offsets.to_numpy() - split.offsets[0].as_py()]
    coded = words.dictionary_encode()
    distinct = coded.dictionary.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    return hashes[coded.indices.to_numpy()[real]], np.diff(ends)
