"""Documents packed into blocks that can ask the whole corpus about their content.

A block is one row with some megabytes of compressed documents. Each block sends sorted 64-bit
hashes, cut by range into buckets; the task of a bucket sees what all blocks sent there and answers
each of them. A block names a hash once, however often it occurs in it, so the load of a bucket is
bounded even if a third of all documents share the same passage. Blocks are stored bucketed by
number, so answers travel to them and the texts stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.scratch import Scratch
from rowsmith.llm.text import map_texts, release_memory, slices

BLOCK_BYTES = 8 << 20
# Hashes that one bucket is meant to see.
BUCKET_HASHES = 2_000_000


def joined(batches: Iterator[pa.RecordBatch], max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Neighbouring batches put together up to ``max_bytes``, as Spark may send smaller ones."""
    held, size = [], 0
    for batch in batches:
        if held and size + batch.nbytes > max_bytes:
            yield pa.concat_batches(held)
            held, size = [], 0
        held.append(batch)
        size += batch.nbytes
    if held:
        yield pa.concat_batches(held)


def pack(docs: DataFrame, scratch: Scratch, text: str = "text",
         max_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Store ``docs`` as blocks: ``block`` (number), ``bytes`` and ``content``."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in joined(batches, max_bytes):
            for part in slices(batch, text, max_bytes):
                sink = pa.BufferOutputStream()
                options = pa.ipc.IpcWriteOptions(compression="zstd")
                with pa.ipc.new_stream(sink, part.schema, options=options) as out:
                    out.write_batch(part)
                yield pa.RecordBatch.from_pydict({
                    "block": [number], "bytes": [part.nbytes],
                    "content": [sink.getvalue().to_pybytes()]})
                number += 1

    blocks = map_texts(docs, packed, "block long, bytes long, content binary")
    return scratch.store_bucketed(blocks, "blocks", "block")


def unpack(content: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(content.as_buffer()).read_next_batch()


def number_of_buckets(blocks: DataFrame, hashes_per_byte: float) -> int:
    total = blocks.agg(F.sum("bytes")).first()[0] or 0
    return 1 + int(total * hashes_per_byte / BUCKET_HASHES)


def messages(block: int, n_buckets: int, hashes: np.ndarray,
             **more: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per bucket for sorted ``hashes`` and the arrays that go with them."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)
    used, starts = np.unique(bucket, return_index=True)
    ends = np.append(starts[1:], len(hashes))
    columns = {"bucket": pa.array(used.astype(np.int64)),
               "block": pa.array(np.full(len(used), block, np.int64))}
    for name, values in {"hashes": hashes, **more}.items():
        columns[name] = pa.array(
            [values[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
    yield pa.RecordBatch.from_pydict(columns)


def gathered(table: pa.Table, column: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values that the blocks sent in ``column``, and where each block's values end."""
    parts = [np.frombuffer(x.as_buffer(), kind) for x in table.column(column)]
    return np.concatenate(parts), np.cumsum([len(p) for p in parts])


def ask(sent: DataFrame, answer: Callable[[pa.Table], list[bytes]]) -> DataFrame:
    """Answers per block: ``answers`` lists what each bucket replied to it."""

    def replies(table: pa.Table) -> pa.Table:
        found = pa.array(answer(table), pa.binary())
        release_memory()
        return pa.table({"block": table.column("block"), "answer": found})

    answered = sent.groupBy("bucket").applyInArrow(replies, "block long, answer binary")
    return (answered.where(F.length("answer") > 0)
            .groupBy("block").agg(F.collect_list("answer").alias("answers")))


def all_answers(answers: pa.Scalar, kind: type) -> np.ndarray:
    """What all buckets replied to a block, in one array."""
    return np.frombuffer(b"".join(answers.as_py() or []), kind)
