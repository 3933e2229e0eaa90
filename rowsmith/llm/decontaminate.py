"""Benchmark decontamination with a positional inverted index.

The index is a table: each row covers some megabytes of documents and lists, for every term, the
places where it stands. A search sends blocks of benchmark windows to the index rows. Of each
window the rarest term gives the candidate places; the lists of the other terms, shifted by their
offset in the window, narrow them down in order of rarity. What is left is a phrase match, or with
some ``slack`` a proximity match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsmith.llm.scratch import Scratch
from rowsmith.llm.text import LOWER_ALPHANUMERIC, hashed_words, map_texts, ragged, slices

SHARD_BYTES = 4 << 20
# Benchmark text that is sent to the executors at once; more of it takes more passes.
QUERY_BYTES = 16 << 20


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The index of the whole texts: ``rows`` (numbers that tell equal keys apart), ``keys`` and
    ``words`` per document, and the postings of the terms, sorted by term and place."""
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                       F.col(text).alias("text"))

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SHARD_BYTES):
                hashes, sizes = hashed_words(part.column("text"), LOWER_ALPHANUMERIC)
                order = np.argsort(hashes, kind="stable")
                terms, starts = np.unique(hashes[order], return_index=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array([part.column("row")], pa.list_(pa.int64())),
                    pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()),
                                             part.column("key")),
                    pa.array([sizes], pa.list_(pa.int64())),
                    pa.array([terms.tobytes()], pa.binary()),
                    pa.array([starts.astype(np.uint32).tobytes()], pa.binary()),
                    pa.array([order.astype(np.uint32).tobytes()], pa.binary()),
                ], names=["rows", "keys", "words", "terms", "starts", "places"])

    return map_texts(docs, postings, T.StructType([
        T.StructField("rows", T.ArrayType(T.LongType())),
        T.StructField("keys", T.ArrayType(docs.schema["key"].dataType)),
        T.StructField("words", T.ArrayType(T.LongType())),
        T.StructField("terms", T.BinaryType()), T.StructField("starts", T.BinaryType()),
        T.StructField("places", T.BinaryType())]))


def windows(items: list[tuple], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed terms of all windows of ``size`` words (rows of an array, zero behind short ones),
    the number of words of each, and the item it comes from."""
    hashes, counts = hashed_words(pa.array([t for _, t in items], pa.string()), LOWER_ALPHANUMERIC)
    starts = np.cumsum(counts) - counts
    each = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    item = np.repeat(np.arange(len(items)), each)
    first = ragged(np.arange(len(hashes) + 1), starts, each)
    lengths = np.minimum(counts[item], size)
    inside = np.arange(size) < lengths[:, None]
    terms = np.zeros((len(item), size), np.uint64)
    terms[inside] = hashes[(first[:, None] + np.arange(size))[inside]]
    return terms, lengths, item


class Postings:
    """The postings of one index row."""

    def __init__(self, terms: bytes, starts: bytes, places: bytes):
        self.terms = np.frombuffer(terms, np.uint64)
        self.starts = np.frombuffer(starts, np.uint32).astype(np.int64)
        self.places = np.frombuffer(places, np.uint32).astype(np.int64)
        self.sizes = np.diff(self.starts, append=len(self.places))
        # term number and place in one number: sorted, as both are
        self.listed = (np.repeat(np.arange(len(self.terms)), self.sizes) << 32) | self.places

    def search(self, terms: np.ndarray, lengths: np.ndarray, slack: int):
        """(window, place of its first word) of every match."""
        size = terms.shape[1]
        inside = np.arange(size) < lengths[:, None]
        number = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        if not len(self.terms) or not len(terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        whole = np.flatnonzero(((self.terms[number] == terms) | ~inside).all(axis=1))
        number, inside = number[whole], inside[whole]
        rarity = np.argsort(np.where(inside, self.sizes[number], np.iinfo(np.int64).max), axis=1)
        row = np.arange(len(whole))
        rarest = number[row, rarity[:, 0]]
        window = np.repeat(row, self.sizes[rarest])
        place = (ragged(self.places, self.starts[rarest], self.sizes[rarest])
                 - rarity[window, 0])
        for step in range(1, size):
            offset = rarity[window, step]
            wanted = (number[window, offset] << 32) | np.maximum(place + offset - slack, 0)
            at = np.minimum(np.searchsorted(self.listed, wanted), len(self.listed) - 1)
            found = ((self.listed[at] >= wanted)
                     & (self.listed[at] <= wanted + 2 * slack)) | ~inside[window, offset]
            window, place = window[found], place[found]
        return whole[window], place


def search(index: DataFrame, items: list[tuple], size: int, slack: int) -> DataFrame:
    """Documents with matches: their ``row``, the ``items`` found and the word numbers ``hit``."""
    spark = index.sparkSession
    query = spark.sparkContext.broadcast((items, size))

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, n = query.value
        terms, lengths, item = windows(wanted, n)
        for batch in batches:
            for shard in range(batch.num_rows):
                words = batch.column("words")[shard].values.to_numpy()
                ends = np.cumsum(words)
                found = Postings(*(batch.column(c)[shard].as_py()
                                   for c in ("terms", "starts", "places")))
                window, place = found.search(terms, lengths, slack)
                # a match lies in one document; empty ones have no place
                doc = np.searchsorted(ends, place, side="right")
                last = np.searchsorted(ends, place + lengths[window] - 1, side="right")
                real = (place >= 0) & (doc == last)
                window, place, doc = window[real], place[real], doc[real]
                order = np.argsort(doc, kind="stable")
                docs, cuts = np.unique(doc[order], return_index=True)
                rows = []
                for d, mine in zip(docs, np.split(order, cuts[1:])):
                    covered = np.unique(ragged(
                        np.arange(words[d]), place[mine] - (ends[d] - words[d]),
                        lengths[window[mine]]))
                    ids = {wanted[i][0] for i in np.unique(item[window[mine]])}
                    rows.append((batch.column("rows")[shard].values[int(d)].as_py(),
                                 [i for i in ids if i is not None], covered))
                yield pa.RecordBatch.from_arrays([
                    pa.array([r[0] for r in rows], pa.int64()),
                    pa.array([r[1] for r in rows], pa.list_(pa.int64())),
                    pa.array([r[2] for r in rows], pa.list_(pa.int64())),
                ], names=["row", "items", "hit"])

    return map_texts(
        index.select("rows", "words", "terms", "starts", "places"), matches, "row long, items array<long>, hit array<long>")


def query_blocks(items: DataFrame, max_bytes: int) -> Iterator[list[tuple]]:
    """The (item_id, text) rows in lists of bounded size."""
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        if block and size + len(text or "") > max_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text or "")
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10, slack: int = 0,
                       key: str = "doc_id", text: str = "text",
                       query_bytes: int = QUERY_BYTES) -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``hit`` (numbers of the words inside matches)
    and ``items`` (distinct ids of the benchmark items found).

    Words are runs of letters, digits and characters beyond ASCII, compared in lower case (A-Z).
    An item's windows are its runs of ``size`` words, or all its words if it has fewer. With
    ``slack``, each word may stand up to that many words from its place in the window.
    ``benchmark`` has the columns ``item_id`` and ``text``. Null texts have no words; windows of
    items without an id are hit, but not listed. Rows with equal or null keys are kept apart.
    """
    with Scratch(docs.sparkSession) as scratch:
        index = scratch.store(build_index(docs, key, text), "index", large_rows=True)
        found = None
        for block in query_blocks(benchmark.select("item_id", "text"), query_bytes):
            more = search(index, block, size, slack)
            found = more if found is None else found.unionByName(more)
        merged = found.groupBy("row").agg(
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
            F.array_distinct(F.flatten(F.collect_list("hit"))).alias("hit"))
        listed = index.select(F.explode(F.arrays_zip("rows", "keys", "words")).alias("doc"))
        none = F.array().cast("array<bigint>")
        return scratch.keep(
            listed.select(F.col("doc.rows").alias("row"), F.col("doc.keys").alias(key),
                          F.col("doc.words").alias("n_words"))
            .join(merged, "row", "left")
            .select("row", key, "n_words", F.coalesce("hit", none).alias("hit"),
                    F.coalesce("items", none).alias("items"))).drop("row")
