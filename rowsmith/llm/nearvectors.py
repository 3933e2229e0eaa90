"""Groups of vectors that point almost the same way.

Equal vectors are counted as one first. Random hyperplanes then hash each vector to a few sign
bits, once per table; vectors that share all bits of a table meet there and are compared exactly.
Large buckets are cut into chunks, and every two chunks meet in one comparison. A comparison returns
how many links each vector has in it and one star per connected part, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.components import components
from rowsmith.llm.scratch import Scratch
from rowsmith.llm.skew import join_groups

CHUNK = 1_000  # most vectors on either side of a comparison
TASK_ROWS = 10_000  # vectors that one task is meant to compare
BUCKET = 256  # unlike vectors that may share a bucket


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def plan_tables(n: int, cosine: float, recall: float) -> tuple[int, int]:
    """(bits, tables): enough bits that few unlike vectors share a bucket, and enough tables that
    a pair just at the threshold meets in one of them with probability ``recall``."""
    bits = max(8, math.ceil(math.log2(max(n, 1) / BUCKET)))
    meet = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - meet)) if meet < 1 else 1


def unit_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of equal width as rows of length one, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def hashed(nodes: DataFrame, bits: int, tables: int, seed: int) -> DataFrame:
    """``nodes`` with ``signs``: for each table, the side of each of its hyperplanes."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = {}
        powers = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths).tolist():
                if width not in planes:
                    planes[width] = np.random.default_rng([seed, width]).standard_normal(
                        (width, tables * bits))
                part = batch.filter(pa.array(widths == width))
                sides = unit_rows(part.column("vector"), width) @ planes[width] > 0
                signs = sides.reshape(len(part), tables, bits) @ powers
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, signs.size + 1, tables, dtype=np.int32)),
                    pa.array(signs.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, lists], names=[*part.schema.names, "signs"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    return nodes.mapInArrow(signed, f"{fields}, signs array<long>")


def comparisons(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Each vector once per comparison it takes part in: between the chunks ``low`` and ``high`` of
    a bucket, the vector being in ``chunk``."""
    bucket = ["label", "width", "table", "sign"]
    keys = nodes.select("node", "label", "width", F.posexplode("signs").alias("table", "sign"))
    large = scratch.store(keys.groupBy(bucket).agg(F.count("*").alias("members"))
                          .where(F.col("members") > CHUNK), "large")
    rows = nodes.select("*", F.posexplode("signs").alias("table", "sign"))
    placed = join_groups(rows, large, bucket, "members", "left")
    chunks = F.coalesce(F.ceil(F.col("members") / CHUNK), F.lit(1))
    return (placed.withColumn("chunks", chunks)
            .withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")})
            .drop("members", "chunks", "other"))


def linked(rows: np.ndarray, signs: np.ndarray, i: np.ndarray, j: np.ndarray, table: int,
           cosine: float) -> np.ndarray:
    """Which of the rows ``i`` link with which of ``j`` and did not meet in an earlier table."""
    close = rows[i] @ rows[j].T >= cosine
    for earlier in range(table if close.any() else 0):
        close &= signs[i, earlier][:, None] != signs[j, earlier]
    return close


def stars(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``nodes`` reaches over the links between ``a`` and ``b``."""
    low = nodes.copy()
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        if (new == low).all():
            return low
        low = new


def compare(placed: DataFrame, cosine: float) -> DataFrame:
    """``node``, ``low`` (smallest node connected to it) and ``links`` of every comparison."""
    meeting = ["label", "width", "table", "sign", "low", "high"]

    def compared(table: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        widths = table.column("width").to_numpy()
        for width in np.unique(widths).tolist():
            part = table.filter(pa.array(widths == width)).combine_chunks()
            rows = unit_rows(part.column("vector").combine_chunks(), width)
            signs = part.column("signs").combine_chunks().flatten().to_numpy().reshape(len(part), -1)
            nodes, copies, chunk = (part.column(c).to_numpy() for c in ("node", "copies", "chunk"))
            groups = (part.select(meeting).append_column("at", pa.array(np.arange(len(part))))
                      .group_by(meeting).aggregate([("at", "list")]))
            for group in groups.select(["table", "low", "high", "at_list"]).to_pylist():
                at = np.array(group["at_list"])
                i, j = at[chunk[at] == group["low"]], at[chunk[at] == group["high"]]
                close = linked(rows, signs, i, j, group["table"], cosine)
                if group["low"] == group["high"]:
                    np.fill_diagonal(close, False)
                    links, at, shift = close @ copies[j].astype(np.float64), i, 0
                else:
                    links = np.concatenate([close @ copies[j].astype(np.float64),
                                            copies[i].astype(np.float64) @ close])
                    at, shift = np.concatenate([i, j]), len(i)
                if close.any():
                    a, b = np.nonzero(close)
                    kept = links > 0
                    found.append((nodes[at][kept], stars(nodes[at], a, b + shift)[kept],
                                  links[kept].astype(np.int64)))
        return pa.table(dict(zip(["node", "low", "links"], map(np.concatenate, zip(*found)))))

    tasks = 1 + placed.count() // TASK_ROWS
    return (placed.withColumn("task", F.pmod(F.xxhash64(*meeting), F.lit(tasks)))
            .groupBy("task").applyInArrow(compared, "node long, low long, links long"))


def similar_vectors(vectors: DataFrame, cosine: float = 0.98, recall: float = 0.9999,
                    key: str = "vec_id", vector: str = "embedding", label: str = "label",
                    seed: int = 7) -> DataFrame:
    """One row per row of ``vectors``: ``key``, ``links`` (how many other rows it links with) and
    ``component`` (the smallest key that it reaches over links).

    Rows link if their labels are equal and the cosine of their vectors is at least ``cosine``. No
    pair below it links; one just at it is found with probability ``recall``, closer ones more
    often. Rows with a null key, label or vector, and those whose vector is zero or empty or holds
    a null or non-finite component, link with nothing; vectors of different widths do not link.
    Equal vectors always link. Different vectors that share a key count as one with the links of
    all. Keys are integers. Other columns are ignored.
    """
    vectors = vectors.select(F.col(key).cast("long").alias("key"), F.col(label).alias("label"),
                             F.col(vector).alias("vector"))
    takes_part = F.col("key").isNotNull() & F.col("label").isNotNull() & usable("vector")
    # two hashes of 64 bits name a vector
    same = {"label": F.when(takes_part, F.col("label")), "hash1": F.xxhash64("vector"),
            "hash2": F.xxhash64(F.lit(1), "vector")}
    with Scratch(vectors.sparkSession) as scratch:
        nodes = scratch.store(
            vectors.withColumns(same).where("label is not null").groupBy(*same).agg(
                F.min("key").alias("node"), F.count("*").alias("copies"),
                F.any_value("vector").alias("vector"))
            .withColumn("width", F.size("vector")), "nodes")
        bits, tables = plan_tables(nodes.count(), cosine, recall)
        signed = scratch.store(hashed(
            nodes.select("node", "copies", "label", "width", "vector"), bits, tables, seed), "signed")
        placed = scratch.store(comparisons(signed, scratch), "placed")
        found = scratch.store(compare(placed, cosine), "found")
        links = found.groupBy("node").agg(F.sum("links").alias("links"))
        parts = components(found.select(F.col("node").alias("a"), F.col("low").alias("b")), scratch)
        groups = scratch.store(
            nodes.select(*same, "node", "copies").join(links, "node", "left")
            .join(parts, "node", "left").select(
                *same, "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                F.coalesce("component", "node").alias("component")), "groups")
        rows = scratch.store(vectors.withColumns(same).drop("vector"), "rows")
        return scratch.keep(join_groups(rows, groups, list(same), "copies", "left").select(
            F.col("key").alias(key), F.coalesce("links", F.lit(0)).alias("links"),
            F.coalesce("component", "key").alias("component")))
