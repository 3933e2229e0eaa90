"""Hard negatives by Fagin's threshold algorithm.

Candidates are dealt into blocks. A block keeps one sorted list of candidates per dimension. For an
anchor the lists are read from the end where its component's sign makes the products largest. Each
candidate met is scored in full, and the values last read bound the score of all others. Reading
stops once that threshold is strictly below the score that a candidate needs to matter, so ties are
never missed. Anchors travel to the blocks in chunks, and only their best candidates leave a block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.llm.scratch import Scratch
from rowsmith.llm.skew import join_groups

BLOCK_ROWS = 16_384  # candidates in a block, and anchors in a chunk
FIRST_READ = 64  # entries read from every list before the first look at the threshold
LOWEST, HIGHEST = -2**63, 2**63 - 1


class SortedLists:
    """A block's candidates and their order in each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        order = np.argsort(vectors, axis=0, kind="stable")
        self.order = np.ascontiguousarray(order.T)
        self.values = np.ascontiguousarray(np.take_along_axis(vectors, order, axis=0).T)
        self.doubles = vectors.astype(np.float64)
        self.largest = float(np.abs(self.doubles).max(initial=0))

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Integer inner products. Doubles are exact, and faster, while sums stay below 2**53."""
        if self.largest * np.abs(anchor.astype(np.float64)).sum() < 2**53:
            return (self.doubles[rows] @ anchor.astype(np.float64)).astype(np.int64)
        return self.vectors[rows] @ anchor

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]],
             k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, the rows and scores of the first ``k`` allowed candidates in
        it, highest score first, ties by smaller id."""
        n = len(self.ids)
        used = np.flatnonzero(anchor)
        signed = anchor[used]
        up = signed > 0
        seen, score = np.zeros(n, bool), np.zeros(n, np.int64)
        read, size = 0, FIRST_READ
        while True:
            end = min(n, read + size)
            met = np.zeros(n, bool)
            if len(used) and end < n:
                met[self.order[used[up], n - end:n - read]] = True
                met[self.order[used[~up], read:end]] = True
                met &= ~seen
            else:
                met = ~seen
            rows = np.flatnonzero(met)
            score[rows] = self.scores(rows, anchor)
            seen |= met
            whole = seen.all()
            if not whole:
                last = np.where(up, self.values[used, n - end], self.values[used, end - 1])
                threshold = (last * signed).sum()
            found = np.flatnonzero(seen & allowed)
            answers = []
            for low, high in windows:
                inside = found[(score[found] >= low) & (score[found] <= high)]
                enough = len(inside) >= k
                if enough:
                    kth = np.partition(score[inside], len(inside) - k)[len(inside) - k]
                    inside = inside[score[inside] >= kth]
                if not whole and threshold >= (kth if enough else low):
                    break
                first = inside[np.lexsort((self.ids[inside], -score[inside]))[:k]]
                answers.append((first, score[first]))
            else:
                return answers
            read, size = end, 2 * size


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(-1, width)


def search(candidates: DataFrame, anchors: DataFrame, on: list[str], same_label: bool,
           k: int) -> DataFrame:
    """The best ``k`` candidates of every block in each window of every anchor.

    Both tables have ``id``, ``label`` (a number), ``width``, ``vector`` and the columns ``on``, by
    which they meet; anchors also have ``windows`` (name, low, high).
    """
    def searched(block: pa.Table, chunk: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(block) and len(chunk):
            width = block.column("width")[0].as_py()
            lists = SortedLists(block.column("id").to_numpy(), block.column("label").to_numpy(),
                                matrix(block.column("vector"), width))
            vectors = matrix(chunk.column("vector"), width)
            rows = zip(chunk.column("id").to_pylist(), chunk.column("label").to_pylist(), vectors,
                       chunk.column("windows"))
            for key, label, anchor, windows in rows:
                allowed = lists.ids != key if same_label else lists.labels != label
                names = windows.as_py()
                best = lists.best(anchor, allowed, [(w["low"], w["high"]) for w in names], k)
                for window, (at, scores) in zip(names, best):
                    found += [(key, window["name"], i, s) for i, s in
                              zip(lists.ids[at].tolist(), scores.tolist())]
        columns = list(zip(*found)) or [()] * 4
        return pa.table({name: pa.array(c, pa.int64()) for name, c in
                         zip(["anchor", "window", "id", "score"], columns)})

    return (candidates.groupBy(on).cogroup(anchors.groupBy(on))
            .applyInArrow(searched, "anchor long, window long, id long, score long"))


def first_of(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` of what all blocks found for a window, numbered from 1."""
    order = Window.partitionBy("anchor", "window").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def participants(vectors: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """One row per key with its label and its vector as integers, without unusable rows."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("row.vector", lambda x: F.floor(x.cast("double") * scale))
    return (vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull()
                          & F.coalesce(finite & (F.size(vector) > 0), F.lit(False)))
            .groupBy(F.col(key).cast("long").alias("id"))
            .agg(F.min(F.struct(F.col(label).cast("long").alias("label"),
                                F.col(vector).alias("vector"))).alias("row"))
            .select("id", "row.label", F.size("row.vector").alias("width"), whole.alias("vector")))


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   percent: int = 80, scale: int = 256, key: str = "vec_id",
                   vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its positives, rows of other labels that score almost as high.

    ``anchors`` is a condition on ``key`` that picks the anchors. A component x counts as
    ``floor(scale * x)``, and a row's score is the inner product of these integers with those of
    the anchor. Higher scores come first, ties by smaller key. Positives are an anchor's first
    ``positives`` other rows of its label. The negatives of a positive are the first ``negatives``
    rows of other labels whose score lies between ``percent`` percent of the positive's and the
    positive's own. One row per negative: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows take no part if key, label or vector is null, or if the vector is empty or holds a null or
    non-finite component. Of rows that share a key the one of smallest label and vector counts.
    Vectors are only compared with others of their width. Keys and labels are integers, and scores
    must fit into 64 bits. Other columns are ignored.
    """
    with Scratch(vectors.sparkSession) as scratch:
        rows = scratch.store(
            participants(vectors, key, vector, label, scale).withColumn(key, F.col("id"))
            .withColumn("anchor", anchors).select("id", "label", "width", "vector", "anchor"), "rows")
        picked = scratch.store(rows.where("anchor").drop("anchor"), "picked")

        def dealt(by: list[str]) -> tuple[DataFrame, DataFrame]:
            """Candidates in blocks, and anchors in chunks that visit every block of their group."""
            sizes = scratch.store(rows.groupBy(by).agg(
                F.count("*").alias("members"), F.count_if("anchor").alias("picked"))
                .where("picked > 0"), f"sizes_{len(by)}")
            place = F.xxhash64("id")
            blocks, chunks = (F.ceil(F.col(c) / BLOCK_ROWS) for c in ("members", "picked"))
            return (join_groups(rows, sizes, by, "members").withColumns({
                        "block": F.pmod(place, blocks),
                        "chunk": F.explode(F.sequence(F.lit(0), chunks - 1))}),
                    join_groups(picked, sizes, by, "members").withColumns({
                        "chunk": F.pmod(place, chunks),
                        "block": F.explode(F.sequence(F.lit(0), blocks - 1))}))

        block, chunk = dealt(["label", "width"])
        anywhere = F.array(F.struct(F.lit(0).cast("long").alias("name"), F.lit(LOWEST).alias("low"),
                                    F.lit(HIGHEST).alias("high")))
        near = scratch.store(first_of(search(
            block, chunk.withColumn("windows", anywhere), ["label", "width", "block", "chunk"],
            True, positives), positives), "positives")

        share = F.col("score") * percent
        low = ((share + F.pmod(-share, F.lit(100))) / 100).cast("long")  # rounded up
        windows = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct(
            F.col("id").alias("name"), low.alias("low"), F.col("score").alias("high"))).alias("windows"))
        block, chunk = dealt(["width"])
        hard = first_of(search(block, chunk.join(windows, "id"), ["width", "block", "chunk"], False,
                               negatives), negatives)

        positive = near.select("anchor", F.col("id").alias("window"), F.col("score").alias("positive_score"))
        return scratch.keep(hard.join(positive, ["anchor", "window"]).select(
            F.col("anchor").alias("anchor_id"), F.col("window").alias("positive_id"), "rank",
            F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
