"""N-gram Jaccard join with vertical partitioning.

All n-grams have one global order, that of their hashes. It is cut into fragments, and so is every
document's set. Sets that are similar enough differ in so few n-grams that at least one fragment is
the same in both; such fragments bring candidates together under a hub. Small bitmaps of the sets
rule out most of them. The overlap of the rest is counted fragment by fragment and summed per pair.
Pairs are compared in bounded chunks, and of the links found in a chunk only a spanning star leaves
it, so a group of thousands of near copies never becomes a table of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.bitmap import only_marked
from rowsmith.llm.blocks import all_answers, ask, gathered, messages, number_of_buckets, pack, unpack
from rowsmith.llm.components import components
from rowsmith.llm.scratch import Scratch
from rowsmith.llm.substrings import run_hashes
from rowsmith.llm.text import LOWER, hashed_words, map_texts, release_memory, slices

SLICE_BYTES = 2 << 20
# Most documents, and n-grams, on either side of a comparison.
CHUNK_DOCS = 1_000
CHUNK_GRAMS = 500_000
COLUMNS = 4_096  # n-grams in a fragment of a comparison
HUB = np.dtype([("key", np.uint64), ("hub", np.int64)])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return x ^ (x >> np.uint64(29))


def gram_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text. A text of fewer words has one n-gram of all
    of them; one without words has none."""
    words, sizes = hashed_words(column, LOWER)
    grams, end = run_hashes(words, n), 0
    for size in sizes.tolist():
        start, end = end, end + size
        if size >= n:
            yield np.unique(grams[start:end - n + 1])
        else:
            yield run_hashes(words[start:end], size) if size else np.zeros(0, np.uint64)


def set_id(grams: np.ndarray) -> int:
    """One number for a set, the same for equal sets."""
    with np.errstate(over="ignore"):
        total = mixed(grams).sum(dtype=np.uint64) + np.uint64(len(grams))
        return int(mixed(np.array([total ^ np.bitwise_xor.reduce(grams)]))[0].astype(np.int64))


def bitmap(grams: np.ndarray) -> bytes:
    """Two to four bits for each n-gram, of which it sets one."""
    width = max(64, 1 << (2 * len(grams) - 1).bit_length())
    marks = np.zeros(width, bool)
    marks[mixed(grams) & np.uint64(width - 1)] = True
    return np.packbits(marks).tobytes()


class Levels:
    """Size levels and their numbers of fragments for a threshold in percent.

    Similar sets lie on the same level or on neighbouring ones, as their sizes differ by the
    threshold's ratio at most. Each set cuts itself as its own level asks and as the level below
    does, so that any two similar sets have a cut in common.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.tops = [0]

    def of(self, size: int) -> int:
        while self.tops[-1] < size:
            self.tops.append(max(self.tops[-1] + 1, (self.tops[-1] + 1) * 100 // self.percent))
        return int(np.searchsorted(self.tops, size))

    def fragments(self, level: int) -> tuple[int, int]:
        """(number of fragments, of which may be empty) for sets whose smaller one is on ``level``."""
        top = self.tops[level]
        both = top + top * 100 // self.percent
        differ = both * (100 - self.percent) // (100 + self.percent)
        spare = 1 + differ // 16
        return differ + 1 + spare, spare

    def keys(self, grams: np.ndarray) -> np.ndarray:
        """Hashes of the set's fragments on its two levels.

        More fragments than n-grams can differ leave some equal ones, of which a few may be equal
        for being empty. Only a set with more empty ones than were allowed for sends those too.
        """
        own, found = self.of(len(grams)), []
        for level in (own, own - 1) if own > 1 else (own,):
            n, spare = self.fragments(level)
            fragment = ((grams >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
            used, starts = np.unique(fragment, return_index=True)
            sums = np.add.reduceat(mixed(grams), starts)
            if n - len(used) > spare:
                empty = np.setdiff1d(np.arange(n, dtype=np.uint64), used)
                used = np.concatenate([used, empty])
                sums = np.concatenate([sums, np.zeros(len(empty), np.uint64)])
            found.append(mixed(mixed(sums + used) + np.uint64(level)))
        return np.concatenate(found)


def signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``key``, ``size``, ``set``, ``bits`` and the fragments' hashes ``keys`` of every document."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = Levels(percent)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                sizes, ids, bits, keys = [], [], [], []
                for grams in gram_sets(part.column("text"), n):
                    sizes.append(len(grams))
                    ids.append(set_id(grams) if len(grams) else None)
                    bits.append(bitmap(grams) if len(grams) else None)
                    keys.append(levels.keys(grams).tobytes() if len(grams) else b"")
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                     pa.array(bits, pa.binary()), pa.array(keys, pa.binary())],
                    names=["key", "size", "set", "bits", "keys"])

    return map_texts(docs, signed, "key long, size long, set long, bits binary, keys binary")


def fragments_of(content: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """Sorted fragment hashes of a block and the set that each belongs to."""
    rows = unpack(content)
    parts = [np.frombuffer(k.as_buffer(), np.uint64) for k in rows.column("keys")]
    sets = np.repeat(rows.column("set").fill_null(0).to_numpy(), [len(p) for p in parts])
    keys = np.concatenate(parts)
    order = np.lexsort((sets, keys))
    return keys[order], sets[order]


def send_fragments(blocks: DataFrame, n_buckets: int) -> DataFrame:
    """Each fragment once per block, with the smallest set that has it and whether others do."""
    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch.column("block"), batch.column("content")):
                keys, sets = fragments_of(content)
                distinct, first = np.unique(keys, return_index=True)
                last = np.append(first[1:], len(keys)) - 1
                low = sets[first]
                yield from messages(number.as_py(), n_buckets, distinct, low=low,
                                    several=low < sets[last[:len(first)]])

    return map_texts(
        blocks.select("block", "content"), sent, "bucket long, block long, hashes binary, low binary, several binary")


def find_hubs(table: pa.Table) -> list[bytes]:
    """To each block, its fragments that several sets have, with the smallest of these sets."""
    keys, ends = gathered(table, "hashes", np.uint64)
    low, _ = gathered(table, "low", np.int64)
    several, _ = gathered(table, "several", np.bool_)
    _, group = np.unique(keys, return_inverse=True)
    lowest = np.full(group.max() + 1 if len(group) else 0, np.iinfo(np.int64).max)
    highest = np.full(len(lowest), np.iinfo(np.int64).min)
    np.minimum.at(lowest, group, low)
    np.maximum.at(highest, group, low)
    shared = lowest < highest
    shared[group[several]] = True
    answer = np.empty(len(keys), HUB)
    answer["key"], answer["hub"] = keys, lowest[group]
    return [part[mask].tobytes() for part, mask in
            zip(np.split(answer, ends[:-1]), np.split(shared[group], ends[:-1]))]


def hub_members(blocks: DataFrame) -> DataFrame:
    """(hub, set): any two sets with a fragment in common have a hub in common."""
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, answers in zip(batch.column("content"), batch.column("answers")):
                keys, sets = fragments_of(content)
                known = np.sort(all_answers(answers, HUB), order="key")
                at = np.minimum(np.searchsorted(known["key"], keys), len(known) - 1)
                shared = known["key"][at] == keys
                pairs = np.unique(np.stack([known["hub"][at][shared], sets[shared]]), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pairs[0]), pa.array(pairs[1])], names=["hub", "set"])

    return map_texts(
        blocks.select("content", "answers"), members, "hub long, set long").distinct()


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Common n-grams of every pair, counted in each fragment of the order and summed."""
    grams = [np.concatenate(x) for x in (left, right)]
    rows = [np.repeat(np.arange(len(x)), [len(g) for g in x]) for x in (left, right)]
    common = np.intersect1d(np.unique(grams[0]), np.unique(grams[1]))
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common), COLUMNS):
        fragment = common[start:start + COLUMNS]
        sides = []
        for g, r, n in zip(grams, rows, total.shape):
            at = np.minimum(np.searchsorted(fragment, g), len(fragment) - 1)
            found = fragment[at] == g
            side = np.zeros((n, len(fragment)), np.float32)
            side[r[found], at[found]] = 1
            sides.append(side)
        total += sides[0] @ sides[1].T
    return total


def links(ids: np.ndarray, chunk: np.ndarray, sets: list[np.ndarray], percent: int):
    """Stars (set, smallest linked set) over the links between the chunks of one comparison."""
    sides = [np.flatnonzero(chunk == c) for c in np.unique(chunk)]
    left, right = sides[0], sides[-1]
    common = overlaps([sets[i] for i in left], [sets[i] for i in right]).astype(np.int64)
    sizes = np.array([len(s) for s in sets])
    union = sizes[left][:, None] + sizes[right] - common
    a, b = np.nonzero(100 * common >= percent * union)
    a, b = left[a], right[b]
    low = ids.copy()
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        if (new == low).all():
            return ids[low != ids], low[low != ids]
        low = new


def may_link(sizes: np.ndarray, chunk: np.ndarray, bitmaps: list[np.ndarray],
             percent: int) -> np.ndarray:
    """Which sets of a comparison may have a link in it, by their bitmaps.

    Two sets differ in at least as many n-grams as their bitmaps do in bits, also after wider ones
    are folded to the narrowest, so no link gets lost.
    """
    width = min(len(b) for b in bitmaps)
    folded = np.stack([np.bitwise_or.reduce(b.reshape(-1, width), axis=0) for b in bitmaps])
    sides = [np.flatnonzero(chunk == c) for c in np.unique(chunk)]
    left, right = sides[0], sides[-1]
    differ = np.zeros((len(left), len(right)))
    for start in range(0, width, COLUMNS // 8):
        bits = np.unpackbits(folded[:, start:start + COLUMNS // 8], axis=1).astype(np.float32)
        ones = bits.sum(axis=1)
        differ += ones[left][:, None] + ones[right] - 2 * (bits[left] @ bits[right].T)
    close = (100 + percent) * differ <= (100 - percent) * (sizes[left][:, None] + sizes[right])
    if len(sides) == 1:
        np.fill_diagonal(close, False)
    kept = np.zeros(len(sizes), bool)
    kept[left[close.any(axis=1)]] = True
    kept[right[close.any(axis=0)]] = True
    return kept


def meetings(table: pa.Table) -> Iterator[pa.Table]:
    """The rows of each comparison of at least two sets."""
    table = table.sort_by("meeting").combine_chunks()
    cuts = np.flatnonzero(np.diff(table.column("meeting").to_numpy())) + 1
    for start, end in zip([0, *cuts], [*cuts, len(table)]):
        if end - start > 1:
            yield table.slice(start, end - start)


def arrays(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in column]


def by_task(placed: DataFrame, content: DataFrame):
    """The comparisons in ``placed``, with the sets' content, dealt out in bounded tasks."""
    total = placed.agg(F.sum("size")).first()[0] or 0
    task = F.pmod("meeting", F.lit(1 + total // CHUNK_GRAMS))
    return placed.join(content, "set").withColumn("task", task).groupBy("task")


def candidates(members: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Comparisons to make: ``set``, ``size``, ``chunk`` and ``meeting``.

    Large hubs are cut into chunks, and every two chunks meet in one comparison. Sets whose bitmap
    is unlike all others there are left out of it.
    """
    members = scratch.store(members.join(sets.select("set", "size"), "set"), "members")
    hubs = members.groupBy("hub").agg(F.greatest(
        F.ceil(F.count("*") / CHUNK_DOCS), F.ceil(F.sum("size") / CHUNK_GRAMS)).alias("chunks"))
    mine = F.pmod(F.xxhash64("set"), F.col("chunks"))
    placed = (members.join(hubs, "hub").withColumn("chunk", mine)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .select("set", "size", "chunk", F.xxhash64(
                  "hub", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("meeting")))
    placed = scratch.store(placed, "placed")
    columns = placed.columns

    def close(table: pa.Table) -> pa.Table:
        found = [table.select(columns).slice(0, 0)]
        for rows in meetings(table):
            kept = may_link(rows.column("size").to_numpy(), rows.column("chunk").to_numpy(),
                            arrays(rows.column("bits"), np.uint8), percent)
            found.append(rows.select(columns).filter(pa.array(kept)))
        release_memory()
        return pa.concat_tables(found)

    return scratch.store(
        by_task(placed, sets.select("set", "bits")).applyInArrow(close, placed.schema), "close")


def compare(close: DataFrame, grams: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the sets of each comparison, enough of them to connect what is linked."""
    def compared(table: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 2]
        for rows in meetings(table):
            found.append(links(rows.column("set").to_numpy(), rows.column("chunk").to_numpy(),
                               arrays(rows.column("grams"), np.uint64), percent))
        release_memory()
        return pa.table({"a": np.concatenate([f[0] for f in found]),
                         "b": np.concatenate([f[1] for f in found])})

    return by_task(close, grams).applyInArrow(compared, "a long, b long")


def similar_groups(docs: DataFrame, n: int = 3, percent: int = 90, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_grams`` (size of its set of distinct word n-grams) and
    ``component``, the smallest key that it reaches over links.

    Words end at white space and are compared in lower case (A-Z). Documents link if
    ``100 * intersection >= percent * union`` for their sets. A text of fewer than ``n`` words has
    one n-gram of all its words; null texts and those without words have none and link with
    nothing, not even each other. Keys are integers; rows with equal keys are documents of their
    own, and null keys do not name a component while it has others.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    with Scratch(docs.sparkSession) as scratch:
        signed = scratch.store(signatures(docs, n, percent), "signed")
        packed = pack(signed.where("set is not null").select("set", "keys"), scratch, "keys")
        hubs = ask(send_fragments(packed, number_of_buckets(packed, 1 / 8)), find_hubs)
        members = scratch.store(hub_members(packed.join(hubs, "block")), "pairs")

        sets = scratch.store(signed.where("set is not null").groupBy("set").agg(
            F.min(F.coalesce("key", F.lit(0))).alias("digest"), F.min("size").alias("size"),
            F.min("bits").alias("bits"))
            .join(members.select("set").distinct(), "set", "left_semi"), "sets")
        close = candidates(members, sets, percent, scratch)

        # the n-grams of one document for each set that has a candidate
        wanted = scratch.store(close.select("set").distinct(), "wanted")
        marked = only_marked(docs.withColumn("digest", F.coalesce("key", F.lit(0))),
                             sets.join(wanted, "set", "left_semi"), ["digest"])

        def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text", SLICE_BYTES):
                    found = [g for g in gram_sets(part.column("text"), n) if len(g)]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([set_id(g) for g in found], pa.int64()),
                        pa.array([g.tobytes() for g in found], pa.binary())],
                        names=["set", "grams"])

        grams = scratch.store(
            map_texts(marked.select("text"), spelled, "set long, grams binary")
            .join(wanted, "set", "left_semi").dropDuplicates(["set"]), "grams")
        parts = components(compare(close, grams, percent), scratch)

        joined = signed.join(parts, F.col("set") == F.col("node"), "left").select(
            "key", "size", F.coalesce("component", "set").alias("part"))
        lowest = joined.where("part is not null").groupBy("part").agg(F.min("key").alias("low"))
        return scratch.keep(joined.join(lowest, "part", "left").select(
            F.col("key").alias(key), F.col("size").alias("n_grams"),
            F.coalesce("low", "key").alias("component")))
