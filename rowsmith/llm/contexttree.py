"""Context-tree weighting: the code length of texts under a model of all context depths.

A text is a row of bytes, and each byte a row of eight binary decisions. For every context of up to
five bytes, each decision has a Krichevsky-Trofimov estimate from its counts in the training texts.
A node of the context tree mixes its own estimate with what its longer contexts say, in proportion
to how well either describes the training texts.

Counts of six-byte runs are all that the model needs. Blocks of documents send theirs to buckets
that sum them; the sums go to trees, by the last two bytes of the context, and come back to the
blocks as log-probabilities. The two shallowest levels are small tables of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.blocks import gathered, messages, pack, unpack
from rowsmith.llm.scratch import Scratch
from rowsmith.llm.text import LOWER, hashed_words, slices, text_bytes

DEPTH = 5  # bytes of the longest context
EDGE = 0xFF  # stands before and after each text; no UTF-8 text contains this byte
BLOCK_BYTES = 24 << 20  # large, as a block sends each distinct word and run once
SLICE_BYTES = 1 << 20
BUCKET_BYTES = 32 << 20  # text whose words and runs one bucket sums
# A one-to-one map that spreads runs over the buckets, and its inverse.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
GATHER = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every text, and for its end, the byte behind its context as one number,
    in lower case (A-Z); and each text's count of them."""
    data, offsets = text_bytes(column)
    sizes = np.diff(offsets)
    texts = np.arange(len(sizes))
    padded = np.full(len(data) + (DEPTH + 1) * len(sizes), EDGE, np.uint64)
    padded[np.arange(len(data)) + np.repeat(texts * (DEPTH + 1) + DEPTH, sizes)] = \
        np.where((data >= 65) & (data <= 90), data + 32, data)
    runs = padded.copy()
    for back in range(1, DEPTH + 1):
        runs[back:] |= padded[:-back] << np.uint64(8 * back)
    inside = np.ones(len(padded), bool)
    starts = offsets[:-1] + texts * (DEPTH + 1)
    inside[(starts[:, None] + np.arange(DEPTH)).ravel()] = False
    return runs[inside] * SPREAD, sizes + 1


def words_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return hashed_words(column, LOWER)


def sums(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes with their summed counts."""
    order = np.argsort(hashes)
    distinct, first = np.unique(hashes[order], return_index=True)
    if not len(first):
        return distinct, counts[:0]
    return distinct, np.add.reduceat(counts[order], first, dtype=counts.dtype)


def send_counts(blocks: DataFrame, read: Callable, n_buckets: int) -> DataFrame:
    """What ``read`` finds in each block, with its number in training texts (it may be 0)."""
    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch.column("block"), batch.column("content")):
                hashes, counts = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
                for part in slices(unpack(content), "text", SLICE_BYTES):
                    found, sizes = read(part.column("text"))
                    train = part.column("train").to_numpy(zero_copy_only=False)
                    new = sums(found, np.repeat(train, sizes).astype(np.uint32))
                    hashes, counts = sums(*map(np.concatenate, zip((hashes, counts), new)))
                yield from messages(number.as_py(), n_buckets, hashes, counts=counts)

    return blocks.select("block", "content").mapInArrow(
        sent, "bucket long, block long, hashes binary, counts binary")


def bucket_totals(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All hashes sent to a bucket, the blocks' ends in them, and the distinct ones with sums."""
    hashes, ends = gathered(table, "hashes", np.uint64)
    counts, _ = gathered(table, "counts", np.uint32)
    return hashes, ends, *sums(hashes, counts.astype(np.int64))


def answer_rows(table: pa.Table, hashes: np.ndarray, ends: np.ndarray, values: np.ndarray,
                **more) -> pa.Table:
    """To each block its hashes with their values."""
    both = np.empty(len(hashes), [("hash", np.uint64), ("value", values.dtype)])
    both["hash"], both["value"] = hashes, values
    return pa.table({"bucket": table.column("bucket"), "block": table.column("block"),
                     "answer": pa.array([v.tobytes() for v in np.split(both, ends[:-1])],
                                        pa.binary()), **more})


def word_totals(table: pa.Table) -> pa.Table:
    """To each block the training counts of its words; the bucket's distinct words and its tokens
    stand in its first row."""
    hashes, ends, distinct, total = bucket_totals(table)
    first = np.arange(table.num_rows) == 0
    return answer_rows(table, hashes, ends, total[np.searchsorted(distinct, hashes)],
                       distinct=pa.array(first * int((total > 0).sum())),
                       tokens=pa.array(first * int(total.sum())))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x >= 0.5, by Stirling's series at x + 8."""
    product = np.ones_like(x)
    for k in range(8):
        product *= x + k
    z = x + 8
    return ((z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z)
            - 1 / (360 * z ** 3) + 1 / (1260 * z ** 5) - np.log(product))


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Krichevsky-Trofimov probability of a row of decisions with these counts, as a logarithm."""
    return (log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0)
            - np.log(np.pi))


def weigh(zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A node's weighted log-probability and the share that its own estimate has in it."""
    own = log_kt(zeros, ones)
    both = np.logaddexp(own, deeper) - np.log(2)
    return both, np.exp(own - np.log(2) - both)


class Top:
    """The two shallowest levels: for each decision (and last byte) the share and estimate."""

    def __init__(self, zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray):
        low, self.share1 = weigh(zeros, ones, deeper)  # by last byte and decision
        self.one1 = (ones + 0.5) / (zeros + ones + 1)
        zeros, ones = zeros.sum(axis=0), ones.sum(axis=0)
        _, self.share0 = weigh(zeros, ones, low.sum(axis=0))
        self.one0 = (ones + 0.5) / (zeros + ones + 1)

    def mix(self, last: np.ndarray, node: np.ndarray, bit: np.ndarray, deeper: np.ndarray):
        one = self.one1[last, node]
        own = np.where(bit == 1, one, 1 - one)
        share = self.share1[last, node]
        deeper = share * own + (1 - share) * deeper
        own = np.where(bit == 1, self.one0[node], 1 - self.one0[node])
        return self.share0[node] * own + (1 - self.share0[node]) * deeper


def walk(runs: np.ndarray, counts: np.ndarray, top: Top | None):
    """Over whole subtrees below contexts of two bytes: with ``top`` the log10 probability of the
    last byte of every run, without it what the levels above need from here."""
    byte = (runs & np.uint64(255)).astype(np.int64)
    last = (runs >> np.uint64(8) & np.uint64(255)).astype(np.int64)
    result, below = np.zeros(len(runs)), []
    for step in range(8):
        node = (1 << step) | (byte >> (8 - step))
        bit = (byte >> (7 - step)) & 1
        chance = deeper = keys = None
        for depth in range(DEPTH, 1, -1):
            context = (runs >> np.uint64(8)) & np.uint64((1 << 8 * depth) - 1)
            new, member = np.unique(context << np.uint64(8) | node.astype(np.uint64),
                                    return_inverse=True)
            ones = np.bincount(member, counts * bit, len(new))
            zeros = np.bincount(member, counts, len(new)) - ones
            own = np.where(bit == 1, ones[member], zeros[member])
            own = (own + 0.5) / (zeros + ones + 1)[member]
            if keys is None:
                weighted, chance = log_kt(zeros, ones), own
            else:
                parent = np.searchsorted(new, keys & np.uint64((1 << 8 * (depth + 1)) - 1))
                weighted, share = weigh(zeros, ones, np.bincount(parent, deeper, len(new)))
                chance = share[member] * own + (1 - share[member]) * chance
            keys, deeper = new, weighted
        if top is None:
            below.append((keys & np.uint64(0xFFFF), zeros, ones, deeper))
        else:
            result += np.log10(top.mix(last, node, bit, chance))
    return result if top is not None else [np.concatenate(x) for x in zip(*below)]


def run_model(sent: DataFrame, n_buckets: int, scratch: Scratch) -> DataFrame:
    """Answers to the blocks: log10 probability of every run that they sent."""
    def totals(table: pa.Table) -> pa.Table:
        _, _, hashes, total = bucket_totals(table)
        runs = hashes * GATHER
        tree = ((runs >> np.uint64(8) & np.uint64(0xFFFF)) * SPREAD >> np.uint64(32)) % np.uint64(n_buckets)
        order = np.argsort(tree, kind="stable")
        used, starts = np.unique(tree[order], return_index=True)
        return pa.table({"tree": pa.array(used.astype(np.int64)), **{
            name: pa.array([v.tobytes() for v in np.split(values[order], starts[1:])] if len(used) else [],
                           pa.binary()) for name, values in (("runs", runs), ("counts", total))}})

    trees = scratch.store(sent.groupBy("bucket").applyInArrow(
        totals, "tree long, runs binary, counts binary"), "trees")

    def content(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return gathered(table, "runs", np.uint64)[0], gathered(table, "counts", np.int64)[0]

    def roots(table: pa.Table) -> pa.Table:
        place, zeros, ones, deeper = walk(*content(table), None)
        return pa.table({"place": place.astype(np.int64), "zeros": zeros, "ones": ones, "deeper": deeper})

    # 256 last bytes with 255 decisions each, at most
    rows = (trees.groupBy("tree").applyInArrow(
        roots, "place long, zeros double, ones double, deeper double")
        .groupBy("place").agg(F.sum("zeros"), F.sum("ones"), F.sum("deeper")).collect())
    table = np.zeros((3, 1 << 16))
    for place, *values in rows:
        table[:, place] = values
    top = sent.sparkSession.sparkContext.broadcast(Top(*table.reshape(3, 256, 256)))

    def chances(table: pa.Table) -> pa.Table:
        runs, counts = content(table)
        chance = walk(runs, counts, top.value)
        order = np.argsort(runs * SPREAD)
        return pa.Table.from_batches(messages(
            0, n_buckets, (runs * SPREAD)[order], chances=chance[order].astype(np.float32)))

    known = trees.groupBy("tree").applyInArrow(
        chances, "bucket long, block long, hashes binary, chances binary")

    def reply(asked: pa.Table, model: pa.Table) -> pa.Table:
        hashes, _ = gathered(model, "hashes", np.uint64)
        chance, _ = gathered(model, "chances", np.float32)
        order = np.argsort(hashes)
        wanted, ends = gathered(asked, "hashes", np.uint64)
        return answer_rows(asked, wanted, ends, chance[order][np.searchsorted(hashes[order], wanted)])

    return (sent.drop("counts").groupBy("bucket").cogroup(known.groupBy("bucket"))
            .applyInArrow(reply, "bucket long, block long, answer binary"))


def by_block(answers: DataFrame, name: str) -> DataFrame:
    return answers.groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("bucket", "answer"))).alias(name))


class Known:
    """What the buckets told a block about its hashes. They are ranges, so in their order the
    hashes are sorted."""

    def __init__(self, answers: pa.Scalar, kind: type):
        parts = b"".join(a["answer"] for a in answers.as_py() or [])
        both = np.frombuffer(parts, [("hash", np.uint64), ("value", kind)])
        self.hashes = np.ascontiguousarray(both["hash"])
        self.values = np.ascontiguousarray(both["value"])

    def of(self, hashes: np.ndarray) -> np.ndarray:
        found = np.empty(len(hashes), self.values.dtype)
        order = np.argsort(hashes)  # neighbours are then looked up near each other
        found[order] = self.values[np.searchsorted(self.hashes, hashes[order])]
        return found


def score_texts(docs: DataFrame, train: Column, scratch: Scratch, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``train``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``.

    ``score`` is the log10 probability of the whole text (in lower case, A-Z, with its end) under
    the context trees of all texts where ``train`` holds. ``base_score`` comes from single words
    for comparison: tokens are the words between white space and one end of text, ``n_known`` of
    them stand in training texts, and each has its share there, with 0.5 added to every count and
    one unseen word allowed for. Null texts count as empty, a null ``train`` as false. The result
    can be read while ``scratch`` is open.
    """
    docs = docs.select(F.col(key).alias("key"), F.coalesce(train, F.lit(False)).alias("train"),
                       F.coalesce(text, F.lit("")).alias("text"))
    kind = docs.schema["key"].dataType.simpleString()
    packed = pack(docs, scratch, max_bytes=BLOCK_BYTES)
    n_buckets = 1 + int((packed.agg(F.sum("bytes")).first()[0] or 0) // BUCKET_BYTES)
    ends = docs.where("train").count()
    words = scratch.store(
        send_counts(packed, words_of, n_buckets).groupBy("bucket").applyInArrow(
            word_totals, "bucket long, block long, answer binary, distinct long, tokens long"),
        "words")
    distinct, tokens = words.agg(F.sum("distinct"), F.sum("tokens")).first()
    n, v = (tokens or 0) + ends, (distinct or 0) + (ends > 0)
    runs = run_model(scratch.store(send_counts(packed, byte_runs, n_buckets), "runs"),
                     n_buckets, scratch)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def base(count: np.ndarray) -> np.ndarray:
            return np.log10((count + 0.5) / (n + 0.5 * (v + 1)))

        def per_text(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(values)])[
                np.concatenate([[0], np.cumsum(sizes)])])

        for batch in batches:
            for row in range(batch.num_rows):
                docs = unpack(batch.column("content")[row])
                words = Known(batch.column("words")[row], np.int64)
                runs = Known(batch.column("runs")[row], np.float32)
                for part in slices(docs, "text", SLICE_BYTES):
                    hashes, sizes = words_of(part.column("text"))
                    count = words.of(hashes)
                    seen, chances = byte_runs(part.column("text"))
                    chance = runs.of(seen).astype(float)
                    yield pa.RecordBatch.from_arrays([
                        part.column("key"), part.column("train"), pa.array(sizes + 1),
                        pa.array(per_text(count > 0, sizes).astype(np.int64) + (ends > 0)),
                        pa.array(np.full(len(sizes), n, np.int64)),
                        pa.array(per_text(base(count), sizes) + base(np.array(ends))),
                        pa.array(per_text(chance, chances)),
                    ], names=["key", "train", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return (packed.join(by_block(words, "words"), "block", "left")
            .join(by_block(runs, "runs"), "block", "left").select("content", "words", "runs")
            .mapInArrow(scored, f"key {kind}, train boolean, n_tokens long, n_known long, "
                                "train_tokens long, base_score double, score double")
            .withColumnRenamed("key", key))
