"""Removal of passages that already stand earlier in the corpus.

A difference cover picks 4 of every 13 places of a document such that any two equal runs of 20
words have a picked place in common, aligned in both, within their first 13 words. So it is enough
to compare the 8 words after each picked place: every repeated run contains such an anchor. Around
the anchors found in several blocks, whole windows are compared, which settles what is repeated and
where it stands first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.blocks import (
    all_answers, ask, gathered, messages, number_of_buckets, pack, unpack)
from rowsmith.llm.scratch import Scratch
from rowsmith.llm.text import AS_IS, hashed_words

WINDOW = 20
# Differences of these four residues give every residue modulo the period.
PERIOD, COVER = 13, (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1
NO_KEY = np.iinfo(np.int64).min


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on."""
    n = max(len(words) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(32))


class Block:
    """The words of a block, and the places where a run of words fits into its document."""

    def __init__(self, content: pa.Scalar):
        self.docs = unpack(content)
        self.words, self.sizes = hashed_words(self.docs.column("text"), AS_IS)
        self.keys = self.docs.column("key").fill_null(NO_KEY).to_numpy(zero_copy_only=False)
        self.doc = np.repeat(np.arange(len(self.sizes)), self.sizes)
        starts = np.cumsum(self.sizes) - self.sizes
        self.place = np.arange(len(self.words)) - starts[self.doc]

    def fits(self, size: int) -> np.ndarray:
        return np.flatnonzero(self.place + size <= self.sizes[self.doc])

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the anchors."""
        place = self.fits(ANCHOR)
        place = place[np.isin(self.place[place] % PERIOD, COVER)]
        return place, run_hashes(self.words, ANCHOR)[place]

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        place = self.fits(WINDOW)
        return place, run_hashes(self.words, WINDOW)[place]


def shared_anchors(table: pa.Table) -> list[bytes]:
    """To each block, those of its hashes that another block has as well."""
    hashes, ends = gathered(table, "hashes", np.uint64)
    ordered = np.sort(hashes)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    at = np.minimum(np.searchsorted(shared, hashes), max(len(shared) - 1, 0))
    found = shared[at] == hashes if len(shared) else np.zeros(len(hashes), bool)
    return [part[mask].tobytes() for part, mask in
            zip(np.split(hashes, ends[:-1]), np.split(found, ends[:-1]))]


def earlier_windows(table: pa.Table) -> list[bytes]:
    """To each block, those of its hashes that a document of another block has earlier."""
    hashes, ends = gathered(table, "hashes", np.uint64)
    keys, _ = gathered(table, "keys", np.int64)
    block = np.repeat(table.column("block").to_numpy(), np.diff(ends, prepend=0))
    order = np.lexsort((block, keys, hashes))
    later = np.zeros(len(hashes), bool)
    later[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    return [part[mask].tobytes() for part, mask in
            zip(np.split(hashes, ends[:-1]), np.split(later, ends[:-1]))]


def send_anchors(blocks: DataFrame, n_buckets: int) -> DataFrame:
    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch.column("block"), batch.column("content")):
                _, hashes = Block(content).anchors()
                yield from messages(number.as_py(), n_buckets, np.unique(hashes))

    return blocks.select("block", "content").mapInArrow(
        sent, "bucket long, block long, hashes binary")


def send_windows(blocks: DataFrame, n_buckets: int) -> DataFrame:
    """Windows that contain an anchor of another block, each with its smallest key."""
    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content, answers in zip(*(batch.column(c) for c in (
                    "block", "content", "answers"))):
                block = Block(content)
                place, hashes = block.anchors()
                # picked places with a shared anchor, counted up to each place
                shared = np.zeros(len(block.words) + 1, np.int32)
                shared[place[np.isin(hashes, all_answers(answers, np.uint64))] + 1] = 1
                shared = np.cumsum(shared)
                place, hashes = block.windows()
                near = shared[place + PERIOD] > shared[place]
                place, hashes = place[near], hashes[near]
                keys = block.keys[block.doc[place]]
                order = np.lexsort((keys, hashes))
                distinct, first = np.unique(hashes[order], return_index=True)
                yield from messages(number.as_py(), n_buckets, distinct, keys=keys[order][first])

    return blocks.mapInArrow(sent, "bucket long, block long, hashes binary, keys binary")


def cut_repeats(blocks: DataFrame, key: str, kind: str) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, answers in zip(batch.column("content"), batch.column("answers")):
                block = Block(content)
                place, hashes = block.windows()
                repeated = np.isin(hashes, all_answers(answers, np.uint64))
                # within the block, all but the first of equal windows
                order = np.lexsort((place, block.keys[block.doc[place]], hashes))
                again = hashes[order[1:]] == hashes[order[:-1]]
                repeated[order[1:][again]] = True
                change = np.zeros(len(block.words) + 1, np.int32)
                np.add.at(change, place[repeated], 1)
                np.add.at(change, place[repeated] + WINDOW, -1)
                kept = np.cumsum(change[:-1]) == 0
                ends = np.cumsum(block.sizes)
                removed = block.sizes - np.diff(np.concatenate([[0], np.cumsum(kept)])[
                    np.concatenate([[0], ends])])
                texts = []
                for i, text in enumerate(block.docs.column("text").cast(pa.binary())):
                    words = (text.as_py() or b"").split()  # at ASCII white space only
                    if removed[i]:
                        words = compress(words, kept[ends[i] - block.sizes[i]:ends[i]].tolist())
                    texts.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays([
                    block.docs.column("key"), pa.array(block.sizes), pa.array(removed),
                    pa.array(texts, pa.binary()).cast(pa.string())],
                    names=[key, "n_words", "n_removed", "text"])

    return blocks.select("content", "answers").mapInArrow(
        cut, f"`{key}` {kind}, n_words long, n_removed long, text string")


def remove_repeated_passages(docs: DataFrame, scratch: Scratch, key: str = "doc_id",
                             text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_removed`` and the ``text`` that is left,
    its words joined by single spaces.

    Words end at white space and are compared unchanged. Every word goes that lies in a window of
    20 words whose sequence also starts earlier: in a document of smaller key, or before in the
    same one. Of documents with equal keys, one counts as earlier; a null key is smaller than all
    others. Null texts have no words. Keys are integers. The result can be read while ``scratch``
    is open.
    """
    packed = pack(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")),
                  scratch)
    # words are about six bytes long
    anchors = send_anchors(packed, number_of_buckets(packed, len(COVER) / PERIOD / 6))
    shared = ask(anchors, shared_anchors)
    windows = send_windows(packed.join(shared, "block").select("block", "content", "answers"),
                           number_of_buckets(packed, 1 / 6))
    earlier = ask(windows, earlier_windows)
    return cut_repeats(packed.join(earlier, "block", "left"), key, "long")
