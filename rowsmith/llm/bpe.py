"""Byte-level BPE: token ids of whole texts, and the bytes that ids stand for.

Merging picks, again and again, the adjacent pair of lowest rank, the leftmost on ties. A segment
tree over the byte positions of a piece holds that minimum at its root; a merge changes the leaves
of the merged token and of its live neighbours only, so it costs a logarithmic number of steps
even in a piece of a million bytes. Many pieces are merged side by side, one tree per row of an
array.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rowsmith.llm.text import append, map_texts, ragged, slices

# The published split pattern of the rank files; every match is merged by itself.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Texts are merged in runs of about this many bytes, and trees in groups of this many leaves.
SLICE_BYTES = 1 << 20
GROUP_LEAVES = 1 << 17
NO_PAIR = np.iinfo(np.int64).max


class Vocabulary:
    """Ranks of a ``.tiktoken`` file: a token's rank is its id."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.size = max(self.ranks.values()) + 1
        tokens = [b""] * self.size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbours, or NO_PAIR; a negative id is no neighbour."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        found = (self.pairs[at] == wanted) & (left >= 0) & (right >= 0)
        return np.where(found, self.pair_ranks[at], NO_PAIR)

    def decode(self, ids: pa.ListScalar) -> bytes:
        """The bytes that ids stand for; none for null."""
        token = ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int64)
        return ragged(self.bytes, self.starts[token], self.lengths[token]).tobytes()

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all pieces in one array, and each piece's start and count in it."""
        counts = np.zeros(len(pieces), np.int64)
        starts = np.zeros(len(pieces), np.int64)
        whole = np.array([self.ranks.get(p, -1) for p in pieces], np.int64)
        known = np.flatnonzero(whole >= 0)
        counts[known], starts[known] = 1, np.arange(len(known))
        found, filled = [whole[known]], len(known)
        sizes = np.array([len(p) for p in pieces], np.int64)
        # a tree has as many leaves as the next power of two
        leaves = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64)
        for n in np.unique(leaves[whole < 0]).tolist():
            members = np.flatnonzero((leaves == n) & (whole < 0) & (sizes > 0))
            for first in range(0, len(members), max(1, GROUP_LEAVES // n)):
                group = members[first:first + max(1, GROUP_LEAVES // n)]
                ids, each = self._merge([pieces[i] for i in group], sizes[group], n)
                counts[group], starts[group] = each, filled + np.cumsum(each) - each
                found.append(ids)
                filled += len(ids)
        return np.concatenate(found), starts, counts

    def _merge(self, pieces: list[bytes], sizes: np.ndarray, n: int):
        rows = np.arange(len(pieces))
        inside = np.arange(n + 2) < sizes[:, None]
        ids = np.full((len(pieces), n + 2), -1, np.int64)
        ids[inside] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, n + 3, dtype=np.int32), (len(pieces), 1))
        before = np.tile(np.arange(-1, n + 1, dtype=np.int32), (len(pieces), 1))

        def key(rank: np.ndarray, place: np.ndarray) -> np.ndarray:
            return np.where(rank == NO_PAIR, NO_PAIR, (rank << 32) | place)

        tree = np.full((len(pieces), 2 * n), NO_PAIR, np.int64)
        tree[:, n:] = key(self.merged(ids[:, :n], ids[:, 1:n + 1]), np.arange(n))
        level = n
        while level > 1:
            half = level // 2
            tree[:, half:level] = np.minimum(tree[:, level:2 * level:2],
                                             tree[:, level + 1:2 * level:2])
            level = half

        def update(row: np.ndarray, place: np.ndarray, value: np.ndarray | int) -> None:
            node = place + n
            tree[row, node] = value
            while node[0] > 1:  # all leaves lie on one level
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        while True:
            best = tree[rows, 1]
            rows, best = rows[best != NO_PAIR], best[best != NO_PAIR]
            if not len(rows):
                break
            place, rank = best & 0xFFFFFFFF, best >> 32
            gone = after[rows, place]
            following, previous = after[rows, gone], before[rows, place]
            ids[rows, place], ids[rows, gone] = rank, -1
            after[rows, place], before[rows, following] = following, place
            update(rows, gone.astype(np.int64), NO_PAIR)
            update(rows, place, key(self.merged(rank, ids[rows, following]), place))
            some = previous >= 0
            if some.any():
                row, left = rows[some], previous[some].astype(np.int64)
                update(row, left, key(self.merged(ids[row, left], rank[some]), left))
        live = ids >= 0
        return ids[live], live.sum(axis=1)


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


def encode(docs: DataFrame, rank_path: str, text: str = "text", ids: str = "token_ids",
           pattern: str = SPLIT_PATTERN, exact: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text in a new column ``ids``.

    With ``exact``, a column of that name tells whether the ids decode to the text's bytes again; that
    happens in the same worker, which takes half the memory of decoding in a second one.

    ``rank_path`` names a ``.tiktoken`` rank file on the machine that starts the job; its content
    (under 2 MB) goes to the executors. Special tokens are not recognised, so their strings are
    ordinary text. A null or empty text has no ids. Columns already named ``ids`` or ``exact`` are
    replaced.
    """
    docs = docs.drop(ids, *([exact] if exact else []))
    ranks = docs.sparkSession.sparkContext.broadcast(Path(rank_path).read_bytes())

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, split = vocabulary(ranks.value), regex.compile(pattern)
        for batch in batches:
            for part in slices(batch, text, SLICE_BYTES):
                numbers: dict[str, int] = {}  # of the distinct pieces of this run
                codes, sizes = [], []
                for value in part.column(text).to_pylist():
                    pieces = split.findall(value or "")
                    codes.append(np.array(
                        [numbers.setdefault(p, len(numbers)) for p in pieces], np.int64))
                flat, starts, counts = known.encode([p.encode() for p in numbers])
                sizes = [int(counts[c].sum()) for c in codes]
                code = np.concatenate(codes)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                values = ragged(flat, starts[code], counts[code]).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, values)
                if exact:
                    same = [known.decode(row) == (value or "").encode()
                            for row, value in zip(lists, part.column(text).to_pylist())]
                    yield append(part, **{ids: lists, exact: pa.array(same, pa.bool_())})
                else:
                    yield append(part, **{ids: lists})

    schema = T.StructType([*docs.schema, T.StructField(ids, T.ArrayType(T.IntegerType())),
                           *([T.StructField(exact, T.BooleanType())] if exact else [])])
    return map_texts(docs, tokens, schema)


def decode(encoded: DataFrame, rank_path: str, ids: str = "token_ids",
           output: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that each row's ids stand for in a new binary column ``output``.

    Null ids decode to no bytes. A column already named ``output`` is replaced.
    """
    encoded = encoded.drop(output)
    ranks = encoded.sparkSession.sparkContext.broadcast(Path(rank_path).read_bytes())

    def content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(ranks.value)
        for batch in batches:
            texts = [known.decode(row) for row in batch.column(ids)]
            yield append(batch, **{output: pa.array(texts, pa.binary())})

    schema = T.StructType([*encoded.schema, T.StructField(output, T.BinaryType())])
    return map_texts(encoded, content, schema)
