"""Token counts under a unigram vocabulary: Viterbi that keeps scores and counts only.

An Aho-Corasick automaton lists every vocabulary piece inside a word; dynamic programming over the
ends of the matches carries the best score and its number of pieces, and no path. Ties follow the
tokenizer: of equally good ways to reach a place, the one whose last piece starts first stays.

The pieces' log-probabilities are estimated from the corpus itself by expectation-maximisation, so
that pieces can come from any tokenizer, also from one whose own scores are merge ranks.
"""

from __future__ import annotations

from collections import Counter as Tally
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsmith.llm.scratch import Scratch
from rowsmith.llm.text import append, slices

SPACE = "▁"  # stands before every word, as in the vocabulary's pieces
UNKNOWN_PENALTY = 10.0  # below the worst piece, for a character that no piece covers
# Distinct words whose counts a task remembers; beyond that it starts to remember anew.
REMEMBERED = 400_000


SEPARATOR = "\n"  # between words that are read together; no word contains it
# Expected counts are summed in whole parts of this size, so their order does not matter.
PARTS = 1024
CHARACTER_BITS = 21  # hold any code point
SLICE_BYTES = 256 << 10


def read_pieces(model_path: str) -> list[str]:
    """Pieces of a SentencePiece model, without control, unknown and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                    or model.is_unused(i))]


class Expectation:
    """How often each piece is expected in given words, over all their segmentations."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        # a tree of the pieces' characters, as sorted keys of (node, next character)
        nodes, last = {"": 0}, {}
        keys = []
        for number, (piece, _) in enumerate(vocabulary):
            if SEPARATOR in piece:
                continue
            for n in range(1, len(piece) + 1):
                if piece[:n] not in nodes:
                    keys.append(nodes[piece[:n - 1]] << CHARACTER_BITS | ord(piece[n - 1]))
                    nodes[piece[:n]] = len(nodes)
            last[nodes[piece]] = number
        self.next = np.argsort(keys) + 1
        self.keys = np.sort(np.array(keys, np.int64))
        self.piece = np.array([last.get(node, -1) for node in range(len(nodes))])
        # the last entry stands for a character that is no piece
        self.lengths = np.array([*(len(piece) for piece, _ in vocabulary), 1])
        scores = [score for _, score in vocabulary]
        self.scores = np.array([*scores, min(scores) - UNKNOWN_PENALTY])

    def matches(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """End and number of every piece in ``text``, which ends with a separator."""
        characters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        start, node, ends, pieces = np.arange(len(text)), np.zeros(len(text), np.int64), [], []
        length = 0
        while len(start):
            key = node << CHARACTER_BITS | characters[start + length]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            goes_on = self.keys[at] == key
            start, node = start[goes_on], self.next[at[goes_on]]
            length += 1
            piece = self.piece[node]
            ends.append(start[piece >= 0] + length)
            pieces.append(piece[piece >= 0])
        return np.concatenate(ends), np.concatenate(pieces)

    def __call__(self, words: list[str], numbers: np.ndarray) -> np.ndarray:
        """Expected counts in ``PARTS`` of one, if each word occurs ``numbers`` times."""
        text = SEPARATOR.join([*words, ""])
        size = len(text)
        end, piece = self.matches(text)
        bare = np.ones(size + 1, bool)
        bare[0] = bare[end[self.lengths[piece] == 1]] = False
        bare = np.flatnonzero(bare)
        end = np.concatenate([end, bare])
        piece = np.concatenate([piece, np.full(len(bare), len(self.lengths) - 1)])
        start = end - self.lengths[piece]

        # where no piece crosses a boundary, the parts before and after it are independent
        crossed = np.cumsum(np.bincount(start + 1, minlength=size + 2)
                            - np.bincount(end, minlength=size + 2))[:size + 1]
        cut = crossed == 0
        last_cut = np.maximum.accumulate(np.where(cut, np.arange(size + 1), 0))
        level = end - last_cut[end - 1]
        order = np.argsort(end, kind="stable")
        level = level[order].astype(np.min_scalar_type(level.max()))  # small numbers sort faster
        by_level = np.argsort(level, kind="stable")
        order, level = order[by_level], level[by_level]
        end, start, piece = end[order], start[order], piece[order]
        levels = np.concatenate([[0], np.cumsum(np.bincount(level)[1:])])

        from_cut = cut[start]
        value = self.scores[piece]  # becomes the log-probability of all ways that end in the piece
        reach = np.zeros(size + 1)  # and this of all ways to a boundary, from the cut before it
        for a, b in zip(levels, levels[1:]):
            value[a:b] += np.where(from_cut[a:b], 0.0, reach[start[a:b]])
            first = np.flatnonzero(np.diff(end[a:b], prepend=-1))
            top = np.maximum.reduceat(value[a:b], first)
            ways = np.exp(value[a:b] - np.repeat(top, np.diff(first, append=b - a)))
            reach[end[a:b][first]] = top + np.log(np.add.reduceat(ways, first))

        occurs = np.repeat(numbers, [len(word) + 1 for word in words])
        through = np.append(np.where(cut, np.concatenate([[0], occurs]), 0.0), 0.0)
        into = np.where(from_cut, size + 1, start)
        share = np.exp(value - reach[end])
        for a, b in zip(levels[-2::-1], levels[:0:-1]):
            share[a:b] *= through[end[a:b]]
            through[into[a:b]] += share[a:b]
        return np.bincount(piece, np.rint(share * PARTS), len(self.lengths))[:-1].astype(np.int64)


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each distinct ``word`` of all texts as bytes, and its ``number`` of occurrences."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally: Tally[bytes] = Tally()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(tally.keys(), pa.binary()), pa.array(tally.values(), pa.int64())],
                names=["word", "number"])

        for batch in batches:
            for value in batch.column(text).cast(pa.binary()):
                tally.update((value.as_py() or b"").split())
                if len(tally) > REMEMBERED:
                    yield rows()
                    tally.clear()
        yield rows()

    return (docs.select(text).mapInArrow(counted, "word binary, number long")
            .groupBy("word").agg(F.sum("number").alias("number")))


def fit_vocabulary(docs: DataFrame, pieces: list[str], rounds: int = 4,
                   text: str = "text") -> list[tuple[str, float]]:
    """``pieces`` with the log-probabilities under which the texts of ``docs`` are likeliest.

    All words of all texts count. Every round takes the pieces' expected counts under the
    probabilities of the round before; at first all pieces are equally likely. A piece that is
    never expected gets the smallest count there is, so that it can still cover other texts.
    """
    scores = np.full(len(pieces), -np.log(len(pieces)))
    with Scratch(docs.sparkSession) as scratch:
        words = scratch.store(word_counts(docs, text), "words")
        for _ in range(rounds):
            shared = docs.sparkSession.sparkContext.broadcast(list(zip(pieces, scores.tolist())))

            def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                expect = Expectation(shared.value)
                total = np.zeros(len(shared.value), np.int64)
                for batch in batches:
                    for part in slices(batch, "word", SLICE_BYTES):
                        total += expect(
                            [SPACE + w.decode(errors="replace") for w in part["word"].to_pylist()],
                            part["number"].to_numpy())
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used), pa.array(total[used])], names=["piece", "parts"])

            counts = np.zeros(len(pieces))
            for row in (words.mapInArrow(expected, "piece long, parts long")
                        .groupBy("piece").agg(F.sum("parts").alias("parts")).collect()):
                counts[row.piece] = row.parts
            if counts.any():
                scores = np.log(np.maximum(counts, 1) / counts.sum())
            shared.destroy()
    return list(zip(pieces, scores.tolist()))


class Counter:
    """Pieces and score of the best segmentation of a word.

    A run of characters that no piece covers counts as one unknown token, or with
    ``byte_fallback`` as one token for each of its UTF-8 bytes.
    """

    def __init__(self, vocabulary: list[tuple[str, float]], byte_fallback: bool = True):
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback

    def __call__(self, word: str) -> tuple[int, float]:
        if not self.single.issuperset(word):
            return self._with_unknown(word)
        best: list[float | None] = [0.0] + [None] * len(word)
        count = [0] * (len(word) + 1)
        # at each end the automaton gives the longest piece first, so the earliest start
        for end, (length, score) in self.matches.iter(word):
            start = end + 1 - length
            score += best[start]
            if best[end + 1] is None or score > best[end + 1]:
                best[end + 1] = score
                count[end + 1] = count[start] + 1
        return count[-1], best[-1]

    def _with_unknown(self, word: str) -> tuple[int, float]:
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self.matches.iter(word):
            ends[end].append(match)
        best: list[float] = [0.0]
        state = [(0, False)]  # tokens so far, and whether an unknown run is open
        for end, char in enumerate(word):
            found = None
            for length, score in ends[end]:
                score += best[end + 1 - length]
                if found is None or score > found[0]:
                    found = score, state[end + 1 - length][0] + 1, False
            if char not in self.single:
                score = best[end] + self.unknown
                if found is None or score > found[0]:
                    tokens, open_run = state[end]
                    more = len(char.encode()) if self.byte_fallback else int(not open_run)
                    found = score, tokens + more, True
            best.append(found[0])
            state.append(found[1:])
        return state[-1][0], best[-1]


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]],
                 byte_fallback: bool = True, text: str = "text") -> DataFrame:
    """The columns of ``docs`` except the text, with ``n_words``, ``n_tokens`` and ``score``.

    Words end at white space (space and the control characters 9 to 13) and get a leading space
    mark each. ``score`` is the sum of the log-probabilities that the vocabulary gives the chosen
    pieces. Null and empty texts have no tokens and score 0. ``vocabulary`` is a tokenizer's,
    so its size is bounded, and goes to every executor.
    """
    added = {"n_words": T.LongType(), "n_tokens": T.LongType(), "score": T.DoubleType()}
    docs = docs.drop(*added)
    pieces = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = Counter(pieces.value, byte_fallback)
        known: dict[bytes, tuple[int, float]] = {}
        for batch in batches:
            rows = []
            for value in batch.column(text).cast(pa.binary()):
                words = (value.as_py() or b"").split()  # bytes split at ASCII white space only
                for word in set(words).difference(known):
                    known[word] = count(SPACE + word.decode(errors="replace"))
                each = [known[w] for w in words]
                rows.append((len(words), sum(n for n, _ in each), sum(s for _, s in each)))
                if len(known) > REMEMBERED:
                    known.clear()
            n_words, n_tokens, score = zip(*rows) if rows else ((), (), ())
            yield append(
                batch.select([c for c in batch.schema.names if c != text]),
                n_words=pa.array(n_words, pa.int64()), n_tokens=pa.array(n_tokens, pa.int64()),
                score=pa.array(np.array(score, float)))

    kept = [f for f in docs.schema if f.name != text]
    return docs.mapInArrow(
        counted, T.StructType([*kept, *(T.StructField(c, t) for c, t in added.items())]))
