"""Toxicity scores from a support vector machine over a gap-tolerant string kernel.

Two words are alike if they share subsequences of three characters; characters in between lower the
weight but do not break the match, so inserted or doubled letters cost little. The machine sees
words through their kernel values with a set of landmark words (the Nyström method). As such a
kernel is an inner product of subsequence weights, the trained machine folds into one table with a
weight for each subsequence, and a text is scored by sums over that table. The highest word scores,
the number of suspicious words and their share of the whole text decide together, so a long text is
not called toxic for a few words that look like insults.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsmith.llm.scratch import Scratch
from rowsmith.llm.text import append, map_texts, slices, text_bytes

SLICE_BYTES = 512 << 10

# Character classes: 0 for white space, then letters, digits, other ASCII, and beyond ASCII the low
# bits of the bytes.
CLASSES = 64
CLASS = np.zeros(256, np.int32)
CLASS[33:128] = 28
CLASS[48:58] = 27
CLASS[65:91] = CLASS[97:123] = np.arange(1, 27)
CLASS[128:192] = 29 + np.arange(64) % 32
CLASS[192:] = 61

MAX_STEP = 3  # characters from one of the three to the next, at most
DECAY = 0.6  # weight of a subsequence for each character left out
STEPS = [(a, b, DECAY ** (a + b - 2)) for a in range(1, MAX_STEP + 1)
         for b in range(1, MAX_STEP + 1)]


def subsequences(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(start, code, weight) of all subsequences of three characters that lie in one word.

    The white space before a word counts as its first character. ``data`` begins and ends with
    white space.
    """
    classes = CLASS[data]
    word = np.cumsum(classes == 0, dtype=np.int32)
    for first, second, weight in STEPS:
        n = len(classes) - first - second
        if n <= 0:
            continue
        a, b, c = classes[:n], classes[first:first + n], classes[first + second:]
        start = np.flatnonzero((word[:n] == word[first + second:]) & (c > 0))
        yield start, (a[start] * CLASSES + b[start]) * CLASSES + c[start], weight


def word_starts(data: np.ndarray) -> np.ndarray:
    """Places of the white space right before each word."""
    blank = CLASS[data] == 0
    return np.flatnonzero(blank[:-1] & ~blank[1:])


class Words:
    """The subsequences of all words of a text, read once and scored against any table."""

    def __init__(self, data: np.ndarray):
        self.size = len(data)
        self.parts = list(subsequences(data))
        self.starts = word_starts(data)
        norm = np.zeros(self.size, np.float32)
        for start, _, weight in self.parts:
            norm[start] += weight * weight
        self.norm = np.sqrt(np.maximum(self._by_word(norm), 1e-9))

    def _by_word(self, values: np.ndarray) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0, np.float32)
        return np.add.reduceat(values, self.starts)

    def scores(self, table: np.ndarray) -> np.ndarray:
        """Score of every word: the kernel's inner product with ``table``, over the norm that a
        word of this length has."""
        total = np.zeros(self.size, np.float32)
        for start, code, weight in self.parts:
            total[start] += weight * table[code]
        return self._by_word(total) / self.norm


def joined(words: list[str]) -> np.ndarray:
    return np.frombuffer((" " + " ".join(words) + " ").encode(), np.uint8)


def feature_vector(word: str) -> np.ndarray:
    """The subsequence weights of one word, with length 1."""
    vector, norm = np.zeros(CLASSES ** 3, np.float32), 0.0
    for _, code, weight in subsequences(joined([word])):
        np.add.at(vector, code, weight)
        norm += weight * weight * len(code)
    return vector / np.sqrt(max(norm, 1e-9))


def train_table(words: list[str], labels: np.ndarray, landmarks: list[str],
                cost: float = 10.0, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Subsequence weights and offset of a linear machine (squared hinge loss, classes balanced)
    over the Nyström features of ``words``."""
    seen, marks = Words(joined(words)), Words(joined(landmarks))
    vectors = map(feature_vector, landmarks)  # one at a time: each has a weight per subsequence
    kernel, among = zip(*((seen.scores(z), marks.scores(z)) for z in vectors))
    kernel, among = np.stack(kernel, axis=1), np.stack(among).astype(np.float64)
    values, directions = np.linalg.eigh((among + among.T) / 2)
    good = values > 1e-6 * values[-1]
    whiten = directions[:, good] / np.sqrt(values[good])
    x = np.column_stack([kernel @ whiten, np.ones(len(words))])
    y = np.where(labels, 1.0, -1.0)
    weight = cost * np.where(labels, 1 / max(labels.sum(), 1), 1 / max((~labels).sum(), 1))
    beta = np.zeros(x.shape[1])
    ridge = np.diag([1e-2] * (x.shape[1] - 1) + [1e-6])
    for _ in range(rounds):  # Newton steps: rows inside the margin make a least-squares problem
        active = y * (x @ beta) < 1
        xa = x[active] * weight[active, None]
        new = np.linalg.solve(ridge + xa.T @ x[active], xa.T @ y[active])
        if np.allclose(new, beta, atol=1e-7):
            break
        beta = new
    table = np.zeros(CLASSES ** 3, np.float32)
    for share, landmark in zip(whiten @ beta[:-1], landmarks):
        table += np.float32(share) * feature_vector(landmark)
    return table, float(beta[-1])


LOWEST = -2.0  # stands for the word scores that a short text lacks


FEATURES = ("best", "second", "suspicious", "share")


def text_features(data: np.ndarray, ends: np.ndarray, table: np.ndarray,
                  offset: float) -> np.ndarray:
    """``FEATURES`` of each text: its two highest word scores, the logarithm of one more than its
    number of words with a positive score, and their share of all its words. ``ends`` are the
    texts' ends in ``data``."""
    words = Words(data)
    scores = np.maximum(words.scores(table) + offset, LOWEST)
    text = np.searchsorted(ends, words.starts, side="right")
    order = np.lexsort((-scores, text))
    first = np.searchsorted(text[order], np.arange(len(ends)))
    features = np.full((len(ends), len(FEATURES)), LOWEST, np.float32)
    for rank in (0, 1):
        at = np.minimum(first + rank, max(len(order) - 1, 0))
        if len(order):
            has = (first + rank < len(order)) & (text[order[at]] == np.arange(len(ends)))
            features[has, rank] = scores[order[at[has]]]
    suspicious = np.bincount(text[scores > 0], minlength=len(ends))
    features[:, 2] = np.log1p(suspicious)
    features[:, 3] = suspicious / np.maximum(np.bincount(text, minlength=len(ends)), 1)
    return features


@dataclass(frozen=True)
class Model:
    """A trained machine: subsequence weights, offset, and the logistic curve over a text's
    ``FEATURES``, its constant last. Without a table every text gets ``prior``."""

    prior: float
    table: np.ndarray | None = None
    offset: float = 0.0
    curve: tuple[float, ...] = (0.0,) * (len(FEATURES) + 1)

    def scores(self, column: pa.Array) -> np.ndarray:
        """Toxicity of each text between 0 and 1."""
        if self.table is None:
            return np.full(len(column), self.prior)
        features = self.features(column)
        return 1 / (1 + np.exp(-(features @ np.array(self.curve[:-1]) + self.curve[-1])))

    def features(self, column: pa.Array) -> np.ndarray:
        data, offsets = text_bytes(column)
        # white space goes between the texts and around them
        place = np.arange(len(data)) + 1 + np.repeat(np.arange(len(column)), np.diff(offsets))
        spaced = np.full(len(data) + len(column) + 1, 32, np.uint8)
        spaced[place] = data
        return text_features(spaced, offsets[1:] + np.arange(1, len(column) + 1), self.table,
                             self.offset)


def fit_curve(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Logistic regression of the labels on the texts' features; the constant comes last."""
    x, y = np.column_stack([features, np.ones(len(features))]), labels.astype(float)

    def loss(beta: np.ndarray) -> float:
        z = x @ beta
        return float((np.logaddexp(0, z) - y * z).sum() + 5e-3 * beta @ beta)

    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(beta))
        step = np.linalg.solve(slope, x.T @ (y - p) - 1e-2 * beta)
        while loss(beta + step) > loss(beta) and np.abs(step).max() > 1e-9:
            step = step / 2  # a full step can overshoot where the classes hardly overlap
        if np.abs(step).max() <= 1e-9:
            break
        beta = beta + step
    return tuple(beta.tolist())


def word_contexts(sample: DataFrame) -> DataFrame:
    """How many different words stand before each word in toxic and in clean texts.

    Counting contexts instead of texts keeps a passage that was copied a thousand times from
    making all its words look typical of its label.
    """
    words = F.filter(F.split(F.lower("text"), "[ \\x09-\\x0D]+"), lambda w: w != "")
    sample = sample.select("toxic", words.alias("words")).where(F.size("words") > 0)
    before = F.concat(F.array(F.lit("")), F.expr("slice(words, 1, size(words) - 1)"))
    pairs = F.zip_with(F.transform(before, lambda w: F.xxhash64(w)), "words",
                       lambda b, w: F.struct(b.alias("before"), w.alias("word")))
    return (sample.select("toxic", F.explode(pairs).alias("pair")).select("toxic", "pair.*")
            .distinct().groupBy("word")
            .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, max_words: int = 1_000,
        landmarks: int = 300) -> Model:
    """Train on the texts of ``docs`` that ``labels`` (doc_id, toxic 0/1) marks.

    At most about ``max_labelled`` labelled rows are used, chosen by a hash of doc_id, with their
    whole texts. The machine learns from words: those that stand in more toxic contexts than
    chance allows are examples of one class, the others of the other class, with those that an
    earlier round took for toxic added in each of three rounds. Rows with a null doc_id or label
    are ignored; of several labels of a doc_id the highest counts.
    """
    labels = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    share = min(1.0, max_labelled / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    with Scratch(docs.sparkSession) as scratch:
        sample = scratch.store(
            docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "sample")
        prior = sample.agg(F.avg("toxic")).first()[0] or 0.0
        words = scratch.store(word_contexts(sample), "words")
        toxic, clean, distinct = words.agg(F.sum("toxic"), F.sum("clean"), F.count("*")).first()
        if not toxic or not clean:
            return Model(prior)
        rate = toxic / (toxic + clean)
        n = F.col("toxic") + F.col("clean")
        # log-likelihood ratio against the overall rate; by chance no word should pass the bound
        evidence = (F.col("toxic") * F.log(F.col("toxic") / (n * rate))
                    + F.when(F.col("clean") > 0, F.col("clean")
                             * F.log(F.col("clean") / (n * (1 - rate)))).otherwise(0.0))
        typical = words.where(F.col("toxic") > F.col("clean")).withColumn("evidence", evidence)
        insults = [r.word for r in typical.where(F.col("evidence") > float(np.log(distinct)))
                   .orderBy(F.desc("evidence"), "word").limit(max_words).collect()]
        if not insults:
            return Model(prior)
        others = words.where(F.col("clean") > 0).select("word")
        plain = [r.word for r in others.orderBy(F.xxhash64("word"), "word")
                 .limit(3 * max_words).collect()]
        for _ in range(3):
            plain = [w for w in dict.fromkeys(plain) if w not in set(insults)]
            half = landmarks // 2
            marks = insults[::max(1, len(insults) // half)][:half] \
                + plain[::max(1, len(plain) // half)][:half]
            table, offset = train_table(
                insults + plain, np.arange(len(insults) + len(plain)) < len(insults), marks)
            model = Model(prior, table, offset)
            hard = with_features(others, model).orderBy(F.desc("best"), "word").limit(2 * max_words)
            plain += [r.word for r in hard.collect()]
        rows = with_features(sample.withColumnRenamed("text", "word"), model).select(
            *FEATURES, "toxic").toPandas()
        curve = fit_curve(rows[[*FEATURES]].to_numpy(), rows["toxic"].to_numpy())
        return Model(prior, table, offset, curve)


def with_features(texts: DataFrame, model: Model) -> DataFrame:
    """``texts`` (column ``word``) with the ``FEATURES`` of each."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "word", SLICE_BYTES):
                values = shared.value.features(part.column("word")).astype(float)
                yield append(part, **{f: pa.array(v) for f, v in zip(FEATURES, values.T.copy())})

    return map_texts(texts, scored, T.StructType([
        *texts.schema, *(T.StructField(f, T.DoubleType()) for f in FEATURES)]))


def score(docs: DataFrame, model: Model, text: str = "text", output: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text, 0 to 1, in a new column ``output``.

    Null and empty texts get the score of a text without any suspicious word. A column already
    named ``output`` is replaced.
    """
    docs = docs.drop(output)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, SLICE_BYTES):
                scores = shared.value.scores(part.column(text))
                yield append(part, **{output: pa.array(scores, pa.float64())})

    return map_texts(
        docs, scored, T.StructType([*docs.schema, T.StructField(output, T.DoubleType())]))
