"""Importance resampling towards a target distribution, with exact ranks.

Every document is weighted by how much more frequent its words and word pairs are in the target
than in the corpus. Random noise that depends on the key alone turns the highest scores into a
sample without replacement. The ranks come from parallel sorting by regular sampling: runs are
sorted where they lie, every so many rows of a run give a sample, the samples give splitters, and
the segments between splitters are merged, each starting at the number of rows before it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.llm.scratch import Scratch
from rowsmith.runtime import attach_row

# ASCII letters and digits, and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BUCKETS = 10_000
RUN_ROWS = 1_000_000  # rows of a sorted run


def words_of(text: str) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def feature_buckets(words: Column) -> Column:
    """The bucket of every word and of every two consecutive words."""
    pairs = F.transform(F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                        lambda word, i: F.concat(F.get(words, i), F.lit(" "), word))
    return F.transform(F.concat(words, pairs),
                       lambda x: (F.crc32(x.cast("binary")) % BUCKETS).cast("int"))


def bucket_counts(texts: DataFrame, text: str, name: str) -> DataFrame:
    """How many features of all ``texts`` fall into each bucket; empty ones are left out."""
    words = texts.select(words_of(text).alias("words"))
    return (words.select(F.explode(feature_buckets(F.col("words"))).alias("bucket"))
            .groupBy("bucket").agg(F.count("*").alias(name)))


def bucket_gains(source: DataFrame, target: DataFrame, text: str) -> DataFrame:
    """One row: ``gains``, a number per bucket, in thousandths of the logarithm of how much more
    frequent its features are in ``target`` than in ``source``. Every bucket counts one more."""
    counts = (source.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
              .join(bucket_counts(source, text, "s"), "bucket", "left")
              .join(bucket_counts(target, text, "t"), "bucket", "left").fillna(0))
    whole = Window.partitionBy()
    ratio = ((F.col("t") + 1.0) * (F.sum("s").over(whole) + float(BUCKETS))
             / ((F.col("s") + 1.0) * (F.sum("t").over(whole) + float(BUCKETS))))
    gains = counts.select("bucket", F.floor(1000 * F.log(ratio)).alias("gain"))
    return gains.agg(F.array_sort(F.collect_list(F.struct("bucket", "gain")))["gain"].alias("gains"))


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from the first 32 bits of a hash of seed and key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    part = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((part + 0.5) / 4294967296.0)))


def with_ranks(rows: DataFrame, scratch: Scratch, run_rows: int = RUN_ROWS) -> DataFrame:
    """``rows`` with ``rank``, from 1: highest ``score`` first, ties by smaller ``key`` (null before
    all), then by ``row``, which must be unique. ``rows`` should be a stored table."""
    order = [F.col("score").desc(), F.col("key").asc_nulls_first(), F.col("row")]
    n = rows.count()
    runs = 1 + n // run_rows
    sorted_runs = scratch.store(
        rows.withColumn("run", F.pmod(F.xxhash64("row"), F.lit(runs)))
        .withColumn("place", F.row_number().over(Window.partitionBy("run").orderBy(*order))), "runs")

    # each run gives as many samples as there are runs; every runs-th of them is a splitter
    samples = sorted_runs.where(F.col("place") % max(1, n // runs**2) == 0)
    numbered = samples.withColumn("at", F.row_number().over(Window.orderBy(*order)))
    splitters = [sort_key(*r) for r in numbered.where((F.col("at") % runs == 0) & F.lit(runs > 1))
                 .orderBy("at").select("score", "key", "row").collect()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("score", "key", "row")))
            segment = [bisect_right(splitters, sort_key(*k)) for k in keys]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(segment, pa.int64())], names=[*batch.schema.names, "segment"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sorted_runs.schema)
    segments = scratch.store(sorted_runs.mapInArrow(cut, f"{fields}, segment long"), "segments")
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = segments.groupBy("segment").agg(F.count("*").alias("n")).select(
        "segment", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    merged = F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    return (segments.withColumn("merged", merged).join(F.broadcast(starts), "segment")
            .withColumn("rank", F.col("start") + F.col("merged"))
            .select(*rows.columns, "rank"))


def sort_key(score: int, key: int | None, row: int) -> tuple:
    return -score, key is not None, key or 0, row


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20,
             seed: int = 7, key: str = "doc_id", text: str = "text",
             run_rows: int = RUN_ROWS) -> DataFrame:
    """One row per document: ``key``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Words are runs of letters, digits and characters beyond ASCII, compared in lower case (A-Z).
    Features are all words and all pairs of consecutive words; ``weight`` is the floored mean of
    their buckets' gains (``bucket_gains``), 0 without any, and ``score`` adds the noise of the key.
    Of the documents with at least ``min_words`` words, ``percent`` percent, rounded down, are
    drawn: those of highest score, ties by smaller key. ``rank`` numbers them from 1 and is null
    for all others.

    Null texts count as empty. Keys are integers; a null key sorts first and gets the noise of an
    empty one. Repeated rows are documents of their own. Other columns are ignored.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    target = target.select(F.col(text).alias("text"))
    with Scratch(docs.sparkSession) as scratch:
        gains = scratch.store(bucket_gains(docs, target, "text"), "gains")
        buckets = docs.select("key", words_of("text").alias("words")).select(
            "key", F.size("words").alias("n_words"), feature_buckets(F.col("words")).alias("buckets"))
        total = F.aggregate("buckets", F.lit(0).cast("long"), lambda all_, b: all_ + F.get("gains", b))
        features = attach_row(buckets, gains).select(
            "key", "n_words", F.size("buckets").cast("long").alias("n_features"), total.alias("total"))
        mean = F.floor((F.col("total") - F.pmod("total", "n_features")) / F.col("n_features"))
        weight = F.when(F.col("n_features") > 0, mean).otherwise(0)
        scored = scratch.store(
            features.withColumn("weight", weight).drop("total")
            .withColumn("score", F.col("weight") + noise(F.col("key"), seed))
            .withColumn("row", F.monotonically_increasing_id()), "scored")
        large = F.col("n_words") >= min_words
        drawn = scored.where(large).count() * percent // 100
        ranked = with_ranks(scored.where(large), scratch, run_rows)
        rank = F.when(F.col("rank") <= drawn, F.col("rank"))
        columns = [F.col("key").alias(key), "n_features", "weight", "score"]
        return scratch.keep(ranked.select(*columns, rank.alias("rank")).unionByName(
            scored.where(~large).select(*columns, F.lit(None).cast("long").alias("rank"))))
