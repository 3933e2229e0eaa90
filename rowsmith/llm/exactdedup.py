"""Exact deduplication with keyed state on disk.

A stream of small rows (digest, key, content locator) runs through a keyed aggregation whose state
lies in RocksDB and never expires, so it can grow beyond memory. The state holds, for each digest,
the row that stays, where its content lies and how many rows had it. Only texts whose digest was
hit again are read a second time, to compare their full bytes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.bitmap import free_name, only_marked, without
from rowsmith.llm.scratch import Scratch
from rowsmith.runtime import settings

# State on disk, and each partition's store closed after its task: an open store takes memory and
# some megabytes of disk even if it holds little.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def with_locator(docs: DataFrame, scratch: Scratch, file: str = "file",
                 place: str = "place") -> DataFrame:
    """``docs`` with new columns ``file`` and ``place``, which name each row's file and its position there.
    Tables that do not come from files are written to one first."""
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = scratch.store(docs, "content")
    return docs.select("*", F.col("_metadata.file_path").alias(file),
                       F.col("_metadata.row_index").alias(place))


def keyed_state(spark: SparkSession, arrivals: DataFrame, folder: str, state: str) -> DataFrame:
    """Run the rows below ``folder`` through the state below ``state`` and return its content.

    A later call with the same ``state`` resumes there: files already seen are not counted again.
    """
    with settings(spark, STATE_SETTINGS):
        (spark.readStream.schema(arrivals.schema).parquet(folder)
         .groupBy("digest")
         .agg(F.max(F.struct("key", "file", "place")).alias("stays"), F.count("*").alias("rows"))
         .writeStream.outputMode("update").format("noop").trigger(availableNow=True)
         .option("checkpointLocation", state).start().awaitTermination())
    return spark.read.format("statestore").load(state).select(
        "key.digest", F.col("value.max").alias("stays"), F.col("value.count").alias("group_size"))


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``keep`` (the key of the row that stays),
    ``group_size``, ``kept``, ``digest``, and its locator (``file``, ``place``).

    Texts are equal if all their bytes are; a null text equals an empty one. Of equal texts, the
    row with the largest key stays, of equal keys the one last in its file. Null keys are smaller
    than all others. Different texts of equal digest are told apart. Other columns are ignored.
    """
    spark = docs.sparkSession
    with Scratch(spark) as scratch:
        content = with_locator(docs.select(
            F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")), scratch)
        content = content.withColumn("digest", digest(F.col("text")))
        arrivals = scratch.store(content.drop("text"), "arrivals")
        groups = scratch.store(
            keyed_state(spark, arrivals, scratch.folder("arrivals"), scratch.folder("state")),
            "groups")
        verdict = arrivals.join(groups, "digest")

        hits = groups.where("group_size > 1")
        if not hits.isEmpty():
            # the smallest and the largest text of a digest are the same if all are
            hit_texts = only_marked(content.select("digest", "text"), hits, ["digest"])
            unequal = scratch.store(
                hit_texts.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
                .where("low <> high").select("digest"), "unequal")
            if not unequal.isEmpty():
                mixed = content.join(unequal, "digest")
                by_text = mixed.groupBy("digest", "text").agg(
                    F.max(F.struct("key", "file", "place")).alias("stays"),
                    F.count("*").alias("group_size"))
                verdict = verdict.join(unequal, "digest", "left_anti").unionByName(
                    mixed.join(by_text, ["digest", "text"]).drop("text"))
        return scratch.keep(verdict.select(
            F.col("key").alias(key), F.col("stays.key").alias("keep"), "group_size",
            ((F.col("file") == F.col("stays.file")) & (F.col("place") == F.col("stays.place")))
            .alias("kept"), "digest", "file", "place"))


def drop_exact_duplicates(docs: DataFrame, scratch: Scratch, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    columns = docs.columns
    file, place = free_name(docs, "file"), free_name(docs, "place")
    docs = with_locator(docs, scratch, file, place)
    dropped = exact_duplicates(docs.select(key, text), key, text).where("not kept").select(
        F.col("file").alias(file), F.col("place").alias(place))
    return without(docs, dropped, [file, place]).select(columns)
