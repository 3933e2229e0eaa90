"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on every document that the stage before it
kept. ``tables_dir`` holds the tables ``labels`` (toxicity labels to learn from) and ``benchmark``
(test items that must not be trained on).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm import bpe, decontaminate, exactdedup, ngramjoin, toxicity
from rowsmith.llm.bitmap import free_name, without
from rowsmith.llm.queries import TOXIC_FROM, tokenizer_file, toxicity_model
from rowsmith.llm.scratch import Scratch
from rowsmith.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents below the toxicity score that rejects."""
    model = toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    toxic = free_name(docs, "toxicity")
    return toxicity.score(docs, model, output=toxic).where(
        F.col(toxic) < TOXIC_FROM).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every text."""
    with Scratch(spark) as scratch:
        return exactdedup.drop_exact_duplicates(docs, scratch)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document of smallest doc_id of each group that links of 80 % common five-word shingles
    connect. Rows that share a doc_id stay or go together, and those without one stay."""
    groups = ngramjoin.similar_groups(docs, n=5, percent=80)
    return without(docs, groups.where("component <> doc_id").select("doc_id").distinct(), ["doc_id"])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any ten-word passage of a benchmark item. Shorter items have none, so they
    reject nothing. Rows that share a doc_id stay or go together, and those without one stay."""
    words = F.regexp_count("text", F.lit(r"[A-Za-z0-9\x{80}-\x{10FFFF}]+"))
    items = read_table(spark, tables_dir, "benchmark").where(words >= 10)
    found = decontaminate.find_contamination(docs, items, size=10)
    return without(docs, found.where(F.size("hit") > 0).select("doc_id").distinct(), ["doc_id"])


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document in place of its text, and whether they decode to it: ``token_ids``
    and ``exact``, with underscores before them if ``docs`` has such columns already."""
    ids, exact = free_name(docs, "token_ids"), free_name(docs, "exact")
    return bpe.encode(docs, tokenizer_file("byte_bpe_50k.tiktoken"), ids=ids, exact=exact).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    with Scratch(spark) as scratch:
        for number, (_, stage) in enumerate(STAGES):
            docs = scratch.store(stage(spark, docs, tables_dir), f"stage{number}")
        return scratch.keep(docs)
