"""Ready-made runs of the text operators over a folder of tables.

Each function takes ``(spark, tables_dir)``, reads the whole table it needs and returns one row per
document, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm import (
    bpe, contexttree, decontaminate, exactdedup, nearvectors, ngramjoin, resample, secrets,
    substrings, toxicity, unigram)
from rowsmith.llm.scratch import Scratch
from rowsmith.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with identical texts, and which of them stays."""
    docs = read_table(spark, tables_dir, "documents")
    return exactdedup.exact_duplicates(docs).select(
        "doc_id", F.col("keep").alias("keep_id"), "group_size", "kept",
        F.lower(F.hex("digest")).alias("text_sha256"))


def byte_pair_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tokens = bpe.decode(bpe.encode(docs, ranks).drop("text"), ranks)
    return tokens.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credential-like spans of every document, and whether each looks live or copied. A document
    counts as a repository of its own, and its source as the owner."""
    docs = read_table(spark, tables_dir, "documents")
    found = secrets.find_secrets(docs, "doc_id", F.col("doc_id"), F.col("source"))
    base = F.filter("spans", lambda s: s["kind"] != "owned")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"),
        number("hex").alias("n_hex"), F.sha2(joined(base), 256).alias("base_sha256"),
        joined("spans").alias("spans"), F.array_join("verdicts", ",").alias("verdicts"))


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, tokens and log-probability of every document under a unigram vocabulary, whose
    probabilities are estimated from all documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = unigram.read_pieces(tokenizer_file("piece_bpe_32k.model"))
    return unigram.count_tokens(docs, unigram.fit_vocabulary(docs, pieces))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie inside ten-word passages of benchmark items."""
    found = decontaminate.find_contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    listed = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", F.size("hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(listed, 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"))


TOXIC_FROM = 0.7  # score from which a text is called toxic


def fold(key: str, folds: int):
    """The fold of a row: CRC-32 of its key as text, modulo the number of folds."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A model that has not seen the labels of fold 1 of 3."""
    return toxicity.fit(docs, labels.select("doc_id", "toxic").where(fold("doc_id", 3) != 1))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; the labels of a third of them are held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that stand earlier in the corpus."""
    with Scratch(spark) as scratch:
        left = substrings.remove_repeated_passages(
            read_table(spark, tables_dir, "documents"), scratch)
        return scratch.keep(left.select(
            "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by links between sets of three-word shingles, nine tenths alike."""
    groups = ngramjoin.similar_groups(read_table(spark, tables_dir, "documents"), n=3, percent=90)
    return groups.select("doc_id", F.col("n_grams").alias("n_shingles"),
                         F.col("component").alias("component_id"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under context trees that learn from four fifths of them."""
    with Scratch(spark) as scratch:
        scores = contexttree.score_texts(
            read_table(spark, tables_dir, "documents"), fold("doc_id", 5) != 1, scratch)
        return scratch.keep(scores.select(
            "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
            "base_score", "score"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of one label grouped by links of cosine 0.98 or more, and which one of each group
    stays."""
    groups = nearvectors.similar_vectors(read_table(spark, tables_dir, "embeddings"), cosine=0.98)
    return groups.select("vec_id", F.col("links").alias("n_links"),
                         F.col("component").alias("component_id"),
                         F.coalesce(F.col("vec_id") == F.col("component"), F.lit(True)).alias("kept"))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the longer documents, drawn towards the words of the benchmark, with ranks."""
    return resample.resample(read_table(spark, tables_dir, "documents"),
                             read_table(spark, tables_dir, "benchmark"), percent=25, seed=7)
