"""Readers for the text layouts the raw data is delivered in: web-server log files, ticket
CSV with or without a header, comma- or tab-separated clickstream exports, multi-line comment
CSV, headerless census files with a junk first line, fine schedules and centroid files.

Each reader returns the same columns as the corresponding Parquet table in ``tables``, so the
operators run on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..runtime import broadcast_if_small
from .tables import (
    CENSUS,
    CENSUS_COLUMNS,
    CLICK_EVENTS,
    COMMENT_TEST_LABELS,
    COMMENTS_TEST,
    COMMENTS_TRAIN,
    FINE_CODES,
    HEART_COLUMNS,
    PARKING_TICKETS,
    TICKET_COLUMNS,
)

def _ALL_STRINGS(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """``(log_file, line_no, line)`` from plain-text log files.

    Line numbers are exact and 1-based per file without reading any file in one task: lines are
    counted per input split, the counts of earlier splits of the same file are summed in a
    small table, and each line adds its position within its split.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("log_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("log_file", "_block").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("log_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    joined = raw.join(broadcast_if_small(blocks.drop("_n")), ["log_file", "_block"])
    return joined.select(
        "log_file",
        (F.col("_pos") - F.col("_first") + F.col("_before") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def _header_key(c: str):
    """Header text normalised for comparison: stripped, lower-case, spaces as underscores."""
    return F.regexp_replace(F.lower(F.btrim(F.col(c))), r"\s+", "_")


def read_tickets_csv(spark: SparkSession, path: str) -> DataFrame:
    """Ticket CSV files with or without a header (``Summons Number`` or ``summons_number``, any
    case). Columns are taken by position, header rows are dropped wherever they occur (each
    file may carry one), and short rows get nulls for their missing fields."""
    names = ["summons_number", *TICKET_COLUMNS]
    df = (
        spark.read.option("header", False)
        .option("mode", "PERMISSIVE")
        .option("quote", '"')
        .option("escape", '"')
        .schema(_ALL_STRINGS(names))
        .csv(path)
    )
    df = df.filter(
        F.col("summons_number").isNull() | (_header_key("summons_number") != "summons_number")
    )
    return df.select(
        F.btrim("summons_number").try_cast("bigint").alias("summons_number"), *TICKET_COLUMNS
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    header: bool = True,
    infer: bool = False,
    multiline: bool = False,
    comment: str | None = None,
    sep: str = ",",
) -> DataFrame:
    """General CSV scan: a declared schema, names from the header (all strings, or inferred at
    the cost of an extra pass), quoted text spanning lines, or a comment marker for junk lines.
    Files with multi-line records cannot be split, so each is read by one task."""
    reader = (
        spark.read.option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
    )
    if comment:
        reader = reader.option("comment", comment)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


def read_comments_csv(spark: SparkSession, path: str, labelled: bool = True) -> DataFrame:
    """Comment CSV with a header and quoted, multi-line text."""
    schema = COMMENTS_TRAIN if labelled else COMMENTS_TEST
    return read_csv(spark, path, schema=schema, multiline=True)


def read_comment_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, schema=COMMENT_TEST_LABELS)


def read_heart_csv(spark: SparkSession, path: str) -> DataFrame:
    """Heart-study CSV with a header; every field as text, ``NA`` kept for the cleaning step."""
    df = read_csv(spark, path, schema=_ALL_STRINGS(["patient_id", *HEART_COLUMNS]))
    return df.withColumn("patient_id", F.col("patient_id").try_cast("bigint"))


def read_census_csv(spark: SparkSession, path: str, comment: str | None = "|") -> DataFrame:
    """Headerless census file; a junk first line starting with ``comment`` is skipped. Records
    get a ``record_id`` from their position (unique, not consecutive)."""
    df = read_csv(spark, path, schema=_ALL_STRINGS(CENSUS_COLUMNS), header=False, comment=comment)
    return df.select(F.monotonically_increasing_id().alias("record_id"), *CENSUS_COLUMNS).select(
        *[F.col(f.name).cast(f.dataType) for f in CENSUS.fields]
    )


def _unquoted_count(value, sep: str):
    """Number of separators outside double-quoted runs."""
    bare = F.regexp_replace(value, r'"[^"]*"', "")
    return F.length(bare) - F.length(F.regexp_replace(bare, sep, ""))


def read_clickstream(spark: SparkSession, path: str, sep: str | None = None) -> DataFrame:
    """Clickstream export, tab-separated when its first line holds a tab, else comma-separated.

    Carriage returns are removed, header rows (first field ``event_id``) dropped, and rows with
    fewer than ten fields dropped; a row of ten with a blank last field is kept.
    """
    lines = spark.read.text(path).select(F.regexp_replace("value", "\r", "").alias("value"))
    if sep is None:
        first = lines.limit(1).collect()
        sep = "\t" if first and "\t" in first[0]["value"] else ","
    names = CLICK_EVENTS.fieldNames()
    parsed = lines.filter(_unquoted_count(F.col("value"), sep) >= len(names) - 1).select(
        F.from_csv("value", ", ".join(f"`{n}` STRING" for n in names), {"sep": sep}).alias("r")
    ).select("r.*")
    parsed = parsed.filter(F.btrim("event_id") != "event_id")
    return parsed.select(
        F.btrim("event_id").try_cast("bigint").alias("event_id"), *names[1:]
    )


def read_fine_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``code,label,fine`` schedule as text; ``tickets.load_fine_table`` validates."""
    return read_csv(spark, path, schema=FINE_CODES, header=False)


CENTROIDS = T.StructType(
    [T.StructField("cluster", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in ("recency", "frequency", "monetary")]
)


def read_centroids(spark: SparkSession, path: str) -> DataFrame:
    """``cluster,R,F,M`` rows; short or non-numeric rows are skipped."""
    df = read_csv(spark, path, schema=_ALL_STRINGS(["c", "r", "f", "m"]), header=False)
    typed = df.select(
        F.btrim("c").try_cast("int").alias("cluster"),
        *[F.btrim(a).try_cast("double").alias(b)
          for a, b in zip("rfm", ("recency", "frequency", "monetary"))],
    )
    return typed.dropna()
