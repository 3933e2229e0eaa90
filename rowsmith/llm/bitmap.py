"""Filters that keep large rows where they lie while they are compared with a list of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of one page, and the most pages that are broadcast: 4 KB each, 16 MB in all.
PAGE_BITS = 32768
MAX_PAGES = 4096


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_mark(rows: DataFrame, keys: DataFrame, columns: list[str],
              output: str = "marked") -> DataFrame:
    """``rows`` with a new column ``output``, true for all rows whose ``columns`` are in ``keys``.

    The keys set bits of a bitmap of bounded size, which every task gets. Some other rows are
    marked too, more of them the fuller the bitmap is, so an exact comparison has to follow.
    """
    pages = min(MAX_PAGES, 1 + keys.count() // (PAGE_BITS // 16))
    bit = F.pmod(F.xxhash64(*columns), F.lit(pages * PAGE_BITS))
    bit_name, page_name, bits_name = (free_name(rows, name) for name in ("bit", "page", "bits"))
    bits = (keys.select(bit.alias("bit"))
            .groupBy(F.bitmap_bucket_number("bit").alias(page_name))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias(bits_name)))
    position = F.bitmap_bit_position(bit_name)
    byte = F.col(bits_name).substr((F.floor(position / 8) + 1).cast("int"), F.lit(1))
    in_byte = F.call_function(
        "shiftright", F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int"))
    marked = F.coalesce(in_byte.bitwiseAND(1) == 1, F.lit(False))
    return (rows.withColumn(bit_name, bit)
            .withColumn(page_name, F.bitmap_bucket_number(bit_name))
            .join(F.broadcast(bits), page_name, "left").withColumn(output, marked)
            .drop(bit_name, page_name, bits_name))


def only_marked(rows: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """The rows whose ``columns`` may be in ``keys``; none that is gets lost."""
    mark = free_name(rows, "marked")
    return with_mark(rows, keys, columns, mark).where(F.col(mark)).drop(mark)


def without(rows: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """The rows whose ``columns`` are not in ``keys``. Only marked rows move to be compared.

    A null equals nothing, so rows with a null in ``columns`` stay.
    """
    keys = keys.select(columns)
    mark = free_name(rows, "marked")
    marked = with_mark(rows, keys, columns, mark)
    return marked.where(~F.col(mark)).unionByName(
        marked.where(F.col(mark)).join(keys, columns, "left_anti")).drop(mark)
