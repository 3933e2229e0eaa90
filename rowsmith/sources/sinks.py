"""Writers for job outputs. Every writer but ``append_new`` replaces earlier output at the same path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing earlier output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_new(df: DataFrame, path: str, keys: list[str], partition_by: str | None = None) -> None:
    """Add the rows of ``df`` whose ``keys`` the Parquet table at ``path`` does not hold yet.

    ``keys`` are unique within ``df`` and never null. With ``partition_by`` the table has a folder for
    each value, only folders of values that ``df`` holds are read, and large ones get several files.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        known = spark.read.schema(df.schema).parquet(path)
        if partition_by:
            first, last = df.agg(F.min(partition_by), F.max(partition_by)).first()
            known = known.where(F.col(partition_by).between(first, last))
        df = df.join(known.select(keys), keys, "left_anti")
    if partition_by:
        df = df.hint("rebalance", partition_by)
    writer = df.write.mode("append")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> None:
    """Write ``df`` as CSV or TSV text, replacing earlier output.

    Fields holding the separator, quotes or newlines are quoted, with quotes doubled; leading
    and trailing spaces are kept as they are.
    """
    (
        df.write.mode("overwrite")
        .option("sep", sep)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", header: bool = True
) -> DataFrame:
    """Read text written by ``write_delimited`` back with a declared schema."""
    return (
        spark.read.option("sep", sep)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .schema(schema)
        .csv(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def save_model(model, path: str) -> None:
    """Save a fitted ML pipeline, replacing an earlier one."""
    model.write().overwrite().save(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small driver-side file (a few model-sized rows) through the Hadoop file
    system: written to a temporary name, then renamed into place, so readers see the whole
    file or none of it."""
    hpath, fs = _fs(spark, path)
    tmp, _ = _fs(spark, path + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(hpath):
        fs.delete(hpath, False)
    fs.rename(tmp, hpath)


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small file written by ``write_small_text``; None when absent."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]
