"""Intermediate tables of one run, kept in the shared checkpoint folder and removed afterwards."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rowsmith.runtime import cut_lineage, work_path

LARGE_ROWS = {"parquet.block.row.count.limit": "1"}


class Scratch:
    """A new folder below ``spark.checkpoint.dir`` that lives as long as the ``with`` block.

    Tables written with :meth:`store` survive the loss of executors, as every executor can read
    them again. :meth:`keep` materialises the final result outside the folder, so that the
    intermediate tables can go when the block ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.name = uuid.uuid4().hex
        self.path = work_path(spark, "scratch", self.name)
        self.tables: list[str] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc) -> None:
        for table in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        fs.delete(hadoop_path, True)

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}"

    def store(self, df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
        """Write ``df`` as Parquet and read it back, which also fixes its rows.

        Spark writes and reads the rows of a row group together. With ``large_rows``, for rows of
        megabytes, each is a row group of its own, so that a task holds one at a time.
        """
        df.write.options(**(LARGE_ROWS if large_rows else {})).parquet(self.folder(name))
        return self.spark.read.schema(df.schema).parquet(self.folder(name))

    def store_bucketed(self, df: DataFrame, name: str, column: str) -> DataFrame:
        """Like :meth:`store` for large rows, laid out so that joins on ``column`` leave these rows
        in place."""
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        table = f"scratch_{self.name}_{name}"
        self.tables.append(table)
        (df.write.format("parquet").options(**LARGE_ROWS).bucketBy(buckets, column).sortBy(column)
         .option("path", self.folder(name)).saveAsTable(table))
        return self.spark.table(table)

    def keep(self, df: DataFrame) -> DataFrame:
        """The rows of ``df``, independent of this folder."""
        return cut_lineage(df)
