"""Result tables that Structured Streaming jobs keep current through ``foreachBatch``.

Micro-batch ``n`` writes its rows to ``<path>/batch_id=<n>``, replacing that folder, so a
batch that Spark re-runs after a restart overwrites its own earlier attempt instead of adding
to it. Readers merge on read: the current table holds, for every key group, the rows of the
latest batch that wrote that group. Tables without keys hold the rows of all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.sinks import path_exists

BATCH = "batch_id"


class KeyedChangeLog:
    """Upsert table: each batch replaces the rows of the key groups it writes.

    Every ``compact_every`` batches the merged table is written as a snapshot under
    ``_base/upto=<n>``; readers take the newest snapshot plus the batch folders after it, which
    the file index prunes by ``batch_id``, so reads do not grow with the length of the stream.
    Folders starting with ``_`` are invisible to the batch-folder scan. Without keys the table grows
    with the stream, so it is written again only after twice as many batches as the last time.
    """

    def __init__(self, path: str, keys: list[str], compact_every: int = 50):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every

    def write(self, rows: DataFrame, batch_id: int, schema: T.StructType | None = None) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")
        if schema is not None and self._snapshot_due(batch_id):
            self.compact(rows.sparkSession, schema, batch_id)

    def _snapshot_due(self, batch_id: int) -> bool:
        if not self.compact_every or batch_id <= 0 or batch_id % self.compact_every:
            return False
        return bool(self.keys) or (batch_id // self.compact_every).bit_count() == 1

    def _snapshots(self, spark: SparkSession) -> list[int]:
        base = f"{self.path}/_base"
        if not path_exists(spark, base):
            return []
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(base)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        out = []
        for st in fs.listStatus(hpath):
            name = st.getPath().getName()
            if name.startswith("upto=") and path_exists(spark, f"{base}/{name}/_SUCCESS"):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def current(self, spark: SparkSession, schema: T.StructType, upto: int | None = None):
        """Rows of the newest version of every key group (optionally as of batch ``upto``)."""
        full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
        names = [f.name for f in schema.fields]
        snaps = [n for n in self._snapshots(spark) if upto is None or n <= upto]
        parts = []
        start = -1
        if snaps:
            start = snaps[-1]
            snap = spark.read.schema(schema).parquet(f"{self.path}/_base/upto={start}")
            parts.append(snap.withColumn(BATCH, F.lit(start).cast("long")))
        if path_exists(spark, self.path):
            log = spark.read.schema(full).parquet(self.path).filter(F.col(BATCH) > start)
            if upto is not None:
                log = log.filter(F.col(BATCH) <= upto)
            parts.append(log.select(*names, BATCH))
        if not parts:
            return spark.createDataFrame([], schema)
        merged = parts[0]
        for p in parts[1:]:
            merged = merged.unionByName(p)
        if not self.keys:
            return merged.select(*names)
        newest = F.max(BATCH).over(Window.partitionBy(*self.keys))
        return merged.withColumn("_newest", newest).filter(
            F.col(BATCH) == F.col("_newest")
        ).select(*names)

    def compact(self, spark: SparkSession, schema: T.StructType, upto: int) -> None:
        """Write the merged table as of batch ``upto`` as a snapshot (replacing one of the same
        number, so a re-run batch compacts idempotently)."""
        snap = self.current(spark, schema, upto)
        snap.write.mode("overwrite").parquet(f"{self.path}/_base/upto={upto}")
