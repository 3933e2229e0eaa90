"""Session-level helpers: where jobs keep their state and how small sides are broadcast."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper bound on rows for a side that operators broadcast. Above it the join is left to
# the optimiser (sort-merge or shuffled hash), so a schedule that grows never blows up
# executor memory.
BROADCAST_ROW_LIMIT = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep resumable state (k-means rounds, streaming progress) and cut lineage under it,
    so it must be visible to every executor. Nothing here falls back to a machine-local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder for a job's own outputs."""
    return "/".join([checkpoint_root(spark), "rowsmith", *parts])


def work_path_for(spark: SparkSession, name: str, source: str) -> str:
    """A job folder below the shared checkpoint folder that is specific to the job's input
    location, so outputs of runs over different inputs never mix."""
    import hashlib

    key = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, name, key)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold within the ``with`` block."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the configured shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used by iterative jobs so that a lost executor recomputes from the checkpoint rather than
    from the start of the plan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``max_rows`` rows.

    The count runs on the small side only. Larger inputs are returned unchanged, and the join
    falls back to a shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row table (a grand total, a maximum) to every row of ``df``.

    The row is packed into one struct and read as an uncorrelated scalar subquery: Spark runs
    it once as its own small job and substitutes the value, so there is no join and nothing
    of ``df`` moves.
    """
    cols = one_row.columns
    packed = one_row.select(F.struct(*cols).alias("_row")).scalar()
    return df.withColumns({c: packed[c] for c in cols})


def spread(df: DataFrame, key: str, partitions: int = 32) -> DataFrame:
    """``df`` dealt over ``partitions`` partitions by ``key``, in its order.

    For tables that iterative training reads many times. Sampling while a model is trained depends
    on partitions and row order; with both fixed, the same seed gives the same model on any
    cluster. Choose more partitions for tables of over some hundred MB each.
    """
    return df.repartition(partitions, key).sortWithinPartitions(key)
