"""Joins that stay balanced when one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.bitmap import free_name

# Fewer groups than this can hold more than one in as many rows, so these may go to every task.
LARGE_GROUPS = 10_000


def join_groups(rows: DataFrame, groups: DataFrame, on: list[str], size: str,
                how: str = "inner") -> DataFrame:
    """``rows`` with the columns of their group; ``size`` is the number of rows of each group.

    ``groups`` has one row per value of ``on``. The few large groups are broadcast, so their rows
    stay where they are. All others move to their group, and none of them fills a task. Both
    tables are read several times and should be stored ones. ``how`` is ``inner`` or ``left``.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) > total // LARGE_GROUPS
    mark = free_name(rows, "large")
    marked = rows.join(
        F.broadcast(groups.where(large).select(*on, F.lit(True).alias(mark))), on, "left")
    return (marked.where(F.col(mark)).drop(mark)
            .join(F.broadcast(groups.where(large)), on)
            .unionByName(marked.where(F.col(mark).isNull()).drop(mark)
                         .join(groups.where(~large), on, how)))
