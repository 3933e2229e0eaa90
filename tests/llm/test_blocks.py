"""Documents packed into blocks."""

from __future__ import annotations

from rowsmith.llm.blocks import pack, unpack
from rowsmith.llm.scratch import Scratch
from rowsmith.llm.text import BATCH_SETTING
from rowsmith.runtime import settings


def test_small_batches_share_a_block(spark):
    docs = spark.range(50, numPartitions=1).selectExpr("id", "repeat('word ', 100) AS text")
    with settings(spark, {BATCH_SETTING: "2000"}), Scratch(spark) as scratch:
        blocks = pack(docs, scratch, max_bytes=1 << 20).toArrow()
    assert blocks.num_rows == 1
    assert unpack(blocks.column("content")[0]).column("id").to_pylist() == list(range(50))
