"""Structured Streaming jobs that keep web-log scores, ticket hour counts and sessions current
while new files land in a folder.

Every job reads a landing folder with the file source, keeps its progress and state in
``checkpoint_dir`` so a restart neither loses nor double-counts input, and maintains its result
under ``output_dir`` through ``foreachBatch`` (see ``upsert``). With ``available_now`` a run
processes what has landed and stops, which is how a scheduled job drains a backlog; without it the
query keeps running.

A micro-batch takes up to ``BATCH_BYTES`` of files, as each has a fixed cost however little it
brings: a backlog of many small files is drained in few batches. ``files_per_batch`` limits their
number instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import sessions as SS
from ..operators import tickets as TK
from ..operators import weblogs as W
from ..runtime import settings
from ..sources.tables import ACCESS_LOG, CLICK_EVENTS, PARKING_TICKETS
from .upsert import KeyedChangeLog


BATCH_BYTES = 1 << 30

# State on disk, so that it can grow beyond memory, with one bound for the caches of all its stores.
# Its rows are not counted, as that would look up every key once more when it is written.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _source(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int | None):
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None \
        else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(landing_dir)


def _run(stream: DataFrame, checkpoint_dir: str, handler, mode: str, available_now: bool):
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(handler)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    with settings(stream.sparkSession, STATE_SETTINGS):
        query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# --- web-log client scores -----------------------------------------------------------------

SCORES_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.IntegerType()),
        T.StructField("ip", T.StringType()),
        T.StructField("requests", T.LongType()),
        T.StructField("errors", T.LongType()),
        T.StructField("sensitive", T.LongType()),
        T.StructField("score", T.LongType()),
    ]
)


def run_client_scores(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, output_dir: str,
    files_per_batch: int | None = None, available_now: bool = True,
):
    """Per-(hour, ip) suspicion scores over log lines landing in ``landing_dir``.

    A line delivered again (same log file and line number) is dropped however late it comes, so
    deduplication state keeps every line key.
    The running aggregate emits changed keys, which replace their rows.
    """
    raw = _source(spark, landing_dir, ACCESS_LOG, files_per_batch)
    parsed = W.parse_access_log(raw, dedupe=False).dropDuplicates(["log_file", "line_no"])
    scores = W.score_clients(W.flag_requests(parsed)).select(*SCORES_SCHEMA.fieldNames())
    log = KeyedChangeLog(output_dir, ["hour", "ip"])
    return _run(scores, checkpoint_dir, lambda df, bid: log.write(df, bid, SCORES_SCHEMA),
                "update", available_now)


def client_scores_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current per-(hour, ip) scores kept by ``run_client_scores``."""
    return KeyedChangeLog(output_dir, ["hour", "ip"]).current(spark, SCORES_SCHEMA)


# --- ticket hour counts --------------------------------------------------------------------

HOURLY_SCHEMA = T.StructType(
    [T.StructField("hour_of_day", T.IntegerType()), T.StructField("tickets", T.LongType())]
)


def run_ticket_hourly_counts(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, output_dir: str,
    files_per_batch: int | None = None, available_now: bool = True,
):
    """Tickets per hour of day over raw tickets landing in ``landing_dir``, each cleaned as
    it arrives (a stateless filter and projection) and counted in streaming state."""
    raw = _source(spark, landing_dir, PARKING_TICKETS, files_per_batch)
    counts = TK.hourly_counts(TK.clean_tickets(raw))
    log = KeyedChangeLog(output_dir, ["hour_of_day"])
    return _run(counts, checkpoint_dir, lambda df, bid: log.write(df, bid, HOURLY_SCHEMA),
                "update", available_now)


def ticket_hourly_counts_table(spark: SparkSession, output_dir: str) -> DataFrame:
    return KeyedChangeLog(output_dir, ["hour_of_day"]).current(spark, HOURLY_SCHEMA)


# --- sessions and conversion by device -----------------------------------------------------


def _partial_log(output_dir: str) -> KeyedChangeLog:
    return KeyedChangeLog(f"{output_dir}/partial_sessions", [])


def _partial_schema(spark: SparkSession, rules: SS.SessionRules) -> T.StructType:
    no_events = spark.createDataFrame([], CLICK_EVENTS)
    return SS.partial_sessions(SS.typed_events(no_events), rules).schema


def run_sessions(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, output_dir: str,
    rules: SS.SessionRules = SS.DEFAULT_RULES, files_per_batch: int | None = None,
    available_now: bool = True, bucket_minutes: int = 60,
):
    """Sessionise events landing in ``landing_dir``, in any order and however late.

    Deduplication state keeps the key of every event. Each batch builds partial sessions from its new
    events alone and adds them to the result, so its work does not grow with what came before.
    ``sessions_table`` stitches the partial sessions of all batches into whole sessions, so a late
    event may join, split off or renumber sessions.
    """
    events = SS.typed_events(_source(spark, landing_dir, CLICK_EVENTS, files_per_batch), rules)
    new = SS.bucketed_events(events, bucket_minutes).dropDuplicates([*SS.PARTIAL_KEYS, "event_id"])
    schema, log = _partial_schema(spark, rules), _partial_log(output_dir)
    return _run(new, checkpoint_dir, lambda df, bid: log.write(SS.cut_sessions(df, rules), bid, schema),
                "append", available_now)


def sessions_table(
    spark: SparkSession, output_dir: str, rules: SS.SessionRules = SS.DEFAULT_RULES
) -> DataFrame:
    """Current session table, stitched from the stored partial sessions exactly as the batch
    sessioniser does. ``rules`` are those that ``run_sessions`` was given."""
    partial = _partial_log(output_dir).current(spark, _partial_schema(spark, rules))
    return SS.stitch_sessions(partial, rules)


def conversion_by_device_table(
    spark: SparkSession, output_dir: str, rules: SS.SessionRules = SS.DEFAULT_RULES
) -> DataFrame:
    """Current sessions, conversions and conversion rate per device, from ``run_sessions``."""
    return SS.conversion_by(sessions_table(spark, output_dir, rules), "device_type")
