"""Streaming jobs over a folder of tables: each consumes one table as a stream until nothing is
left, and returns the result that it keeps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators.sessions import SessionRules
from ..runtime import work_path
from ..streaming import jobs


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    """New checkpoint and output folders of one run, below the shared checkpoint folder."""
    run = work_path(spark, "streams", name, uuid.uuid4().hex)
    return f"{run}/checkpoint", f"{run}/output"


def _table(tables_dir: str, name: str) -> str:
    """A table as a stream's source: the file source takes a single file only from a pattern."""
    return f"{tables_dir}/{{{name}.parquet}}"


def streaming_client_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspicion scores per (hour of day, client), kept current as log lines arrive."""
    checkpoint, output = _folders(spark, "client_scores")
    jobs.run_client_scores(spark, _table(tables_dir, "access_log"), checkpoint, output)
    return jobs.client_scores_table(spark, output)


def streaming_ticket_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets per hour of day, kept current as tickets arrive."""
    checkpoint, output = _folders(spark, "ticket_hours")
    jobs.run_ticket_hourly_counts(
        spark, _table(tables_dir, "parking_tickets"), checkpoint, output)
    return jobs.ticket_hourly_counts_table(spark, output)


def streaming_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, revised as events arrive in any order and however late."""
    checkpoint, output = _folders(spark, "sessions")
    jobs.run_sessions(spark, _table(tables_dir, "click_events"), checkpoint, output)
    return jobs.sessions_table(spark, output)


def streaming_conversion_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion per device type (alternative rules), kept current as events arrive."""
    checkpoint, output = _folders(spark, "device_conversion")
    rules = SessionRules.dataframe_rules()
    jobs.run_sessions(spark, _table(tables_dir, "click_events"), checkpoint, output, rules)
    return jobs.conversion_by_device_table(spark, output, rules)
