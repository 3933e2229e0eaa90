"""Clickstream jobs: clean events, rebuild sessions, and report conversion.

Each ``(spark, tables_dir)`` function reads the raw ``click_events`` table from
``tables_dir``. The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import sessions as SS
from ..runtime import work_path_for
from ..sources.sinks import write_parquet
from ..sources.tables import CLICK_EVENTS, read_parquet, read_table

DF_RULES = SS.SessionRules.dataframe_rules()


def _raw(spark, tables_dir):
    return read_table(spark, tables_dir, "click_events")


def sessions_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions under the default rules (floored minutes, purchase-based conversion)."""
    return SS.sessionize(SS.typed_events(_raw(spark, tables_dir)))


def sessions_dataframe_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions under the alternative rules (fractional minutes, revenue-based conversion)."""
    return SS.sessionize(SS.typed_events(_raw(spark, tables_dir), DF_RULES), DF_RULES)


def clean_click_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, trimmed shop events, one per event id."""
    return SS.clean_click_events(_raw(spark, tables_dir))


def funnel_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct users at each funnel stage."""
    return SS.funnel_counts(SS.clean_click_events(_raw(spark, tables_dir)))


def write_sessions(spark: SparkSession, events_path: str, output_path: str) -> None:
    """Job: rebuild sessions from raw events at ``events_path`` and write one row per session
    to ``output_path`` (Parquet), replacing earlier output."""
    raw = read_parquet(spark, events_path, CLICK_EVENTS)
    write_parquet(SS.sessionize(SS.typed_events(raw)), output_path)


def sessionize_clickstream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session table, written and read back."""
    out = work_path_for(spark, "sessions", tables_dir)
    write_sessions(spark, f"{tables_dir}/click_events.parquet", out)
    return spark.read.parquet(out)


def session_metrics_dataframe_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions under the alternative rules, keyed by user and session number."""
    return sessions_dataframe_rules(spark, tables_dir).drop("session_id")


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall session statistics."""
    return SS.session_summary(sessions_default(spark, tables_dir))


def conversion_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion per device type (alternative rules)."""
    return SS.conversion_by(sessions_dataframe_rules(spark, tables_dir), "device_type")


def conversion_by_traffic_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion per traffic source (alternative rules)."""
    return SS.conversion_by(sessions_dataframe_rules(spark, tables_dir), "traffic_source")


def conversion_by_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion per duration bucket (alternative rules, fractional minutes)."""
    return SS.conversion_by_duration(sessions_dataframe_rules(spark, tables_dir))


def session_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten sessions by user and session number."""
    return SS.session_preview(sessions_default(spark, tables_dir))


def approx_session_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session minutes."""
    return SS.duration_quantiles(sessions_dataframe_rules(spark, tables_dir))


def session_funnel_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep sessions from each traffic source go: view, cart, purchase."""
    return SS.funnel_depth(sessions_default(spark, tables_dir), "traffic_source")


_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _events_sql(default_rules: bool) -> str:
    user = f"nullif(trim(user_id, {_WS}), '')"
    etype = f"nullif(trim(event_type, {_WS}), '')"
    if default_rules:
        etype = f"lower({etype})"
    else:
        user = f"coalesce({user}, '')"
    return f"""
raw AS (SELECT DISTINCT * FROM click_events),
ev AS (
  SELECT event_id, {user} AS user_id,
         CAST(try_strptime(trim(timestamp, {_WS}), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S',
              '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M']) AS TIMESTAMP) AS ts,
         {etype} AS event_type,
         nullif(trim(product_id, {_WS}), '') AS product_id,
         nullif(trim(category, {_WS}), '') AS category,
         CASE WHEN regexp_full_match(trim(price, {_WS}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              THEN CAST(trim(price, {_WS}) AS DOUBLE) ELSE 0.0 END AS price,
         nullif(trim(device_type, {_WS}), '') AS device_type,
         nullif(trim(traffic_source, {_WS}), '') AS traffic_source
  FROM raw
),
clean AS (SELECT * FROM ev WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR CAST(ts AS DATE) <> CAST(lag(ts) OVER w AS DATE)
                   OR date_diff('second', lag(ts) OVER w, ts) > 1800 THEN 1 ELSE 0 END AS new
  FROM clean WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
),
n AS (
  SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts, event_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_num
  FROM g
),
"""


_DEFAULT_SESSIONS = "WITH " + _events_sql(True) + """
sessions AS (
  SELECT printf('%s_R%03d', user_id, session_num) AS session_id, user_id,
         CAST(session_num AS INTEGER) AS session_num, min(ts) AS start_time, max(ts) AS end_time,
         CAST(floor(date_diff('second', min(ts), max(ts)) / 60) AS INTEGER) AS duration_minutes,
         count(*)::BIGINT AS event_count, coalesce(bool_or(event_type = 'purchase'), false) AS converted,
         coalesce(sum(CASE WHEN event_type = 'purchase' THEN price END), 0.0) AS total_revenue,
         first(device_type ORDER BY ts, event_id) AS device_type,
         first(traffic_source ORDER BY ts, event_id) AS traffic_source,
         coalesce(bool_or(event_type = 'view'), false) AS has_view,
         coalesce(bool_or(event_type IN ('cart', 'add_to_cart', 'addtocart')), false) AS has_cart,
         coalesce(bool_or(event_type = 'purchase'), false) AS has_purchase
  FROM n GROUP BY user_id, session_num
)
"""

_DF_SESSIONS = "WITH " + _events_sql(False) + """
sessions AS (
  SELECT user_id, CAST(session_num AS INTEGER) AS session_num, min(ts) AS start_time,
         max(ts) AS end_time, date_diff('second', min(ts), max(ts)) / 60.0 AS duration_minutes,
         count(*)::BIGINT AS event_count,
         coalesce(sum(CASE WHEN event_type = 'purchase' THEN price END), 0.0) > 0 AS converted,
         coalesce(sum(CASE WHEN event_type = 'purchase' THEN price END), 0.0) AS total_revenue,
         min(device_type) AS device_type, min(traffic_source) AS traffic_source,
         coalesce(bool_or(event_type = 'view'), false) AS has_view,
         coalesce(bool_or(event_type IN ('cart', 'add_to_cart', 'addtocart')), false) AS has_cart,
         coalesce(bool_or(event_type = 'purchase'), false) AS has_purchase
  FROM n GROUP BY user_id, session_num
)
"""

CLEAN_CLICK_EVENTS_SQL = "WITH " + _events_sql(True).rstrip().rstrip(",").rsplit("g AS (", 1)[0].rstrip().rstrip(",") + """
SELECT event_id, user_id, ts, event_type, product_id, category, price, device_type, traffic_source
FROM clean
"""
FUNNEL_EVENT_COUNTS_SQL = "WITH " + _events_sql(True) + """
staged AS (
  SELECT CASE WHEN event_type = 'view' THEN 'view'
              WHEN event_type IN ('cart', 'add_to_cart', 'addtocart') THEN 'cart'
              WHEN event_type = 'purchase' THEN 'purchase' ELSE 'other' END AS stage, user_id
  FROM clean
),
stages(stage) AS (VALUES ('view'), ('cart'), ('purchase'), ('other'))
SELECT s.stage, count(t.stage)::BIGINT AS events, count(DISTINCT t.user_id)::BIGINT AS users
FROM stages s LEFT JOIN staged t ON s.stage = t.stage GROUP BY s.stage
"""
SESSIONIZE_CLICKSTREAM_SQL = _DEFAULT_SESSIONS + "SELECT * FROM sessions"
SESSION_METRICS_DATAFRAME_RULES_SQL = _DF_SESSIONS + "SELECT * FROM sessions"
SESSION_SUMMARY_SQL = _DEFAULT_SESSIONS + """
SELECT count(*)::BIGINT AS sessions, avg(duration_minutes) AS avg_duration_minutes,
       avg(event_count) AS avg_events,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count_if(converted) / count(*) END AS conversion_pct,
       CASE WHEN count_if(converted) = 0 THEN NULL
            ELSE sum(CASE WHEN converted THEN total_revenue END) / count_if(converted) END AS avg_revenue_per_conversion
FROM sessions
"""
CONVERSION_BY_DEVICE_SQL = _DF_SESSIONS + """
SELECT device_type, count(*)::BIGINT AS sessions, count_if(converted)::BIGINT AS conversions,
       100.0 * count_if(converted) / count(*) AS conversion_pct
FROM sessions GROUP BY device_type
"""
CONVERSION_BY_TRAFFIC_SOURCE_SQL = _DF_SESSIONS + """
SELECT traffic_source, count(*)::BIGINT AS sessions, count_if(converted)::BIGINT AS conversions,
       100.0 * count_if(converted) / count(*) AS conversion_pct
FROM sessions GROUP BY traffic_source
"""
CONVERSION_BY_DURATION_SQL = _DF_SESSIONS + """
SELECT CASE WHEN duration_minutes <= 5 THEN '0-5 min' WHEN duration_minutes <= 15 THEN '5-15 min'
            WHEN duration_minutes <= 30 THEN '15-30 min' WHEN duration_minutes <= 60 THEN '30-60 min'
            ELSE '60+ min' END AS duration_bucket,
       count(*)::BIGINT AS sessions, count_if(converted)::BIGINT AS conversions,
       100.0 * count_if(converted) / count(*) AS conversion_pct
FROM sessions GROUP BY 1
"""
SESSION_PREVIEW_SQL = _DEFAULT_SESSIONS + """
SELECT session_id, user_id, session_num, start_time, duration_minutes, event_count, converted,
       total_revenue
FROM sessions ORDER BY user_id, session_num LIMIT 10
"""
SESSION_FUNNEL_BY_SOURCE_SQL = _DEFAULT_SESSIONS + """
SELECT traffic_source, count(*)::BIGINT AS sessions, count_if(has_view)::BIGINT AS with_view,
       count_if(has_cart)::BIGINT AS with_cart, count_if(has_purchase)::BIGINT AS with_purchase,
       CASE WHEN count_if(has_cart) = 0 THEN NULL
            ELSE 100.0 * count_if(has_cart AND has_purchase) / count_if(has_cart) END AS cart_to_purchase_pct
FROM sessions GROUP BY traffic_source
"""
