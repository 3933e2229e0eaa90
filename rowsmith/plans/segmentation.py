"""Segmentation jobs: RFM features per customer, seeded and library k-means, segment
profiles and conversion per segment.

Each ``(spark, tables_dir)`` function reads the raw ``click_events`` table from
``tables_dir`` and rebuilds the sessions it needs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import segmentation as SG
from ..operators import sessions as SS
from ..runtime import broadcast_if_small, cut_lineage, work_path_for
from ..sources.sinks import write_parquet
from ..sources.tables import read_table
from .sessions import (
    _DEFAULT_SESSIONS, _DF_SESSIONS, DF_RULES, sessions_dataframe_rules, sessions_default)


def _latest(spark, tables_dir, rules=SS.DEFAULT_RULES) -> DataFrame:
    """The latest session end, which is the latest usable event."""
    return SS.typed_events(read_table(spark, tables_dir, "click_events"), rules).agg(F.max("ts"))


def _points(spark, tables_dir):
    return SG.rfm_features(sessions_default(spark, tables_dir), _latest(spark, tables_dir))


@contextmanager
def _cached(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` cached while several jobs read it: the fingerprint, every round, the assignment."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _computed(report: DataFrame) -> DataFrame:
    """A report of a few rows (one per cluster and device at most), computed now."""
    return report.sparkSession.createDataFrame(report.collect(), report.schema)


def rfm_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled recency, frequency and monetary value per customer."""
    return _points(spark, tables_dir)


def rfm_features_converted_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alternative RFM: calendar-day recency and money from converted sessions, unrounded."""
    return SG.rfm_features_converted_only(
        sessions_dataframe_rules(spark, tables_dir), _latest(spark, tables_dir, DF_RULES))


def assign_nearest_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest seed centroid of every customer."""
    return SG.assign_nearest(_points(spark, tables_dir)).select("user_id", "cluster", "distance")


def kmeans_single_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One k-means update from the seed centroids."""
    return SG.kmeans_step(_points(spark, tables_dir))


def run_seeded_kmeans(spark: SparkSession, points: DataFrame, state_root: str) -> SG.SeededRun:
    """Seeded k-means whose round state lives under ``state_root``, in a folder named by a
    fingerprint of the points, so a rerun on the same points resumes and a run on other
    points starts fresh."""
    # Exact and independent of row order: a count and the XOR of per-row hashes.
    fp = points.agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("user_id", *SG.FEATURES))
    ).first()
    key = hashlib.sha1(repr(tuple(fp)).encode()).hexdigest()[:16]
    return SG.kmeans_seeded(points, f"{state_root}/{key}", materialise=False)


def write_seeded_segments(
    spark: SparkSession, events_path_dir: str, state_root: str, output_path: str
) -> DataFrame:
    """Job: RFM points from the events in ``events_path_dir``, seeded k-means with per-round
    state under ``state_root``, and the labelled assignment written to ``output_path``."""
    with _cached(_points(spark, events_path_dir)) as points:
        run = run_seeded_kmeans(spark, points, state_root)
        assigned = SG.assign_nearest(points, run.centroids)
        labelled = SG.label_points(assigned, SG.segment_profiles(assigned))
        write_parquet(labelled.select("user_id", *SG.FEATURES, "cluster", "segment"), output_path)
    return spark.read.parquet(output_path)


def kmeans_seeded_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with their seeded k-means cluster and marketing segment."""
    return write_seeded_segments(
        spark,
        tables_dir,
        work_path_for(spark, "kmeans_seeded", tables_dir),
        work_path_for(spark, "segments", tables_dir),
    )


def kmeans_seeded_convergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroids, sizes and movement of every round of the seeded run."""
    with _cached(_points(spark, tables_dir)) as points:
        run = run_seeded_kmeans(spark, points, work_path_for(spark, "kmeans_seeded", tables_dir))
    return SG.convergence_table(run)


def segment_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, share, mean RFM, rank and segment of every final cluster."""
    with _cached(_points(spark, tables_dir)) as points:
        run = run_seeded_kmeans(spark, points, work_path_for(spark, "kmeans_seeded", tables_dir))
        return _computed(SG.segment_profiles(SG.assign_nearest(points, run.centroids)))


def segment_conversion_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion per (segment, device type) over all sessions."""
    with (_cached(sessions_default(spark, tables_dir)) as sessions,
          _cached(SG.rfm_features(sessions)) as points):
        run = run_seeded_kmeans(spark, points, work_path_for(spark, "kmeans_seeded", tables_dir))
        assigned = SG.assign_nearest(points, run.centroids)
        labels = SG.label_points(assigned, SG.segment_profiles(assigned)).select("user_id", "segment")
        # One row per user: broadcast when its size is checked to be small, so a user with a large
        # share of sessions is not funnelled into one join task; otherwise a shuffle join, where
        # adaptive execution splits a skewed partition.
        joined = sessions.join(broadcast_if_small(labels), "user_id", "inner")
        return _computed(SS.conversion_by(joined, "segment", "device_type"))


def segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers moved from which marketing segment to which, month by month. The clusters
    are those of all sessions; each month compares the customers' state at its end with them."""
    with (_cached(sessions_default(spark, tables_dir)) as sessions,
          _cached(SG.rfm_features(sessions)) as points):
        run = run_seeded_kmeans(spark, points, work_path_for(spark, "kmeans_seeded", tables_dir))
        profiles = SG.segment_profiles(SG.assign_nearest(points, run.centroids)).collect()
        segments = {r["cluster"]: r["segment"] for r in profiles}
        if not segments:  # no sessions at all: every cluster will do
            segments = {c[0]: "" for c in run.centroids}
        return _computed(SG.segment_moves(SG.monthly_features(sessions), run.centroids, segments))


def kmeans_library_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four k-means clusters of RFM points with Spark ML's initialisation (seed 42)."""
    # Stored once for training and assignment, in the partitions that the initialisation depends on.
    return SG.kmeans_library(cut_lineage(_points(spark, tables_dir)))


def kmeans_library_convergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounds run, cluster sizes and final centres of the library k-means run."""
    with _cached(_points(spark, tables_dir)) as points:
        model, _ = SG.fit_kmeans_library(points)
        return SG.library_convergence_report(spark, model)


_SEEDS = "seeds(cluster, sr, sf, sm) AS (VALUES " + ", ".join(
    f"({c}, {r}::DOUBLE, {f}::DOUBLE, {m}::DOUBLE)" for c, r, f, m in SG.SEED_CENTROIDS
) + ")"

_RFM = _DEFAULT_SESSIONS + """,
per_user AS (
  SELECT user_id, max(end_time) AS last_end, count(*) AS n, coalesce(sum(total_revenue), 0) AS rev
  FROM sessions GROUP BY user_id
),
rfm AS (
  SELECT user_id,
    round(least(date_diff('second', last_end, (SELECT max(last_end) FROM per_user) + INTERVAL 1 DAY) / 86400.0 / 90.0, 1.0), 6) AS recency,
    round(least(n / 50.0, 1.0), 6) AS frequency,
    round(least(rev / 5000.0, 1.0), 6) AS monetary
  FROM per_user
),
""" + _SEEDS + """,
dist AS (
  SELECT user_id, cluster,
         sqrt(pow(recency - sr, 2) + pow(frequency - sf, 2) + pow(monetary - sm, 2)) AS distance,
         recency, frequency, monetary
  FROM rfm, seeds
),
assigned AS (
  SELECT user_id, arg_min(cluster, (distance, cluster)) AS cluster, min(distance) AS distance,
         any_value(recency) AS recency, any_value(frequency) AS frequency, any_value(monetary) AS monetary
  FROM dist GROUP BY user_id
)
"""

RFM_FEATURES_SQL = _RFM + "SELECT user_id, recency, frequency, monetary FROM rfm"
RFM_FEATURES_CONVERTED_ONLY_SQL = _DF_SESSIONS + """,
per_user AS (
  SELECT user_id, CAST(max(end_time) AS DATE) AS last_day, count(*) AS n,
         coalesce(sum(CASE WHEN converted THEN total_revenue END), 0) AS rev
  FROM sessions GROUP BY user_id
)
SELECT user_id,
       least(date_diff('day', last_day, (SELECT max(last_day) FROM per_user)) / 90.0, 1.0) AS recency,
       least(n / 50.0, 1.0) AS frequency, least(rev / 5000.0, 1.0) AS monetary
FROM per_user
"""
ASSIGN_NEAREST_SEED_SQL = _RFM + "SELECT user_id, CAST(cluster AS INTEGER) AS cluster, distance FROM assigned"
KMEANS_SINGLE_STEP_SQL = _RFM + """
SELECT CAST(s.cluster AS INTEGER) AS cluster, count(a.user_id)::BIGINT AS users,
       coalesce(round(avg(a.recency), 6), any_value(s.sr)) AS recency,
       coalesce(round(avg(a.frequency), 6), any_value(s.sf)) AS frequency,
       coalesce(round(avg(a.monetary), 6), any_value(s.sm)) AS monetary
FROM seeds s LEFT JOIN assigned a ON a.cluster = s.cluster GROUP BY s.cluster
"""

# The seeded run unrolled as a recursive statement: each step assigns every point to the
# nearest centroid of the previous round and moves centroids to their members' rounded means.
_SEEDED = "WITH RECURSIVE " + _RFM[len("WITH "):] + """,
it(round, cluster, r, f, m, users, movement, max_move) AS (
  SELECT 0, cluster, sr, sf, sm, 0::BIGINT, 0.0::DOUBLE, NULL::DOUBLE FROM seeds
  UNION ALL
  SELECT round, cluster, r, f, m, users, movement, max(movement) OVER () FROM (
    SELECT any_value(x.round) + 1 AS round, x.cluster,
           coalesce(round(avg(x.recency) FILTER (WHERE x.nearest = x.cluster), 6), any_value(x.r)) AS r,
           coalesce(round(avg(x.frequency) FILTER (WHERE x.nearest = x.cluster), 6), any_value(x.f)) AS f,
           coalesce(round(avg(x.monetary) FILTER (WHERE x.nearest = x.cluster), 6), any_value(x.m)) AS m,
           count(*) FILTER (WHERE x.nearest = x.cluster) AS users,
           any_value(x.r) AS r0, any_value(x.f) AS f0, any_value(x.m) AS m0
    FROM (
      SELECT k.round, k.cluster, k.r, k.f, k.m, p.recency, p.frequency, p.monetary,
             arg_min(k.cluster, (sqrt(pow(p.recency - k.r, 2) + pow(p.frequency - k.f, 2)
                                      + pow(p.monetary - k.m, 2)), k.cluster))
               OVER (PARTITION BY p.user_id) AS nearest
      FROM it k, rfm p
      WHERE k.round < 15 AND (k.round = 0 OR k.max_move >= 0.001)
    ) x
    GROUP BY x.cluster
  ) q, LATERAL (SELECT sqrt(pow(q.r - q.r0, 2) + pow(q.f - q.f0, 2) + pow(q.m - q.m0, 2)) AS movement)
),
final_centroids AS (SELECT * FROM it WHERE round = (SELECT max(round) FROM it)),
final_assigned AS (
  SELECT p.user_id, any_value(p.recency) AS recency, any_value(p.frequency) AS frequency,
         any_value(p.monetary) AS monetary,
         arg_min(c.cluster, (sqrt(pow(p.recency - c.r, 2) + pow(p.frequency - c.f, 2)
                                  + pow(p.monetary - c.m, 2)), c.cluster)) AS cluster
  FROM rfm p, final_centroids c GROUP BY p.user_id
),
profiles AS (
  SELECT cluster, users, pct_users, avg_recency, avg_frequency, avg_monetary, rank,
         CASE least(rank, 4) WHEN 1 THEN 'Champions' WHEN 2 THEN 'Potential Loyalists'
              WHEN 3 THEN 'At Risk' ELSE 'New/Casual' END AS segment,
         CASE least(rank, 4) WHEN 1 THEN 'VIP programs, loyalty rewards'
              WHEN 2 THEN 'Personalized recommendations, upgrade incentives'
              WHEN 3 THEN 'Win-back campaigns, special offers'
              ELSE 'Welcome series, educational content' END AS strategy
  FROM (
    SELECT CAST(cluster AS INTEGER) AS cluster, count(*)::BIGINT AS users,
           100.0 * count(*) / (SELECT count(*) FROM final_assigned) AS pct_users,
           avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
           avg(monetary) AS avg_monetary,
           CAST(row_number() OVER (ORDER BY avg(frequency) + avg(monetary) - avg(recency) DESC,
                                   cluster ASC) AS INTEGER) AS rank
    FROM final_assigned GROUP BY cluster
  )
)
"""

KMEANS_SEEDED_CONVERGENCE_SQL = _SEEDED + """
SELECT CAST(round AS INTEGER) AS round, CAST(cluster AS INTEGER) AS cluster, users::BIGINT AS users,
       r AS recency, f AS frequency, m AS monetary, movement
FROM it WHERE round > 0
"""
KMEANS_SEEDED_SEGMENTS_SQL = _SEEDED + """
SELECT a.user_id, a.recency, a.frequency, a.monetary, CAST(a.cluster AS INTEGER) AS cluster, p.segment
FROM final_assigned a JOIN profiles p ON CAST(a.cluster AS INTEGER) = p.cluster
"""
SEGMENT_PROFILES_SQL = _SEEDED + "SELECT * FROM profiles"
SEGMENT_CONVERSION_BY_DEVICE_SQL = _SEEDED + """
SELECT p.segment, s.device_type, count(*)::BIGINT AS sessions,
       count_if(s.converted)::BIGINT AS conversions,
       100.0 * count_if(s.converted) / count(*) AS conversion_pct
FROM sessions s JOIN final_assigned a ON s.user_id = a.user_id
JOIN profiles p ON CAST(a.cluster AS INTEGER) = p.cluster
GROUP BY p.segment, s.device_type
"""

SEGMENT_MIGRATION_SQL = _SEEDED + """,
months AS (SELECT DISTINCT date_trunc('month', end_time)::DATE AS month FROM sessions),
state AS (
  SELECT m.month, s.user_id, max(end_time) AS last_end, count(*) AS n, sum(total_revenue) AS rev,
         max(max(end_time)) OVER (PARTITION BY m.month) AS latest
  FROM months m JOIN sessions s ON s.end_time < m.month + INTERVAL 1 MONTH
  GROUP BY m.month, s.user_id
),
monthly AS (
  SELECT month, user_id,
    round(least(date_diff('second', last_end, latest + INTERVAL 1 DAY) / 86400.0 / 90.0, 1.0), 6) AS recency,
    round(least(n / 50.0, 1.0), 6) AS frequency, round(least(rev / 5000.0, 1.0), 6) AS monetary
  FROM state
),
placed AS (
  SELECT month, user_id, arg_min(segment, (sqrt(pow(recency - c.r, 2) + pow(frequency - c.f, 2)
                                                + pow(monetary - c.m, 2)), c.cluster)) AS segment
  FROM monthly, final_centroids c JOIN profiles p ON p.cluster = CAST(c.cluster AS INTEGER)
  GROUP BY month, user_id
)
SELECT month, from_segment, to_segment, count(*)::BIGINT AS users
FROM (SELECT month, segment AS to_segment,
             lag(segment) OVER (PARTITION BY user_id ORDER BY month) AS from_segment FROM placed)
GROUP BY month, from_segment, to_segment
"""
