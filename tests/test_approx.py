"""Approximate queries against exact computations, within the bounds they promise."""

from __future__ import annotations

from pyspark.sql import functions as F

from rowsmith.operators import sessions as SS
from rowsmith.operators import tickets as TK
from rowsmith.operators import weblogs as W
from rowsmith.plans import comments, sessions, tickets, weblogs
from rowsmith.sources.tables import read_table


def test_distinct_clients_per_hour(spark, sf_dir):
    parsed = W.parse_access_log(read_table(spark, sf_dir, "access_log"))
    exact = {r[0]: r[1] for r in parsed.groupBy("hour").agg(F.countDistinct("ip")).collect()}
    approx = {r[0]: r[1] for r in weblogs.approx_distinct_clients_per_hour(spark, sf_dir).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_distinct_vehicles_per_street(spark, sf_dir):
    clean = TK.vehicle_keys(TK.clean_tickets(read_table(spark, sf_dir, "parking_tickets")))
    clean = clean.withColumn("street_code1", F.btrim("street_code1")).filter(
        F.col("street_code1").isNotNull() & (F.col("street_code1") != ""))
    exact = {r[0]: r[1] for r in clean.groupBy("street_code1").agg(
        F.countDistinct(*TK.VEHICLE)).collect()}
    approx = {r[0]: r[1] for r in tickets.approx_distinct_vehicles_per_street(spark, sf_dir).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_hitters_bounds(spark, sf_dir):
    exact = {(r[1], r[2]): r[3] for r in tickets.street_hotspots(spark, sf_dir).collect()}
    clean = TK.location_keys(TK.clean_tickets(read_table(spark, sf_dir, "parking_tickets")))
    n = clean.filter((F.col("street_code1") != "") | (F.col("street_name") != "")).count()
    got = {(r[0], r[1]): r[2] for r in tickets.approx_heavy_hitter_streets(spark, sf_dir).collect()}
    c20 = sorted(exact.values())[0]
    assert len(got) == 20
    for k, v in exact.items():
        if v > c20 + 0.002 * n:
            assert k in got and abs(got[k] - v) <= 0.001 * n


def test_duration_quantile_ranks(spark, sf_dir):
    durations = sorted(r[0] for r in sessions.sessions_dataframe_rules(spark, sf_dir)
                       .select("duration_minutes").collect())
    n = len(durations)
    for row in sessions.approx_session_duration_quantiles(spark, sf_dir).collect():
        q, v = row["quantile"], row["duration_minutes"]
        assert v in durations
        lo = durations.index(v) + 1
        hi = n - durations[::-1].index(v)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_tfidf_shape(spark, sf_dir):
    rows = comments.comment_hashed_tfidf(spark, sf_dir).collect()
    assert rows and all(r["tfidf"].size == 10000 for r in rows)
    assert all(min(r["tfidf"].values, default=0.0) >= 0.0 for r in rows)
    assert {r["side"] for r in rows} == {"train", "test"}
