"""Session rules on small made-up events, and the skew-spreading sessioniser against a
direct per-user computation."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from rowsmith.operators import sessions as SS
from rowsmith.sources.tables import CLICK_EVENTS


def events_df(spark, rows):
    # Made-up shop events for the test.
    names = CLICK_EVENTS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], CLICK_EVENTS)


def ev(i, user, ts, etype="view", price="1.00", device="mobile", source="direct"):
    return dict(event_id=i, user_id=user, timestamp=ts, event_type=etype, price=price,
                device_type=device, traffic_source=source)


def test_gap_and_midnight(spark):
    rows = [
        ev(1, "u1", "2024-01-01 10:00:00"), ev(2, "u1", "2024-01-01 10:30:00"),
        ev(3, "u1", "2024-01-01 11:00:01"), ev(4, "u1", "2024-01-01 23:59:00"),
        ev(5, "u1", "2024-01-02 00:01:00"),
    ]
    s = SS.sessionize(SS.typed_events(events_df(spark, rows))).orderBy("session_num").collect()
    assert [(r["session_id"], r["event_count"]) for r in s] == [
        ("u1_R001", 2), ("u1_R002", 1), ("u1_R003", 1), ("u1_R004", 1)]


def test_rule_sets_example(spark):
    rows = [ev(1, "u1", "2024-01-01 10:00:00", "view", device="mobile"),
            ev(2, "u1", "2024-01-01 10:01:30", "purchase", price="0.00", device="desktop")]
    raw = events_df(spark, rows)
    first = SS.sessionize(SS.typed_events(raw)).collect()[0]
    assert (first["converted"], first["duration_minutes"], first["device_type"]) == (True, 1, "mobile")
    rules = SS.SessionRules.dataframe_rules()
    alt = SS.sessionize(SS.typed_events(raw, rules), rules).collect()[0]
    assert (alt["converted"], alt["duration_minutes"], alt["device_type"]) == (False, 1.5, "desktop")


def test_cleaning_drops_bad_times_and_users_and_repeats(spark):
    rows = [
        ev(1, " u1 ", " 2024-1-2 3:4:5"), ev(2, "u1", "02/03/2024 10:00"),
        ev(3, "u1", "2024-02-30 25:61:00"), ev(4, "", "2024-01-01 10:00:00"),
        ev(5, None, "2024-01-01 10:00:00"), ev(6, "u1", "not-a-time"),
        ev(7, "u1", "1706000000"), ev(8, "u1", "2024-01-05T08:00:00", price="N/A"),
        ev(8, "u1", "2024-01-05T08:00:00", price="N/A"),
    ]
    out = {r["event_id"]: r for r in SS.clean_click_events(events_df(spark, rows)).collect()}
    assert sorted(out) == [1, 2, 8]
    assert out[1]["user_id"] == "u1" and out[1]["ts"] == datetime(2024, 1, 2, 3, 4, 5)
    assert out[2]["ts"] == datetime(2024, 2, 3, 10, 0)
    assert out[8]["price"] == 0.0


def test_sessions_of_odd_events(spark):
    rows = [
        ev(2, "u1", "2024-01-01 10:00:00", "purchase", price="2.50", device="desktop", source=None),
        ev(1, "u1", "2024-01-01 10:00:00", None, price="9.00", device="tablet", source=""),  # same time, lower id
        ev(3, "u1", "2024-01-01 10:05:00", "Purchase", price=None),
        ev(4, "u1", "2024-01-01 12:00:00", "addtocart", device=None),
        ev(4, "u2", "2024-01-01 12:00:00", None, price=None, device=None, source=None),  # an id of another user
        ev(5, None, "2024-01-01 12:00:00", "view"),
    ]
    raw = events_df(spark, rows + rows)
    columns = ["user_id", "session_num", "event_count", "converted", "total_revenue", "device_type",
               "traffic_source", "has_view", "has_cart", "has_purchase"]
    found = {}
    for rules in (SS.DEFAULT_RULES, SS.SessionRules.dataframe_rules()):
        sessions = SS.sessionize(SS.typed_events(raw, rules), rules).select(*columns)
        found[rules] = [tuple(r) for r in sessions.orderBy("user_id", "session_num").collect()]
    assert found[SS.DEFAULT_RULES] == [
        ("u1", 1, 3, True, 2.5, "tablet", None, False, False, True),
        ("u1", 2, 1, False, 0.0, None, "direct", False, True, False),
        ("u2", 1, 1, False, 0.0, None, None, False, False, False)]
    assert found[SS.SessionRules.dataframe_rules()] == [
        ("", 1, 1, False, 0.0, "mobile", "direct", True, False, False),
        ("u1", 1, 3, True, 2.5, "desktop", "direct", False, False, True),
        ("u1", 2, 1, False, 0.0, None, "direct", False, True, False),
        ("u2", 1, 1, False, 0.0, None, None, False, False, False)]


def test_duration_buckets(spark):
    df = spark.createDataFrame([(m, True) for m in (5.0, 5.01, 60.0, 60.01)],
                               "duration_minutes double, converted boolean")
    got = {r["duration_bucket"]: r["sessions"] for r in SS.conversion_by_duration(df).collect()}
    assert got == {"0-5 min": 1, "5-15 min": 1, "30-60 min": 1, "60+ min": 1}


def _direct_sessions(rows):
    """Direct numbering: one pass over each user's events in time order."""
    by_user = {}
    for r in rows:
        by_user.setdefault(r["user_id"], []).append(r)
    out = {}
    for user, evs in by_user.items():
        evs.sort(key=lambda r: (r["_ts"], r["event_id"]))
        num, prev = 0, None
        for r in evs:
            if prev is None or r["_ts"].date() != prev.date() or (r["_ts"] - prev).total_seconds() > 1800:
                num += 1
            out[r["event_id"]] = (user, num)
            prev = r["_ts"]
    return out


@pytest.mark.parametrize("bucket_minutes", [1, 7, 60, 1440])
def test_numbering_matches_direct_computation(spark, bucket_minutes):
    rnd = random.Random(7)
    rows, start = [], datetime(2024, 1, 1)
    for i in range(1500):
        user = "hot" if rnd.random() < 0.4 else f"u{rnd.randint(1, 20)}"
        ts = start + timedelta(seconds=rnd.randint(0, 2 * 86400) if user == "hot" else rnd.randint(0, 6 * 86400))
        rows.append(dict(ev(i, user, ts.strftime("%Y-%m-%d %H:%M:%S")), _ts=ts))
    expected = _direct_sessions(rows)
    counts = {}
    for user, num in expected.values():
        counts[(user, num)] = counts.get((user, num), 0) + 1
    s = SS.sessionize(
        SS.typed_events(events_df(spark, rows).repartition(5)), bucket_minutes=bucket_minutes
    )
    got = {(r["user_id"], r["session_num"]): r["event_count"] for r in s.collect()}
    assert got == counts


def test_session_spanning_buckets_keeps_first_event_attribution(spark):
    rows = [ev(1, "u", "2024-01-01 10:50:00", device="tablet"),
            ev(2, "u", "2024-01-01 11:10:00", device="mobile"),
            ev(3, "u", "2024-01-01 11:39:59", "purchase", price="5", device="desktop"),
            ev(4, "u", "2024-01-01 12:15:00", device="mobile")]
    s = SS.sessionize(SS.typed_events(events_df(spark, rows)), bucket_minutes=10)
    got = [(r["session_num"], r["event_count"], r["device_type"], r["total_revenue"])
           for r in s.orderBy("session_num").collect()]
    assert got == [(1, 3, "tablet", 5.0), (2, 1, "mobile", 0.0)]


def test_summary_on_empty_input(spark):
    empty = spark.createDataFrame([], "duration_minutes int, event_count bigint, converted boolean, total_revenue double")
    row = SS.session_summary(empty).collect()[0]
    assert row["sessions"] == 0 and row["conversion_pct"] is None
    assert row["avg_revenue_per_conversion"] is None


def test_daylight_saving_gap_does_not_change_sessions(spark):
    # Made-up events around the 2024-03-10 clock change in New York.
    rows = [ev(1, "u", "2024-03-10 01:50:00"), ev(2, "u", "2024-03-10 02:15:00"),
            ev(3, "u", "2024-03-10 02:40:00"), ev(4, "u", "2024-03-10 03:05:00")]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        s = SS.sessionize(SS.typed_events(events_df(spark, rows))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [(r["event_count"], r["duration_minutes"]) for r in s] == [(4, 75)]
