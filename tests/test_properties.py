"""Invariants checked on generated inputs."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowsmith.operators import sessions as SS
from rowsmith.operators import tickets as TK
from rowsmith.sources.tables import CLICK_EVENTS, PARKING_TICKETS

FAST = settings(max_examples=8, deadline=None)

# Made-up field values for generated tickets, including blanks, odd layouts and bad times.
DATES = st.sampled_from(["2024-01-05", "01/05/2025", "20240105", "2023-12-31", "2024", "", None,
                         " 2025-07-04 ", "12/31/2023"])
CODES = st.sampled_from(["14", "05", "5", " 21", "", None, "99"])
PLATES = st.sampled_from(["AB1", " AB1 ", "", None, "ZZ9"])
COLORS = st.sampled_from(["BK", "black", " Bk", "R", "TEAL", "", None])
TIMES = st.sampled_from(["1200A", "0345 P", "1330P", "99", None, "0845a"])


@FAST
@given(st.lists(st.tuples(PLATES, DATES, CODES, COLORS, TIMES), min_size=0, max_size=40))
def test_quality_counters_partition_the_input(spark, rows):
    names = PARKING_TICKETS.fieldNames()
    data = []
    for i, (plate, date, code, color, time) in enumerate(rows):
        r = dict(summons_number=i, plate_id=plate, issue_date=date, violation_code=code,
                 vehicle_color=color, violation_time=time)
        data.append(tuple(r.get(n) for n in names))
    raw = spark.createDataFrame(data, PARKING_TICKETS)
    rep = {r["metric"]: r["count"] for r in TK.quality_report(raw).collect()}
    assert rep["valid_output"] + rep["invalid_date"] + rep["missing_critical_fields"] == len(rows)
    assert rep["valid_output"] == TK.clean_tickets(raw).count()
    assert rep["color_changes"] <= rep["valid_output"]


@FAST
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3 * 86400),
                          st.sampled_from(["view", "cart", "purchase", "PURCHASE", "x"])),
                min_size=1, max_size=60),
       st.integers(1, 5))
def test_session_counts_cover_distinct_events(spark, events, parts):
    start = datetime(2024, 1, 1)
    rows = []
    for i, (user, offset, etype) in enumerate(events):
        ts = (start + timedelta(seconds=offset)).strftime("%Y-%m-%d %H:%M:%S")
        rows.append((i, f"u{user}", ts, None, etype, None, None, "1.5", "web", "ads"))
    raw = spark.createDataFrame(rows + rows[: len(rows) // 3], CLICK_EVENTS).repartition(parts)
    s = SS.sessionize(SS.typed_events(raw))
    got = s.groupBy().sum("event_count").first()[0]
    assert got == len(events)
    nums = s.groupBy("user_id").agg({"session_num": "max", "*": "count"}).collect()
    assert all(r["max(session_num)"] == r["count(1)"] for r in nums)


@FAST
@given(st.lists(st.tuples(CODES, st.integers(0, 5)), min_size=1, max_size=30))
def test_revenue_shares_sum_to_100(spark, codes):
    fines = spark.createDataFrame([("14", "a", "115"), ("21", "b", "55"), ("5", "c", "0")],
                                  "code string, label string, fine string")
    names = PARKING_TICKETS.fieldNames()
    data = [tuple(dict(summons_number=i, plate_id="P", issue_date="2024-01-01",
                       violation_code=c).get(n) for n in names)
            for i, (c, _) in enumerate(codes)]
    clean = TK.clean_tickets(spark.createDataFrame(data, PARKING_TICKETS))
    share = TK.revenue_share(TK.revenue_by_violation(TK.attach_fines(clean, TK.load_fine_table(fines))))
    rows = share.collect()
    if rows and sum(r["revenue"] for r in rows) > 0:
        assert sum(r["pct"] for r in rows) == pytest.approx(100.0)
    assert [r["rank"] for r in sorted(rows, key=lambda r: r["rank"])] == list(range(1, len(rows) + 1))
