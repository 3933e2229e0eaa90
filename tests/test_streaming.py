"""Streaming jobs on small made-up files: restarts, repeated deliveries, late rows and
compaction of the result tables."""

from __future__ import annotations

import os
import random
import tempfile

from rowsmith.operators import sessions as SS
from rowsmith.plans import streams
from rowsmith.sources.tables import ACCESS_LOG, CLICK_EVENTS, PARKING_TICKETS
from rowsmith.streaming import jobs
from rowsmith.streaming.upsert import KeyedChangeLog


def _land(spark, rows, schema, landing):
    # Lands made-up rows as one new file, as an upstream writer would.
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def line(ip, path, status, hour="14"):
    return f'{ip} - - [09/Mar/2026:{hour}:05:11 +0000] "GET {path} HTTP/1.1" {status} 5 "-" "x"'


def test_client_scores_restart_and_redelivery(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, ckpt, out = (os.path.join(base, x) for x in ("landing", "ckpt", "out"))
    first = [("a.log", 1, line("10.0.0.1", "/", "200")), ("a.log", 2, line("10.0.0.1", "/x", "404"))]
    _land(spark, first, ACCESS_LOG, landing)
    jobs.run_client_scores(spark, landing, ckpt, out)
    again = [first[1], ("a.log", 3, line("10.0.0.1", "/login", "500"))]
    _land(spark, again, ACCESS_LOG, landing)
    jobs.run_client_scores(spark, landing, ckpt, out)
    rows = [tuple(r) for r in jobs.client_scores_table(spark, out).collect()]
    assert rows == [(14, "10.0.0.1", 3, 2, 1, 19)]


def batches_written(folder):
    return [name for name in os.listdir(folder) if name.startswith("batch_id=")]


def test_scores_take_small_log_files_together(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    for i in range(3):
        _land(spark, [("a.log", i, line("10.0.0.1", "/", "200"))], ACCESS_LOG, f"{base}/landing")
    jobs.run_client_scores(spark, f"{base}/landing", f"{base}/ckpt", f"{base}/out")
    assert [r["requests"] for r in jobs.client_scores_table(spark, f"{base}/out").collect()] == [3]
    assert len(batches_written(f"{base}/out")) == 1


def test_hourly_counts_take_small_ticket_files_together(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    made_up = {"summons_number": 1, "plate_id": "AAA1", "registration_state": "NY", "issue_date": "03/09/2024",
               "violation_code": "21", "violation_time": "0205P", "street_name": "MAIN ST",
               "vehicle_color": "BLUE", "violation_county": "NY"}
    for i in range(3):
        ticket = [made_up.get(c) for c in PARKING_TICKETS.fieldNames()]
        _land(spark, [(i, *ticket[1:])], PARKING_TICKETS, f"{base}/landing")
    jobs.run_ticket_hourly_counts(spark, f"{base}/landing", f"{base}/ckpt", f"{base}/out")
    assert [tuple(r) for r in jobs.ticket_hourly_counts_table(spark, f"{base}/out").collect()] == [(14, 3)]
    assert len(batches_written(f"{base}/out")) == 1


def test_sessions_absorb_late_and_repeated_events(spark):
    def ev(i, ts, etype="view"):
        return (i, "u1", ts, None, etype, None, None, "2.0", "mobile", "direct")

    base = tempfile.mkdtemp(prefix="stream-")
    landing, ckpt, out = (os.path.join(base, x) for x in ("landing", "ckpt", "out"))
    batches = [
        [ev(1, "2024-01-01 10:00:00"), ev(3, "2024-01-01 11:00:00")],
        [ev(4, "2024-01-02 09:00:00"), ev(1, "2024-01-01 10:00:00")],
        [ev(5, "2024-06-01 09:00:00")],
        # five months late: joins the two first sessions
        [ev(2, "2024-01-01 10:30:00", "purchase")],
    ]
    for b in batches:
        _land(spark, b, CLICK_EVENTS, landing)
        jobs.run_sessions(spark, landing, ckpt, out)
    got = sorted((r["session_num"], r["event_count"], r["converted"])
                 for r in jobs.sessions_table(spark, out).collect())
    raw = spark.createDataFrame([e for b in batches for e in b], CLICK_EVENTS)
    want = sorted((r["session_num"], r["event_count"], r["converted"])
                  for r in SS.sessionize(SS.typed_events(raw)).collect())
    assert got == want == [(1, 3, True), (2, 1, False), (3, 1, False)]


def test_each_batch_of_sessions_writes_its_new_events_only(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    # made-up events: one user, one hour, the second of them delivered again last
    for i, minute in enumerate((10, 50, 30, 50)):
        event = (minute, "u1", f"2024-01-01 10:{minute}:00", None, "view", None, None, "2.0", "mobile", "direct")
        _land(spark, [event], CLICK_EVENTS, f"{base}/landing")
        jobs.run_sessions(spark, f"{base}/landing", f"{base}/ckpt", f"{base}/out")
        written = spark.read.parquet(f"{base}/out/partial_sessions/batch_id={i}")
        assert [r["event_count"] for r in written.collect()] == ([1] if i < 3 else [])
    assert [r["event_count"] for r in jobs.sessions_table(spark, f"{base}/out").collect()] == [3]


def test_sessions_from_overlapping_batches(spark):
    rng = random.Random(5)
    base = tempfile.mkdtemp(prefix="stream-")
    # made-up events of three users over two days, dealt over the files at random, some of them twice
    events = [(i, f"u{rng.randrange(3)}", f"2024-01-0{rng.randint(1, 2)} {rng.randrange(24)}:{rng.randrange(60)}:00",
               None, rng.choice(["view", "purchase"]), None, None, "2.0", rng.choice(["mobile", "desktop"]), "direct")
              for i in range(150)]
    events += rng.sample(events, 30)
    rng.shuffle(events)
    for i in range(4):
        _land(spark, events[i::4], CLICK_EVENTS, f"{base}/landing")
    jobs.run_sessions(spark, f"{base}/landing", f"{base}/ckpt", f"{base}/out", files_per_batch=1)
    assert len(batches_written(f"{base}/out/partial_sessions")) == 4
    want = SS.sessionize(SS.typed_events(spark.createDataFrame(events, CLICK_EVENTS)))
    assert sorted(jobs.sessions_table(spark, f"{base}/out").collect()) == sorted(want.collect())


def test_conversion_by_device_takes_small_event_files_together(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    rules = SS.SessionRules.dataframe_rules()
    # made-up events of one user, of which the last is a purchase
    for i, kind in enumerate(("view", "cart", "purchase")):
        event = (i, "u1", f"2024-01-01 10:0{i}:00", None, kind, None, None, "2.0", "mobile", "direct")
        _land(spark, [event], CLICK_EVENTS, f"{base}/landing")
    jobs.run_sessions(spark, f"{base}/landing", f"{base}/ckpt", f"{base}/out", rules)
    found = jobs.conversion_by_device_table(spark, f"{base}/out", rules).collect()
    assert [tuple(r) for r in found] == [("mobile", 1, 1, 100.0)]
    assert len(batches_written(f"{base}/out/partial_sessions")) == 1


def test_new_events_are_looked_up_once_in_state(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    # made-up events of one user
    _land(spark, [(i, "u1", f"2024-01-01 10:0{i}:00", None, "view", None, None, "2.0", "mobile", "direct")
                  for i in range(10)], CLICK_EVENTS, f"{base}/landing")
    query = jobs.run_sessions(spark, f"{base}/landing", f"{base}/ckpt", f"{base}/out")
    state = next(p.stateOperators[0] for p in query.recentProgress if p.numInputRows)
    assert state.customMetrics["rocksdbGetCount"] == 10


def test_rows_without_keys_all_stay(spark):
    rows = spark.range(1)
    log = KeyedChangeLog(tempfile.mkdtemp(prefix="log-") + "/t", [], compact_every=1)
    for batch in range(4):
        log.write(rows, batch, rows.schema)
    assert log.current(spark, rows.schema).count() == 4
    assert log._snapshots(spark) == [1, 2]


def test_streams_of_an_empty_table(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    for name, schema in (("access_log", ACCESS_LOG), ("click_events", CLICK_EVENTS)):
        _land(spark, [], schema, f"{base}/{name}.parquet")
    for query in (streams.streaming_client_scores, streams.streaming_sessions,
                  streams.streaming_conversion_by_device):
        assert query(spark, base).collect() == []


def test_change_log_compaction(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    log = KeyedChangeLog(tempfile.mkdtemp(prefix="log-") + "/t", ["k"], compact_every=2)
    for b, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("b", 5)]]):
        log.write(spark.createDataFrame(rows, schema), b, schema)
    assert sorted(tuple(r) for r in log.current(spark, schema).collect()) == [
        ("a", 2), ("b", 5), ("c", 1)]
    assert log._snapshots(spark) == [2]
