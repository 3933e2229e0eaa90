"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from rowsmith.operators import sessions as SS
from rowsmith.operators import tickets as TK
from rowsmith.operators import weblogs as W
from rowsmith.plans import  tickets
from rowsmith.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fines_are_broadcast(spark, sf_dir):
    assert "BroadcastHashJoin" in plan_of(tickets.priced_tickets(spark, sf_dir))


def test_top_k_operators(spark, sf_dir):
    assert "TakeOrderedAndProject" in plan_of(tickets.street_hotspots(spark, sf_dir))
    flagged = W.flag_requests(W.parse_access_log(read_table(spark, sf_dir, "access_log")))
    assert "WindowGroupLimit" in plan_of(W.top_clients_per_hour(W.score_clients(flagged)))


def test_ticket_scan_reads_only_needed_columns(spark, sf_dir):
    clean = TK.clean_tickets(read_table(spark, sf_dir, "parking_tickets"))
    plan = plan_of(TK.street_hotspots(clean))
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    cols = {c.split("#")[0] for c in scanned.split(",")}
    assert cols == {"plate_id", "violation_code", "issue_date", "street_code1", "street_name"}


def test_session_pass_shuffles_events_twice_at_most(spark, sf_dir):
    raw = read_table(spark, sf_dir, "click_events")
    plan = plan_of(SS.partial_sessions(SS.typed_events(raw)))
    # one map-side-combined duplicate removal, one shuffle by (user, day, bucket)
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2
    assert "Window" in plan


def test_sessions_need_no_join_and_no_product(spark, sf_dir):
    plan = plan_of(SS.sessionize(SS.typed_events(read_table(spark, sf_dir, "click_events"))))
    assert "Join" not in plan and "product_id" not in plan
    # one more shuffle, of the partial sessions by user
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 3


def test_new_events_are_cut_into_sessions_without_ids_and_prices(spark, sf_dir):
    raw = read_table(spark, sf_dir, "click_events")
    for rules, needs_id in ((SS.DEFAULT_RULES, True), (SS.SessionRules.dataframe_rules(), False)):
        new = SS.bucketed_events(SS.typed_events(raw.limit(10), rules)).localCheckpoint()
        shuffled = plan_of(SS.cut_sessions(new, rules)).split("Exchange hashpartitioning")[1].split("\n", 1)[1]
        assert "revenue#" in shuffled and "price#" not in shuffled
        # the first node below the shuffle says which columns it takes
        assert ("event_id#" in shuffled.split("\n")[0]) == needs_id


def test_stitching_shuffles_each_time_once(spark, sf_dir):
    events = SS.typed_events(read_table(spark, sf_dir, "click_events").limit(10))
    partial = SS.partial_sessions(events).localCheckpoint()
    shuffled = plan_of(SS.stitch_sessions(partial)).split("Exchange hashpartitioning")[1].split("\n")[1]
    # neither the day nor the first event's time, which the start tells
    assert "start_time#" in shuffled and "day#" not in shuffled and ".event_id AS _first#" in shuffled


def test_kmeans_step_moves_no_columns_that_features_do_not_need(spark, sf_dir):
    from rowsmith.plans import segmentation

    plan = plan_of(segmentation.kmeans_single_step(spark, sf_dir))
    assert not [c for c in ("device_type", "traffic_source", "stage#") if c in plan]
    # copies of an event are combined within each task before they are shuffled
    assert re.search(r"Exchange hashpartitioning\([^)]*event_id[^)]*\).*\n.*HashAggregate.*partial_first", plan)


def test_library_segments_do_not_build_sessions_again(spark, sf_dir):
    from rowsmith.plans import segmentation

    plan = plan_of(segmentation.kmeans_library_segments(spark, sf_dir))
    assert "Window" not in plan and "click_events" not in plan
