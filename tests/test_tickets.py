"""Ticket cleaning rules and reports on small made-up tickets."""

from __future__ import annotations

import pytest

from rowsmith.functions import clock
from rowsmith.operators import tickets as TK
from rowsmith.sources.tables import PARKING_TICKETS


def tickets_df(spark, rows):
    """Made-up tickets with the given fields set and every other column null."""
    names = PARKING_TICKETS.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, PARKING_TICKETS)


def test_issue_years(spark):
    vals = ["2024-99-99", "1/2/2025", "20240105", "12/31/2023", "2024", None, " 2025-01-01 "]
    df = spark.createDataFrame([(v,) for v in vals], "issue_date string")
    strict = [r[0] for r in df.select(clock.in_years(clock.issue_year_strict("issue_date"))).collect()]
    loose = [r[0] for r in df.select(clock.in_years(clock.issue_year_loose("issue_date"))).collect()]
    assert strict == [True, True, True, False, False, False, True]
    assert loose == [True, True, True, False, True, False, True]


def test_hours(spark):
    vals = ["1200A", "1200P", "0345p", "1330P", "0030A", "0175A", "0345 P", "0845a", "99", None]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = df.select(clock.hour_strict("t"), clock.hour_lenient("t")).collect()
    assert [tuple(r) for r in got] == [
        (0, 0), (12, 12), (15, 15), (None, 25), (None, 0), (None, 1), (15, None), (8, 8),
        (None, None), (None, None),
    ]


def test_quality_report_example(spark):
    rows = [
        dict(summons_number=1, plate_id=" ", violation_code="21", issue_date="2023-01-01"),
        dict(summons_number=2, plate_id="A1", violation_code="21", issue_date="2024-05-01",
             vehicle_color="black"),
        dict(summons_number=3, plate_id="A2", violation_code="21", issue_date="2024-05-01",
             vehicle_color="BK"),
    ]
    rep = {r["metric"]: r["count"] for r in TK.quality_report(tickets_df(spark, rows)).collect()}
    assert rep == {"total_input": 3, "valid_output": 2, "missing_critical_fields": 1,
                   "invalid_date": 0, "color_changes": 1, "state_changes": 0}


def test_peak_window_wraps(spark):
    counts = spark.createDataFrame([(23, 5), (0, 5), (1, 5), (12, 14)],
                                   "hour_of_day int, tickets bigint")
    row = TK.peak_window(counts).collect()
    assert [tuple(r) for r in row] == [(22, 1, 15)]


def _clean_rows(spark, colors_and_plates):
    rows = [
        dict(summons_number=i, plate_id=p, registration_state="NY", plate_type="PAS",
             violation_code="14", issue_date="2024-01-01", vehicle_color=c)
        for i, (p, c) in enumerate(colors_and_plates)
    ]
    return TK.clean_tickets(tickets_df(spark, rows))


def test_vehicle_profile_counts_blank_colours(spark):
    prof = TK.vehicle_profiles(_clean_rows(spark, [("P1", "RED"), ("P1", "BLUE"), ("P1", " ")]))
    assert [(r["tickets"], r["dominant_color"]) for r in prof.collect()] == [(3, "BLUE")]


def test_color_risk_example(spark):
    rows = [("R1", "RED")] * 4 + [("R2", "RED")] * 2 + [("B1", "BLUE")] * 6
    risk = {r["color"]: (r["pct_tickets"], r["risk"])
            for r in TK.color_risk(TK.vehicle_profiles(_clean_rows(spark, rows))).collect()}
    assert risk["BLUE"] == pytest.approx((50.0, 1.5))
    assert risk["RED"] == pytest.approx((50.0, 0.75))


def test_repeat_offender_buckets(spark):
    profiles = spark.createDataFrame([(n,) for n in (4, 5, 10, 11, 20, 21)], "tickets bigint")
    got = {r["bucket"]: r["vehicles"] for r in TK.repeat_offenders(profiles).collect()}
    assert got == {"5-10": 2, "11-20": 2, "21+": 1}


def test_revenue_share_example(spark):
    fines = spark.createDataFrame(
        [("code", "label", "fine"), ("14", "No standing", "115"), ("38", "Meter", "35"),
         ("99", "Other", "TBD"), ("53", None, None)], "code string, label string, fine string")
    rows = [dict(summons_number=i, plate_id="P", violation_code=c, issue_date="2024-01-01")
            for i, c in enumerate(["14", "38", "99"])]
    priced = TK.attach_fines(TK.clean_tickets(tickets_df(spark, rows)), TK.load_fine_table(fines))
    share = TK.revenue_share(TK.revenue_by_violation(priced)).orderBy("rank").collect()
    assert [(r["code"], r["label"], r["revenue"]) for r in share] == [
        ("14", "No standing", 115), ("99", "OTHER", 50), ("38", "Meter", 35)]
    assert [r["pct"] for r in share] == pytest.approx([57.5, 25.0, 17.5])


def test_duplicate_fine_code_is_rejected(spark):
    fines = spark.createDataFrame([("5", "a", "50"), (" 5", "b", "60")],
                                  "code string, label string, fine string")
    with pytest.raises(ValueError):
        TK.load_fine_table(fines)


def test_leading_zero_code_does_not_match(spark):
    fines = spark.createDataFrame([("5", "a", "70")], "code string, label string, fine string")
    rows = [dict(summons_number=1, plate_id="P", violation_code="05", issue_date="2024-01-01")]
    priced = TK.attach_fines(TK.clean_tickets(tickets_df(spark, rows)), TK.load_fine_table(fines))
    assert [(r["code"], r["label"], r["fine"]) for r in priced.collect()] == [("05", "OTHER", 50)]


def test_street_hotspots_exact_counts_across_partitions(spark):
    rows = [dict(summons_number=i, plate_id="P", violation_code="1", issue_date="2024-01-01",
                 street_code1=s, street_name="X") for i, s in enumerate("AAABBCBB")]
    df = TK.clean_tickets(tickets_df(spark, rows)).repartition(3)
    top = TK.street_hotspots(df, k=1).collect()
    assert [(r["street_code1"], r["tickets"]) for r in top] == [("B", 4)]


def test_blank_colour_option(spark):
    clean = _clean_rows(spark, [("P1", "RED"), ("P1", "BLUE"), ("P1", " ")])
    prof = TK.vehicle_profiles(clean, drop_blank_color=True).collect()
    assert [(r["tickets"], r["dominant_color"]) for r in prof] == [(2, "BLUE")]


def test_peak_window_without_tickets(spark):
    from rowsmith.operators.tickets import peak_window

    none = spark.createDataFrame([], "hour_of_day int, tickets long")
    assert [tuple(r) for r in peak_window(none).collect()] == [(0, 3, 0)]


def test_fine_too_large_for_an_integer_is_skipped(spark):
    fines = spark.createDataFrame([("1", "A", "99999999999"), ("2", "B", "60")],
                                  "code string, label string, fine string")
    assert [r["code"] for r in TK.load_fine_table(fines).collect()] == ["2"]
