"""Ticket forecasts: against a plain computation, and what they may not depend on."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from rowsmith.operators import forecast as FC

START = date(2025, 3, 3)
DAILY = "precinct string, day date, tickets bigint"


def expected(rows, precinct, day):
    """The forecast by its definition, over every past day."""
    first = min(d for _, d, _ in rows if d < START)
    past = [first + timedelta(days=n) for n in range((START - first).days)]

    def rate(name, weekday=None):
        on = [d for d in past if weekday is None or d.weekday() == weekday]
        span = sum(0.5 ** ((START - d).days / FC.HALF_LIFE) for d in on)
        total = sum(n * 0.5 ** ((START - d).days / FC.HALF_LIFE) for p, d, n in rows
                    if d in on and name in (p, "all"))
        return total, span

    (own, days), (_, span) = rate(precinct), rate(precinct, day.weekday())
    usual = rate("all", day.weekday())[0] / span / (rate("all")[0] / days)
    level = own / days
    on_weekday = rate(precinct, day.weekday())[0]
    return level * (on_weekday + FC.OWN_WEEKDAYS * usual) / (level * span + FC.OWN_WEEKDAYS)


def test_forecast_by_its_definition_and_without_the_test_days(spark):
    rows = [(p, START - timedelta(days=n), (n * k) % 5 + 1)
            for k, p in enumerate(("1", "2", None), 1) for n in range(1, 60, k)]
    later = [("1", START, 7), ("new", START + timedelta(days=1), 900)]
    with_later = {(r.precinct, r.day): r for r in FC.forecast_days(
        spark.createDataFrame(rows + later, DAILY), START).collect()}
    without = FC.forecast_days(spark.createDataFrame(rows, DAILY), START).collect()
    assert len(with_later) == 4 * 28 and len(without) == 3 * 28
    for r in without:
        other = with_later[r.precinct, r.day]
        assert r.tickets == 0 and r.forecast == pytest.approx(other.forecast)
        assert r.forecast == pytest.approx(expected(rows, r.precinct, r.day))
    assert with_later["1", START].tickets == 7
    assert with_later["new", START].forecast == 0 and with_later["new", START + timedelta(days=1)].tickets == 900


def test_only_test_days(spark):
    rows = FC.forecast_days(spark.createDataFrame([("1", START, 3)], DAILY), START).collect()
    assert len(rows) == 28 and {r.forecast for r in rows} == {0.0}


def test_issue_dates_in_three_layouts(spark):
    texts = [" 3/4/2025", "2025-03-04", "20250304", "02/30/2025", "3/4/25", None]
    raw = spark.createDataFrame([("1", t) for t in texts], "violation_precinct string, issue_date string")
    assert [tuple(r) for r in FC.daily_tickets(raw).collect()] == [("1", date(2025, 3, 4), 3)]
