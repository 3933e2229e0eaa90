"""Daily forecasts of many sparse series at once: a level that follows the series, times the share of
each weekday."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.clock import issue_day
from ..functions.strings import blank_to_null

HALF_LIFE = 56.0  # days after which a past day counts half
OWN_WEEKDAYS = 50.0  # tickets from which a series' own weekdays weigh more than everybody's


def daily_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets per precinct and day, from cleaned tickets; blank precincts are the precinct null."""
    return tickets.select(
        blank_to_null("violation_precinct").alias("precinct"), issue_day("issue_date").alias("day"),
    ).where("day is not null").groupBy("precinct", "day").agg(F.count(F.lit(1)).alias("tickets"))


def _weight(day: date, start: date, half_life: float) -> float:
    return 0.5 ** ((start - day).days / half_life)


def forecast_days(daily: DataFrame, start: date, days: int = 28, half_life: float = HALF_LIFE) -> DataFrame:
    """Expected and actual tickets of every precinct for each of ``days`` days from ``start`` on.

    Only days before ``start`` are learned from; a precinct without any gets 0. ``daily`` is summed up
    to one row per precinct, with a weighted total for each weekday, so no join is needed and the days
    of a precinct never have to be in memory together.
    """
    past = F.col("day") < F.lit(start)
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(start), F.col("day")) / F.lit(half_life))
    totals = [F.coalesce(F.sum(F.when(past & (F.weekday("day") == k), F.col("tickets") * weight)),
                         F.lit(0.0)).alias(f"on_{k}") for k in range(7)]
    first, *everyone = daily.agg(F.min(F.when(past, F.col("day"))), *totals).first()
    span = [0.0] * 7  # weighted number of days of each weekday since the first ticket
    for back in range(1, (start - first).days + 1 if first else 1):
        day = start - timedelta(days=back)
        span[day.weekday()] += _weight(day, start, half_life)
    mean = sum(everyone) / max(sum(span), 1e-9)
    usual = [total / (mean * n) if n and mean else 1.0 for total, n in zip(everyone, span)]

    upcoming = F.col("day").between(F.lit(start), F.lit(start + timedelta(days=days - 1)))
    series = daily.groupBy("precinct").agg(
        *totals, F.map_from_entries(F.collect_list(F.when(upcoming, F.struct("day", "tickets")))).alias("seen"))
    level = sum((F.col(f"on_{k}") for k in range(7)), F.lit(0.0)) / max(sum(span), 1e-9)

    def expected(k: int) -> Column:
        own = F.col(f"on_{k}") + OWN_WEEKDAYS * usual[k]
        return F.col("level") * own / (F.col("level") * span[k] + OWN_WEEKDAYS)

    ahead = F.explode(F.sequence(F.lit(start), F.lit(start + timedelta(days=days - 1))))
    return series.withColumn("level", level).select(
        "precinct", "seen", F.array(*[expected(k) for k in range(7)]).alias("expected"), ahead.alias("day"),
    ).select(
        "precinct", "day", F.coalesce(F.try_element_at("seen", F.col("day")), F.lit(0)).cast("bigint").alias("tickets"),
        F.get("expected", F.weekday("day")).alias("forecast"))
