"""Parsing of clock times, issue dates and event timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .strings import col_of, strip


def _null_int() -> Column:
    return F.lit(None).cast("int")


def _twelve_hour(hh: Column, marker: Column) -> Column:
    """12A is 0, 12P is 12, P adds 12 to any other hour."""
    return (
        F.when((marker == "A") & (hh == 12), F.lit(0))
        .when(marker == "A", hh)
        .when(hh == 12, F.lit(12))
        .otherwise(hh + 12)
    )


def hour_strict(c: Column | str) -> Column:
    """Hour of day 0-23 from ``hhmmA``/``hhmmP``; null when malformed.

    At least five characters, the first four digits ``HHMM`` with HH 1-12 and MM 0-59, the last
    character ``A`` or ``P``; text between the digits and the marker is allowed (``0345 P``).
    """
    s = F.upper(strip(col_of(c)))
    digits = F.substring(s, 1, 4)
    marker = F.substring(s, -1, 1)
    ok = (F.length(s) >= 5) & digits.rlike("^[0-9]{4}$") & marker.isin("A", "P")
    hh = F.substring(digits, 1, 2).try_cast("int")
    mm = F.substring(digits, 3, 2).try_cast("int")
    ok = ok & hh.between(1, 12) & mm.between(0, 59)
    return F.when(ok, _twelve_hour(hh, marker)).otherwise(_null_int())


def hour_lenient(c: Column | str) -> Column:
    """Hour from exactly ``HHMM`` + ``A``/``P`` with no range check (``1330P`` gives 25)."""
    s = F.upper(strip(col_of(c)))
    ok = s.rlike("^[0-9]{4}[AP]$")
    hh = F.substring(s, 1, 2).try_cast("int")
    marker = F.substring(s, 5, 1)
    return F.when(ok, _twelve_hour(hh, marker)).otherwise(_null_int())


def issue_year_strict(c: Column | str) -> Column:
    """Year text of an issue date under the full rule set.

    Null when shorter than 8 characters. ``YYYY-...`` gives its first four characters; a value
    containing ``/`` gives the first four characters of its third ``/`` part (null with fewer
    than three parts); anything else gives its first four characters.
    """
    s = strip(col_of(c))
    parts = F.split(s, "/", -1)
    slash_year = F.when(F.size(parts) >= 3, F.substring(F.get(parts, 2), 1, 4))
    return (
        F.when(s.isNull() | (F.length(s) < 8), F.lit(None).cast("string"))
        .when(F.substring(s, 5, 1) == "-", F.substring(s, 1, 4))
        .when(s.contains("/"), slash_year)
        .otherwise(F.substring(s, 1, 4))
    )


def issue_year_loose(c: Column | str) -> Column:
    """Year text under the DataFrame rule set: no length minimum.

    A value containing ``/`` gives the four digits after the second ``/`` of the first
    ``digits/digits/4-digits`` match (null when there is none); otherwise its first four
    characters.
    """
    s = strip(col_of(c))
    found = F.regexp_extract(s, r"[0-9]+/[0-9]+/([0-9]{4})", 1)
    return F.when(s.contains("/"), F.nullif(found, F.lit(""))).otherwise(F.substring(s, 1, 4))


def in_years(year: Column, years: tuple[str, ...] = ("2024", "2025")) -> Column:
    """True when the year text is one of ``years``; false (never null) otherwise."""
    return F.coalesce(year.isin(*years), F.lit(False))


def issue_day(c: Column | str) -> Column:
    """Date of an issue date written MM/DD/YYYY or YYYY-MM-DD (months and days of one or two digits)
    or YYYYMMDD; null for any other text and for impossible dates."""
    s = strip(col_of(c))
    ok = s.rlike(r"^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{8})$")
    iso = F.regexp_replace(s, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", "$3-$1-$2")
    iso = F.regexp_replace(iso, r"^([0-9]{4})([0-9]{2})([0-9]{2})$", "$1-$2-$3")
    return F.when(ok, iso.try_cast("date"))


# Accepted event time layouts: ``YYYY-MM-DD HH:MM:SS``, ``YYYY-MM-DDTHH:MM:SS``,
# ``MM/DD/YYYY HH:MM:SS`` and ``MM/DD/YYYY HH:MM``, each field with one or two digits.
ISO_TIME = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:\s+|T)([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"
PLAIN_TIME = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
US_TIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s+([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?$"


def parse_event_time(c: Column | str) -> Column:
    """Timestamp without zone from the accepted layouts; null for any other text or for an
    impossible date or time (February 30, hour 24, second 60).

    Two pattern tests admit only the accepted layouts; a US date is then rewritten in ISO
    order and the text cast to ``timestamp_ntz``, which checks the calendar and clock without
    any time zone (so no daylight-saving gap can move a wall-clock time). Text that the cast reads
    as it stands, which most is, takes one pattern test and no rewriting.
    """
    s = strip(col_of(c))
    ok = s.rlike(ISO_TIME) | s.rlike(US_TIME)
    iso = F.regexp_replace(s, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s+", "$3-$1-$2 ")
    iso = F.regexp_replace(iso, r"\s+", " ")
    plain = s.rlike(PLAIN_TIME)
    return F.when(plain, s.try_cast("timestamp_ntz")).when(ok, iso.try_cast("timestamp_ntz"))


def wall_seconds(ts: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00 to a zone-free timestamp, by calendar arithmetic.

    Spark's own timestamp differences pass zone-free values through the session time zone,
    where a wall-clock time inside a daylight-saving gap is moved by an hour; this does not.
    """
    t = col_of(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (zone-free timestamps), independent of the
    session time zone."""
    return wall_seconds(end) - wall_seconds(start)
