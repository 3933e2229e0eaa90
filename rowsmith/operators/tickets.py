"""Parking-ticket analytics: cleaning and data-quality review, fines, hot spots, peak hours
and vehicle profiles."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import clock
from ..functions.standardize import (
    COLOR_MAP,
    COLOR_MAP_KEEP_R,
    STATE_MAP,
    STATE_MAP_DATAFRAME_RULES,
    raw_key,
    standardize,
)
from ..functions.strings import is_blank, is_integer_text, strip, stripped_or_empty
from ..runtime import attach_row, broadcast_if_small

REQUIRED_FIELDS = ("plate_id", "violation_code", "issue_date")
VEHICLE = ("plate_id", "registration_state", "plate_type")
LOCATION = ("street_code1", "street_name")


@dataclass(frozen=True)
class CleaningRules:
    """One of the two ticket-cleaning rule sets.

    The full set (default) needs issue dates of at least 8 characters, knows 25 state names,
    maps colour ``R`` to ``RED`` and range-checks violation times. ``dataframe_rules()`` gives
    the looser set: any length of date, 11 state names, ``R`` kept, no range check on times.
    """

    years: tuple[str, ...] = ("2024", "2025")
    loose_year: bool = False
    colors: dict = field(default_factory=lambda: COLOR_MAP)
    states: dict = field(default_factory=lambda: STATE_MAP)
    lenient_hour: bool = False

    @staticmethod
    def dataframe_rules() -> "CleaningRules":
        return CleaningRules(
            loose_year=True,
            colors=COLOR_MAP_KEEP_R,
            states=STATE_MAP_DATAFRAME_RULES,
            lenient_hour=True,
        )

    def issue_year(self, c: str = "issue_date") -> Column:
        return clock.issue_year_loose(c) if self.loose_year else clock.issue_year_strict(c)

    def in_scope(self, c: str = "issue_date") -> Column:
        return clock.in_years(self.issue_year(c), self.years)

    def hour(self, c: str = "violation_time") -> Column:
        return clock.hour_lenient(c) if self.lenient_hour else clock.hour_strict(c)


FULL_RULES = CleaningRules()


def has_required_fields(fields=REQUIRED_FIELDS) -> Column:
    """True when every field is non-blank after stripping (null counts as blank)."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & ~is_blank(f)
    return cond


def clean_tickets(raw: DataFrame, rules: CleaningRules = FULL_RULES) -> DataFrame:
    """Keep complete, in-scope tickets; standardise state and colour; add ``hour_of_day``.

    One narrow pass (filter and projection) with no shuffle and no deduplication; all input
    columns keep their position.
    """
    kept = raw.filter(has_required_fields() & rules.in_scope())
    cols = []
    for name in raw.columns:
        if name == "registration_state":
            cols.append(standardize(name, rules.states).alias(name))
        elif name == "vehicle_color":
            cols.append(standardize(name, rules.colors).alias(name))
        else:
            cols.append(F.col(name))
    return kept.select(*cols, rules.hour().alias("hour_of_day"))


def required_and_years_only(raw: DataFrame, rules: CleaningRules = FULL_RULES) -> DataFrame:
    """The minimal cleaning used when no cleaned table exists: required fields and years."""
    return raw.filter(has_required_fields() & rules.in_scope())


def spelling_review(raw: DataFrame, col: str, mapping: dict, raw_name: str, std_name: str):
    """Every distinct raw spelling (as stored, null included) with its standard value and
    ticket count. Grouping happens first, so the mapping runs once per spelling."""
    counts = raw.groupBy(col).agg(F.count(F.lit(1)).alias("tickets"))
    return counts.select(
        F.col(col).alias(raw_name), standardize(col, mapping).alias(std_name), "tickets"
    )


def color_review_by_year(raw: DataFrame, rules: CleaningRules = FULL_RULES) -> DataFrame:
    """Per issue year of all tickets: how many name a colour, and how many of these spell it in another
    way than the standard one. Case and padding are no corrections."""
    key = raw_key("vehicle_color")
    counts = raw.groupBy(rules.issue_year().alias("issue_year")).agg(
        F.count(F.lit(1)).alias("tickets"), F.count(key).alias("colored"),
        F.count_if(key != standardize("vehicle_color", rules.colors)).alias("corrected"))
    return counts.withColumn(
        "corrected_pct", F.try_divide(100.0 * F.col("corrected"), F.col("colored")))


def hour_of_day_table(raw: DataFrame) -> DataFrame:
    """Strict and lenient hour for every ticket."""
    return raw.select(
        "summons_number",
        "violation_time",
        clock.hour_strict("violation_time").alias("hour_strict"),
        clock.hour_lenient("violation_time").alias("hour_lenient"),
    )


def issue_year_table(raw: DataFrame, rules: CleaningRules = FULL_RULES) -> DataFrame:
    """Issue year and scope flag for every ticket."""
    year = rules.issue_year()
    return raw.select(
        "summons_number",
        "issue_date",
        year.alias("issue_year"),
        clock.in_years(year, rules.years).alias("in_scope"),
    )


def quality_report(raw: DataFrame, rules: CleaningRules = FULL_RULES) -> DataFrame:
    """Six data-quality counters, each with its share of all input rows, from one scan.

    A row is missing (a required field blank), else invalid-date (out of scope), else valid.
    Colour and state corrections count valid rows whose non-blank stripped, upper-cased value
    differs from its standard value.
    """
    complete = has_required_fields()
    valid = complete & rules.in_scope()

    def changed(col: str, mapping: dict) -> Column:
        key = raw_key(col)
        return valid & key.isNotNull() & (key != standardize(col, mapping))

    totals = raw.agg(
        F.count(F.lit(1)).alias("total_input"),
        F.count_if(~complete).alias("missing_critical_fields"),
        F.count_if(complete & ~rules.in_scope()).alias("invalid_date"),
        F.count_if(valid).alias("valid_output"),
        F.count_if(changed("vehicle_color", rules.colors)).alias("color_changes"),
        F.count_if(changed("registration_state", rules.states)).alias("state_changes"),
    )
    metrics = [
        "total_input", "missing_critical_fields", "invalid_date", "valid_output",
        "color_changes", "state_changes",
    ]
    long = totals.select(
        F.col("total_input").alias("_total"),
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("count")) for m in metrics])
        ).alias("m"),
    )
    return long.select(
        "m.metric",
        F.col("m.count").cast("bigint").alias("count"),
        F.try_divide(100.0 * F.col("m.count"), F.col("_total")).alias("pct"),
    )


def load_fine_table(fines_raw: DataFrame) -> DataFrame:
    """The fine schedule: stripped code, label and integer fine.

    Rows with a blank code, a missing label (short row) or a fine that is not a whole number
    (the header line, ``TBD``) are skipped. A code listed twice is rejected, since it would
    multiply tickets in the join.
    """
    fines = fines_raw.select(
        strip("code").alias("code"), strip("label").alias("label"), strip("fine").alias("fine")
    ).filter(
        (F.col("code") != "") & F.col("label").isNotNull() & is_integer_text("fine")
    ).select("code", "label", F.col("fine").try_cast("int").alias("fine")).filter(
        F.col("fine").isNotNull()
    )
    dupes = fines.groupBy("code").count().filter("count > 1").limit(1).collect()
    if dupes:
        raise ValueError(f"fine code {dupes[0]['code']!r} appears more than once")
    return fines


def attach_fines(
    tickets: DataFrame, fines: DataFrame, default_fine: int = 50, default_label: str = "OTHER"
) -> DataFrame:
    """Left join on the stripped violation code as text (``05`` is not ``5``).

    The schedule is broadcast after a size check; unscheduled codes get the defaults.
    """
    f = broadcast_if_small(fines.select("code", "label", "fine"))
    t = tickets.withColumn("code", strip("violation_code"))
    return t.join(f, on="code", how="left").withColumn(
        "label", F.coalesce("label", F.lit(default_label))
    ).withColumn("fine", F.coalesce("fine", F.lit(default_fine)).cast("int"))


def hourly_counts(clean: DataFrame) -> DataFrame:
    """Tickets per hour of day 0-23; null hours are ignored and empty hours have no row."""
    return (
        clean.filter(F.col("hour_of_day").between(0, 23))
        .groupBy("hour_of_day")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )


def window_totals(counts: DataFrame, keys: list[str], hour: str, n: str, width: int = 4):
    """Totals of every circular ``width``-hour window that has any tickets.

    Each hour's count is sent to the ``width`` windows that contain it (start = hour - offset,
    modulo 24), then summed per start; no all-pairs product is formed.
    """
    starts = F.explode(
        F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda o: F.pmod(F.col(hour) - o, 24))
    )
    spread = counts.select(*keys, starts.alias("start_hour"), F.col(n).alias("_n"))
    return spread.groupBy(*keys, "start_hour").agg(F.sum("_n").alias("total"))


def best_window(totals: DataFrame, keys: list[str], width: int = 4) -> DataFrame:
    """The window with the largest total per key, lowest start winning ties."""
    best = F.max_by(
        F.struct("start_hour", "total"), F.struct(F.col("total"), -F.col("start_hour"))
    )
    picked = totals.groupBy(*keys).agg(best.alias("b"))
    return picked.select(
        *keys,
        F.col("b.start_hour").cast("int").alias("start_hour"),
        F.pmod(F.col("b.start_hour") + (width - 1), F.lit(24)).cast("int").alias("end_hour"),
        F.col("b.total").cast("bigint").alias("total_tickets"),
    )


def peak_window(hourly: DataFrame, width: int = 4) -> DataFrame:
    """The busiest ``width`` consecutive hours on a circular clock (one row). Without any ticket it
    is the window from hour 0."""
    none = hourly.sparkSession.range(1).select(
        F.lit(0).cast(hourly.schema["hour_of_day"].dataType).alias("hour_of_day"),
        F.lit(0).cast(hourly.schema["tickets"].dataType).alias("tickets"))
    hourly = hourly.select("hour_of_day", "tickets").unionByName(none)
    totals = window_totals(hourly, [], "hour_of_day", "tickets", width)
    return best_window(totals.withColumn("_all", F.lit(1)), ["_all"], width).drop("_all")


def location_keys(df: DataFrame) -> DataFrame:
    """Stripped ``street_code1`` and ``street_name``, with null read as empty."""
    return df.withColumns(
        {"street_code1": stripped_or_empty("street_code1"),
         "street_name": stripped_or_empty("street_name")}
    )


def ranked_top(df: DataFrame, order: list[Column], k: int, cols: list[str]) -> DataFrame:
    """The first ``k`` rows by ``order`` (a global top-k that keeps only k rows per task),
    numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w)).select("rank", *cols)


def street_hotspots(clean: DataFrame, k: int = 20, flat_fine: int = 65) -> DataFrame:
    """Top ``k`` locations by tickets, counted exactly; a ticket is dropped only when both
    location parts are empty. Estimated revenue uses a flat fine."""
    loc = location_keys(clean.select(*LOCATION))
    loc = loc.filter((F.col("street_code1") != "") | (F.col("street_name") != ""))
    counts = loc.groupBy(*LOCATION).agg(F.count(F.lit(1)).alias("tickets"))
    order = [F.col("tickets").desc(), F.col("street_code1").asc(), F.col("street_name").asc()]
    top = ranked_top(counts, order, k, [*LOCATION, "tickets"])
    return top.withColumn("est_revenue", (F.col("tickets") * flat_fine).cast("bigint"))


def revenue_hotspots(priced: DataFrame, k: int = 20, days: int = 365) -> DataFrame:
    """Top ``k`` locations by tickets with summed fines and tickets per day; a ticket is
    dropped when either location part is empty."""
    loc = location_keys(priced.select(*LOCATION, "fine"))
    loc = loc.filter((F.col("street_code1") != "") & (F.col("street_name") != ""))
    agg = loc.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("fine").cast("bigint").alias("revenue")
    )
    order = [F.col("tickets").desc(), F.col("street_code1").asc(), F.col("street_name").asc()]
    top = ranked_top(agg, order, k, [*LOCATION, "tickets", "revenue"])
    return top.withColumn("tickets_per_day", F.col("tickets") / F.lit(float(days)))


def hotspot_concentration(priced: DataFrame, n: int = 10) -> DataFrame:
    """Tickets and revenue of the ``n`` locations with most tickets and their share of all tickets.

    The count of all tickets is one more group of the same aggregate, so tickets are read once. Only
    that group and ``n`` locations reach the last step.
    """
    code, name = LOCATION
    counts = location_keys(priced.select(*LOCATION, "fine")).groupingSets(
        [[F.col(code), F.col(name)], []], code, name,
    ).agg(F.grouping_id().alias("whole"), F.count(F.lit(1)).alias("tickets"), F.sum("fine").alias("fines"))
    counts = counts.where((F.col("whole") > 0) | ((F.col(code) != "") & (F.col(name) != "")))
    top = counts.orderBy(F.col("whole").desc(), F.col("tickets").desc(), code, name).limit(n + 1)
    found = [F.coalesce(F.sum(F.when(picked, F.col(c))), F.lit(0)).cast("bigint").alias(out)
             for picked, c, out in ((F.col("whole") == 0, "tickets", "top_tickets"),
                                    (F.col("whole") == 0, "fines", "top_revenue"),
                                    (F.col("whole") > 0, "tickets", "total_tickets"))]
    return top.agg(*found).withColumn(
        "ticket_share_pct", F.try_divide(100.0 * F.col("top_tickets"), F.col("total_tickets")))


def location_hour_counts(priced: DataFrame) -> DataFrame:
    """Tickets and fines per (stripped location, hour of day); one partially aggregated pass
    from which both the location ranking and each location's busiest hours are derived."""
    loc = location_keys(priced.select(*LOCATION, "hour_of_day", "fine"))
    return loc.groupBy(*LOCATION, "hour_of_day").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("fine").alias("revenue")
    )


def revenue_hotspots_from_counts(counts: DataFrame, k: int = 20, days: int = 365) -> DataFrame:
    """``revenue_hotspots`` computed from ``location_hour_counts``."""
    usable = counts.filter((F.col("street_code1") != "") & (F.col("street_name") != ""))
    agg = usable.groupBy(*LOCATION).agg(
        F.sum("tickets").cast("bigint").alias("tickets"),
        F.sum("revenue").cast("bigint").alias("revenue"),
    )
    order = [F.col("tickets").desc(), F.col("street_code1").asc(), F.col("street_name").asc()]
    top = ranked_top(agg, order, k, [*LOCATION, "tickets", "revenue"])
    return top.withColumn("tickets_per_day", F.col("tickets") / F.lit(float(days)))


def peak_hours_from_counts(hotspots: DataFrame, counts: DataFrame, width: int = 4):
    """Busiest circular window of each ranked location, from ``location_hour_counts``."""
    spots = F.broadcast(hotspots.select("rank", *LOCATION))
    at_spots = counts.filter(F.col("hour_of_day").between(0, 23)).join(spots, list(LOCATION))
    best = best_window(
        window_totals(at_spots, ["rank"], "hour_of_day", "tickets", width), ["rank"], width
    )
    out = spots.join(best, "rank", "left")
    return out.select(
        F.col("rank").cast("int").alias("rank"),
        *LOCATION,
        F.coalesce("start_hour", F.lit(0)).cast("int").alias("start_hour"),
        F.coalesce("end_hour", F.lit(width - 1)).cast("int").alias("end_hour"),
        F.coalesce("total_tickets", F.lit(0)).cast("bigint").alias("window_tickets"),
    )


def vehicle_keys(df: DataFrame) -> DataFrame:
    return df.withColumns({c: stripped_or_empty(c) for c in VEHICLE})


def vehicle_profiles(
    clean: DataFrame, extra_aggs: list[Column] | None = None, drop_blank_color: bool = False
) -> DataFrame:
    """Per vehicle: all its tickets and its most frequent non-null colour (alphabetically
    first on ties). ``mode`` merges partial colour counts, so a fleet plate with many tickets
    is pre-aggregated in every task.

    ``drop_blank_color`` leaves out tickets without a colour before counting, as a line-based
    export that strips trailing empty fields would.
    """
    v = vehicle_keys(clean)
    if drop_blank_color:
        v = v.filter(F.col("vehicle_color").isNotNull())
    return v.groupBy(*VEHICLE).agg(
        F.count(F.lit(1)).alias("tickets"),
        *(extra_aggs or []),
        F.mode("vehicle_color", deterministic=True).alias("dominant_color"),
    )


def color_risk(profiles: DataFrame) -> DataFrame:
    """Per dominant colour: vehicles, tickets, share of tickets and relative risk.

    Totals are sums over the per-colour table, a handful of rows, so they come from a window
    over that table rather than another pass over the vehicles.
    """
    by_color = profiles.groupBy(
        F.coalesce("dominant_color", F.lit("UNKNOWN")).alias("color")
    ).agg(F.count(F.lit(1)).alias("vehicles"), F.sum("tickets").cast("bigint").alias("tickets"))
    everything = Window.partitionBy()
    all_tickets = F.sum("tickets").over(everything)
    all_vehicles = F.sum("vehicles").over(everything)
    return by_color.select(
        "color",
        "vehicles",
        "tickets",
        (100.0 * F.col("tickets") / all_tickets).alias("pct_tickets"),
        ((F.col("tickets") / F.col("vehicles")) / (all_tickets / all_vehicles)).alias("risk"),
    )


def repeat_offenders(profiles: DataFrame) -> DataFrame:
    """Vehicles with 5-10, 11-20 and 21+ tickets; all three rows always appear."""
    buckets = [("5-10", 5, 10), ("11-20", 11, 20), ("21+", 21, None)]
    counts = profiles.agg(
        *[
            F.count_if(
                (F.col("tickets") >= lo) & (F.lit(True) if hi is None else F.col("tickets") <= hi)
            ).alias(f"b{i}")
            for i, (_, lo, hi) in enumerate(buckets)
        ]
    )
    rows = F.array(
        *[F.struct(F.lit(b).alias("bucket"), F.col(f"b{i}").alias("vehicles"))
          for i, (b, _, _) in enumerate(buckets)]
    )
    return counts.select(F.explode(rows).alias("r")).select(
        "r.bucket", F.col("r.vehicles").cast("bigint").alias("vehicles")
    )


def top_offender(profiles: DataFrame) -> DataFrame:
    """The vehicle with most tickets; ties go to the smallest vehicle triple."""
    return profiles.orderBy(
        F.col("tickets").desc(), *[F.col(c).asc() for c in VEHICLE]
    ).limit(1).select(*VEHICLE, "tickets", "dominant_color")


def revenue_by_violation(priced: DataFrame) -> DataFrame:
    """Tickets and revenue per stripped code, each unscheduled code on its own row."""
    agg = priced.groupBy("code", "label", "fine").agg(F.count(F.lit(1)).alias("tickets"))
    return agg.withColumn("revenue", (F.col("tickets") * F.col("fine")).cast("bigint"))


def revenue_share(by_code: DataFrame) -> DataFrame:
    """Codes ranked by revenue (ties by code as text) with their share of the total.

    The input has one row per violation code, a small domain, so the ranking and the total
    are windows over the aggregated table only.
    """
    order = [F.col("revenue").desc(), F.col("code").asc()]
    total = F.sum("revenue").over(Window.partitionBy())
    ranked = by_code.withColumns(
        {"rank": F.row_number().over(Window.orderBy(*order)), "total_revenue": total}
    )
    pct = F.when(F.col("total_revenue") == 0, F.lit(0.0)).otherwise(
        100.0 * F.col("revenue") / F.col("total_revenue")
    )
    return ranked.select(
        "rank", "code", "label", "tickets", "revenue", pct.alias("pct"),
        F.col("total_revenue").cast("bigint").alias("total_revenue"),
    )


def revenue_summary(share: DataFrame) -> DataFrame:
    """Total revenue and the top-ranked code."""
    return share.filter(F.col("rank") == 1).select(
        "total_revenue",
        F.col("code").alias("top_code"),
        F.col("label").alias("top_label"),
        F.col("revenue").alias("top_revenue"),
    )


def offender_fines(priced_clean: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` vehicles owing most in fines, with tickets and dominant colour."""
    profiles = vehicle_profiles(
        priced_clean, [F.sum("fine").cast("bigint").alias("fines")]
    )
    order = [F.col("fines").desc(), F.col("tickets").desc()] + [F.col(c).asc() for c in VEHICLE]
    return ranked_top(profiles, order, k, [*VEHICLE, "tickets", "fines", "dominant_color"])


def approx_top_locations(clean: DataFrame, k: int = 20) -> DataFrame:
    """Heavy-hitter locations: the top ``k`` with their counts.

    Counting is a partially aggregated group-by, whose shuffle is bounded by the number of
    distinct locations rather than by the number of tickets, so the counts are exact and the
    approximate bounds hold trivially.
    """
    loc = location_keys(clean.select(*LOCATION))
    loc = loc.filter((F.col("street_code1") != "") | (F.col("street_name") != ""))
    counts = loc.groupBy(*LOCATION).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("street_code1").asc(), F.col("street_name").asc()]
    return counts.orderBy(*order).limit(k).select(
        *LOCATION, F.col("n").cast("double").alias("approx_tickets")
    )


def approx_distinct_vehicles(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicles per stripped street code."""
    v = vehicle_keys(clean).withColumn("street_code1", strip("street_code1"))
    v = v.filter(F.col("street_code1").isNotNull() & (F.col("street_code1") != ""))
    vehicle = F.struct(*VEHICLE)
    return v.groupBy("street_code1").agg(
        F.approx_count_distinct(vehicle, rsd).cast("double").alias("approx_vehicles")
    )


def standard_streets(tickets: DataFrame) -> DataFrame:
    """Every raw (street code, street name) with its standard code and name and its tickets.

    Names are compared in upper case with single spaces. A missing code is taken from the tickets that
    have the name and a code, by majority, and a missing name likewise; ties go to the lowest text.
    All steps after the first count work on distinct raw pairs.
    """
    name = F.upper(F.regexp_replace(strip("street_name"), r"\s+", " "))
    code = strip("street_code1")
    pairs = tickets.groupBy(F.col("street_code1").alias("raw_code"), F.col("street_name").alias("raw_name")).agg(
        F.count(F.lit(1)).alias("tickets"), F.first(F.when(~code.isin("", "0"), code)).alias("code"),
        F.first(F.when(name != "", name)).alias("name"))

    def usual(of: str, other: str) -> DataFrame:
        known = pairs.where(F.col("code").isNotNull() & F.col("name").isNotNull())
        counts = known.groupBy(of, other).agg(F.sum("tickets").alias("n"))
        best = F.min(F.struct((-F.col("n")).alias("n"), other))[other]
        return counts.groupBy(F.col(of).alias(f"of_{of}")).agg(best.alias(f"usual_{other}"))

    return (pairs.join(usual("code", "name"), F.col("code") == F.col("of_code"), "left")
            .join(usual("name", "code"), F.col("name") == F.col("of_name"), "left")
            .select("raw_code", "raw_name", F.coalesce("code", "usual_code").alias("street_code"),
                    F.coalesce("name", "usual_name").alias("street_name"), "tickets"))
