"""Parking-ticket jobs: cleaning, data-quality review, fines and revenue, hot spots, peak
hours and vehicle profiles.

Each ``(spark, tables_dir)`` function reads the raw ``parking_tickets`` (and ``fine_codes``)
tables from ``tables_dir``. The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.standardize import COLOR_MAP, COLOR_MAP_KEEP_R, STATE_MAP, STATE_MAP_DATAFRAME_RULES
from ..operators import forecast as FC
from ..operators import tickets as TK
from ..runtime import cut_lineage, work_path_for
from ..sources.sinks import path_exists, write_parquet
from ..sources.tables import FINE_CODES, PARKING_TICKETS, TICKET_COLUMNS, read_parquet, read_table


def _raw(spark, tables_dir):
    return read_table(spark, tables_dir, "parking_tickets")


def _clean(spark, tables_dir, rules=TK.FULL_RULES):
    return TK.clean_tickets(_raw(spark, tables_dir), rules)


def _fines(spark, tables_dir):
    return TK.load_fine_table(read_table(spark, tables_dir, "fine_codes"))


def _priced(spark, tables_dir):
    return TK.attach_fines(_clean(spark, tables_dir), _fines(spark, tables_dir))


# --- cleaning jobs -------------------------------------------------------------------------

def write_clean_tickets(
    spark: SparkSession, raw_path: str, output_path: str, rules: TK.CleaningRules = TK.FULL_RULES
) -> None:
    """Job: read raw tickets with the explicit 43-column schema, clean them and write the
    cleaned table (Parquet, with ``hour_of_day``), replacing earlier output."""
    raw = read_parquet(spark, raw_path, PARKING_TICKETS)
    write_parquet(TK.clean_tickets(raw, rules), output_path)


def clean_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tickets under the full rule set, written and read back."""
    out = work_path_for(spark, "clean_tickets", tables_dir)
    write_clean_tickets(spark, f"{tables_dir}/parking_tickets.parquet", out)
    return spark.read.parquet(out)


def clean_tickets_dataframe_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tickets under the looser rule set, written and read back."""
    out = work_path_for(spark, "clean_tickets_dataframe_rules", tables_dir)
    write_clean_tickets(
        spark, f"{tables_dir}/parking_tickets.parquet", out, TK.CleaningRules.dataframe_rules()
    )
    return spark.read.parquet(out)


def ticket_color_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw colour spelling with its standard colour and ticket count."""
    return TK.spelling_review(
        _raw(spark, tables_dir), "vehicle_color", COLOR_MAP, "raw_color", "standard_color"
    )


FORECAST_SCHEMA = "precinct string, day date, tickets bigint, forecast double"


def write_precinct_forecast(
    spark: SparkSession, ticket_path: str, output_dir: str, days: int = 28
) -> DataFrame:
    """Job: write each precinct's expected tickets for the ``days`` days after the latest ticket to
    ``output_dir``/forecast. Returns the proof: the latest ``days`` days as they would have been
    forecast before them, beside the tickets that came."""
    counts = f"{output_dir}/daily"
    write_parquet(FC.daily_tickets(TK.required_and_years_only(
        read_parquet(spark, ticket_path, PARKING_TICKETS))), counts)
    daily = spark.read.parquet(counts)
    latest = daily.agg(F.max("day")).first()[0]
    if latest is None:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    ahead = FC.forecast_days(daily, latest + timedelta(days=1), days)
    write_parquet(ahead.drop("tickets"), f"{output_dir}/forecast")
    return FC.forecast_days(daily, latest - timedelta(days=days - 1), days)


def precinct_ticket_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast and actual tickets of every precinct on each of the latest 28 days."""
    return write_precinct_forecast(spark, f"{tables_dir}/parking_tickets.parquet",
                                   work_path_for(spark, "precinct_ticket_forecast", tables_dir))


def ticket_state_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw state spelling with its standard code and ticket count."""
    return TK.spelling_review(
        _raw(spark, tables_dir), "registration_state", STATE_MAP, "raw_state", "standard_state"
    )


def ticket_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict and lenient hour of day for every ticket."""
    return TK.hour_of_day_table(_raw(spark, tables_dir))


def ticket_issue_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue year and 2024-2025 scope flag for every ticket."""
    return TK.issue_year_table(_raw(spark, tables_dir))


def ticket_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six data-quality counters with their shares, from one scan."""
    return TK.quality_report(_raw(spark, tables_dir))


# --- fines and revenue ---------------------------------------------------------------------

def fine_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated fine schedule."""
    return _fines(spark, tables_dir)


def priced_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned ticket with its code, label and fine."""
    return _priced(spark, tables_dir).select("summons_number", "code", "label", "fine")


def revenue_by_violation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets and revenue per violation code."""
    return TK.revenue_by_violation(_priced(spark, tables_dir)).select(
        "code", "label", "fine", "tickets", "revenue"
    )


def revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes ranked by revenue with their share of the total."""
    by_code = TK.revenue_by_violation(_priced(spark, tables_dir))
    return TK.revenue_share(by_code).drop("total_revenue")


def revenue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total revenue and the code earning most."""
    return TK.revenue_summary(TK.revenue_share(TK.revenue_by_violation(_priced(spark, tables_dir))))


# --- hours and locations -------------------------------------------------------------------

def ticket_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tickets per hour of day."""
    return TK.hourly_counts(_clean(spark, tables_dir))


def ticket_peak_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest four consecutive hours on the circular clock."""
    return TK.peak_window(TK.hourly_counts(_clean(spark, tables_dir)))


def street_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 locations by tickets with a flat-fine revenue estimate."""
    return TK.street_hotspots(_clean(spark, tables_dir))


def write_revenue_hotspots(
    spark: SparkSession, cleaned_path: str, raw_path: str, fines_path: str, output_path: str,
    k: int = 20,
) -> None:
    """Job: rank locations by tickets with fine revenue and daily rate, and write the table.

    Reads the cleaned ticket table at ``cleaned_path``; when it was not written to its end, raw tickets at
    ``raw_path`` are cleaned on the fly (required fields and years only, which is all the
    ranking depends on).
    """
    if path_exists(spark, f"{cleaned_path}/_SUCCESS"):
        tickets = spark.read.parquet(cleaned_path)
    else:
        tickets = TK.required_and_years_only(read_parquet(spark, raw_path, PARKING_TICKETS))
    fines = TK.load_fine_table(read_parquet(spark, fines_path, FINE_CODES))
    write_parquet(TK.revenue_hotspots(TK.attach_fines(tickets, fines), k), output_path)


def revenue_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 locations with revenue and tickets per day, written and read back."""
    out = work_path_for(spark, "revenue_hotspots", tables_dir)
    write_revenue_hotspots(
        spark,
        work_path_for(spark, "clean_tickets", tables_dir),
        f"{tables_dir}/parking_tickets.parquet",
        f"{tables_dir}/fine_codes.parquet",
        out,
    )
    return spark.read.parquet(out)


def hotspot_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all tickets written at the ten busiest locations."""
    return TK.hotspot_concentration(_priced(spark, tables_dir))


def ticket_color_review_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colour spelling corrections per issue year, to see whether data entry improves."""
    return TK.color_review_by_year(read_table(spark, tables_dir, "parking_tickets"))


def street_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw street code and name with the standard location that it stands for."""
    return TK.standard_streets(read_table(spark, tables_dir, "parking_tickets"))


def hotspot_peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest four-hour window at each of the 20 busiest locations."""
    # Per-(location, hour) counts are small; checkpointed once, they feed both the ranking and
    # the per-location windows, so the tickets are scanned and shuffled once.
    counts = cut_lineage(TK.location_hour_counts(_priced(spark, tables_dir)))
    return TK.peak_hours_from_counts(TK.revenue_hotspots_from_counts(counts), counts)


def approx_heavy_hitter_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 locations with their ticket counts."""
    return TK.approx_top_locations(_clean(spark, tables_dir))


def approx_distinct_vehicles_per_street(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vehicles per street code."""
    return TK.approx_distinct_vehicles(_clean(spark, tables_dir))


# --- vehicles ------------------------------------------------------------------------------

def vehicle_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets and dominant colour per vehicle."""
    return TK.vehicle_profiles(_clean(spark, tables_dir))


def color_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets, share and relative risk per dominant colour."""
    return TK.color_risk(TK.vehicle_profiles(_clean(spark, tables_dir)))


def repeat_offenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles with 5-10, 11-20 and 21+ tickets."""
    return TK.repeat_offenders(TK.vehicle_profiles(_clean(spark, tables_dir)))


def top_offender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vehicle with the most tickets."""
    return TK.top_offender(TK.vehicle_profiles(_clean(spark, tables_dir)))


def offender_fines_owed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 vehicles owing most in fines."""
    return TK.offender_fines(_priced(spark, tables_dir))


# --- DuckDB statements of the same results -------------------------------------------------

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _values(mapping: dict[str, str]) -> str:
    return ", ".join(f"('{k}', '{v}')" for k, v in sorted(mapping.items()))


def _std(col: str, table: str) -> str:
    key = f"upper(trim({col}, {_WS}))"
    return (
        f"CASE WHEN {col} IS NULL OR {key} = '' THEN NULL "
        f"ELSE coalesce((SELECT v FROM {table} WHERE k = {key}), {key}) END"
    )


def _year_strict(col: str) -> str:
    d = f"trim({col}, {_WS})"
    return (
        f"CASE WHEN {col} IS NULL OR length({d}) < 8 THEN NULL "
        f"WHEN substr({d}, 5, 1) = '-' THEN substr({d}, 1, 4) "
        f"WHEN contains({d}, '/') THEN CASE WHEN len(string_split({d}, '/')) >= 3 "
        f"THEN substr(string_split({d}, '/')[3], 1, 4) END "
        f"ELSE substr({d}, 1, 4) END"
    )


def _year_loose(col: str) -> str:
    d = f"trim({col}, {_WS})"
    return (
        f"CASE WHEN contains({d}, '/') THEN nullif(regexp_extract({d}, '[0-9]+/[0-9]+/([0-9]{{4}})', 1), '') "
        f"ELSE substr({d}, 1, 4) END"
    )


def _hour_strict(col: str) -> str:
    s = f"upper(trim({col}, {_WS}))"
    hh = f"try_cast(substr({s}, 1, 2) AS INTEGER)"
    mm = f"try_cast(substr({s}, 3, 2) AS INTEGER)"
    m = f"right({s}, 1)"
    ok = (
        f"length({s}) >= 5 AND regexp_full_match(substr({s}, 1, 4), '[0-9]{{4}}') "
        f"AND {m} IN ('A', 'P') AND {hh} BETWEEN 1 AND 12 AND {mm} BETWEEN 0 AND 59"
    )
    return (
        f"CASE WHEN coalesce({ok}, false) THEN CASE WHEN {m} = 'A' AND {hh} = 12 THEN 0 "
        f"WHEN {m} = 'A' THEN {hh} WHEN {hh} = 12 THEN 12 ELSE {hh} + 12 END END"
    )


def _hour_lenient(col: str) -> str:
    s = f"upper(trim({col}, {_WS}))"
    hh = f"try_cast(substr({s}, 1, 2) AS INTEGER)"
    m = f"substr({s}, 5, 1)"
    return (
        f"CASE WHEN coalesce(regexp_full_match({s}, '[0-9]{{4}}[AP]'), false) THEN "
        f"CASE WHEN {m} = 'A' AND {hh} = 12 THEN 0 WHEN {m} = 'A' THEN {hh} "
        f"WHEN {hh} = 12 THEN 12 ELSE {hh} + 12 END END"
    )


def _required() -> str:
    return " AND ".join(
        f"coalesce(trim({c}, {_WS}), '') <> ''" for c in ("plate_id", "violation_code", "issue_date")
    )


def _clean_sql(colors: dict, states: dict, year, hour) -> str:
    cols = ["summons_number"] + [
        ("st_std AS registration_state" if c == "registration_state"
         else "col_std AS vehicle_color" if c == "vehicle_color" else c)
        for c in TICKET_COLUMNS
    ]
    return f"""
colors(k, v) AS (VALUES {_values(colors)}),
states(k, v) AS (VALUES {_values(states)}),
clean AS (
  SELECT {', '.join(cols)}, CAST(hour AS INTEGER) AS hour_of_day FROM (
    SELECT *, {_std('registration_state', 'states')} AS st_std,
              {_std('vehicle_color', 'colors')} AS col_std,
              {hour('violation_time')} AS hour
    FROM parking_tickets
    WHERE {_required()} AND coalesce({year('issue_date')} IN ('2024', '2025'), false)
  )
)
"""


_CLEAN = "WITH " + _clean_sql(COLOR_MAP, STATE_MAP, _year_strict, _hour_strict)
_FINES = f"""
, fines AS (
  SELECT code, label, CAST(fine AS INTEGER) AS fine FROM (
    SELECT trim(code, {_WS}) AS code, trim(label, {_WS}) AS label, trim(fine, {_WS}) AS fine
    FROM fine_codes
  ) WHERE code <> '' AND label IS NOT NULL AND regexp_full_match(fine, '[+-]?[0-9]+')
),
priced AS (
  SELECT c.*, trim(c.violation_code, {_WS}) AS code, coalesce(f.label, 'OTHER') AS label,
         CAST(coalesce(f.fine, 50) AS INTEGER) AS fine
  FROM clean c LEFT JOIN fines f ON trim(c.violation_code, {_WS}) = f.code
),
by_code AS (
  SELECT code, label, fine, count(*)::BIGINT AS tickets, (count(*) * fine)::BIGINT AS revenue
  FROM priced GROUP BY code, label, fine
),
share AS (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, code ASC) AS INTEGER) AS rank,
         code, label, tickets, revenue,
         CASE WHEN sum(revenue) OVER () = 0 THEN 0.0
              ELSE 100.0 * revenue / sum(revenue) OVER () END AS pct,
         (sum(revenue) OVER ())::BIGINT AS total_revenue
  FROM by_code
),
loc AS (
  SELECT coalesce(trim(street_code1, {_WS}), '') AS street_code1,
         coalesce(trim(street_name, {_WS}), '') AS street_name, fine, hour_of_day
  FROM priced
),
rev_spots AS (
  SELECT CAST(row_number() OVER (ORDER BY tickets DESC, street_code1, street_name) AS INTEGER) AS rank, *
  FROM (
    SELECT street_code1, street_name, count(*)::BIGINT AS tickets, sum(fine)::BIGINT AS revenue,
           count(*) / 365.0 AS tickets_per_day
    FROM loc WHERE street_code1 <> '' AND street_name <> '' GROUP BY 1, 2
  ) ORDER BY tickets DESC, street_code1, street_name LIMIT 20
),
vehicles AS (
  SELECT coalesce(trim(plate_id, {_WS}), '') AS plate_id,
         coalesce(trim(registration_state, {_WS}), '') AS registration_state,
         coalesce(trim(plate_type, {_WS}), '') AS plate_type, vehicle_color, fine
  FROM priced
),
color_counts AS (
  SELECT plate_id, registration_state, plate_type, vehicle_color, count(*) AS n
  FROM vehicles WHERE vehicle_color IS NOT NULL GROUP BY ALL
),
dominant AS (
  SELECT plate_id, registration_state, plate_type,
         arg_min(vehicle_color, (-n, vehicle_color)) AS dominant_color
  FROM color_counts GROUP BY ALL
),
profiles AS (
  SELECT v.plate_id, v.registration_state, v.plate_type, count(*)::BIGINT AS tickets,
         sum(fine)::BIGINT AS fines, any_value(d.dominant_color) AS dominant_color
  FROM vehicles v LEFT JOIN dominant d USING (plate_id, registration_state, plate_type)
  GROUP BY ALL
)
"""

CLEAN_TICKETS_SQL = _CLEAN + "SELECT * FROM clean"
CLEAN_TICKETS_DATAFRAME_RULES_SQL = (
    "WITH " + _clean_sql(COLOR_MAP_KEEP_R, STATE_MAP_DATAFRAME_RULES, _year_loose, _hour_lenient)
    + "SELECT * FROM clean"
)
TICKET_COLOR_STANDARDIZE_SQL = f"""
WITH colors(k, v) AS (VALUES {_values(COLOR_MAP)})
SELECT vehicle_color AS raw_color, {_std('vehicle_color', 'colors')} AS standard_color,
       count(*)::BIGINT AS tickets
FROM parking_tickets GROUP BY vehicle_color
"""
TICKET_COLOR_REVIEW_BY_YEAR_SQL = f"""
WITH colors(k, v) AS (VALUES {_values(COLOR_MAP)}),
t AS (
  SELECT {_year_strict('issue_date')} AS issue_year, {_std('vehicle_color', 'colors')} AS standard,
         nullif(upper(trim(vehicle_color, {_WS})), '') AS raw
  FROM parking_tickets
)
SELECT issue_year, count(*)::BIGINT AS tickets, count(raw)::BIGINT AS colored,
       count_if(raw <> standard)::BIGINT AS corrected,
       CASE WHEN count(raw) > 0 THEN 100.0 * count_if(raw <> standard) / count(raw) END AS corrected_pct
FROM t GROUP BY issue_year
"""
TICKET_STATE_STANDARDIZE_SQL = f"""
WITH states(k, v) AS (VALUES {_values(STATE_MAP)})
SELECT registration_state AS raw_state, {_std('registration_state', 'states')} AS standard_state,
       count(*)::BIGINT AS tickets
FROM parking_tickets GROUP BY registration_state
"""
TICKET_HOUR_OF_DAY_SQL = f"""
SELECT summons_number, violation_time,
       CAST({_hour_strict('violation_time')} AS INTEGER) AS hour_strict,
       CAST({_hour_lenient('violation_time')} AS INTEGER) AS hour_lenient
FROM parking_tickets
"""
TICKET_ISSUE_YEARS_SQL = f"""
SELECT summons_number, issue_date, {_year_strict('issue_date')} AS issue_year,
       coalesce({_year_strict('issue_date')} IN ('2024', '2025'), false) AS in_scope
FROM parking_tickets
"""
TICKET_QUALITY_REPORT_SQL = f"""
WITH colors(k, v) AS (VALUES {_values(COLOR_MAP)}),
states(k, v) AS (VALUES {_values(STATE_MAP)}),
flags AS (
  SELECT ({_required()}) AS complete,
         ({_required()}) AND coalesce({_year_strict('issue_date')} IN ('2024', '2025'), false) AS valid,
         nullif(upper(trim(vehicle_color, {_WS})), '') AS ck, {_std('vehicle_color', 'colors')} AS cs,
         nullif(upper(trim(registration_state, {_WS})), '') AS sk,
         {_std('registration_state', 'states')} AS ss
  FROM parking_tickets
),
c AS (
  SELECT count(*) AS total_input,
         count_if(NOT complete) AS missing_critical_fields,
         count_if(complete AND NOT valid) AS invalid_date,
         count_if(valid) AS valid_output,
         count_if(valid AND ck IS NOT NULL AND ck <> cs) AS color_changes,
         count_if(valid AND sk IS NOT NULL AND sk <> ss) AS state_changes
  FROM flags
)
SELECT metric, count::BIGINT AS count,
       CASE WHEN total_input = 0 THEN NULL ELSE 100.0 * count / total_input END AS pct
FROM (
  SELECT total_input, unnest(['total_input', 'missing_critical_fields', 'invalid_date',
                              'valid_output', 'color_changes', 'state_changes']) AS metric,
         unnest([total_input, missing_critical_fields, invalid_date, valid_output,
                 color_changes, state_changes]) AS count
  FROM c
)
"""
FINE_TABLE_LOAD_SQL = _CLEAN + _FINES + "SELECT * FROM fines"
PRICED_TICKETS_SQL = _CLEAN + _FINES + "SELECT summons_number, code, label, fine FROM priced"
REVENUE_BY_VIOLATION_SQL = _CLEAN + _FINES + "SELECT * FROM by_code"
REVENUE_SHARE_SQL = (
    _CLEAN + _FINES + "SELECT rank, code, label, tickets, revenue, pct FROM share"
)
REVENUE_SUMMARY_SQL = _CLEAN + _FINES + """
SELECT total_revenue, code AS top_code, label AS top_label, revenue AS top_revenue
FROM share WHERE rank = 1
"""
TICKET_HOURLY_COUNTS_SQL = _CLEAN + """
SELECT hour_of_day, count(*)::BIGINT AS tickets FROM clean
WHERE hour_of_day BETWEEN 0 AND 23 GROUP BY hour_of_day
"""
TICKET_PEAK_WINDOW_SQL = _CLEAN + """
, hours AS (SELECT range AS h FROM range(24)),
counts AS (
  SELECT h, (SELECT count(*) FROM clean WHERE hour_of_day = h) AS n FROM hours
),
windows AS (
  SELECT s.h AS start_hour,
         (SELECT sum(n) FROM counts c WHERE c.h IN (s.h, (s.h + 1) % 24, (s.h + 2) % 24, (s.h + 3) % 24)) AS total
  FROM hours s
)
SELECT CAST(start_hour AS INTEGER) AS start_hour, CAST((start_hour + 3) % 24 AS INTEGER) AS end_hour,
       total::BIGINT AS total_tickets
FROM windows ORDER BY total DESC, start_hour ASC LIMIT 1
"""
STREET_HOTSPOTS_SQL = _CLEAN + _FINES + """
SELECT CAST(row_number() OVER (ORDER BY tickets DESC, street_code1, street_name) AS INTEGER) AS rank,
       street_code1, street_name, tickets, (tickets * 65)::BIGINT AS est_revenue
FROM (
  SELECT street_code1, street_name, count(*)::BIGINT AS tickets FROM loc
  WHERE street_code1 <> '' OR street_name <> '' GROUP BY 1, 2
) ORDER BY tickets DESC, street_code1, street_name LIMIT 20
"""
REVENUE_HOTSPOTS_SQL = _CLEAN + _FINES + "SELECT * FROM rev_spots"
HOTSPOT_CONCENTRATION_SQL = _CLEAN + _FINES + """
SELECT coalesce(sum(tickets), 0)::BIGINT AS top_tickets, coalesce(sum(revenue), 0)::BIGINT AS top_revenue,
       (SELECT count(*) FROM priced)::BIGINT AS total_tickets,
       CASE WHEN (SELECT count(*) FROM priced) = 0 THEN NULL
            ELSE 100.0 * coalesce(sum(tickets), 0) / (SELECT count(*) FROM priced) END AS ticket_share_pct
FROM rev_spots WHERE rank <= 10
"""
HOTSPOT_PEAK_HOURS_SQL = _CLEAN + _FINES + """
, hours AS (SELECT range AS h FROM range(24)),
counts AS (
  SELECT r.rank, h.h, (SELECT count(*) FROM loc l WHERE l.street_code1 = r.street_code1
                         AND l.street_name = r.street_name AND l.hour_of_day = h.h) AS n
  FROM rev_spots r, hours h
),
windows AS (
  SELECT c.rank, c.h AS start_hour,
         (SELECT sum(n) FROM counts d WHERE d.rank = c.rank AND
            d.h IN (c.h, (c.h + 1) % 24, (c.h + 2) % 24, (c.h + 3) % 24)) AS total
  FROM counts c
),
best AS (
  SELECT rank, arg_min(start_hour, (-total, start_hour)) AS start_hour, max(total) AS total
  FROM windows GROUP BY rank
)
SELECT r.rank, r.street_code1, r.street_name, CAST(b.start_hour AS INTEGER) AS start_hour,
       CAST((b.start_hour + 3) % 24 AS INTEGER) AS end_hour, b.total::BIGINT AS window_tickets
FROM rev_spots r JOIN best b USING (rank)
"""
VEHICLE_PROFILES_SQL = _CLEAN + _FINES + """
SELECT plate_id, registration_state, plate_type, tickets, dominant_color FROM profiles
"""
COLOR_RISK_SQL = _CLEAN + _FINES + """
SELECT color, vehicles, tickets,
       100.0 * tickets / (SELECT sum(tickets) FROM profiles) AS pct_tickets,
       (tickets / vehicles) / ((SELECT sum(tickets) FROM profiles) / (SELECT count(*) FROM profiles)) AS risk
FROM (
  SELECT coalesce(dominant_color, 'UNKNOWN') AS color, count(*)::BIGINT AS vehicles,
         sum(tickets)::BIGINT AS tickets
  FROM profiles GROUP BY 1
)
"""
REPEAT_OFFENDERS_SQL = _CLEAN + _FINES + """
SELECT '5-10' AS bucket, count_if(tickets BETWEEN 5 AND 10)::BIGINT AS vehicles FROM profiles
UNION ALL SELECT '11-20', count_if(tickets BETWEEN 11 AND 20)::BIGINT FROM profiles
UNION ALL SELECT '21+', count_if(tickets >= 21)::BIGINT FROM profiles
"""
TOP_OFFENDER_SQL = _CLEAN + _FINES + """
SELECT plate_id, registration_state, plate_type, tickets, dominant_color FROM profiles
ORDER BY tickets DESC, plate_id, registration_state, plate_type LIMIT 1
"""
OFFENDER_FINES_OWED_SQL = _CLEAN + _FINES + """
SELECT CAST(row_number() OVER (ORDER BY fines DESC, tickets DESC, plate_id, registration_state, plate_type) AS INTEGER) AS rank,
       plate_id, registration_state, plate_type, tickets, fines, dominant_color
FROM profiles ORDER BY fines DESC, tickets DESC, plate_id, registration_state, plate_type LIMIT 100
"""

STREET_STANDARDIZE_SQL = r"""
WITH cleaned AS (
  SELECT street_code1 AS raw_code, street_name AS raw_name,
    nullif(nullif(trim(street_code1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), ''), '0') AS code,
    nullif(upper(regexp_replace(trim(street_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)),
                                '\s+', ' ', 'g')), '') AS name
  FROM parking_tickets
),
known AS (SELECT code, name, count(*) AS n FROM cleaned WHERE code IS NOT NULL AND name IS NOT NULL GROUP BY ALL),
names AS (SELECT code, first(name ORDER BY n DESC, name) AS usual FROM known GROUP BY code),
codes AS (SELECT name, first(code ORDER BY n DESC, code) AS usual FROM known GROUP BY name)
SELECT raw_code, raw_name, coalesce(any_value(c.code), any_value(codes.usual)) AS street_code,
       coalesce(any_value(c.name), any_value(names.usual)) AS street_name, count(*)::BIGINT AS tickets
FROM cleaned c LEFT JOIN names ON names.code = c.code LEFT JOIN codes ON codes.name = c.name
GROUP BY raw_code, raw_name
"""
