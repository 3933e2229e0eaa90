"""Web-server log analytics: parse combined-format lines, flag risky requests, score clients
per hour of day and pick the most suspicious ones."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.strings import strip

# Four groups of one to three digits, at the start of a line.
IPV4_CLIENT = r"^[0-9]{1,3}(\.[0-9]{1,3}){3}\s"
# Hexadecimal digits, dots and at least two colons.
IPV6_CLIENT = r"^[0-9A-Fa-f.]*:[0-9A-Fa-f.]*:[0-9A-Fa-f.:]*\s"
# From the end of the bracketed time to the white space after the status.
REQUEST = r'\]\s+"[A-Z]+\s+\S+\s+[^\s"]+"\s+"?[0-9]{3}"?\s'
# The hour: the two characters after the first colon of the bracketed time.
HOUR_IN_TIME = r"^[^:]*:([0-9]{2})"

# Paths whose probing marks a client as suspicious.
SENSITIVE_PREFIXES = (
    "/admin", "/login", "/wp-login.php", "/.env", "/phpmyadmin", "/cgi-bin",
    "/user_login.php", "/.git", "/config", "/backup",
)

HOUR_RANGE = re.compile(r"([0-9]{2})-([0-9]{2})")


# The date inside the bracketed time, as dd/Mon/yyyy.
DATE_IN_TIME = r"^([0-9]{2}/[A-Za-z]{3}/[0-9]{4})"


def log_time(ts_text: Column) -> Column:
    """Instant of a bracketed log time such as ``09/Mar/2026:14:05:11 +0100`` (offset applied);
    null when it does not read."""
    return F.try_to_timestamp(ts_text, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def utc_time(seconds: Column) -> Column:
    """Zone-free UTC time of seconds since 1970, whatever the session's time zone."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return start + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def _find_requests(raw: DataFrame, explode, *also: Column) -> DataFrame:
    """Stripped lines with the text from the end of the time to the status as ``request``.

    It is searched once, as rows of its own cannot be computed again by later filters. Lines without
    one are left out by ``explode`` and kept by ``explode_outer``. ``also`` are further columns of ``raw``.
    """
    found = F.slice(F.regexp_extract_all("line", F.lit(REQUEST), F.lit(0)), 1, 1)
    return raw.select("log_file", "line_no", strip("line").alias("line"), *also).select(
        "*", explode(found).alias("request"))


def _before_request() -> Column:
    return F.left("line", F.instr("line", F.col("request")) - 1)


def _first_word(text: Column) -> Column:
    return F.substring_index(F.translate(text, "\t\n\x0b\f\r", "     "), " ", 1)


def parse_access_log(
    raw: DataFrame, dedupe: bool = True, with_date: bool = False, with_time: bool = False,
    ipv6: bool = False,
) -> DataFrame:
    """Typed requests from raw ``(log_file, line_no, line)`` rows.

    Lines that do not fit the layout give no row, and those of IPv6 clients only do with ``ipv6``.
    With ``dedupe`` a line shipped twice (same ``log_file`` and ``line_no``) counts once; the shuffle
    for it carries only the parsed columns.
    """
    placed, before = _find_requests(raw, F.explode), _before_request()
    client = before.rlike(IPV4_CLIENT)
    if ipv6:
        client = client | before.rlike(IPV6_CLIENT)
    part = F.split("request", r"\s+")
    ts = F.substring_index(before, "[", -1)
    parsed = placed.where(client & before.contains("[")).select(
        "log_file",
        "line_no",
        _first_word(before).alias("ip"),
        F.regexp_extract(ts, HOUR_IN_TIME, 1).alias("_hour"),
        F.ltrim(part[1], F.lit('"')).alias("method"),
        part[2].alias("path"),
        F.btrim(part[4], F.lit('"')).cast("int").alias("status"),
        *([F.try_to_date(F.regexp_extract(ts, DATE_IN_TIME, 1), "dd/MMM/yyyy").alias("date")]
          if with_date else []),
        *([log_time(ts).alias("event_time")] if with_time else []),
    )
    more = parsed.columns[7:]
    parsed = parsed.where(F.col("_hour") != "").select(
        "log_file", "line_no", "ip", F.col("_hour").cast("int").alias("hour"), "method", "path",
        "status", *more)
    return parsed.dropDuplicates(["log_file", "line_no"]) if dedupe else parsed


def base_path(path: str = "path"):
    """The path up to its first ``?``."""
    return F.substring_index(F.col(path), "?", 1)


def is_sensitive_path(path: str = "path", prefixes=SENSITIVE_PREFIXES):
    """Exact, case-sensitive match of the base path or of a sub-path of a sensitive prefix."""
    base = base_path(path)
    checks = [base.isin(*prefixes)] + [base.startswith(p + "/") for p in prefixes]
    return reduce(lambda a, b: a | b, checks)


def flag_requests(parsed: DataFrame, prefixes=SENSITIVE_PREFIXES) -> DataFrame:
    """Add ``is_error`` (status 4xx or 5xx) and ``is_sensitive``."""
    return parsed.select(
        "log_file",
        "line_no",
        "ip",
        "hour",
        "path",
        "status",
        F.col("status").between(400, 599).alias("is_error"),
        is_sensitive_path("path", prefixes).alias("is_sensitive"),
    )


def score_clients(flagged: DataFrame, weights: tuple[int, int, int] = (1, 3, 10)) -> DataFrame:
    """Per ``(hour, ip)``: requests, errors, sensitive hits and the weighted score.

    A plain grouped aggregate, so each task pre-aggregates its rows before the shuffle and a
    client holding a large share of lines costs one partial row per task.
    """
    w_req, w_err, w_sens = weights
    agg = flagged.groupBy("hour", "ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("is_error").alias("errors"),
        F.count_if("is_sensitive").alias("sensitive"),
    )
    score = w_req * F.col("requests") + w_err * F.col("errors") + w_sens * F.col("sensitive")
    return agg.withColumn("score", score.cast("bigint"))


def top_clients_per_hour(scores: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest scores in each hour; ties go to the smaller ip as text.

    ``row_number`` filtered by a literal becomes a group limit that runs before the shuffle,
    so only ``k`` rows per hour and task move.
    """
    w = Window.partitionBy("hour").orderBy(F.col("score").desc(), F.col("ip").asc())
    return (
        scores.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("hour", "rank", "ip", "score", "requests", "errors", "sensitive")
    )


def parse_hour_range(text: str) -> tuple[int, int]:
    """``'SS-EE'`` to two hours; anything else is an error, never "no filter"."""
    m = HOUR_RANGE.fullmatch(text or "")
    if not m:
        raise ValueError(f"hour range must look like 'SS-EE', got {text!r}")
    start, end = int(m.group(1)), int(m.group(2))
    if start > 23 or end > 23:
        raise ValueError(f"hours must be 00-23, got {text!r}")
    return start, end


def filter_hours(df: DataFrame, start: int, end: int, col: str = "hour") -> DataFrame:
    """Keep hours in ``[start, end)``, wrapping past midnight when ``start > end``."""
    h = F.col(col)
    if start < end:
        cond = (h >= start) & (h < end)
    elif start > end:
        cond = (h >= start) | (h < end)
    else:
        cond = F.lit(False)
    return df.filter(cond)


def top_clients_in_range(scores: DataFrame, start: int, end: int, k: int = 3) -> DataFrame:
    """The ``k`` best ``(hour, ip)`` pairs within the hour range, by score, hour and ip."""
    top = filter_hours(scores, start, end).orderBy(
        F.col("score").desc(), F.col("hour").asc(), F.col("ip").asc()
    ).limit(k)
    w = Window.orderBy(F.col("score").desc(), F.col("hour").asc(), F.col("ip").asc())
    return top.withColumn("rank", F.row_number().over(w)).select(
        "rank", "hour", "ip", "score", "requests", "errors", "sensitive"
    )


def path_counts(flagged: DataFrame) -> DataFrame:
    """Requests and errors per ``(hour, ip, base_path)`` with the path's sensitivity.

    Scores (sum over paths) and sensitive-path hits both derive from this one partially
    aggregated table, so the log is parsed, deduplicated and shuffled once for both.
    """
    return flagged.groupBy("hour", "ip", base_path().alias("base_path")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("is_error").alias("errors"),
        F.bool_or("is_sensitive").alias("is_sensitive"),
    )


def scores_from_paths(paths: DataFrame, weights: tuple[int, int, int] = (1, 3, 10)):
    """``score_clients`` computed from ``path_counts``."""
    w_req, w_err, w_sens = weights
    agg = paths.groupBy("hour", "ip").agg(
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
        F.coalesce(F.sum(F.when(F.col("is_sensitive"), F.col("requests"))), F.lit(0)).alias(
            "sensitive"
        ),
    )
    score = w_req * F.col("requests") + w_err * F.col("errors") + w_sens * F.col("sensitive")
    return agg.select(
        "hour", "ip",
        *[F.col(c).cast("bigint").alias(c) for c in ("requests", "errors", "sensitive")],
        score.cast("bigint").alias("score"),
    )


def sensitive_hits_of_top(paths: DataFrame, k: int = 3) -> DataFrame:
    """Sensitive base paths and hit counts of every hour's top-``k`` clients."""
    top = F.broadcast(top_clients_per_hour(scores_from_paths(paths), k).select("hour", "ip"))
    hits = paths.filter("is_sensitive").join(top, ["hour", "ip"], "inner")
    return hits.select("hour", "ip", "base_path", F.col("requests").alias("hits"))


def approx_distinct_clients_per_hour(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ips per hour (relative standard error ``rsd``)."""
    return parsed.groupBy("hour").agg(
        F.approx_count_distinct("ip", rsd).cast("double").alias("approx_distinct_ips")
    )


def score_clients_by_date(parsed: DataFrame, weights: tuple[int, int, int] = (1, 3, 10)):
    """Per (calendar date as logged, ip): requests, errors, sensitive hits and score. Lines
    whose date cannot be read are left out."""
    flagged = parsed.filter(F.col("date").isNotNull()).select(
        "date", "ip", F.col("status").between(400, 599).alias("is_error"),
        is_sensitive_path("path").alias("is_sensitive"),
    )
    w_req, w_err, w_sens = weights
    agg = flagged.groupBy("date", "ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("is_error").alias("errors"),
        F.count_if("is_sensitive").alias("sensitive"),
    )
    score = w_req * F.col("requests") + w_err * F.col("errors") + w_sens * F.col("sensitive")
    return agg.withColumn("score", score.cast("bigint"))


def intrusion_incidents(parsed: DataFrame, gap_seconds: int = 1800,
                        weights: tuple[int, int, int] = (1, 3, 10)) -> DataFrame:
    """Visits in which a client asked for sensitive paths, from requests with ``event_time``.

    A visit goes on until more than ``gap_seconds`` pass without a request, whatever the date or
    file. Requests of one client within one slot of that length always belong together, so they are
    first summed up per slot, which bounds what a busy client brings to its task, and slots are then
    joined to visits. Requests without a possible time are left out.
    """
    w_req, w_err, w_sens = weights
    at = F.unix_seconds("event_time")
    sensitive = is_sensitive_path("path")
    slots = parsed.where(F.col("event_time").isNotNull()).groupBy(
        F.lower("ip").alias("client"), F.floor(at / gap_seconds).alias("slot"),
        F.when(sensitive, base_path()).alias("probed"),
    ).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status").between(400, 599)).alias("errors"),
        F.count_if(sensitive).alias("sensitive"),
        F.count_if(sensitive & F.col("status").between(200, 299)).alias("served"),
    )
    by_time = Window.partitionBy("client").orderBy("first")
    before = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first") - before <= gap_seconds, 0).otherwise(1)
    visits = slots.withColumn("starts", starts).withColumn("visit", F.sum("starts").over(
        by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    found = visits.groupBy("client", "visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        *[F.sum(c).alias(c) for c in ("requests", "errors", "sensitive", "served")],
        F.count_distinct("probed").alias("probed_paths"),
    ).where("sensitive > 0")
    score = w_req * F.col("requests") + w_err * F.col("errors") + w_sens * F.col("sensitive")
    return found.select("client", utc_time(F.col("first")).alias("visit_start"),
                        utc_time(F.col("last")).alias("visit_end"), "requests", "errors", "sensitive",
                        score.cast("bigint").alias("score"), "probed_paths", "served")


def sort_lines(raw: DataFrame) -> DataFrame:
    """Every line once, either as a request or with the reason why it is none.

    ``copies`` is how often the line came. Requests of IPv4 and IPv6 clients have ``ts`` (UTC), its
    ``day``, ``client`` in lower case, ``method``, ``path`` and ``status``. All other lines have a
    ``reason`` and their ``text``, which requests don't carry through the shuffle.
    """
    before = _before_request()
    time = F.substring_index(before, "[", -1)
    part = F.split("request", r"\s+")
    read = _find_requests(raw, F.explode_outer, F.col("line").alias("text")).select(
        "log_file", "line_no", "text", "request", F.unix_seconds(log_time(time)).alias("at"),
        (before.rlike(IPV4_CLIENT) | before.rlike(IPV6_CLIENT)).alias("has_client"),
        (before.contains("[") & time.rlike(HOUR_IN_TIME)).alias("has_time"),
        F.lower(_first_word(before)).alias("client"))
    reason = (F.when(F.col("request").isNull(), "no request and status after a bracketed time")
              .when(~F.col("has_client"), "no client address")
              .when(~F.col("has_time"), "no bracketed time")
              .when(F.col("at").isNull(), "impossible time"))
    sorted_out = read.withColumn("reason", reason)
    good = F.col("reason").isNull()
    ts = utc_time(F.col("at"))
    values = {
        "ts": ts, "client": F.col("client"), "method": F.ltrim(part[1], F.lit('"')), "path": part[2],
        "status": F.btrim(part[4], F.lit('"')).cast("int")}
    lines = sorted_out.select(
        "log_file", "line_no", "reason", *[F.when(good, v).alias(c) for c, v in values.items()],
        F.when(~good, F.col("text")).alias("text"))
    return lines.groupBy("log_file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in ("reason", *values, "text")],
    ).withColumn("day", F.to_date("ts"))


def delivery_report(lines: DataFrame) -> DataFrame:
    """Per log file, from ``sort_lines``: what arrived, what is missing up to its highest line
    number, and what was loaded or rejected."""
    numbered = F.count_if(F.col("line_no") >= 1)
    return lines.groupBy("log_file").agg(
        F.sum("copies").alias("rows_received"), F.count(F.lit(1)).alias("lines"),
        (F.greatest(F.max("line_no"), F.lit(0)) - numbered).alias("missing_lines"),
        F.count_if(F.col("reason").isNull()).alias("loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
