"""Web-log jobs: from raw log lines to per-hour client scores and suspicious-client reports.

Each ``(spark, tables_dir)`` function reads the raw ``access_log`` table from ``tables_dir``
and returns the result DataFrame. The ``*_SQL`` constants state the same results in DuckDB
SQL over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators import weblogs as W
from ..runtime import cut_lineage, work_path_for
from ..sources.files import read_log_files
from ..sources.sinks import append_new, read_delimited, write_delimited, write_parquet
from ..sources.tables import read_parquet, read_table, ACCESS_LOG


def _flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.flag_requests(W.parse_access_log(read_table(spark, tables_dir, "access_log")))


def access_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed requests, one per distinct (log_file, line_no), unparseable lines dropped."""
    return W.parse_access_log(read_table(spark, tables_dir, "access_log"))


def access_log_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed requests marked as errors and as sensitive-path hits."""
    return _flagged(spark, tables_dir)


def client_scores_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, errors, sensitive hits and suspicion score per (hour of day, client)."""
    # flags first, so that the shuffle that drops repeated lines carries no path
    lines = W.parse_access_log(read_table(spark, tables_dir, "access_log"), dedupe=False)
    flagged = (W.flag_requests(lines).drop("path", "status")
               .dropDuplicates(["log_file", "line_no"]))
    return W.score_clients(flagged).select(
        "hour", "ip", "requests", "errors", "sensitive", "score"
    )


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("ip", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("requests", T.LongType()),
        T.StructField("errors", T.LongType()),
        T.StructField("sensitive", T.LongType()),
    ]
)


def read_log_input(spark: SparkSession, log_path: str, fmt: str = "parquet") -> DataFrame:
    """Raw log lines as ``(log_file, line_no, line)``: a Parquet table of lines, or a folder
    of plain-text log files (``fmt='text'``)."""
    if fmt == "text":
        return read_log_files(spark, log_path)
    if fmt == "parquet":
        return read_parquet(spark, log_path, ACCESS_LOG)
    raise ValueError(f"unknown log input format {fmt!r}")


def write_suspicious_clients_report(
    spark: SparkSession, log_path: str, output_dir: str, k: int = 3, fmt: str = "parquet"
) -> None:
    """Job: read raw log lines at ``log_path`` (a Parquet table, or with ``fmt='text'`` a
    folder of log files) and write the top-``k`` clients of every hour to ``output_dir`` as
    tab-separated text with a header, replacing earlier output.

    The report has at most ``24 * k`` rows, so it is written as one file.
    """
    raw = read_log_input(spark, log_path, fmt)
    scores = W.score_clients(W.flag_requests(W.parse_access_log(raw)))
    report = W.top_clients_per_hour(scores, k).orderBy("hour", "rank").coalesce(1)
    write_delimited(report, output_dir, sep="\t")


def suspicious_clients_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most suspicious clients of each hour, written as a TSV report and read back."""
    out = work_path_for(spark, "suspicious_clients_hourly", tables_dir)
    write_suspicious_clients_report(spark, f"{tables_dir}/access_log.parquet", out)
    return read_delimited(spark, out, REPORT_SCHEMA, sep="\t")


def write_suspicious_clients_in_range(
    spark: SparkSession, log_path: str, output_dir: str, hour_range: str, k: int = 3,
    fmt: str = "parquet",
) -> None:
    """Job: the overall top-``k`` (hour, client) pairs within ``hour_range`` ('SS-EE', may
    wrap past midnight), written as tab-separated text. A malformed range raises before any
    data is read."""
    start, end = W.parse_hour_range(hour_range)
    raw = read_log_input(spark, log_path, fmt)
    scores = W.score_clients(W.flag_requests(W.parse_access_log(raw)))
    report = W.top_clients_in_range(scores, start, end, k).coalesce(1)
    write_delimited(report, output_dir, sep="\t")


RANGE_REPORT_SCHEMA = T.StructType(
    [REPORT_SCHEMA["rank"], REPORT_SCHEMA["hour"]]
    + [REPORT_SCHEMA[c] for c in ("ip", "score", "requests", "errors", "sensitive")]
)


def suspicious_clients_in_range(
    spark: SparkSession, tables_dir: str, hour_range: str = "22-02"
) -> DataFrame:
    """Top three (hour, client) pairs between 22:00 and 02:00, written as a TSV report and
    read back."""
    out = work_path_for(spark, "suspicious_clients_in_range", tables_dir)
    write_suspicious_clients_in_range(
        spark, f"{tables_dir}/access_log.parquet", out, hour_range
    )
    return read_delimited(spark, out, RANGE_REPORT_SCHEMA, sep="\t")


def suspicious_client_sensitive_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensitive base paths probed by each hour's top-3 clients, with hit counts."""
    # The per-path table is small; checkpointing it lets the ranking and the hit list share
    # one parse, deduplication and shuffle of the log.
    paths = cut_lineage(W.path_counts(_flagged(spark, tables_dir)))
    return W.sensitive_hits_of_top(paths)


def intrusion_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit that probed sensitive paths, IPv6 clients included, and whether a probe got
    through."""
    lines = W.parse_access_log(read_table(spark, tables_dir, "access_log"), with_time=True, ipv6=True)
    return W.intrusion_incidents(lines)


def approx_distinct_clients_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct client addresses per hour of day (HyperLogLog++, 1% error)."""
    parsed = W.parse_access_log(read_table(spark, tables_dir, "access_log"), dedupe=False)
    return W.approx_distinct_clients_per_hour(parsed)


def client_scores_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, errors, sensitive hits and score per calendar date and client, so that an
    attack on one day is not blended with the same hour of other days."""
    raw = read_table(spark, tables_dir, "access_log")
    return W.score_clients_by_date(W.parse_access_log(raw, with_date=True)).select(
        "date", "ip", "requests", "errors", "sensitive", "score"
    )


def ingest_logs(spark: SparkSession, raw: DataFrame, output_dir: str) -> DataFrame:
    """Job: add raw log lines to the table ``output_dir``/requests, split by UTC day, and the lines
    that are no requests to ``output_dir``/rejected. Lines that are there already, from an earlier or
    an interrupted run, are not added again. Returns the delivery report of ``raw`` per file."""
    staged = f"{output_dir}/staged"
    write_parquet(W.sort_lines(raw), staged)
    lines = spark.read.parquet(staged)
    keys = ["log_file", "line_no"]
    append_new(lines.where("reason is null").drop("reason", "text", "copies"),
               f"{output_dir}/requests", keys, partition_by="day")
    append_new(lines.where("reason is not null").select(*keys, "text", "reason"),
               f"{output_dir}/rejected", keys)
    return W.delivery_report(lines)


def access_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the log lines into the request table and report per file whether it arrived whole."""
    return ingest_logs(spark, read_table(spark, tables_dir, "access_log"),
                       work_path_for(spark, "access_log_ingest", tables_dir))


# DuckDB statement of the parsed-request table, shared by the statements below.
_PARSED_SQL = r"""
WITH raw AS (SELECT DISTINCT log_file, line_no, line FROM access_log),
s AS (
  SELECT log_file, line_no,
         trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS l
  FROM raw
),
placed AS (
  SELECT log_file, line_no, l,
    regexp_extract(l, '\]\s+"[A-Z]+\s+\S+\s+[^\s"]+"\s+"?[0-9]{3}"?\s') AS request
  FROM s
),
fields AS (
  SELECT log_file, line_no, substr(l, 1, instr(l, request) - 1) AS before,
    string_split_regex(request, '\s+') AS f
  FROM placed WHERE request <> ''
),
clients AS (
  SELECT log_file, line_no, regexp_extract(before, '^\S+') AS ip, ltrim(f[2], '"') AS method,
    f[3] AS path, regexp_extract(before, '\[([^\[]+)$', 1) AS ts,
    CAST(trim(f[5], '"') AS INTEGER) AS status
  FROM fields WHERE regexp_matches(before, '^\S+\s')
),
m AS (SELECT * FROM clients WHERE regexp_matches(ip, '^[0-9]{1,3}([.][0-9]{1,3}){3}$')),
parsed AS (
  SELECT log_file, line_no, ip, CAST(regexp_extract(ts, '^[^:]*:([0-9]{2})', 1) AS INTEGER) AS hour,
         method, path, status
  FROM m WHERE regexp_extract(ts, '^[^:]*:([0-9]{2})', 1) <> ''
),
flagged AS (
  SELECT *, status BETWEEN 400 AND 599 AS is_error,
    (split_part(path, '?', 1) IN ('/admin', '/login', '/wp-login.php', '/.env', '/phpmyadmin',
       '/cgi-bin', '/user_login.php', '/.git', '/config', '/backup')
     OR starts_with(split_part(path, '?', 1), '/admin/') OR starts_with(split_part(path, '?', 1), '/login/')
     OR starts_with(split_part(path, '?', 1), '/wp-login.php/') OR starts_with(split_part(path, '?', 1), '/.env/')
     OR starts_with(split_part(path, '?', 1), '/phpmyadmin/') OR starts_with(split_part(path, '?', 1), '/cgi-bin/')
     OR starts_with(split_part(path, '?', 1), '/user_login.php/') OR starts_with(split_part(path, '?', 1), '/.git/')
     OR starts_with(split_part(path, '?', 1), '/config/') OR starts_with(split_part(path, '?', 1), '/backup/')) AS is_sensitive
  FROM parsed
),
scores AS (
  SELECT hour, ip, count(*)::BIGINT AS requests, count_if(is_error)::BIGINT AS errors,
         count_if(is_sensitive)::BIGINT AS sensitive,
         (count(*) + 3 * count_if(is_error) + 10 * count_if(is_sensitive))::BIGINT AS score
  FROM flagged GROUP BY hour, ip
),
top3 AS (
  SELECT * FROM (
    SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY score DESC, ip ASC) AS INTEGER) AS rank,
           ip, score, requests, errors, sensitive FROM scores
  ) WHERE rank <= 3
)
"""

ACCESS_LOG_PARSE_SQL = _PARSED_SQL + "SELECT * FROM parsed"
ACCESS_LOG_FLAGS_SQL = (
    _PARSED_SQL
    + "SELECT log_file, line_no, ip, hour, path, status, is_error, is_sensitive FROM flagged"
)
CLIENT_SCORES_HOURLY_SQL = _PARSED_SQL + "SELECT * FROM scores"
SUSPICIOUS_CLIENTS_HOURLY_SQL = _PARSED_SQL + "SELECT * FROM top3"
SUSPICIOUS_CLIENTS_IN_RANGE_SQL = _PARSED_SQL + """
SELECT CAST(row_number() OVER (ORDER BY score DESC, hour ASC, ip ASC) AS INTEGER) AS rank,
       hour, ip, score, requests, errors, sensitive
FROM scores WHERE hour >= 22 OR hour < 2
ORDER BY score DESC, hour ASC, ip ASC LIMIT 3
"""
SUSPICIOUS_CLIENT_SENSITIVE_PATHS_SQL = _PARSED_SQL + """
SELECT f.hour, f.ip, split_part(f.path, '?', 1) AS base_path, count(*)::BIGINT AS hits
FROM flagged f JOIN top3 t ON f.hour = t.hour AND f.ip = t.ip
WHERE f.is_sensitive
GROUP BY 1, 2, 3
"""

CLIENT_SCORES_BY_DATE_SQL = _PARSED_SQL.replace(
    "method, path, status\n",
    "method, path, status, "
    "try_strptime(regexp_extract(ts, '^([0-9]{2}/[A-Za-z]{3}/[0-9]{4})', 1), '%d/%b/%Y')::DATE AS date\n",
) + """
SELECT date, ip, count(*)::BIGINT AS requests, count_if(is_error)::BIGINT AS errors,
       count_if(is_sensitive)::BIGINT AS sensitive,
       (count(*) + 3 * count_if(is_error) + 10 * count_if(is_sensitive))::BIGINT AS score
FROM flagged WHERE date IS NOT NULL GROUP BY date, ip
"""

INTRUSION_INCIDENTS_SQL = _PARSED_SQL + """,
timed AS (
  SELECT lower(ip) AS client, split_part(path, '?', 1) AS base, status,
         try_strptime(ts, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' AS ts
  FROM clients
  WHERE regexp_extract(ts, '^[^:]*:([0-9]{2})', 1) <> ''
    AND (regexp_matches(ip, '^[0-9]{1,3}([.][0-9]{1,3}){3}$')
         OR (regexp_matches(ip, '^[0-9a-fA-F.:]+$') AND len(ip) - len(replace(ip, ':', '')) >= 2))
),
risky AS (
  SELECT *, EXISTS (
    SELECT 1 FROM (VALUES ('/admin'), ('/login'), ('/wp-login.php'), ('/.env'), ('/phpmyadmin'),
      ('/cgi-bin'), ('/user_login.php'), ('/.git'), ('/config'), ('/backup')) p(prefix)
    WHERE base = prefix OR starts_with(base, prefix || '/')) AS sensitive
  FROM timed WHERE ts IS NOT NULL
),
visits AS (
  SELECT *, sum(starts) OVER (PARTITION BY client ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit
  FROM (SELECT *, CASE WHEN date_diff('second', lag(ts) OVER (PARTITION BY client ORDER BY ts), ts) <= 1800
                       THEN 0 ELSE 1 END AS starts FROM risky)
)
SELECT client, min(ts) AS visit_start, max(ts) AS visit_end, count(*)::BIGINT AS requests,
       count_if(status BETWEEN 400 AND 599)::BIGINT AS errors, count_if(sensitive)::BIGINT AS sensitive,
       (count(*) + 3 * count_if(status BETWEEN 400 AND 599) + 10 * count_if(sensitive))::BIGINT AS score,
       count(DISTINCT CASE WHEN sensitive THEN base END)::BIGINT AS probed_paths,
       count_if(sensitive AND status BETWEEN 200 AND 299)::BIGINT AS served
FROM visits GROUP BY client, visit HAVING count_if(sensitive) > 0
"""

ACCESS_LOG_INGEST_SQL = _PARSED_SQL + """,
good AS (
  SELECT log_file, line_no, try_strptime(ts, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' AS ts
  FROM clients
  WHERE regexp_extract(ts, '^[^:]*:([0-9]{2})', 1) <> ''
    AND (regexp_matches(ip, '^[0-9]{1,3}([.][0-9]{1,3}){3}$')
         OR (regexp_matches(ip, '^[0-9a-fA-F.:]+$') AND len(ip) - len(replace(ip, ':', '')) >= 2))
),
loaded AS (SELECT log_file, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts
           FROM good WHERE ts IS NOT NULL GROUP BY log_file)
SELECT a.log_file, count(*)::BIGINT AS rows_received, count(DISTINCT line_no)::BIGINT AS lines,
       (max(line_no) - count(DISTINCT line_no))::BIGINT AS missing_lines,
       coalesce(any_value(l.n), 0)::BIGINT AS loaded,
       (count(DISTINCT line_no) - coalesce(any_value(l.n), 0))::BIGINT AS rejected,
       any_value(l.first_ts) AS first_ts, any_value(l.last_ts) AS last_ts
FROM access_log a LEFT JOIN loaded l ON a.log_file IS NOT DISTINCT FROM l.log_file
GROUP BY a.log_file
"""
