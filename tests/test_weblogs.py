"""Web-log parsing, flags, scores and rankings on small made-up lines."""

from __future__ import annotations

import pytest

from rowsmith.operators import weblogs as W
from rowsmith.plans import weblogs


def _raw(spark, lines):
    # Made-up log lines for the test.
    rows = [("a.log", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "log_file string, line_no bigint, line string")


def line(ip, path, status, method="GET", hour="14"):
    return f'{ip} - - [09/Mar/2026:{hour}:05:11 +0000] "{method} {path} HTTP/1.1" {status} 512 "-" "x"'


def test_parse_keeps_and_drops(spark):
    lines = [
        line("10.0.0.7", "/admin/users?p=2", "403"),
        '2001:db8::1 - - [09/Mar/2026:14:05:11 +0000] "GET / HTTP/1.1" 200 5 "-" "x"',
        '10.0.0.8 - - [09/Mar/2026:14:05:11 +0000] "GET / HTTP/1.1" 200',
        '10.0.0.9 - - [09/Mar/2026:15:05:11 +0000] "GET /x HTTP/1.1" "404" 12 "-" "x"',
        line("10.0.0.5", "/", "200", method="get"),
        "   ",
        "  " + line("10.0.0.6", "/", "200", hour="03") + "  ",
    ]
    out = {r["line_no"]: r for r in W.parse_access_log(_raw(spark, lines)).collect()}
    assert sorted(out) == [1, 4, 7]
    assert out[1]["path"] == "/admin/users?p=2" and out[1]["status"] == 403
    assert out[4]["status"] == 404 and out[4]["hour"] == 15
    assert out[7]["hour"] == 3


def test_repeated_line_counts_once(spark):
    raw = _raw(spark, [line("10.0.0.1", "/", "200")])
    twice = raw.unionByName(raw)
    assert W.parse_access_log(twice).count() == 1


def test_sensitive_paths(spark):
    paths = ["/admin", "/admin/x", "/.env?a=1", "/administrator", "/config.php", "/Admin",
             "/backups", "/login/"]
    lines = [line("10.0.0.1", p, "200") for p in paths]
    flagged = W.flag_requests(W.parse_access_log(_raw(spark, lines)))
    got = {r["path"]: r["is_sensitive"] for r in flagged.collect()}
    assert got == {"/admin": True, "/admin/x": True, "/.env?a=1": True, "/administrator": False,
                   "/config.php": False, "/Admin": False, "/backups": False, "/login/": True}


def test_score_example(spark):
    lines = [line("10.0.0.1", "/", "200"), line("10.0.0.1", "/x", "404"),
             line("10.0.0.1", "/login", "500")]
    scores = W.score_clients(W.flag_requests(W.parse_access_log(_raw(spark, lines)))).collect()
    assert [(r["requests"], r["errors"], r["sensitive"], r["score"]) for r in scores] == [
        (3, 2, 1, 19)
    ]


def test_top_clients_tie_goes_to_smaller_ip_text(spark):
    lines = [line("10.0.0.9", "/", "200"), line("10.0.0.10", "/", "200")]
    scores = W.score_clients(W.flag_requests(W.parse_access_log(_raw(spark, lines))))
    top = W.top_clients_per_hour(scores, k=1).collect()
    assert [r["ip"] for r in top] == ["10.0.0.10"]


def test_hour_range(spark):
    assert W.parse_hour_range("22-02") == (22, 2)
    for bad in ["", "2-3", "22-2", "aa-bb", "25-01", None]:
        with pytest.raises(ValueError):
            W.parse_hour_range(bad)
    df = spark.range(24).selectExpr("CAST(id AS INT) AS hour")
    assert sorted(r[0] for r in W.filter_hours(df, 22, 2).collect()) == [0, 1, 22, 23]
    assert W.filter_hours(df, 6, 6).count() == 0
    assert sorted(r[0] for r in W.filter_hours(df, 1, 3).collect()) == [1, 2]


def test_report_job_reads_text_logs(spark, tmp_path):
    # Made-up log files for the test.
    import os

    from rowsmith.plans import weblogs as plan

    folder = tmp_path / "logs"
    folder.mkdir()
    lines = [line("10.0.0.1", "/admin", "200"), line("10.0.0.2", "/", "404"),
             line("10.0.0.1", "/admin", "200"), "junk"]
    (folder / "a.log").write_text("\n".join(lines) + "\n")
    out = str(tmp_path / "report")
    plan.write_suspicious_clients_report(spark, str(folder), out, fmt="text")
    rep = plan.read_delimited(spark, out, plan.REPORT_SCHEMA, sep="\t").orderBy("rank").collect()
    assert [(r["ip"], r["score"]) for r in rep] == [("10.0.0.1", 22), ("10.0.0.2", 4)]
    with pytest.raises(ValueError):
        plan.write_suspicious_clients_in_range(spark, str(folder), out, "2-3", fmt="text")
    assert os.path.isdir(out)


def test_hour_range_with_a_line_end_is_refused():
    import pytest

    from rowsmith.operators.weblogs import parse_hour_range

    with pytest.raises(ValueError):
        parse_hour_range("22-02\n")


def test_the_request_follows_the_bracketed_time(spark):
    # Made-up lines with quotes and brackets in unusual places.
    lines = ['1.2.3.4 - "ABC [01/Mar/2026:03:00:00 +0000] "GET /a HTTP/1.1" 200 5',
             '1.2.3.4 [x] [01/Mar/2026:04:00:00 +0000]  "POST\t/b?c=] HTTP/2" "404" 5 "[05/" "GET /z HTTP/1.1" 200 1',
             '1.2.3.4 - "GET /a HTTP/1.1" 200 5', "1.2.3.4 01:02] \"GET /a HTTP/1.1\" 200 5",
             '1.2.3.4.5 - [01/Mar/2026:03:00:00 +0000] "GET /a HTTP/1.1" 200 5']
    out = W.parse_access_log(_raw(spark, lines)).orderBy("line_no").collect()
    assert [(r.line_no, r.hour, r.method, r.path, r.status) for r in out] == [
        (1, 3, "GET", "/a", 200), (2, 4, "POST", "/b?c=]", 404)]


def test_incidents_cross_midnight_zones_and_slots(spark):
    # Made-up requests of two clients; times are written in different zones.
    def at(ip, ts, path, status=200):
        return f'{ip} - - [{ts}] "GET {path} HTTP/1.1" {status} 5 "-" "x"'

    lines = [at("2001:DB8::1", "01/Mar/2026:23:50:00 +0000", "/Admin"),
             at("2001:db8::1", "02/Mar/2026:01:20:00 +0100", "/admin/x?a=1", 403),  # 00:20:00, 1800 s later
             at("2001:db8::1", "02/Mar/2026:00:20:00 +0000", "/admin/x?b=2"),
             at("2001:db8::1", "02/Mar/2026:00:50:01 +0000", "/login", 500),  # 1801 s later
             at("1.2.3.4", "31/Feb/2026:00:00:00 +0000", "/login"), at("1.2.3.4", "01/Mar/2026:00:00:00 +0000", "/"),
             at("dead", "01/Mar/2026:00:00:00 +0000", "/login"), at("a:b", "01/Mar/2026:00:00:00 +0000", "/login")]
    parsed = W.parse_access_log(_raw(spark, lines), with_time=True, ipv6=True)
    rows = [tuple(map(str, r)) for r in W.intrusion_incidents(parsed).orderBy("visit_start").collect()]
    assert rows == [
        ("2001:db8::1", "2026-03-01 23:50:00", "2026-03-02 00:20:00", "3", "1", "2", "26", "1", "1"),
        ("2001:db8::1", "2026-03-02 00:50:01", "2026-03-02 00:50:01", "1", "1", "1", "14", "1", "0")]


def test_loading_lines_again_leaves_none_twice(spark, tmp_path):
    lines = [line("10.0.0.7", "/", "200"), "  no request ", line("2001:DB8::1", "/admin", "404"),
             line("10.0.0.7", "/", "200").replace("/Mar/", "/Foo/"),
             line("10.0.0.7", "/late", "200", hour="23").replace("+0000", "-0200")]
    raw = _raw(spark, lines).where("line_no <> 5")
    for arrived in (raw.where("line_no < 3"), raw.union(raw), _raw(spark, lines), raw.limit(0)):
        report = weblogs.ingest_logs(spark, arrived, str(tmp_path)).collect()
    assert report == []
    found = spark.read.parquet(f"{tmp_path}/requests").orderBy("line_no").collect()
    assert [(r.line_no, r.client, r.path, str(r.day)) for r in found] == [
        (1, "10.0.0.7", "/", "2026-03-09"), (3, "2001:db8::1", "/admin", "2026-03-09"),
        (5, "10.0.0.7", "/late", "2026-03-10")]
    rejected = spark.read.parquet(f"{tmp_path}/rejected").orderBy("line_no").collect()
    assert [(r.line_no, r.text, r.reason) for r in rejected] == [
        (2, lines[1], "no request and status after a bracketed time"), (4, lines[3], "impossible time")]


def test_delivery_report_counts_copies_and_gaps(spark):
    row = line("10.0.0.7", "/", "200")
    raw = spark.createDataFrame([("a", n, row) for n in (1, 2, 2, 5)] + [("b", 1, "x")],
                                "log_file string, line_no bigint, line string")
    report = {r.log_file: tuple(r)[1:6] for r in W.delivery_report(W.sort_lines(raw)).collect()}
    assert report == {"a": (4, 3, 2, 3, 0), "b": (1, 1, 0, 0, 1)}
