"""Round trips through the text layouts: write with Spark, read back with the readers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from rowsmith.plans.tickets import write_revenue_hotspots
from rowsmith.sources import files, sinks
from rowsmith.sources.files import read_csv, read_heart_csv
from rowsmith.sources.tables import read_table


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_log_files_get_exact_line_numbers(spark):
    # Made-up log files for the test.
    folder = tempfile.mkdtemp(prefix="logs-")
    expected = []
    for name, n in [("a.log", 40), ("b.log", 7)]:
        with open(os.path.join(folder, name), "w") as fh:
            for i in range(1, n + 1):
                fh.write(f"10.0.0.{i % 9} - - [01/Mar/2026:0{i % 10}:00:00 +0000] line {i}\n")
                expected.append((name, i, f"line {i}"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = files.read_log_files(spark, folder).select(
            F.element_at(F.split("log_file", "/"), -1).alias("f"), "line_no",
            F.regexp_extract("line", r"(line \d+)$", 1),
        )
        assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_tickets_csv_round_trip_with_and_without_header(spark, sf_dir):
    table = read_table(spark, sf_dir, "parking_tickets")
    for header in (True, False):
        out = tempfile.mkdtemp(prefix="tickets-") + "/csv"
        sinks.write_delimited(table.repartition(3), out, header=header)
        back = files.read_tickets_csv(spark, out)
        assert back.count() == table.count()
        key = ["summons_number"]
        norm = lambda df: df.select(  # blank and null both read back as null
            *[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if c != "summons_number"
              else F.col(c) for c in df.columns])
        assert rows(norm(back), key) == rows(norm(table), key)


def test_clickstream_tsv_and_csv(spark, sf_dir):
    table = read_table(spark, sf_dir, "click_events")
    for sep in ("\t", ","):
        out = tempfile.mkdtemp(prefix="clicks-") + "/txt"
        sinks.write_delimited(table.coalesce(1), out, sep=sep)
        back = files.read_clickstream(spark, out)
        assert back.count() == table.count()


def test_clickstream_short_rows(spark):
    folder = tempfile.mkdtemp(prefix="short-")
    with open(os.path.join(folder, "x.csv"), "w") as fh:
        fh.write("event_id,user_id,timestamp,session_id,event_type,product_id,category,price,device_type,traffic_source\r\n")
        fh.write("1,u1,2024-01-01 10:00:00,s,view,p,c,1.0,mobile,\r\n")
        fh.write("2,u1,2024-01-01 10:00:00,s,view,p,c,1.0,mobile\r\n")
        fh.write('3,u1,2024-01-01 10:00:00,s,view,p,"a,b",1.0,mobile,ads\n')
    got = files.read_clickstream(spark, folder).collect()
    assert sorted(r["event_id"] for r in got) == [1, 3]


def test_census_junk_line_and_fines_and_centroids(spark):
    folder = tempfile.mkdtemp(prefix="census-")
    with open(os.path.join(folder, "adult.test"), "w") as fh:
        fh.write("|1x3 Cross validator\n")
        fh.write("25, Private, 226802, 11th, 7, Never-married, Machine, Own-child, Black, Male, 0, 0, 40, US, <=50K.\n")
    df = files.read_census_csv(spark, folder)
    assert df.count() == 1 and df.first()["income"] == " <=50K."
    cents = tempfile.mkdtemp(prefix="cent-")
    with open(os.path.join(cents, "c.txt"), "w") as fh:
        fh.write("0,0.1,0.6,0.7\n1,0.25,0.3\nx,1,2,3\n3,0.15,0.08,0.05\n")
    assert [r["cluster"] for r in files.read_centroids(spark, cents).orderBy("cluster").collect()] == [0, 3]


def test_comments_multiline_round_trip(spark, sf_dir):
    table = read_table(spark, sf_dir, "comments_train")
    out = tempfile.mkdtemp(prefix="comments-") + "/csv"
    sinks.write_delimited(table, out)
    back = files.read_comments_csv(spark, out)
    norm = lambda df: df.select("id", F.coalesce("comment_text", F.lit("")), "toxic")
    assert rows(norm(back), ["id"]) == rows(norm(table), ["id"])


def test_csv_types_from_the_reader_and_heart_files(spark, tmp_path):
    (tmp_path / "h.csv").write_text("patient_id,male,age\n7,1,NA\n")
    assert dict(read_csv(spark, str(tmp_path), infer=True).dtypes) == {
        "patient_id": "int", "male": "int", "age": "string"}
    row = read_heart_csv(spark, str(tmp_path)).first()
    assert (row["patient_id"], row["male"], row["age"], row["glucose"]) == (7, "1", "NA", None)


def test_hotspots_use_the_cleaned_table_once_it_is_whole(spark, tmp_path):
    """Without a finished cleaned table the raw tickets are cleaned on the way."""
    def tickets(street, n):  # made-up tickets
        return spark.range(n).select(
            F.col("id").alias("summons_number"), F.lit("P").alias("plate_id"), F.lit("21").alias("violation_code"),
            F.lit("2024-05-05").alias("issue_date"), F.lit("5").alias("street_code1"), F.lit(street).alias("street_name"))

    raw, cleaned, fines, out = (str(tmp_path / x) for x in ("raw", "cleaned", "fines", "out"))
    tickets("RAW ST", 3).write.parquet(raw)
    spark.createDataFrame([("21", "x", "65")], "code string, label string, fine string").write.parquet(fines)

    def top():
        write_revenue_hotspots(spark, cleaned, raw, fines, out)
        return [(r.street_name, r.tickets, r.revenue) for r in spark.read.parquet(out).collect()]

    assert top() == [("RAW ST", 3, 195)]
    tickets("CLEAN ST", 2).write.parquet(cleaned)
    assert top() == [("CLEAN ST", 2, 130)]
    (tmp_path / "cleaned" / "_SUCCESS").unlink()
    assert top() == [("RAW ST", 3, 195)]
