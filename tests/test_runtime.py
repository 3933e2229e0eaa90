"""Shared helpers: size-checked broadcast, scalar attachment, spreading and job folders."""

from __future__ import annotations

from pyspark.sql import functions as F

from rowsmith import runtime


def test_broadcast_only_when_small(spark):
    small = spark.range(10)
    big = spark.range(100)
    joined_small = spark.range(1000).join(runtime.broadcast_if_small(small, 50), "id")
    joined_big = spark.range(1000).join(runtime.broadcast_if_small(big, 50), "id")
    assert "broadcast" in joined_small._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in joined_big._jdf.queryExecution().analyzed().toString().lower()
    assert joined_small.count() == 10 and joined_big.count() == 100


def test_attach_row_adds_scalars_without_a_join(spark):
    df = spark.range(5)
    out = runtime.attach_row(df, df.agg(F.max("id").alias("top")))
    assert [r["top"] for r in out.collect()] == [4] * 5
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_spread_gives_the_same_partitions_for_any_input(spark):
    rows = spark.range(500)
    one, eight = (runtime.spread(x, "id", 4).rdd.glom().collect()
                  for x in (rows.coalesce(1), rows.repartition(8)))
    assert one == eight and len(one) == 4


def test_job_folders_depend_on_input(spark):
    a = runtime.work_path_for(spark, "job", "/data/a")
    b = runtime.work_path_for(spark, "job", "/data/b/")
    assert a != b and a == runtime.work_path_for(spark, "job", "/data/a/")
    assert a.startswith(runtime.checkpoint_root(spark))


def test_command_line_clean_tickets(spark, sf_dir, tmp_path):
    from rowsmith import cli

    out = str(tmp_path / "clean")
    cli.main(["clean-tickets", "--raw", f"{sf_dir}/parking_tickets.parquet", "--output", out])
    assert spark.read.parquet(out).count() > 0
    report = str(tmp_path / "report")
    cli.main(["suspicious-clients", "--logs", f"{sf_dir}/access_log.parquet", "--output", report,
              "--range", "22-02"])
    assert len(spark.read.option("sep", "\t").option("header", True).csv(report).collect()) == 3
