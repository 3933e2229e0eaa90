"""The pipeline on a small corpus made up for the test, with one case for every stage."""

import random

import corpus_pipeline


def test_each_stage_drops_its_cases_and_keeps_the_rest(spark, tmp_path):
    draw = random.Random(9)

    def text(n=60):
        return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))

    def insult(i):
        return draw.choice([" you moron!", " moron", " Moron, yes"]) if i % 5 == 0 else ""

    rows = [(i, text() + insult(i), "en", f"s{i % 3}", 0) for i in range(400)]
    labels = [(i, 1, int(i % 5 == 0)) for i in range(0, 300)]
    item, copied, near = text(12), text(), text(200)
    special = {1000: copied, 1001: copied, 1002: near, 1003: near + " end", 1004: f"{text()} {item} {text()}",
               1005: f"{text()} moron {text()}", 1006: "", 1007: None}
    rows += [(i, t, None, "x", None) for i, t in special.items()] + [(None, "no id", "en", "x", 5)]
    where = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{where}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{where}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{where}/benchmark.parquet")

    left = corpus_pipeline.run(spark, where).collect()
    kept = {r.doc_id for r in left}
    assert kept == {i for i in range(400) if i % 5} | {1001, 1002, 1007, None}
    assert all(r.exact for r in left) and len(left) == len(kept)
    assert left[0].asDict().keys() == {"doc_id", "lang", "source", "n_chars", "token_ids", "exact"}


def test_every_stage_keeps_columns_of_any_name(spark, tmp_path):
    names = ["bit", "page", "marked", "bits", "file", "place", "toxicity", "decoded", "token_ids", "exact"]
    texts = ["one text of a few words", "one text of a few words", "another one"]
    where = str(tmp_path)
    spark.createDataFrame([(i, t, *names) for i, t in enumerate(texts)],
                          ", ".join(["doc_id long", "text string", *(f"{n} string" for n in names)])
                          ).write.parquet(f"{where}/documents.parquet")
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(f"{where}/labels.parquet")
    spark.createDataFrame([(1, "not in any of them")], "item_id long, text string"
                          ).write.parquet(f"{where}/benchmark.parquet")
    docs = spark.read.parquet(f"{where}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, docs, where).select(names).collect()
        assert {tuple(r) for r in rows} == {tuple(names)}, name


def test_short_benchmark_items_reject_nothing(spark, tmp_path):
    ten = "één two, three four five six seven eight nine ten"
    spark.createDataFrame([(1, "two"), (2, ten)], "item_id long, text string"
                          ).write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "one two three"), (2, f"so {ten} then")], "doc_id long, text string")
    left = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))
    assert [r.doc_id for r in left.collect()] == [1]
