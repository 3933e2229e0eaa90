"""Phrase and proximity matches against a search word by word. All texts are made up."""

import random
import re

from rowsmith.llm.decontaminate import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(text, items, size):
    words, hit, found = WORD.findall(lower(text)), set(), set()
    for item_id, item in items:
        terms = WORD.findall(lower(item))
        n = min(size, len(terms))
        for start in range(len(terms) - n + 1 if n else 0):
            for place in range(len(words) - n + 1):
                if words[place:place + n] == terms[start:start + n]:
                    hit.update(range(place, place + n))
                    found.add(item_id)
    return len(words), sorted(hit), sorted(i for i in found if i is not None)


def rows_of(df):
    return {r.doc_id: (r.n_words, sorted(r.hit), sorted(r["items"])) for r in df.collect()}


def test_phrases_match_brute_force(spark):
    draw = random.Random(4)

    def text(n):
        return "".join(draw.choice(["a", "B", "c", "é", "7"]) + draw.choice([" ", "-", ", ", "\n"])
                       for _ in range(n))

    items = [(i, text(draw.randrange(9))) for i in range(12)] + [(3, "a b"), (None, "c c c"), (50, None)]
    texts = [None, "", "...", "A"] + [text(draw.randrange(40)) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: brute_force(t, items, 5) for i, t in enumerate(texts)}
    assert rows_of(find_contamination(docs, benchmark, size=5)) == expected
    assert rows_of(find_contamination(docs, benchmark, size=5, query_bytes=20)) == expected


def test_proximity_equal_keys_and_empty_tables(spark):
    docs = spark.createDataFrame(
        [(1, "one two extra three four", 0), (1, "four three", 0), (None, "one two three four", 0)],
        "doc_id long, text string, items int")
    benchmark = spark.createDataFrame([(9, "one two three four")], "item_id long, text string")
    exact = find_contamination(docs, benchmark, size=4).collect()
    assert sorted((r.n_words, len(r.hit)) for r in exact) == [(2, 0), (4, 4), (5, 0)]
    near = find_contamination(docs, benchmark, size=4, slack=1).collect()
    assert sorted((r.n_words, r["items"]) for r in near) == [(2, []), (4, [9]), (5, [9])]
    assert find_contamination(docs.limit(0), benchmark).count() == 0
    assert find_contamination(docs, benchmark.limit(0)).count() == 3
