"""Byte-pair tokens against the tiktoken library."""

import os
import random

import tiktoken

from rowsmith.llm import bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_same_ids_as_tiktoken_and_exact_round_trip(spark):
    ranks = bpe.vocabulary(open(RANKS, "rb").read()).ranks
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    draw = random.Random(5)
    texts = ["", None, " ", "\n\n  x", "it's we'll", "<|endoftext|>", "a" * 3000, "ab" * 700,
             "naïve 😀😀 東京 ​", "x" + " " * 500 + "y", "12345 67,89"]
    texts += ["".join(draw.choices("abe hrt \n'é1😀.", k=draw.randrange(200))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = bpe.decode(bpe.encode(docs, RANKS), RANKS).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text), text[:50]
        assert bytes(row.decoded) == text.encode()


def test_other_columns_stay_and_a_clashing_one_is_replaced(spark):
    docs = spark.createDataFrame([(1, "hi", "old")], "n int, text string, token_ids string")
    out = bpe.encode(docs, RANKS)
    assert out.columns == ["n", "text", "token_ids"]
    assert out.first().token_ids and out.limit(0).count() == 0
