"""Secret scans: credential-like spans of texts, told apart by who owns them across the corpus.

Fixed patterns find keyed assignments, access keys and long hexadecimal strings. Beyond those, any
random-looking token is a candidate. A string copied between several owners is an example from some
manual, and one that an owner has in many repositories is part of a template; one that few
repositories of a single owner have looks like a live credential. Matches of the fixed patterns get
this verdict, and candidates are reported if they look live.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsmith.llm.bitmap import with_mark
from rowsmith.llm.scratch import Scratch
from rowsmith.llm.text import append

KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{24,}")
CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex", "owned")

SPAN = T.StructType([
    T.StructField("start", T.LongType()), T.StructField("rank", T.IntegerType()),
    T.StructField("end", T.LongType()), T.StructField("digest", T.StringType())])

# Bytes that tokens of 20 and more characters consist of.
TOKEN_BYTE = np.zeros(256, np.uint8)
TOKEN_BYTE[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")] = 1


SWITCH = re.compile(rb"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")
MIN_SWITCHES = 3  # between letters and digits; dated paths and numbered names have fewer
MIN_ENTROPY = 3.0  # bits a character


def entropy(token: bytes) -> float:
    """Bits a character, from how often each character occurs in ``token``."""
    share = np.unique(np.frombuffer(token, np.uint8), return_counts=True)[1] / len(token)
    return float(-(share * np.log2(share)).sum())


def looks_random(token: bytes) -> bool:
    """Not a word or path: digits, upper and lower case mixed, with many different characters, or
    digits all through letters of any case, with high entropy."""
    if not re.search(rb"[0-9]", token):
        return False
    mixed = re.search(rb"[a-z]", token) and re.search(rb"[A-Z]", token)
    if mixed and 2 * len(set(token)) >= min(len(token), 40):
        return True
    return len(SWITCH.findall(token)) >= MIN_SWITCHES and entropy(token) >= MIN_ENTROPY


def find_spans(text: bytes) -> list[tuple[int, int, int, bytes]]:
    """(start, kind's rank, end, secret) of every match in UTF-8 ``text``, in byte offsets.

    A candidate that lies inside a match of a fixed pattern is the same credential and not listed.
    """
    found = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)
                  if m.end() - m.start() >= 20]
    # both other kinds need 20 token characters in a row, which few texts have
    is_token = TOKEN_BYTE[np.frombuffer(text, np.uint8)]
    breaks = np.flatnonzero(is_token == 0)
    gaps = np.diff(breaks, prepend=-1, append=len(text))
    if len(text) >= 20 and gaps.max() > 20:
        found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
        # the furthest end of all fixed matches that start at or before each of them
        fixed = sorted((start, end) for start, _, end, _ in found)
        starts, ends = [a for a, _ in fixed], list(accumulate((b for _, b in fixed), max))
        for m in CANDIDATE.finditer(text):
            before = bisect_right(starts, m.start())
            if (not before or ends[before - 1] < m.end()) and looks_random(m[0]):
                found.append((m.start(), 3, m.end(), m[0]))
    return found


def scan(docs: DataFrame, text: str = "text", output: str = "spans") -> DataFrame:
    """``docs`` with the spans of each whole text in code points, sorted by start and kind.

    The last kind holds candidates only. Each span carries a digest of its secret, never the
    secret itself.
    """
    docs = docs.drop(output)

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()),
                                   ("end", pa.int64()), ("digest", pa.string())]))
        for batch in batches:
            rows = []
            for value in batch.column(text).cast(pa.binary()):
                content = value.as_py() or b""
                found = sorted(find_spans(content))
                row = []
                if found:
                    # a code point starts at every byte that does not continue one
                    starts = (np.frombuffer(content, np.uint8) & 0xC0) != 0x80
                    points = np.concatenate([[0], np.cumsum(starts)])
                    row = [{"start": int(points[a]), "rank": k, "end": int(points[b]),
                            "digest": hashlib.sha256(secret).hexdigest()}
                           for a, k, b, secret in found]
                rows.append(row)
            yield append(batch.select([c for c in batch.schema.names if c != text]),
                         **{output: pa.array(rows, kind)})

    kept = [f for f in docs.schema if f.name != text]
    return docs.mapInArrow(
        spans, T.StructType([*kept, T.StructField(output, T.ArrayType(SPAN))]))


def ownership(candidates: DataFrame) -> DataFrame:
    """Distinct repositories and owners per digest, from rows (digest, repository, owner).

    Repeats go before anything is counted, so a digest that a third of all rows carry is summed
    in every task first.
    """
    by_owner = (candidates.distinct().groupBy("digest", "owner")
                .agg(F.count("*").alias("repositories")))
    return by_owner.groupBy("digest").agg(
        F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))


def find_secrets(docs: DataFrame, key: str, repository: Column, owner: Column,
                 max_owners: int = 1, max_repositories: int = 10) -> DataFrame:
    """One row per document: ``key``, its ``spans`` as array of (start, kind, end), and the
    ``verdicts`` on them in the same order, ``live`` or ``copied``.

    A string is live if at most ``max_owners`` owners and ``max_repositories`` repositories have it
    anywhere in the corpus. Spans of the fixed kinds ``assign``, ``access`` and ``hex`` always
    stay. A candidate becomes a span of kind ``owned`` if it is live. Null texts have no spans; null
    owners and repositories count as one each. Rows with equal or null keys are kept apart.
    """
    with Scratch(docs.sparkSession) as scratch:
        found = scan(docs.select(
            F.col(key).alias("key"), "text",
            F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
            F.coalesce(owner.cast("string"), F.lit("")).alias("owner")))
        found = scratch.store(found.withColumn("row", F.monotonically_increasing_id()), "found")
        each = found.select("row", "repository", "owner", F.explode("spans").alias("span")).select(
            "row", "repository", "owner", "span.*")
        live = scratch.store(
            ownership(each.select("digest", "repository", "owner"))
            .where((F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories))
            .select("digest", F.lit(True).alias("live")), "live")
        # most spans of widely copied strings are told by the bitmap and do not move to the join
        marked = with_mark(each.drop("repository", "owner"), live, ["digest"])
        judged = marked.where("not marked").withColumn("live", F.lit(False)).unionByName(
            marked.where("marked").join(live, "digest", "left")
            .withColumn("live", F.coalesce("live", F.lit(False))))
        by_row = judged.where("live or rank < 3").groupBy("row").agg(F.array_sort(
            F.collect_list(F.struct("start", "rank", "end", "live"))).alias("judged"))
        names = F.array(*map(F.lit, KINDS))
        spans = F.transform("judged", lambda s: F.struct(
            s["start"].alias("start"), names[s["rank"]].alias("kind"), s["end"].alias("end")))
        verdicts = F.transform("judged", lambda s: F.when(s["live"], "live").otherwise("copied"))
        return scratch.keep(found.select("key", "row").join(by_row, "row", "left").select(
            F.col("key").alias(key), F.coalesce(spans, F.array()).alias("spans"),
            F.coalesce(verdicts, F.array()).alias("verdicts")))
