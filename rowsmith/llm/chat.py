"""Chat formatting: conversations become one marked-up text with a loss flag per segment."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Template:
    """How turns are marked, which roles may follow each other and which are learnt from.

    ``order`` is a finite-state machine: its states are the roles, with ``start`` before the first
    turn, and each state lists the roles that may come next. A conversation may end in a state of
    ``final``. Control strings begin with ``opening``; a backslash inside every such beginning in
    a text, and before every backslash, keeps texts from being read as control strings.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    opening: str = "<|"
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })
    final: tuple[str, ...] = ("assistant",)
    learnt: tuple[str, ...] = ("assistant",)

    def escape(self, text: str) -> str:
        broken = self.opening[0] + "\\" + self.opening[1:]
        return text.replace("\\", "\\\\").replace(self.opening, broken)

    def escape_role(self, role: str) -> str:
        return self.escape(role).replace("\n", "\\\n")

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def step(self, state: str, role: str, text: str) -> tuple[bool, list[tuple[str, bool]]]:
        """Take the turn (role, text) in ``state``: whether the order allows it, and the text segments
        that it emits, each with its loss flag. The role is the next state."""
        return role in self.order.get(state, ()), [
            (f"{self.start}{self.escape_role(role)}\n", False),
            (self.escape(text), role in self.learnt),
            (f"{self.end}\n", False)]

    def run(self, turns: Iterable[tuple[str, str]]) -> tuple[list[tuple[str, bool]], int | None]:
        """All segments of a conversation, and the index of its first turn out of order: the number of
        turns if the end comes too early, None if all is in order."""
        state, emitted, first_break, n = "start", [], None, 0
        for n, (role, text) in enumerate(turns, 1):
            allowed, segments = self.step(state, role, text)
            if not allowed and first_break is None:
                first_break = n - 1
            emitted += segments
            state = role
        return emitted, n if first_break is None and state not in self.final else first_break

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """The (role, text) turns of a formatted conversation."""
        turn = re.compile(
            re.escape(self.start) + r"((?:[^\\\n]|\\.)*)\n(.*?)" + re.escape(self.end) + r"\n",
            re.DOTALL)
        return [(self.unescape(r), self.unescape(t)) for r, t in turn.findall(formatted)]


CHATML = Template()


def format_conversations(turns: DataFrame, template: Template = CHATML) -> DataFrame:
    """One row per ``conv_id`` with its ``segments`` (text, loss), in order of ``turn``.

    ``first_break`` is the index of the first turn that the template's role order does not allow
    (the number of turns if the conversation ends too early), null if all are in order. Such
    conversations are formatted like the others, so that the caller decides. Null roles and texts
    count as empty, a null turn number comes first, and turns of equal number follow role and
    text. Rows without a conv_id form one conversation. Other columns are ignored. A conversation
    becomes one row, so it must fit into one (2 GB).
    """
    listed = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    segment = pa.struct([("text", pa.string()), ("loss", pa.bool_())])

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):  # one at a time: conversations can be long
                said = [(t["role"], t["text"]) for t in batch.column("turns")[i].as_py()]
                segments, first_break = template.run(said)
                out = [{"text": t, "loss": loss} for t, loss in segments]
                yield pa.RecordBatch.from_arrays([
                    batch.column("conv_id").slice(i, 1),
                    pa.array([first_break], pa.int32()),
                    pa.array([out], pa.list_(segment)),
                ], names=["conv_id", "first_break", "segments"])

    return listed.mapInArrow(formatted, T.StructType([
        listed.schema["conv_id"],
        T.StructField("first_break", T.IntegerType()),
        T.StructField("segments", T.ArrayType(T.StructType([
            T.StructField("text", T.StringType()), T.StructField("loss", T.BooleanType())]))),
    ]))


def read_back(formatted: DataFrame, template: Template = CHATML) -> DataFrame:
    """What a reader of the formatted text gets: ``turns`` (role, text), the whole ``formatted``
    text and ``learnt``, the unescaped text under the loss mask. ``first_break`` stays."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        for batch in batches:
            segments = batch.column("segments").to_pylist()
            texts = ["".join(s["text"] for s in row) for row in segments]
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id"),
                pa.array([[{"role": r, "text": t} for r, t in template.read(text)]
                          for text in texts], pa.list_(turn)),
                pa.array(texts, pa.string()),
                pa.array(["".join(template.unescape(s["text"]) for s in row if s["loss"])
                          for row in segments], pa.string()),
                batch.column("first_break"),
            ], names=["conv_id", "turns", "formatted", "learnt", "first_break"])

    return formatted.mapInArrow(read, T.StructType([
        formatted.schema["conv_id"],
        T.StructField("turns", T.ArrayType(T.StructType([
            T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))),
        T.StructField("formatted", T.StringType()),
        T.StructField("learnt", T.StringType()),
        formatted.schema["first_break"],
    ]))
