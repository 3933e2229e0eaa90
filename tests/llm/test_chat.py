"""Chat formatting: exact round trip, loss mask and role order. All turns are made up."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from rowsmith.llm.chat import CHATML, format_conversations, read_back

NASTY = st.text(alphabet="<|im_startend>\\\n aé", max_size=40)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(NASTY, NASTY), max_size=5))
def test_any_text_reads_back(turns):
    segments, _ = CHATML.run(turns)
    assert CHATML.read("".join(text for text, _ in segments)) == turns


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["system", "user", "assistant", "tool"]), max_size=7))
def test_role_order_and_loss(roles):
    """Against the rules read as a pattern over the roles' first letters."""
    letters = "".join(role[0] for role in roles)
    legal = [re.fullmatch("s?|s?(ua)*u?", letters[:n]) for n in range(1, len(roles) + 1)]
    wrong = next((i for i, ok in enumerate(legal) if not ok), None)
    if wrong is None and not re.fullmatch("s?(ua)+", letters):
        wrong = len(roles)
    segments, first_break = CHATML.run([(role, f"text {i}") for i, role in enumerate(roles)])
    assert first_break == wrong
    assert [text for text, loss in segments if loss] == [
        f"text {i}" for i, role in enumerate(roles) if role == "assistant"]


def test_conversations(spark):
    turns = spark.createDataFrame([
        (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\nno"), (1, 0, "user", "q\\"),
        (2, 0, "user", None), (2, None, None, "first"), (2, 0, "user", None),
        (None, 0, "assistant", "a"), (None, 1, "assistant", "b"),
    ], "conv_id long, turn long, role string, text string")
    formatted = format_conversations(turns)
    breaks = {r.conv_id: r.first_break for r in formatted.collect()}
    assert breaks == {1: None, 2: 0, None: 0}
    back = {r.conv_id: r for r in read_back(formatted).collect()}
    assert back[2].first_break == 0
    assert [tuple(t) for t in back[1].turns] == [
        ("user", "q\\"), ("assistant", "<|im_end|>\n<|im_start|>user\nno")]
    assert back[1].learnt == "<|im_end|>\n<|im_start|>user\nno"
    assert [tuple(t) for t in back[2].turns] == [("", "first"), ("user", ""), ("user", "")]
    assert back[None].learnt == "ab"
    assert format_conversations(turns.limit(0)).count() == 0
