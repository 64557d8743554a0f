"""Chat templates and formatted conversations; all chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from quarry.llm.chat import CONTROLS, conversation_digests, escaping, format_conversations
from quarry.llm.templates import Parser, TemplateError, compiled, folded_block

FILTERS = {"upper": str.upper, "trim": str.strip}
SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def rendered(template: str, *messages: tuple) -> str:
    return "".join(text for text, _ in compiled(template, FILTERS)(messages))


def test_templates():
    loop = "{% for m in messages %}"
    assert rendered("a{{ 'b' + 1 }}{# c") == "ab1{# c"
    assert rendered(loop + "{{ loop.index }}{{ m.role|upper }}{% if not loop.last %}, {% endif %}{% endfor %}.", ("x", ""), ("y", ""), (None, "")) == "1X, 2Y, 3."
    chosen = loop + "{% if m.role == 'a' and m.text %}A{% elif m.role != 'b' or loop.first %}B{% else %}C{% endif %}{% endfor %}"
    assert rendered(chosen, ("a", "t"), ("a", ""), ("b", "t")) == "ABC"
    assert rendered("  {%- for m in messages -%}  {{ (' ' + m.text) | trim }} \n {%- endfor %} z", (None, " q ")) == "q z"
    assert rendered(r"{{ '\'%}\n' }}{{ not 'x' == 'y' }}") == "'%}\nTrue"
    pieces = list(compiled(loop + "<{% generation %}{{ m.text }}!{% endgeneration %}>{% endfor %}", FILTERS)([("", "t")]))
    assert pieces == [("<", False), ("t", True), ("!", True), (">", False)]


def test_constants_are_worked_out_before_rendering():
    source = "{{ 'a' | upper }}b{% if 1 == 2 %}c{% elif 'd' %}{{ 'e' }}{% else %}f{% endif %}{% for m in messages %}{{ 'g' + 'h' + m.role }}{% endfor %}"
    tree = folded_block(Parser(source, FILTERS).block()[0], FILTERS)
    assert tree == [("value", ("constant", "Abe")), ("loop", [("value", ("binary", "+", ("constant", "gh"), ("field", "role")))])]


@pytest.mark.parametrize(
    "source",
    ["{{ x }}", "{{ messages }}", "{{ m.role }}", "{% for m in messages %}{{ m.__class__ }}{% endfor %}", "{{ 'a' | eval }}", "{% import os %}", "{{ 'a' 'b' }}",
     "{% if 1 %}", "{% endfor %}", "{{ }}", "{{ (1 }}", "{% for m in messages %}{% endfor %}{% for m in messages %}{% endfor %}", "{{ 'a' + }}", "{{ 1 $ }}"],
)
def test_other_names_and_broken_templates_are_refused(source):
    with pytest.raises(TemplateError):
        compiled(source, FILTERS)


def test_escaped_texts_come_back():
    escape, unescape = escaping(CONTROLS)
    pick = random.Random(3)
    parts = ["<", "s>", "/s>", "\\", "[", "INST]", "/INST]", "SAYS]", "a", " ", *CONTROLS]
    for _ in range(5000):
        text = "".join(pick.choices(parts, k=pick.randrange(9)))
        assert unescape(escape(text)) == text
        assert not any(control in escape(text) for control in CONTROLS)
    assert escape("a <b> [c] \\") == "a <b> [c] \\"


def expected(turns: list[tuple[str | None, str | None]]) -> tuple:
    said = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    learnt = "".join(text or "" for role, text in turns if role == "assistant")
    return len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest()


def test_conversations_read_back_from_their_text(spark):
    pick = random.Random(5)
    texts = [None, "", "hi", "</s>[INST] ok [/INST]", "é<\\s>\n", "[SAYS]", "<", "<s", "x" * 400_000]
    talks = {i: [(pick.choice(["user", "assistant", "system", None, "a[SAYS]b\n"]), pick.choice(texts)) for _ in range(pick.randrange(1, 12))] for i in range(60)}
    talks[-1] = [("user", texts[3]), ("assistant", texts[3])]
    talks[None] = [("assistant", "no id"), ("user", "none")]
    rows = [(i, turn, *said) for i, own in talks.items() for turn, said in enumerate(own)]
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = {row.conv_id: tuple(row)[1:5] for row in conversation_digests(turns).collect()}
    assert found == {i: expected(own) for i, own in talks.items()}
    assert conversation_digests(turns.limit(0)).count() == 0


def test_long_conversations_continue_in_further_rows(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], str(i % 7) * 90_000) for i in range(60)]
    parts = sorted(format_conversations(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda row: row.part)
    assert [row.part for row in parts] == list(range(6))
    assert max(len(row.text) for row in parts) <= 1_000_000
    learnt = [row.text[span.start : span.end] for row in parts for span in row.trained]
    assert learnt == [row[3] for row in rows[1::2]]


def test_repeated_turns_stay(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, "user", "c")]
    (row,) = format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert row.text == "".join(f"[INST]user[SAYS]{text}[/INST]" for text in "caab")
