"""Conversations as training text, by a chat template, with the parts that a model learns to write."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.templates import compiled

#: Strings that structure the text; inside a message they are escaped.
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "[SAYS]")
#: What the assistant says stands between ``<s>`` and ``</s>``; other turns also name their role.
TEMPLATE = """
{%- for message in messages -%}
  {%- if message.role == 'assistant' -%}
    {{ '<s>' }}{% generation %}{{ message.text | escape }}{% endgeneration %}{{ '</s>' }}
  {%- else -%}
    {{ '[INST]' + message.role | escape + '[SAYS]' }}{{ message.text | escape }}{{ '[/INST]' }}
  {%- endif -%}
{%- endfor -%}
"""
TURN = re.compile(r"<s>(?P<said>.*?)</s>|\[INST\](?P<role>.*?)\[SAYS\](?P<text>.*?)\[/INST\]", re.DOTALL)
#: Characters after which a long conversation continues in a new row, and of all rows sent on at once.
PART, BATCH = 1_000_000, 4_000_000
FORMATTED = "conv_id bigint, part int, text string, trained array<struct<start:int,end:int>>"
ARROW_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def escaping(controls: Iterable[str]) -> tuple[Callable[[str], str], Callable[[str], str]]:
    r"""Functions that escape control strings in a text and bring the text back.

    A backslash goes after the first character, as in ``<\s>``. Strings that
    look escaped already get one more, so every text comes back as it was, and
    texts without such strings don't change.
    """
    rest = "|".join(rf"(?<={re.escape(c[0])}){{}}(?=\\*{re.escape(c[1:])})" for c in controls)
    plain, escaped = re.compile(rest.replace("{}", "")), re.compile(rest.replace("{}", r"\\"))
    return lambda text: plain.sub(r"\\", text), lambda text: escaped.sub("", text)


def row_values(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """The rows of all batches, converted one at a time."""
    for batch in batches:
        yield from zip(*((value.as_py() for value in batch.column(name)) for name in names))


def _format(template: str, controls: tuple[str, ...]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = {"escape": escaping(controls)[0], "trim": str.strip, "upper": str.upper, "lower": str.lower}
        render, rows, waiting = compiled(template, filters), [], 0
        for conversation, turns in groupby(row_values(batches, "conv_id", "role", "text"), key=lambda turn: turn[0]):
            part, texts, spans, size = 0, [], [], 0
            for text, trained in render((role, text) for _, role, text in turns):
                if size and size + len(text) > PART:
                    rows.append((conversation, part, "".join(texts), spans))
                    part, texts, spans, waiting, size = part + 1, [], [], waiting + size, 0
                    if waiting > BATCH:
                        yield _batch(rows)
                        rows, waiting = [], 0
                if trained:
                    spans.append((size, size + len(text)))
                texts.append(text)
                size += len(text)
            rows.append((conversation, part, "".join(texts), spans))
            waiting += size
            if waiting > BATCH or len(rows) > 10_000:
                yield _batch(rows)
                rows, waiting = [], 0
        if rows:
            yield _batch(rows)

    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    conversations, parts, texts, spans = zip(*rows)
    spans = [[{"start": a, "end": b} for a, b in own] for own in spans]
    columns = [pa.array(conversations, pa.int64()), pa.array(parts, pa.int32()), pa.array(texts, pa.string()), pa.array(spans, ARROW_SPANS)]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "part", "text", "trained"])


def format_conversations(turns: DataFrame, template: str = TEMPLATE, controls: tuple[str, ...] = CONTROLS) -> DataFrame:
    """``conv_id, part, text, trained``: each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as one text.

    ``trained`` lists the stretches of ``text`` that stand inside a generation
    block, in code points. Turns are sorted by ``turn``, and rows that share
    one by role and text; repeated rows are turns of their own. A null role or
    text is empty, and rows without conv_id form one conversation. A text of
    over a million characters continues in the next ``part``, so a
    conversation that holds much of the table streams through its task. The
    parts of a conversation stand in order in one partition. An empty table
    gives an empty table.
    """
    rows = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.mapInArrow(_format(template, controls), FORMATTED)


class Digest:
    """What one formatted conversation says, read back from its parts in order."""

    def __init__(self, unescape: Callable[[str], str]):
        self.unescape, self.rest = unescape, ""
        self.turns = self.trained_chars = self.chars = 0
        self.said, self.trained = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, spans: list[dict]) -> None:
        self.chars += len(text)
        for span in spans:
            learnt = self.unescape(text[span["start"] : span["end"]])
            self.trained_chars += len(learnt)
            self.trained.update(learnt.encode())
        self.rest += text
        done = 0
        for turn in TURN.finditer(self.rest):
            assistant = turn["said"] is not None
            role, said = ("assistant", turn["said"]) if assistant else (self.unescape(turn["role"]), turn["text"])
            self.said.update(f"{role}\n{self.unescape(said)}\n".encode())
            self.turns, done = self.turns + 1, turn.end()
        self.rest = self.rest[done:]


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unescape = escaping(CONTROLS)[1]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    found = []
    for conversation, parts in groupby(row_values(batches, "conv_id", "text", "trained"), key=lambda row: row[0]):
        digest = Digest(unescape)
        for _, text, spans in parts:
            digest.add(text, spans)
        found.append((conversation, digest.turns, digest.said.hexdigest(), digest.trained_chars, digest.trained.hexdigest(), digest.chars))
        if len(found) == 10_000:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found))], names)
            found = []
    if found:
        conversations, *rest = zip(*found)
        yield pa.RecordBatch.from_arrays([pa.array(conversations, pa.int64()), *map(pa.array, rest)], names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Turns and learnt texts of every conversation, read back from its formatted text.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn;
    ``loss_sha256`` covers all learnt text, and ``loss_chars`` is its length.
    """
    columns = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return format_conversations(turns).mapInArrow(_digests, columns)
