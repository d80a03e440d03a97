"""Format conversations for training, with marks for what the model is to learn.

A template (see ``templates``) turns the turns of a conversation into text. Texts may hold
the template's own control strings; a backslash put inside them keeps them apart from real
ones and is taken out again when the output is read back.

Conversations pass through as streams: the output comes in parts that end between two turns,
so a conversation of any length needs the memory of one part.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecon.llm.common import in_small_batches
from sparkrecon.llm.templates import compile_template

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = (
    "{% for turn in turns %}"
    "{% if turn.role == 'user' %}[INST]{{ turn.text | guard }}[/INST]"
    "{% elif turn.role == 'assistant' %}{% generation %}{{ turn.text | guard }}{% endgeneration %}</s>"
    "{% else %}<s>{{ turn.role | guard }}<s>{{ turn.text | guard }}</s>"
    "{% endif %}{% endfor %}"
)
#: One turn in the output of ``TEMPLATE``.
TURN = re.compile(
    r"\[INST\](?P<user>.*?)\[/INST\]|<s>(?P<role>.*?)<s>(?P<text>.*?)</s>|(?P<assistant>.*?)</s>", re.DOTALL
)

#: A part of the output ends with the turn that takes it to so many code points.
PART_CHARS = 1 << 20
#: Output rows, or code points, that are handed on together.
BATCH_ROWS, BATCH_CHARS = 500, 1 << 22


def guards(controls: Iterable[str]) -> tuple[Callable[[str], str], Callable[[str], str]]:
    """Functions that hide control strings in a text, and bring them back.

    Hiding adds a backslash after the first character, also where there are some already,
    so every text comes back as it was.
    """
    starts = [(re.escape(c[0]), re.escape(c[1:])) for c in controls]
    plain = re.compile("|".join(rf"{first}(?=\\*{rest})" for first, rest in starts))
    hidden = re.compile("|".join(rf"{first}\\(?=\\*{rest})" for first, rest in starts))
    return lambda text: plain.sub(lambda m: m[0] + "\\", text), lambda text: hidden.sub(lambda m: m[0][0], text)


guard, unguard = guards(CONTROLS)


def parts(render: Callable, turns: Iterable[dict], part_chars: int) -> Iterator[tuple[str, list[dict]]]:
    """The output for one conversation in parts, each with the spans that are to be learned."""
    between = False

    def watched() -> Iterator[dict]:
        nonlocal between
        for turn in turns:
            between = True
            yield turn

    texts, spans, size = [], [], 0
    for text, learned in render({"turns": watched()}):
        if between and size >= part_chars:
            yield "".join(texts), spans
            texts, spans, size = [], [], 0
        between = False
        if learned and text:
            spans.append({"start": size, "end": size + len(text)})
        texts.append(text)
        size += len(text)
    yield "".join(texts), spans


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("text") or "")
        if len(held) >= BATCH_ROWS or size >= BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def formatted(conversations: DataFrame, template: str = TEMPLATE, part_chars: int = PART_CHARS) -> DataFrame:
    """The text of each conversation (``conv_id``, ``turn``, ``role``, ``text``; longs and strings).

    Returns ``conv_id``, ``part`` from 0, ``text`` and ``loss``: where in ``text`` the template
    marks generation, in code points. Parts of a conversation follow each other in one task.
    Turns come in the order of ``turn``, NULL first, then of role and text; repeated rows are
    turns of their own. A NULL role or text is written as nothing, rows with a NULL
    ``conv_id`` are one conversation. A template sees ``turns`` and may use the filter ``guard``.
    """
    compile_template(template, ["turns"], {"guard": guard})  # faults show before any task runs
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()), ("loss", SPANS)])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, ["turns"], {"guard": guard})
        yield from _batches(
            (
                {"conv_id": conv_id, "part": part, "text": text, "loss": spans}
                for conv_id, turns in groupby(_rows(batches), lambda row: row["conv_id"])
                for part, (text, spans) in enumerate(parts(render, turns, part_chars))
            ),
            schema,
        )

    in_small_batches(conversations.sparkSession)
    order = ["conv_id", "turn", "role", "text"]
    rows = conversations.select(*order).repartition("conv_id").sortWithinPartitions(*order)
    return rows.mapInArrow(write, "conv_id long, part int, text string, loss array<struct<start long, end long>>")


def turns_of(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in the output of ``TEMPLATE``."""
    for m in TURN.finditer(text):
        if m["user"] is not None:
            yield "user", unguard(m["user"])
        elif m["role"] is not None:
            yield unguard(m["role"]), unguard(m["text"])
        else:
            yield "assistant", unguard(m["assistant"])


def read_back(texts: DataFrame) -> DataFrame:
    """What the output of ``formatted`` (with ``TEMPLATE``) says, as counts and digests.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text and line feed of
    every turn), ``loss_chars`` and ``loss_sha256`` (all text to be learned) and
    ``formatted_chars``. Texts are taken as ``formatted`` hands them on, without a shuffle
    in between.
    """
    columns = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string()}
    columns |= {"loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}

    def summary(conv_id: int | None, rows: Iterator[dict]) -> dict:
        turns, loss = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = chars = 0
        for row in rows:
            for role, text in turns_of(row["text"]):
                turns.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in row["loss"]:
                learned = unguard(row["text"][span["start"] : span["end"]])
                loss.update(learned.encode())
                loss_chars += len(learned)
            chars += len(row["text"])
        return dict(zip(columns, (conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars), strict=True))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = groupby(_rows(batches), lambda row: row["conv_id"])
        yield from _batches((summary(*conversation) for conversation in found), pa.schema(list(columns.items())))

    return texts.mapInArrow(
        read,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
