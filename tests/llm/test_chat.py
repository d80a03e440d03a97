"""Chat formatting: templates, marks for what is to be learned, and the way back.

All conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

import pytest

from sparkrecon.llm import chat
from sparkrecon.llm.templates import TemplateError, compile_template


def render(text: str, **data) -> str:
    return "".join(piece for piece, _ in compile_template(text, data)(data))


@pytest.mark.parametrize(
    "template,shown",
    [
        ("a{{ 'b' + 'c' }}d", "abcd"),
        ("{% for x in xs %}{{ loop.index }}{{ x.name | upper }}{% if loop.first %}!{% endif %};{% endfor %}", "1A!;2B;"),
        ("{% for x in xs %}{% if x['name'] == 'b' %}yes{% elif x.name in 'abc' %}may{% else %}no{% endif %}{% endfor %}", "mayyes"),
        ("{% if n and not n == 2 %}one{% endif %}{% if False %}never{% elif True %}always{% else %}never{% endif %}", "onealways"),
        ("{{ none_there.of_this }}{{ n | trim }}", "1"),
    ],
)
def test_templates(template, shown):
    assert render(template, xs=[{"name": "a"}, {"name": "b"}], n=1, none_there=None) == shown


@pytest.mark.parametrize(
    "template",
    [
        "{% if n %}",
        "{% endfor %}",
        "{% else %}",
        "{{ unknown }}",
        "{{ n.__class__() }}",
        "{{ open('x') }}",
        "{{ 'a' * 9 }}",
        "{{ [x for x in n] }}",
        "{{ n | unknown }}",
        "{% while n %}",
        "{{ 1 + }}",
    ],
)
def test_templates_refused(template):
    with pytest.raises(TemplateError):
        compile_template(template, ["n"])


def test_objects_stay_out_of_reach():
    assert render("{{ n.__class__ }}{{ n['__doc__'] }}", n="text") == ""


def test_constants_are_joined():
    pieces = list(compile_template("a{{ 'b' }}{% generation %}{{ 'c' | upper }}d{% endgeneration %}", [])({}))
    assert pieces == [("ab", False), ("Cd", True)]


def test_control_strings_come_back():
    rng = random.Random(2)
    bits = [*chat.CONTROLS, "\\", "<", "s>", "[", "INST]", "/", "a", "\n"]
    for _ in range(5000):
        text = "".join(rng.choices(bits, k=rng.randrange(9)))
        hidden = chat.guard(text)
        assert chat.unguard(hidden) == text and not any(c in hidden for c in chat.CONTROLS)


def expected(rows: list[tuple]) -> dict:
    """The digests of each conversation, from the rows alone."""
    key = lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] is not None, r[3] or "")
    out = {}
    for conv_id in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in sorted(rows, key=key) if r[0] == conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        every = "".join(f"{role}\n{text}\n" for role, text in turns)
        sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
        out[conv_id] = (len(turns), sha(every), len(learned), sha(learned))
    return out


@pytest.mark.parametrize("part_chars", [1, 40, chat.PART_CHARS])
def test_output_reads_back(spark, part_chars):
    rng = random.Random(part_chars)
    text = lambda: "".join(rng.choices([*chat.CONTROLS, "\\", "a ", "é", "😀", "\n", "\r"], k=rng.randrange(8)))
    roles = ["user", "assistant", "system", "tool\n", "<s>", "", None]
    rows = [(rng.randrange(20), rng.randrange(5), rng.choice(roles), text(), "x") for _ in range(400)]
    rows += [(50, None, None, None, "x"), (None, 0, "user", "no id", "x"), (1 << 60, 0, "assistant", None, "x"), rows[0]]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    texts = chat.formatted(table, part_chars=part_chars)
    found = {r["conv_id"]: tuple(r)[1:5] for r in chat.read_back(texts).collect()}
    assert found == expected(rows)
    if part_chars == 1:
        assert texts.count() > len(found)


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.read_back(chat.formatted(table)).count() == 0
