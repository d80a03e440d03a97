"""A small template language for chat formats, compiled to Python closures.

``{{ value }}`` writes a value, ``{% for x in xs %}``, ``{% if a %}``, ``{% elif b %}`` and
``{% else %}`` control what is written, and ``{% generation %}`` marks what a model is to
learn. Expressions read the fields of the data given, compare, join and filter them
(``turn.text | trim``); they cannot reach Python objects or call anything else. Whatever does
not depend on the data is worked out once, when the template is compiled.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from typing import Any

Scope = dict[str, Any]
#: What is written, and whether it lies in a generation block.
Piece = tuple[str, bool]

TAG = re.compile(r"({{.*?}}|{%.*?%})", re.DOTALL)
COMPARISONS = {
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.In: lambda a, b: a in b,
    ast.NotIn: lambda a, b: a not in b,
}
FILTERS: dict[str, Callable[[str], str]] = {"trim": str.strip, "lower": str.lower, "upper": str.upper}


class TemplateError(ValueError):
    """A template that cannot be compiled."""


@dataclass
class Constant:
    """An expression whose value is known when the template is compiled."""

    value: Any

    def __call__(self, scope: Scope) -> Any:
        return self.value


@dataclass
class Node:
    """A tag of the syntax tree with what stands inside it."""

    kind: str
    source: str = ""
    children: list[Node] = field(default_factory=list)


def parse(text: str) -> Node:
    """The syntax tree of a template."""
    root = Node("root")
    open_ = [root]
    for piece in TAG.split(text):
        kind, _, source = piece[2:-2].strip().partition(" ")
        if piece.startswith("{{"):
            open_[-1].children.append(Node("value", piece[2:-2].strip()))
        elif not piece.startswith("{%"):
            open_[-1].children.append(Node("text", piece))
        elif kind in ("for", "if", "generation"):
            open_[-1].children.append(Node(kind, source))
            open_.append(open_[-1].children[-1])
            if kind == "if":
                open_[-1].children.append(Node("branch", source))
                open_.append(open_[-1].children[-1])
        elif kind in ("elif", "else") and open_[-1].kind == "branch":
            open_.pop()
            open_[-1].children.append(Node("branch", source if kind == "elif" else "True"))
            open_.append(open_[-1].children[-1])
        elif kind == "endif" and open_[-1].kind == "branch":
            del open_[-2:]
        elif kind in ("endfor", "endgeneration") and open_[-1].kind == kind[3:]:
            open_.pop()
        else:
            raise TemplateError(f"unexpected {piece}")
    if len(open_) > 1:
        raise TemplateError(f"{open_[-1].kind} is not closed")
    return root


def shown(value: Any) -> str:
    return "" if value is None else str(value)


class Compiler:
    """Turns syntax trees into closures; ``filters`` are added to the usual ones."""

    def __init__(self, filters: dict[str, Callable[[str], str]]):
        self.filters = FILTERS | filters

    def expression(self, source: str, names: frozenset[str]) -> Callable[[Scope], Any]:
        try:
            return self._expression(ast.parse(source, mode="eval").body, names)
        except SyntaxError as error:
            raise TemplateError(f"cannot read {source!r}") from error

    def _expression(self, node: ast.expr, names: frozenset[str]) -> Callable[[Scope], Any]:
        below = lambda child: self._expression(child, names)
        match node:
            case ast.Constant(value=str() | int() | None as value):
                return Constant(value)
            case ast.Name(id=name) if name in names:
                return lambda scope: scope[name]
            case ast.Attribute(value=of, attr=name) | ast.Subscript(value=of, slice=ast.Constant(value=str() as name)):
                return self._apply(lambda record: record.get(name) if isinstance(record, dict) else None, below(of))
            case ast.Compare(left=left, ops=[how], comparators=[right]) if type(how) in COMPARISONS:
                return self._apply(COMPARISONS[type(how)], below(left), below(right))
            case ast.BoolOp(op=ast.And(), values=values):
                return self._apply(lambda *found: all(found), *map(below, values))
            case ast.BoolOp(op=ast.Or(), values=values):
                return self._apply(lambda *found: any(found), *map(below, values))
            case ast.UnaryOp(op=ast.Not(), operand=value):
                return self._apply(operator.not_, below(value))
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                return self._apply(lambda a, b: shown(a) + shown(b), below(left), below(right))
            case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in self.filters:
                use = self.filters[name]
                return self._apply(lambda value: use(shown(value)), below(left))
        raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")

    @staticmethod
    def _apply(use: Callable[..., Any], *parts: Callable[[Scope], Any]) -> Callable[[Scope], Any]:
        if all(isinstance(part, Constant) for part in parts):
            return Constant(use(*[part.value for part in parts]))
        return lambda scope: use(*[part(scope) for part in parts])

    def block(self, nodes: list[Node], names: frozenset[str], learned: bool = False) -> Callable[[Scope], Iterator[Piece]]:
        """A closure that yields what ``nodes`` write; neighbouring constants are joined."""
        steps: list[Any] = []
        for node in nodes:
            for step in self._steps(node, names, learned):
                if isinstance(step, str) and steps and isinstance(steps[-1], str):
                    steps[-1] += step
                elif step != "":
                    steps.append(step)

        def run(scope: Scope) -> Iterator[Piece]:
            for step in steps:
                if isinstance(step, str):
                    yield step, learned
                else:
                    yield from step(scope)

        return run

    def _steps(self, node: Node, names: frozenset[str], learned: bool) -> list[Any]:
        match node.kind:
            case "text":
                return [node.source]
            case "value":
                value = self.expression(node.source, names)
                if isinstance(value, Constant):
                    return [shown(value.value)]
                return [lambda scope: iter([(shown(value(scope)), learned)])]
            case "generation":
                return [self.block(node.children, names, learned=True)]
            case "for":
                return [self._loop(node, names, learned)]
            case _:
                return self._choice(node, names, learned)

    def _loop(self, node: Node, names: frozenset[str], learned: bool) -> Callable[[Scope], Iterator[Piece]]:
        name, _, source = node.source.partition(" in ")
        if not name.strip().isidentifier():
            raise TemplateError(f"cannot read for {node.source}")
        name, items = name.strip(), self.expression(source.strip(), names)
        body = self.block(node.children, names | {name, "loop"}, learned)

        def run(scope: Scope) -> Iterator[Piece]:
            for index, item in enumerate(items(scope)):
                yield from body({**scope, name: item, "loop": {"index0": index, "index": index + 1, "first": index == 0}})

        return run

    def _choice(self, node: Node, names: frozenset[str], learned: bool) -> list[Any]:
        branches = []
        for branch in node.children:
            test = self.expression(branch.source, names)
            if isinstance(test, Constant) and not test.value:
                continue
            branches.append((test, self.block(branch.children, names, learned)))
            if isinstance(test, Constant):
                break

        def run(scope: Scope) -> Iterator[Piece]:
            for test, body in branches:
                if test(scope):
                    yield from body(scope)
                    return

        return [run] if branches else []


def compile_template(
    text: str, names: Iterable[str], filters: dict[str, Callable[[str], str]] | None = None
) -> Callable[[Scope], Iterator[Piece]]:
    """A function that renders ``text`` with values for ``names``.

    It yields the output piece by piece, and takes the items of a loop as they are needed, so
    a list of any length can pass through.
    """
    return Compiler(filters or {}).block(parse(text).children, frozenset(names))
