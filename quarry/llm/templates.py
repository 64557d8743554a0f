"""A small template language for chat formats, compiled to Python closures.

Templates hold text, ``{{ value }}``, ``{% if %}`` with ``{% elif %}`` and
``{% else %}``, one ``{% for message in messages %}`` and ``{% generation %}``
around what a model shall learn to write. Values are strings, whole numbers,
``message.role``, ``message.text``, ``loop.first``, ``loop.last`` and
``loop.index``, joined by ``+ == != and or not`` and filters such as
``| escape``. A template reaches nothing else: it can't call Python or read
other fields, and its work grows with the messages.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping

TAG = re.compile(r"""\{([%{])(-?)((?:'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|[^'"])*?)(-?)[%}]\}""", re.DOTALL)
TOKEN = re.compile(r"""\s*(?:('(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*")|(\d+)|([A-Za-z_]\w*(?:\.\w+)?)|(==|!=|[+|()]))""", re.DOTALL)
FIELDS = ("role", "text")
LOOP = ("first", "last", "index")
OPERATORS: dict[str, Callable] = {
    "+": lambda a, b: shown(a) + shown(b),
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
}
LEVELS = (("or",), ("and",), ("==", "!="), ("+",))
Piece = tuple[str, bool]


class TemplateError(ValueError):
    """The template is not well formed, or uses a name that it may not use."""


def shown(value: object) -> str:
    return "" if value is None else str(value)


class Parser:
    """Turns a template into a syntax tree of tuples, each with its kind first."""

    def __init__(self, source: str, filters: Mapping[str, Callable[[str], str]]):
        self.filters, self.variable, self.looped = filters, None, False
        self.parts: list[tuple[str, str]] = []
        done, trim = 0, False
        for tag in TAG.finditer(source):
            text = source[done : tag.start()]
            text = text.lstrip() if trim else text
            self.parts.append(("text", text.rstrip() if tag[2] else text))
            self.parts.append(("value" if tag[1] == "{" else "tag", tag[3].strip()))
            done, trim = tag.end(), bool(tag[4])
        self.parts.append(("text", source[done:].lstrip() if trim else source[done:]))
        self.parts.reverse()

    def block(self, *ends: str) -> tuple[list[tuple], str]:
        """Nodes up to a tag that starts with one of ``ends``, and that tag."""
        nodes: list[tuple] = []
        while self.parts:
            kind, source = self.parts.pop()
            word = source.split(None, 1)[0] if source.strip() else ""
            if kind == "text":
                nodes.append(("value", ("constant", source)))
            elif kind == "value":
                nodes.append(("value", self.expression(source)))
            elif word in ends:
                return nodes, source
            elif word == "if":
                nodes.append(self.choice(source))
            elif word == "for":
                nodes.append(self.loop(source))
            elif source == "generation":
                nodes.append(("generation", self.block("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected tag: {source!r}")
        if ends:
            raise TemplateError(f"missing tag: {ends[-1]}")
        return nodes, ""

    def choice(self, source: str) -> tuple:
        branches = []
        while not source.startswith("endif"):
            condition = ("constant", True) if source == "else" else self.expression(source.split(None, 1)[-1])
            body, source = self.block(*(["endif"] if source == "else" else ["elif", "else", "endif"]))
            branches.append((condition, body))
        return ("choice", branches)

    def loop(self, source: str) -> tuple:
        match = re.fullmatch(r"for\s+([A-Za-z_]\w*)\s+in\s+messages", source)
        if not match or self.looped:
            raise TemplateError(f"messages can be read in one loop only: {source!r}")
        self.variable, self.looped = match[1], True
        body = self.block("endfor")[0]
        self.variable = None
        return ("loop", body)

    def expression(self, source: str) -> tuple:
        tokens, at = [], 0
        while at < len(source.rstrip()):
            match = TOKEN.match(source, at)
            if not match:
                raise TemplateError(f"can't read {source[at:]!r}")
            tokens.append(match)
            at = match.end()
        tokens.reverse()
        tree = self.binary(tokens, 0)
        if tokens:
            raise TemplateError(f"can't read {source!r}")
        return tree

    def binary(self, tokens: list[re.Match], level: int) -> tuple:
        if level == len(LEVELS):
            return self.filtered(tokens)
        tree = self.binary(tokens, level + 1)
        while tokens and (tokens[-1][3] or tokens[-1][4]) in LEVELS[level]:
            operator = tokens.pop()[0].strip()
            tree = ("binary", operator, tree, self.binary(tokens, level + 1))
        return tree

    def filtered(self, tokens: list[re.Match]) -> tuple:
        tree = self.single(tokens)
        while tokens and tokens[-1][4] == "|":
            tokens.pop()
            name = tokens.pop()[3] if tokens else None
            if name not in self.filters:
                raise TemplateError(f"unknown filter: {name}")
            tree = ("filter", name, tree)
        return tree

    def single(self, tokens: list[re.Match]) -> tuple:
        if not tokens:
            raise TemplateError("a value is missing")
        text, number, name, sign = tokens.pop().groups()
        if text:
            return ("constant", re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), text[1:-1], flags=re.DOTALL))
        if number:
            return ("constant", int(number))
        if sign == "(":
            tree = self.binary(tokens, 0)
            if not tokens or tokens.pop()[4] != ")":
                raise TemplateError("missing )")
            return tree
        if name == "not":
            return ("not", self.binary(tokens, 2))
        owner, _, field = (name or "").partition(".")
        if self.variable and (owner == self.variable and field in FIELDS or owner == "loop" and field in LOOP):
            return ("field", field)
        raise TemplateError(f"unknown name: {name or sign}")


def folded(node: tuple, filters: Mapping[str, Callable[[str], str]]) -> tuple:
    """The expression with all parts that don't depend on a message worked out."""
    kind, *rest = node
    parts = [folded(part, filters) if isinstance(part, tuple) else part for part in rest]
    if kind not in ("constant", "field") and all(part[0] == "constant" for part in parts if isinstance(part, tuple)):
        return ("constant", evaluated((kind, *parts), filters)({}))
    return (kind, *parts)


def folded_block(nodes: list[tuple], filters: Mapping[str, Callable[[str], str]]) -> list[tuple]:
    """The block with constants worked out, neighbouring texts joined, and branches that can't be taken left out."""
    out: list[tuple] = []
    for kind, body in nodes:
        if kind == "choice":
            branches = []
            for condition, inner in body:
                condition = folded(condition, filters)
                if condition[0] != "constant" or condition[1]:
                    branches.append((condition, folded_block(inner, filters)))
                if condition[0] == "constant" and condition[1]:
                    break
            always = branches and branches[0][0][0] == "constant"
            new = branches[0][1] if always else [("choice", branches)] if branches else []
        elif kind == "value":
            new = [("value", folded(body, filters))]
        else:
            new = [(kind, folded_block(body, filters))]
        for node in new:
            if node[0] == "value" and node[1][0] == "constant":
                text = shown(node[1][1])
                if out and out[-1][0] == "value" and out[-1][1][0] == "constant":
                    text = out.pop()[1][1] + text
                if not text:
                    continue
                node = ("value", ("constant", text))
            out.append(node)
    return out


def evaluated(node: tuple, filters: Mapping[str, Callable[[str], str]]) -> Callable[[Mapping], object]:
    """A closure that works out an expression for the fields of a message."""
    kind, *rest = node
    if kind == "constant":
        return lambda fields, value=rest[0]: value
    if kind == "field":
        return lambda fields, name=rest[0]: fields[name]
    if kind == "not":
        inner = evaluated(rest[0], filters)
        return lambda fields: not inner(fields)
    if kind == "filter":
        change, inner = filters[rest[0]], evaluated(rest[1], filters)
        return lambda fields: change(shown(inner(fields)))
    operator, left, right = OPERATORS[rest[0]], evaluated(rest[1], filters), evaluated(rest[2], filters)
    return lambda fields: operator(left(fields), right(fields))


def rendered(nodes: list[tuple], filters: Mapping[str, Callable[[str], str]], trained: bool) -> Callable[[Mapping, Iterable], Iterator[Piece]]:
    """A closure that yields the text of a block piece by piece, each with whether a model shall learn to write it."""
    steps = []
    for kind, body in nodes:
        if kind == "value":
            steps.append(_value(evaluated(body, filters), trained))
        elif kind == "choice":
            steps.append(_choice([(evaluated(condition, filters), rendered(inner, filters, trained)) for condition, inner in body]))
        elif kind == "loop":
            steps.append(_loop(rendered(body, filters, trained)))
        else:
            steps.append(rendered(body, filters, True))

    def run(fields: Mapping, messages: Iterable) -> Iterator[Piece]:
        for step in steps:
            yield from step(fields, messages)

    return run


def _value(value: Callable, trained: bool) -> Callable:
    def run(fields, messages):
        text = shown(value(fields))
        if text:
            yield text, trained

    return run


def _choice(branches: list[tuple[Callable, Callable]]) -> Callable:
    def run(fields, messages):
        for condition, body in branches:
            if condition(fields):
                yield from body(fields, messages)
                return

    return run


def _loop(body: Callable) -> Callable:
    def run(fields, messages):
        messages = iter(messages)
        following, index = next(messages, None), 0
        while following is not None:
            (role, text), following, index = following, next(messages, None), index + 1
            yield from body({"role": role, "text": text, "first": index == 1, "last": following is None, "index": index}, ())

    return run


def compiled(source: str, filters: Mapping[str, Callable[[str], str]]) -> Callable[[Iterable[tuple[str | None, str | None]]], Iterator[Piece]]:
    """A function from messages ``(role, text)`` to pieces ``(text, trained)``.

    Messages are read one by one and pieces leave as soon as they are known, so
    a conversation of any length needs the memory of one message.
    """
    tree = folded_block(Parser(source, filters).block()[0], filters)
    run = rendered(tree, filters, False)
    return lambda messages: run({}, messages)
