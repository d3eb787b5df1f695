"""A small template language for chat formats, compiled to Python closures.

A template is text with ``{{ expression }}``, ``{% if %}``, ``{% elif %}``,
``{% else %}``, ``{% for name in list %}`` and ``{% generation %}``, each block
closed by its ``{% end... %}``; ``{# notes #}`` are left out, and a minus sign
inside a tag's braces strips the white space next to it. Expressions know
strings, whole numbers, ``true``, ``false``, ``none``, names, ``value.key``,
``value[key]``, ``==``, ``!=``, ``in``, ``+``, ``and``, ``or``, ``not`` and
``value | filter``.

Templates come with data sets and are not trusted. They reach only the values
they are given: keys are looked up in dictionaries and lists, never on Python
objects, nothing can be called, and filters are those that the caller names.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

_TAG = re.compile(r"\{([%{#])(-?)(.*?)(-?)[%}#]\}", re.S)
_TOKEN = re.compile(r"""\s*(?:(?P<text>"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[+|.()\[\]]))""")
_CONSTANTS = {"true": True, "false": False, "none": None}
_WORDS = {"and", "or", "not", "in", *_CONSTANTS}


class TemplateError(ValueError):
    """The template is malformed, or asks for something it may not have."""


# ---------------------------------------------------------------- syntax tree

@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or filter applied to expressions."""

    name: str
    function: Callable
    values: tuple


@dataclass(frozen=True)
class Output:
    value: Any


@dataclass(frozen=True)
class Choice:
    condition: Any
    then: list
    otherwise: list


@dataclass(frozen=True)
class Loop:
    name: str
    items: Any
    body: list


@dataclass(frozen=True)
class Generation:
    body: list


def _item(value: Any, key: Any) -> Any:
    if isinstance(value, Mapping):
        return value.get(key)
    if isinstance(value, list) and isinstance(key, int):
        return value[key] if key < len(value) else None
    raise TemplateError(f"no key {key!r} in a {type(value).__name__}")


def _text(value: Any) -> str:
    if value is None:
        return ""
    if isinstance(value, (str, int)):
        return str(value)
    raise TemplateError(f"a {type(value).__name__} is not text")


_OPERATORS = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "in": lambda a, b: a in b,
    "+": lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else _text(a) + _text(b),
}


class _Expression:
    """Recursive-descent parser of one expression."""

    def __init__(self, source: str, filters: Mapping[str, Callable]):
        self.source, self.filters, self.tokens = source, filters, []
        at, end = 0, len(source.rstrip())
        while at < end:
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:end]!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()
        self.tokens.append(("end", ""))

    def take(self, *wanted: str) -> str | None:
        kind, value = self.tokens[0]
        if value in wanted and kind in ("sign", "name"):
            self.tokens.pop(0)
            return value
        return None

    def need(self, sign: str) -> None:
        if not self.take(sign):
            raise TemplateError(f"{sign!r} is missing in {self.source!r}")

    def whole(self) -> Any:
        tree = self.either()
        if self.tokens[0][0] != "end":
            raise TemplateError(f"unexpected {self.tokens[0][1]!r} in {self.source!r}")
        return tree

    def either(self) -> Any:
        left = self.both()
        while self.take("or"):
            left = fold(Apply("or", lambda a, b: a or b, (left, self.both())))
        return left

    def both(self) -> Any:
        left = self.negated()
        while self.take("and"):
            left = fold(Apply("and", lambda a, b: a and b, (left, self.negated())))
        return left

    def negated(self) -> Any:
        if self.take("not"):
            return fold(Apply("not", lambda a: not a, (self.negated(),)))
        return self.chain(self.sum, "==", "!=", "in")

    def sum(self) -> Any:
        return self.chain(self.filtered, "+")

    def chain(self, part: Callable, *signs: str) -> Any:
        left = part()
        while sign := self.take(*signs):
            left = fold(Apply(sign, _OPERATORS[sign], (left, part())))
        return left

    def filtered(self) -> Any:
        value = self.value()
        while self.take("|"):
            kind, name = self.tokens.pop(0)
            if kind != "name" or name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            value = fold(Apply(name, self.filters[name], (value,)))
        return value

    def value(self) -> Any:
        kind, text = self.tokens.pop(0)
        if kind == "text":
            tree = Constant(ast.literal_eval(text))
        elif kind == "number":
            tree = Constant(int(text))
        elif kind == "name" and text in _CONSTANTS:
            tree = Constant(_CONSTANTS[text])
        elif kind == "name" and text not in _WORDS:
            tree = Name(text)
        elif text == "(":
            tree = self.either()
            self.need(")")
        else:
            raise TemplateError(f"a value is missing in {self.source!r}")
        while sign := self.take(".", "["):
            if sign == "[":
                key = self.either()
                self.need("]")
            else:
                kind, text = self.tokens.pop(0)
                if kind != "name":
                    raise TemplateError(f"a key is missing in {self.source!r}")
                key = Constant(text)
            tree = fold(Apply("item", _item, (tree, key)))
        return tree


def fold(tree: Apply) -> Apply | Constant:
    """Work out an operation on constants now, once for all renderings."""
    if all(isinstance(v, Constant) for v in tree.values):
        return Constant(tree.function(*(v.value for v in tree.values)))
    return tree


def _join(nodes: list) -> list:
    """Merge neighbouring constant texts, and keep only the branch that a constant condition takes."""
    out: list = []
    for node in nodes:
        if isinstance(node, Choice) and isinstance(node.condition, Constant):
            parts = node.then if node.condition.value else node.otherwise
        else:
            parts = [node]
        for part in parts:
            if isinstance(part, Output) and isinstance(part.value, Constant):
                part = Output(Constant(_text(part.value.value)))
                if part.value.value == "":
                    continue
                if out and isinstance(out[-1], Output) and isinstance(out[-1].value, Constant):
                    part = Output(Constant(out.pop().value.value + part.value.value))
            out.append(part)
    return out


class _Blocks:
    """Parser of the text and tags of a template."""

    def __init__(self, source: str, filters: Mapping[str, Callable]):
        self.filters, self.parts = filters, []
        at, strip = 0, False
        for tag in _TAG.finditer(source):
            text = source[at:tag.start()]
            text = text.lstrip() if strip else text
            self.parts.append(("text", text.rstrip() if tag[2] else text))
            if tag[1] != "#":
                self.parts.append((tag[1], tag[3].strip()))
            at, strip = tag.end(), bool(tag[4])
        self.parts.append(("text", source[at:].lstrip() if strip else source[at:]))

    def expression(self, source: str) -> Any:
        return _Expression(source, self.filters).whole()

    def until(self, *ends: str) -> tuple[list, str]:
        """The nodes up to one of the tags ``ends``, and that tag."""
        nodes: list = []
        while self.parts:
            kind, body = self.parts.pop(0)
            word, _, rest = body.partition(" ")
            if kind == "text":
                nodes.append(Output(Constant(body)))
            elif kind == "{":
                nodes.append(Output(self.expression(body)))
            elif word in ends:
                return _join(nodes), body
            elif word == "if":
                nodes.append(self.choice(rest))
            elif word == "for":
                name, _, items = rest.partition(" in ")
                if not name.strip().isidentifier():
                    raise TemplateError(f"cannot loop over {rest!r}")
                nodes.append(Loop(name.strip(), self.expression(items), self.until("endfor")[0]))
            elif word == "generation":
                nodes.append(Generation(self.until("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected tag {body!r}")
        if ends:
            raise TemplateError(f"{' or '.join(ends)} is missing")
        return _join(nodes), ""

    def choice(self, condition: str) -> Choice:
        then, end = self.until("elif", "else", "endif")
        word, _, rest = end.partition(" ")
        otherwise = [self.choice(rest)] if word == "elif" else self.until("endif")[0] if word == "else" else []
        return Choice(self.expression(condition), then, _join(otherwise))


# ------------------------------------------------------------------ closures

@dataclass
class _Page:
    """Text written so far, and where generated text begins and ends in it."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


def _value(tree: Any) -> Callable[[dict], Any]:
    """A function of the names in scope."""
    if isinstance(tree, Constant):
        return lambda scope, value=tree.value: value
    if isinstance(tree, Name):
        return lambda scope, name=tree.name: scope.get(name)
    parts, function = [_value(v) for v in tree.values], tree.function
    if tree.name in ("and", "or"):
        left, right = parts
        return (lambda scope: left(scope) and right(scope)) if tree.name == "and" else (lambda scope: left(scope) or right(scope))
    if len(parts) == 1:
        return lambda scope, one=parts[0]: function(one(scope))
    return lambda scope, one=parts[0], two=parts[1]: function(one(scope), two(scope))


def _writer(nodes: list) -> Callable[[dict, _Page], None]:
    """A function that writes the nodes to a page."""
    steps = [_step(node) for node in nodes]

    def write(scope: dict, page: _Page) -> None:
        for step in steps:
            step(scope, page)

    return write


def _step(node: Any) -> Callable[[dict, _Page], None]:
    if isinstance(node, Output):
        if isinstance(node.value, Constant):
            return lambda scope, page, text=node.value.value: page.write(text)
        return lambda scope, page, value=_value(node.value): page.write(_text(value(scope)))
    if isinstance(node, Choice):
        condition, then, otherwise = _value(node.condition), _writer(node.then), _writer(node.otherwise)
        return lambda scope, page: then(scope, page) if condition(scope) else otherwise(scope, page)
    body = _writer(node.body)
    if isinstance(node, Generation):
        def mark(scope: dict, page: _Page) -> None:
            first = page.length
            body(scope, page)
            page.generated.append((first, page.length))

        return mark
    items = _value(node.items)

    def repeat(scope: dict, page: _Page) -> None:
        every = items(scope)
        if not isinstance(every, list):
            raise TemplateError("only lists can be looped over")
        for i, item in enumerate(every):
            loop = {"index": i + 1, "first": i == 0, "last": i == len(every) - 1}
            body({**scope, node.name: item, "loop": loop}, page)

    return repeat


def compile_template(source: str, filters: Mapping[str, Callable[[str], str]] | None = None) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function of named values that renders the template.

    It returns the text and the ranges in it, as character positions, that
    ``{% generation %}`` blocks wrote. Unknown names and keys are ``none``, which
    is written as nothing. Malformed templates raise :class:`TemplateError`.
    """
    write = _writer(_Blocks(source, filters or {}).until()[0])

    def render(**values: Any) -> tuple[str, list[tuple[int, int]]]:
        page = _Page()
        write(values, page)
        return "".join(page.pieces), page.generated

    return render
