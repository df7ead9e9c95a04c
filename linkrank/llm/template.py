"""A small template language for conversations, compiled to Python closures.

Templates hold text, ``{{ value }}`` and the blocks ``{% for x in value %}`` ...
``{% endfor %}``, ``{% if value == 'text' %}`` ... ``{% else %}`` ... ``{% endif %}`` and
``{% generation %}`` ... ``{% endgeneration %}``, which marks what a model learns to
write.  A value is a quoted string or a name with fields (``turn.role``), and may go
through filters (``turn.text | escape``).  Nothing else can be reached: there are no
calls, no attributes of Python objects and no loops without a list.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

TOKEN = re.compile(r"\{\{\s*(.*?)\s*\}\}|\{%\s*(.*?)\s*%\}", re.DOTALL)
VALUE = re.compile(r"""\s*(?:'([^']*)'|"([^"]*)"|([A-Za-z_]\w*(?:\.[A-Za-z_]\w*)*))((?:\s*\|\s*\w+)*)\s*""")

Filters = dict[str, Callable[[str], str]]


@dataclass
class Output:
    """Text as it is written, with the spans a model learns from, in code points."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


@dataclass(frozen=True)
class Text:
    text: str


@dataclass(frozen=True)
class Value:
    path: tuple[str, ...]
    filters: tuple[str, ...]


@dataclass(frozen=True)
class Loop:
    name: str
    over: Value
    body: tuple


@dataclass(frozen=True)
class Choice:
    left: Text | Value
    right: Text | Value
    equal: bool
    then: tuple
    other: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


def _value(source: str, filters: Filters) -> Text | Value:
    """A value; a quoted string is folded into text, its filters applied now."""
    found = VALUE.fullmatch(source)
    if not found:
        raise ValueError(f"not a value: {source!r}")
    names = tuple(x.strip() for x in found[4].split("|")[1:])
    unknown = [x for x in names if x not in filters]
    if unknown:
        raise ValueError(f"unknown filter: {unknown[0]}")
    if found[3]:
        return Value(tuple(found[3].split(".")), names)
    text = found[1] if found[1] is not None else found[2]
    for name in names:
        text = filters[name](text)
    return Text(text)


def parse(source: str, filters: Filters) -> tuple:
    """The template's syntax tree, with constant values and choices folded."""
    tokens, at = [], 0
    for found in TOKEN.finditer(source):
        tokens += [("text", source[at : found.start()]), ("value", found[1]) if found[1] is not None else ("block", found[2])]
        at = found.end()
    tokens = iter([*tokens, ("text", source[at:]), ("block", "")])

    def body(*ends: str) -> tuple[tuple, str]:
        nodes: list = []
        for kind, text in tokens:
            if kind == "text":
                new: tuple = (Text(text),)
            elif kind == "value":
                new = (_value(text, filters),)
            elif text in ends:
                return _joined(nodes), text
            elif found := re.fullmatch(r"for\s+(\w+)\s+in\s+(.+)", text):
                over = _value(found[2], filters)
                if isinstance(over, Text):
                    raise ValueError("a loop needs a list")
                new = (Loop(found[1], over, body("endfor")[0]),)
            elif found := re.fullmatch(r"if\s+(.+?)\s*(==|!=)\s*(.+)", text):
                left, right, equal = _value(found[1], filters), _value(found[3], filters), found[2] == "=="
                then, end = body("else", "endif")
                other = body("endif")[0] if end == "else" else ()
                if isinstance(left, Text) and isinstance(right, Text):
                    new = then if (left == right) == equal else other
                else:
                    new = (Choice(left, right, equal, then, other),)
            elif text == "generation":
                new = (Generation(body("endgeneration")[0]),)
            else:
                raise ValueError(f"unexpected block: {text!r}" if text else f"missing: {' or '.join(ends)}")
            nodes.extend(new)
        raise ValueError(f"missing: {' or '.join(ends)}")

    return body("")[0]


def _joined(nodes: list) -> tuple:
    """The nodes with neighbouring texts joined and empty ones dropped."""
    found: list = []
    for node in nodes:
        if isinstance(node, Text) and found and isinstance(found[-1], Text):
            found[-1] = Text(found[-1].text + node.text)
        elif node != Text(""):
            found.append(node)
    return tuple(found)


def _reader(value: Text | Value, filters: Filters) -> Callable[[dict], object]:
    if isinstance(value, Text):
        return lambda scope: value.text
    steps = [filters[name] for name in value.filters]

    def read(scope: dict) -> object:
        found: object = scope
        for name in value.path:
            found = found.get(name) if isinstance(found, dict) else None
        for step in steps:
            found = step("" if found is None else str(found))
        return found

    return read


def _closure(nodes: tuple, filters: Filters) -> Callable[[dict, Output], None]:
    steps = [_step(node, filters) for node in nodes]

    def run(scope: dict, out: Output) -> None:
        for step in steps:
            step(scope, out)

    return run


def _step(node, filters: Filters) -> Callable[[dict, Output], None]:
    if isinstance(node, Text):
        return lambda scope, out: out.write(node.text)
    if isinstance(node, Value):
        read = _reader(node, filters)

        def show(scope: dict, out: Output) -> None:
            found = read(scope)
            out.write("" if found is None else str(found))

        return show
    if isinstance(node, Loop):
        over, body = _reader(node.over, filters), _closure(node.body, filters)

        def loop(scope: dict, out: Output) -> None:
            for item in over(scope) or ():
                body(scope | {node.name: item}, out)

        return loop
    if isinstance(node, Choice):
        left, right = _reader(node.left, filters), _reader(node.right, filters)
        then, other = _closure(node.then, filters), _closure(node.other, filters)
        return lambda scope, out: (then if (left(scope) == right(scope)) == node.equal else other)(scope, out)
    inside = _closure(node.body, filters)

    def generation(scope: dict, out: Output) -> None:
        start = out.length
        inside(scope, out)
        out.spans.append((start, out.length))

    return generation


def compile_template(source: str, filters: Filters) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from named values to the rendered text and the spans of its generation blocks."""
    run = _closure(parse(source, filters), filters)

    def render(values: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        run(values, out)
        return "".join(out.parts), out.spans

    return render
