"""Compile chat templates to Python closures and render conversations with them.

The template language has ``{{ expression }}``, ``{% for x in list %}``, ``{% if %}``,
``{% elif %}``, ``{% else %}`` and ``{% generation %}``, which marks the text that a model
learns to produce. Expressions are strings, names, fields of a turn, ``==``, ``!=``,
``and``, ``or``, ``not``, ``+`` and a few filters. There are no calls and no Python
attributes, so a template can only arrange the values it is given.

A template is parsed once into a syntax tree; parts that depend on no value are
computed then, and neighbouring texts are joined.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

END = "</turn>"
_CONTROL = re.compile(r"\\|###|</turn>|:")
_ESCAPED = re.compile(r"\\(.)", re.S)
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*+): ((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.S)

FILTERS: dict[str, Callable[[str], str]] = {
    "escape": lambda s: _CONTROL.sub(lambda m: m[0] if m[0] == ":" else "\\" + m[0], s),
    "escape_name": lambda s: _CONTROL.sub(lambda m: "\\" + m[0], s),
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
}

#: Turns as "### role: text</turn>"; the assistant's texts are what a model learns.
TURN_TEMPLATE = (
    "{% for turn in turns %}### {{ turn.role | escape_name }}: "
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}" + END + "\n{% endfor %}"
)

_PARTS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_WORDS = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(\w+(?:\.\w+)*)|(==|!=|[|+()]))")


class TemplateError(ValueError):
    """A template that can't be compiled, or that asks for a value that isn't there."""


class _Expression:
    """Parses one expression; nodes are ('const', value), ('name', path) or (operator, nodes...)."""

    def __init__(self, source: str):
        self.words, at, source = [], 0, source.strip()
        while at < len(source):
            if not (m := _WORDS.match(source, at)):
                raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
            self.words.append(m.groups())
            at = m.end()

    def parse(self) -> tuple:
        node = self._either()
        if self.words:
            raise TemplateError(f"unexpected {next(filter(None, self.words[0]))!r}")
        return node

    def _take(self, *wanted: str) -> str | None:
        if self.words and (self.words[0][1] in wanted or self.words[0][2] in wanted):
            return next(filter(None, self.words.pop(0)))
        return None

    def _chain(self, below: Callable[[], tuple], *operators: str) -> tuple:
        node = below()
        while operator := self._take(*operators):
            node = _folded((operator, node, below()))
        return node

    def _either(self) -> tuple:
        return self._chain(lambda: self._chain(self._negated, "and"), "or")

    def _negated(self) -> tuple:
        if self._take("not"):
            return _folded(("not", self._negated()))
        return self._chain(lambda: self._chain(self._filtered, "+"), "==", "!=")

    def _filtered(self) -> tuple:
        node = self._value()
        while self._take("|"):
            name = self.words.pop(0)[1] if self.words else None
            if name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            node = _folded(("filter", node, ("const", name)))
        return node

    def _value(self) -> tuple:
        if self._take("("):
            node = self._either()
            if not self._take(")"):
                raise TemplateError("missing )")
            return node
        text, name, sign = self.words.pop(0) if self.words else (None, None, None)
        if text:
            return "const", _ESCAPED.sub(lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), text[1:-1])
        if name in ("true", "false"):
            return "const", name == "true"
        if not name:
            raise TemplateError(f"missing value before {sign or 'the end'!r}")
        return "name", tuple(name.split("."))


_OPERATORS: dict[str, Callable] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: a + b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
    "filter": lambda value, name: FILTERS[name](value),
}


def _folded(node: tuple) -> tuple:
    if all(part[0] == "const" for part in node[1:]):
        return "const", _OPERATORS[node[0]](*(part[1] for part in node[1:]))
    return node


def _evaluator(node: tuple) -> Callable[[dict], object]:
    kind, *parts = node
    if kind == "const":
        return lambda values: parts[0]
    if kind == "name":
        path = parts[0]

        def look_up(values: dict) -> object:
            for field in path:
                if not isinstance(values, dict) or field not in values:
                    raise TemplateError(f"no value {'.'.join(path)!r}")
                values = values[field]
            return values

        return look_up
    compiled, operator = [_evaluator(part) for part in parts], _OPERATORS[kind]
    return lambda values: operator(*(part(values) for part in compiled))


def _parse(parts: list[tuple[str, str]], until: tuple[str, ...] = ()) -> tuple[list[tuple], str]:
    """Nodes up to a statement whose first word is in ``until``, and that statement."""
    nodes: list[tuple] = []

    def text(value: str) -> None:
        if nodes and nodes[-1][0] == "text":
            value = nodes.pop()[1] + value
        if value:
            nodes.append(("text", value))

    while parts:
        kind, source = parts.pop(0)
        word, _, rest = source.strip().partition(" ")
        if kind == "text":
            text(source)
        elif kind == "value":
            node = _Expression(source).parse()
            text(str(node[1])) if node[0] == "const" else nodes.append(("value", node))
        elif word in until:
            return nodes, source.strip()
        elif word == "generation":
            nodes.append(("generation", _parse(parts, ("endgeneration",))[0]))
        elif word == "for":
            if not (m := re.fullmatch(r"(\w+) in (.+)", rest.strip(), re.S)):
                raise TemplateError(f"can't read {source.strip()!r}")
            nodes.append(("for", m[1], _Expression(m[2]).parse(), _parse(parts, ("endfor",))[0]))
        elif word == "if":
            branches, closed = [], source.strip()
            while closed != "endif":
                test = ("const", True) if closed == "else" else _Expression(closed.partition(" ")[2]).parse()
                body, closed = _parse(parts, ("endif",) if closed == "else" else ("elif", "else", "endif"))
                if test[0] != "const" or test[1]:
                    branches.append((test, body))
                if test[0] == "const" and test[1] and closed != "endif":
                    while closed != "endif":  # later branches can't be reached
                        closed = _parse(parts, ("elif", "else", "endif"))[1]
            if branches and branches[0][0][0] == "const":
                for node in branches[0][1]:
                    text(node[1]) if node[0] == "text" else nodes.append(node)
            elif branches:
                nodes.append(("if", branches))
        else:
            raise TemplateError(f"unknown statement {source.strip()!r}")
    if until:
        raise TemplateError(f"missing {until[-1]}")
    return nodes, ""


Emit = Callable[[str, bool], None]


def _renderer(nodes: list[tuple], learned: bool = False) -> Callable[[dict, Emit], None]:
    steps: list[Callable[[dict, Emit], None]] = []
    for kind, *parts in nodes:
        if kind == "text":
            steps.append(lambda values, emit, s=parts[0]: emit(s, learned))
        elif kind == "value":
            steps.append(lambda values, emit, f=_evaluator(parts[0]): emit(str(f(values)), learned))
        elif kind == "generation":
            steps.append(_renderer(parts[0], True))
        elif kind == "for":

            def loop(values: dict, emit: Emit, name=parts[0], items=_evaluator(parts[1]), body=_renderer(parts[2], learned)) -> None:
                for item in items(values):
                    body(values | {name: item}, emit)

            steps.append(loop)
        else:
            branches = [(_evaluator(test), _renderer(body, learned)) for test, body in parts[0]]

            def choose(values: dict, emit: Emit, branches=branches) -> None:
                for test, body in branches:
                    if test(values):
                        return body(values, emit)

            steps.append(choose)

    def run(values: dict, emit: Emit) -> None:
        for step in steps:
            step(values, emit)

    return run


def compile_template(template: str) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """Function from values to the rendered text and the spans of its generation blocks, in code points."""
    parts, at = [], 0
    for m in _PARTS.finditer(template):
        parts += [("text", template[at : m.start()]), ("value", m[1]) if m[1] is not None else ("statement", m[2])]
        at = m.end()
    render = _renderer(_parse([*parts, ("text", template[at:])])[0])

    def run(values: dict) -> tuple[str, list[tuple[int, int]]]:
        texts, spans, size = [], [], 0

        def emit(text: str, learned: bool) -> None:
            nonlocal size
            if learned and text:
                spans.append((size, size + len(text)))
            texts.append(text)
            size += len(text)

        render(values, emit)
        return "".join(texts), spans

    return run


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a conversation rendered with ``TURN_TEMPLATE``."""
    turns, at = [], 0
    while at < len(formatted):
        if not (m := _TURN.match(formatted, at)):
            raise ValueError(f"no turn at {at}: {formatted[at : at + 40]!r}")
        turns.append((unescape(m[1]), unescape(m[2])))
        at = m.end()
    return turns


def unescape(text: str) -> str:
    """Undo the ``escape`` and ``escape_name`` filters."""
    return _ESCAPED.sub(r"\1", text)


def format_conversations(turns: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """One row per conversation: ``conv_id``, ``n_turns``, ``formatted`` text and ``learned`` spans.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are rendered in order of ``turn``, equal ones by role and text, repeated rows
    each; a NULL role or text is empty; an empty table gives no rows. ``learned`` holds
    (start, end) in code points of the text inside generation blocks.

    Turns are sorted within partitions and rendered as they stream by, so a task holds
    one conversation at a time.
    """
    compile_template(template)  # a faulty template fails here, not in the tasks
    columns = ["conv_id", "turn", "role", "text"]
    made_as = "conv_id long, n_turns long, formatted string, learned array<struct<start:int,end:int>>"
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        rows = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))))
        made, size = [], 0

        def batch() -> pa.RecordBatch:
            ids, counts, texts, learned = zip(*made)
            arrays = [pa.array(ids, pa.int64()), pa.array(counts, pa.int64()), pa.array(texts, pa.string())]
            found = [[{"start": a, "end": b} for a, b in x] for x in learned]
            return pa.RecordBatch.from_arrays([*arrays, pa.array(found, spans)], names=["conv_id", "n_turns", "formatted", "learned"])

        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            own = [{"role": role or "", "text": text or ""} for _, role, text in own]
            text, learned = render({"turns": own})
            made.append((conv_id, len(own), text, learned))
            size += len(text)
            if size > 4_000_000:
                yield batch()
                made, size = [], 0
        if made:
            yield batch()

    ordered = turns.select(*columns).repartition("conv_id").sortWithinPartitions(*columns)
    return ordered.mapInArrow(run, made_as)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read each rendered conversation back and give digests of its turns and of the text to learn.

    ``turns_sha256`` covers role, line break, text, line break per turn; ``loss_sha256`` and
    ``loss_chars`` the unescaped text of all learned spans.
    """
    from hashlib import sha256

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["formatted"]
                turns = read_turns(text)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                learned = "".join(unescape(text[s["start"] : s["end"]]) for s in row["learned"])
                digests = [sha256(x.encode()).hexdigest() for x in (said, learned)]
                rows.append((row["conv_id"], len(turns), digests[0], len(learned), digests[1], len(text)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", "formatted", "learned").mapInArrow(run, schema)
