"""Constant-fold a template's syntax tree and compile it to Python closures."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence

from loadloom.llm.templates.escaping import Escaper
from loadloom.llm.templates.syntax import (
    Apply,
    Assign,
    Conditional,
    Constant,
    Expression,
    For,
    Generation,
    If,
    Name,
    Statement,
    TemplateError,
    Write,
    parse,
)

_MESSAGES = Name("messages")


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


def _safe_getitem(container: object, key: object) -> object:
    """Look up a key or index in plain data types only, returning ``None`` if it is missing."""
    if isinstance(container, dict):
        return container.get(key)
    is_index = isinstance(container, (str, tuple, list)) and isinstance(key, int)
    return (
        container[key] if is_index and -len(container) <= key < len(container) else None
    )


# Allowlist of the operations available to templates. Names prefixed with "|" are filters.
_FUNCTIONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda value, container: value in (container or ()),
    "not": operator.not_,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "item": _safe_getitem,
    "list": lambda *items: items,
    "|trim": lambda value: _to_text(value).strip(),
    "|lower": lambda value: _to_text(value).lower(),
    "|upper": lambda value: _to_text(value).upper(),
    "|capitalize": lambda value: _to_text(value).capitalize(),
    "|replace": lambda value, old, new: _to_text(value).replace(old, new),
    "|length": lambda value: len(value or ()),
    "|default": lambda value, fallback: fallback if value is None else value,
}


class RenderBuffer:
    """Accumulates rendered text and the code point spans of its ``generation`` blocks."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        """Append text to the buffer."""
        self.parts.append(text)
        self.length += len(text)

    def mark_from(self, start: int) -> None:
        """Record a span from ``start`` to the end of the buffer, replacing any nested spans."""
        while self.spans and self.spans[-1][0] >= start:
            self.spans.pop()
        if start < self.length:
            self.spans.append((start, self.length))


Step = Callable[[dict, RenderBuffer], None]


class ChatTemplate:
    """A compiled chat template whose ``escape`` filter escapes the given ``control_strings``.

    ``constants`` holds values known at compile time, such as special tokens. Expressions that depend only
    on constants are evaluated once; ``tree`` is the folded syntax tree that runs for each conversation.
    """

    def __init__(
        self,
        source: str,
        control_strings: Sequence[str] = (),
        constants: Mapping[str, object] | None = None,
    ):
        self.escaping = escaper = Escaper(control_strings)
        compiler = _Compiler(
            constants or {},
            {**_FUNCTIONS, "|escape": lambda value: escaper.escape(_to_text(value))},
        )
        self.tree = compiler.fold_block(parse(source), set(), top_level=True)
        loop_idxs = [
            i
            for i, node in enumerate(self.tree)
            if isinstance(node, For) and node.items == _MESSAGES
        ]
        if len(loop_idxs) != 1:
            raise TemplateError(
                "A template needs exactly one top-level loop over messages"
            )
        loop = self.tree[loop_idxs[0]]
        self._opening, self._closing = compiler.block(
            self.tree[: loop_idxs[0]]
        ), compiler.block(self.tree[loop_idxs[0] + 1 :])
        self._message_name = loop.name
        self._turn = compiler.block(loop.body)

    def render(
        self, messages: Sequence[dict], offset: int = 0, total: int | None = None
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render ``messages`` and return the text and its generation spans.

        ``messages`` may be a chunk starting at ``offset`` in a conversation of ``total`` messages.
        Concatenating the text of consecutive chunks gives the text of the full conversation.
        """
        total = offset + len(messages) if total is None else total
        scope, out = {}, RenderBuffer()
        self._opening(scope, RenderBuffer() if offset else out)
        _run_loop(self._turn, self._message_name, messages, offset, total, scope, out)
        if offset + len(messages) == total:
            self._closing(scope, out)
        return "".join(out.parts), out.spans


def _run_loop(
    body: Step,
    name: str,
    items: Iterable,
    offset: int,
    total: int,
    scope: dict,
    out: RenderBuffer,
) -> None:
    """Run the loop body for each item. Assignments are scoped to a single iteration."""
    for i, item in enumerate(items, offset):
        loop = {
            "index0": i,
            "index": i + 1,
            "first": i == 0,
            "last": i + 1 == total,
            "length": total,
        }
        body({**scope, name: item, "loop": loop}, out)


class _Compiler:
    def __init__(
        self, constants: Mapping[str, object], functions: Mapping[str, Callable]
    ):
        self._constants = constants
        self._functions = functions

    def fold(self, node: Expression, variables: set[str]) -> Expression:
        """Constant-fold an expression, raising ``TemplateError`` for unknown names and filters."""
        match node:
            case Name(name) if name in self._constants:
                return Constant(self._constants[name])
            case Name(name) if name not in variables:
                raise TemplateError(f"{name!r} is not available here")
            case Apply(function, _) if function not in self._functions:
                raise TemplateError(f"Unknown filter {function[1:]!r}")
            case Apply(function, operands):
                operands = tuple(self.fold(operand, variables) for operand in operands)
                if not all(isinstance(operand, Constant) for operand in operands):
                    return Apply(function, operands)
                try:
                    return Constant(
                        self._functions[function](
                            *(operand.value for operand in operands)
                        )
                    )
                except (TypeError, ZeroDivisionError) as error:
                    raise TemplateError(
                        f"Cannot apply {function!r}: {error}"
                    ) from error
            case Conditional(test, then, otherwise):
                test = self.fold(test, variables)
                if isinstance(test, Constant):
                    return self.fold(then if test.value else otherwise, variables)
                return Conditional(
                    test, self.fold(then, variables), self.fold(otherwise, variables)
                )
        return node

    def fold_block(
        self, body: Iterable[Statement], variables: set[str], top_level: bool = False
    ) -> tuple:
        """Constant-fold a block, eliminating dead branches and merging adjacent constant writes."""
        folded = []
        for statement in body:
            for node in self._fold_statement(statement, variables, top_level):
                match folded[-1:], node:
                    case _, Write(Constant(None | "")):
                        pass
                    case [Write(Constant(previous))], Write(Constant(current)):
                        folded[-1] = Write(
                            Constant(_to_text(previous) + _to_text(current))
                        )
                    case _:
                        folded.append(node)
        return tuple(folded)

    def _fold_statement(
        self, node: Statement, variables: set[str], top_level: bool
    ) -> tuple[Statement, ...]:
        match node:
            case Assign(name, _) | For(name, _, _) if (
                name in self._constants or name == _MESSAGES.name
            ):
                raise TemplateError(f"{name!r} cannot be changed")
            case Write(value):
                return (Write(self.fold(value, variables)),)
            case Assign(name, value):
                value = self.fold(value, variables)
                variables.add(name)
                return (Assign(name, value),)
            case If(test, body, otherwise):
                test = self.fold(test, variables)
                if isinstance(test, Constant):
                    return self.fold_block(
                        body if test.value else otherwise, variables, top_level
                    )
                return (
                    If(
                        test,
                        self.fold_block(body, variables),
                        self.fold_block(otherwise, variables),
                    ),
                )
            case For(name, items, body):
                items = (
                    items
                    if top_level and items == _MESSAGES
                    else self.fold(items, variables)
                )
                return (
                    For(name, items, self.fold_block(body, variables | {name, "loop"})),
                )
            case Generation(body):
                return (Generation(self.fold_block(body, variables)),)

    def value(self, node: Expression) -> Callable[[dict], object]:
        """Compile an expression to a closure that evaluates it in a given scope."""
        match node:
            case Constant(value):
                return lambda scope: value
            case Name(name):
                return lambda scope: scope.get(name)
            case Apply(name, operands):
                function = self._functions[name]
                arguments = [self.value(operand) for operand in operands]
                return lambda scope: function(
                    *[argument(scope) for argument in arguments]
                )
            case Conditional():
                test, then, otherwise = map(
                    self.value, (node.test, node.then, node.otherwise)
                )
                return lambda scope: then(scope) if test(scope) else otherwise(scope)

    def block(self, body: Iterable[Statement]) -> Step:
        """Compile statements to a closure that runs them in order."""
        steps = [self._step(node) for node in body]

        def run(scope: dict, out: RenderBuffer) -> None:
            for step in steps:
                step(scope, out)

        return steps[0] if len(steps) == 1 else run

    def _step(self, node: Statement) -> Step:
        match node:
            case Write():
                value = self.value(node.value)
                return lambda scope, out: out.write(_to_text(value(scope)))
            case Assign(name, _):
                value = self.value(node.value)
                return lambda scope, out: scope.update({name: value(scope)})
            case If():
                test = self.value(node.test)
                body = self.block(node.body)
                otherwise = self.block(node.otherwise)
                return lambda scope, out: (body if test(scope) else otherwise)(
                    scope, out
                )
            case For(name, _, _):
                return _make_loop_step(
                    name, self.value(node.items), self.block(node.body)
                )
            case Generation():
                return _make_generation_step(self.block(node.body))


def _make_loop_step(
    name: str, get_items: Callable[[dict], Sequence], body: Step
) -> Step:
    def run(scope: dict, out: RenderBuffer) -> None:
        items = get_items(scope) or ()
        _run_loop(body, name, items, 0, len(items), scope, out)

    return run


def _make_generation_step(body: Step) -> Step:
    def run(scope: dict, out: RenderBuffer) -> None:
        start = out.length
        body(scope, out)
        out.mark_from(start)

    return run
