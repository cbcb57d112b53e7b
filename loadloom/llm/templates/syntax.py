"""Syntax tree nodes and parser for chat templates."""

import ast
import re
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature the sandbox does not allow."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or filter applied to its operands."""

    function: str
    operands: tuple


@dataclass(frozen=True)
class Conditional:
    """A short-circuiting conditional expression, also used to represent ``and`` and ``or``."""

    test: "Expression"
    then: "Expression"
    otherwise: "Expression"


@dataclass(frozen=True)
class Write:
    value: "Expression"


@dataclass(frozen=True)
class Assign:
    name: str
    value: "Expression"


@dataclass(frozen=True)
class If:
    test: "Expression"
    body: tuple
    otherwise: tuple


@dataclass(frozen=True)
class For:
    name: str
    items: "Expression"
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


Expression = Constant | Name | Apply | Conditional
Statement = Write | Assign | If | For | Generation

_STRING_PATTERN = r"""'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*\""""
_TOKEN_PATTERN = re.compile(rf"\s*(-?[%}}]\}}|{_STRING_PATTERN}|\w+|[=!<>]=|\S)")
_TAG_OPEN_PATTERN = re.compile(r"\{([{%#])(-?)")
_LITERALS = {"true": True, "false": False, "none": None}
# Binary operators, from lowest to highest precedence.
_PRECEDENCE = (("==", "!=", "<", "<=", ">", ">=", "in"), ("+", "-"), ("~",), ("%",))


def parse(source: str) -> tuple[Statement, ...]:
    """Parse template source into a tuple of statements."""
    body, _ = _block(_tokenize(source), ())
    return body


class _TagParser:
    """Recursive descent parser for the tokens of a single tag."""

    def __init__(self, tokens: list[str]):
        self._tokens = deque(tokens)

    def accept(self, *options: str) -> str | None:
        return (
            self._tokens.popleft()
            if self._tokens and self._tokens[0] in options
            else None
        )

    def expect(self, token: str) -> None:
        if not self.accept(token):
            raise TemplateError(f"Expected {token!r} before {' '.join(self._tokens)!r}")

    def end(self) -> None:
        if self._tokens:
            raise TemplateError(f"Unexpected {' '.join(self._tokens)!r}")

    def name(self) -> str:
        if (
            not self._tokens
            or not self._tokens[0].isidentifier()
            or self._tokens[0].startswith("_")
        ):
            raise TemplateError(f"Expected a name at {' '.join(self._tokens)!r}")
        return self._tokens.popleft()

    def last_expression(self) -> Expression:
        value = self._expression()
        self.end()
        return value

    def _expression(self) -> Expression:
        value = self._either()
        if not self.accept("if"):
            return value
        test = self._either()
        return Conditional(
            test, value, self._expression() if self.accept("else") else Constant(None)
        )

    def _either(self) -> Expression:
        left = self._both()
        return Conditional(left, left, self._either()) if self.accept("or") else left

    def _both(self) -> Expression:
        left = self._negation()
        return Conditional(left, self._both(), left) if self.accept("and") else left

    def _negation(self) -> Expression:
        return (
            Apply("not", (self._negation(),)) if self.accept("not") else self._binary(0)
        )

    def _binary(self, level: int) -> Expression:
        if level == len(_PRECEDENCE):
            return self._postfix(self._atom())
        value = self._binary(level + 1)
        while operator := self.accept(*_PRECEDENCE[level]):
            value = Apply(operator, (value, self._binary(level + 1)))
        return value

    def _postfix(self, value: Expression) -> Expression:
        while operator := self.accept(".", "[", "|"):
            if operator == ".":
                value = Apply("item", (value, Constant(self.name())))
            elif operator == "[":
                value = Apply("item", (value, self._closed(self._expression, "]")))
            else:
                value = Apply(
                    f"|{self.name()}",
                    (value, *(self._list(")") if self.accept("(") else ())),
                )
        return value

    def _atom(self) -> Expression:
        if self.accept("("):
            return self._closed(self._expression, ")")
        if self.accept("["):
            return Apply("list", self._list("]"))
        if self.accept("-"):
            return Apply("-", (Constant(0), self._atom()))
        if self._tokens and re.fullmatch(
            rf"{_STRING_PATTERN}|0|[1-9][0-9]*", self._tokens[0]
        ):
            return Constant(ast.literal_eval(self._tokens.popleft()))
        name = self.name()
        return Constant(_LITERALS[name]) if name in _LITERALS else Name(name)

    def _closed(
        self, parse_inner: Callable[[], Expression], closing: str
    ) -> Expression:
        value = parse_inner()
        self.expect(closing)
        return value

    def _list(self, closing: str) -> tuple[Expression, ...]:
        items = []
        while not self.accept(closing):
            if items:
                self.expect(",")
            items.append(self._expression())
        return tuple(items)


def _tokenize(source: str) -> Iterator[Write | _TagParser]:
    """Yield a ``Write`` for literal text and each ``{{ }}`` tag, and a ``_TagParser`` for each ``{% %}`` tag."""
    while opening := _TAG_OPEN_PATTERN.search(source):
        text = source[: opening.start()]
        source = source[opening.end() :]
        yield Write(Constant(text.rstrip() if opening[2] else text))
        if opening[1] == "#":
            comment, closing, source = source.partition("#}")
            strip_whitespace = comment.endswith("-")
        else:
            tokens, closing, source = _tokens(
                source, "}}" if opening[1] == "{" else "%}"
            )
            strip_whitespace = closing.startswith("-")
        if not closing:
            raise TemplateError(f"{opening[0]!r} is never closed")
        if opening[1] != "#":
            yield (
                Write(_TagParser(tokens).last_expression())
                if opening[1] == "{"
                else _TagParser(tokens)
            )
        source = source.lstrip() if strip_whitespace else source
    yield Write(Constant(source))


def _tokens(source: str, closing: str) -> tuple[list[str], str, str]:
    """Return a tag's tokens, its closing delimiter (empty if missing) and the remaining source."""
    tokens = []
    for match in _TOKEN_PATTERN.finditer(source):
        if match[1].lstrip("-") == closing:
            return tokens, match[1], source[match.end() :]
        tokens.append(match[1])
    return tokens, "", ""


def _block(
    tags: Iterator[Write | _TagParser], end_keywords: tuple[str, ...]
) -> tuple[tuple[Statement, ...], tuple[str, _TagParser]]:
    """Parse up to one of ``end_keywords``, returning the statements and the matched keyword with its tag parser."""
    body = []
    for tag in tags:
        if isinstance(tag, Write):
            body.append(tag)
        elif end_keyword := tag.accept(*end_keywords):
            if end_keyword != "elif":
                tag.end()
            return tuple(body), (end_keyword, tag)
        else:
            body.append(_parse_statement(tag.name(), tag, tags))
    if end_keywords:
        raise TemplateError(f"Missing {end_keywords[-1]!r}")
    return tuple(body), ("", _TagParser([]))


def _parse_statement(
    keyword: str, tag: _TagParser, tags: Iterator[Write | _TagParser]
) -> Statement:
    if keyword == "if":
        test = tag.last_expression()
        body, (end_keyword, end_tag) = _block(tags, ("elif", "else", "endif"))
        if end_keyword == "elif":
            return If(test, body, (_parse_statement("if", end_tag, tags),))
        return If(
            test, body, _block(tags, ("endif",))[0] if end_keyword == "else" else ()
        )
    if keyword == "generation":
        tag.end()
        return Generation(_block(tags, ("endgeneration",))[0])
    if keyword not in ("set", "for"):
        raise TemplateError(f"Unexpected statement {keyword!r}")
    name = tag.name()
    tag.expect("=" if keyword == "set" else "in")
    value = tag.last_expression()
    return (
        Assign(name, value)
        if keyword == "set"
        else For(name, value, _block(tags, ("endfor",))[0])
    )
