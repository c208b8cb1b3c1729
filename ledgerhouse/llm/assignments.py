"""Lexer for source code and configuration assignments found anywhere in a text.

Supported assignment forms:

- ``name = value`` with ``=``, ``:``, ``:=``, ``=>`` or ``+=``, including quoted, subscripted and
  type-annotated names;
- explicit key-value entries, such as ``key="name" value="..."`` and its YAML and JSON forms;
- the directives ``#define``, ``ENV`` and ``setenv``;
- calls that set a value or provide a default, such as ``getenv("name", "...")``;
- ``<name>value</name>``, and the password in ``scheme://user:password@``.

A value is a YAML block, a quoted string, a bare word, or a concatenation using ``+``, ``.``, ``..``
or ``||``. Adjacent quoted strings are implicitly concatenated, across lines if in parentheses.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

# Every supported assignment contains a match for this pattern.
ASSIGNMENT_PREFILTER_PATTERN = (
    r"""[:=]|</|#define|ENV|[Ss]et[Ee]nv|\([[:space:]]*["']"""
)

_ASSIGNMENT_TARGET = re.compile(
    r"""
      :// [^\s/:@]*+ : (?P<url_password> [^\s/@]++ ) @
    | < (?P<tag> [A-Za-z_][\w.-]*+ ) > (?= (?P<content> [^<>\n]++ ) </ )
    | \b (?:
          (?i: name | key ) ["']? [ \t]*+ [:=] [ \t]*+ ["']? (?P<entry> [A-Za-z_][\w.-]*+ ) ["']?
          ,? \s*+ ["']? (?i: value ) ["']? [ \t]*+ [:=] [ \t]*+
        | (?: (?<=\#) define | ENV | [Ss]et[Ee]nv ) [ \t]++
          (?P<directive> [A-Za-z_]\w*+ ) [ \t]++ (?! [:=+] )
        | (?i: define | env | fetch | put | [gs]et\w*+ ) \( \s*+
          ["'] (?P<argument> [A-Za-z_][\w.-]*+ ) ["'] \s*+ , \s*+
      )
    | (?<![\w.-]) -{0,2} (?P<name> [A-Za-z_][\w.-]*+ ) ["'\]]{0,2} [ \t]*+
      (?: : [ \t]++ &? [A-Za-z][\w.\[\]<>?]*+ [ \t]++ (?= = ) )?
      (?P<operator> := | => | \+= | =(?!=) | :(?!//|:) ) [ \t]*+
    """,
    re.VERBOSE | re.ASCII,
)
_NAME_KINDS = ("name", "entry", "directive", "argument", "tag")
_OPERAND = re.compile(
    r"""
      [bfruBFRU]{0,2} (?P<long_quote> "{3} | '{3} | ` ) (?P<long> (?s:.*?) ) (?P=long_quote)
    | [bfruBFRU]{0,2} " (?P<double> (?: [^"\\\n] | \\. )*+ ) "
    | [bfruBFRU]{0,2} ' (?P<single> (?: [^'\\\n] | \\. )*+ ) '
    | (?P<bare> (?: \$\{[\w.]++\} | %\([\w.]++\)s | [^\s"'`,;:()\[\]{}<>=&|] )++ ={0,2} )
      (?P<call> [(\[] )?
    """,
    re.VERBOSE | re.ASCII,
)
_OPERAND_KINDS = ("long", "double", "single", "bare")
_PARENTHESIS = re.compile(r"\(\s*+")
_CONCAT_OPERATOR = re.compile(r"[ \t]*+(?:\+|\|\||\.\.?(?=[ \t]*+[\"'$]))\s*+")
_CONCAT_IN_PARENTHESES = re.compile(r"\s*+(?:\+\s*+|(?=[\"']))")
_IMPLICIT_CONCAT = re.compile(r"(?:[ \t]|\\\r?\n)++(?=[\"'])")
_BLOCK_HEADER = re.compile(r"[|>][+-]?[ \t]*+\r?\n(?=(?P<indent> ++))")
_BLOCK = re.compile(
    r"(?P<indent> ++)(?P<lines>[^\r\n]*+(?:[\r\n]++(?P=indent)[^\r\n]*+)*+)"
)
_INTERPOLATION = re.compile(r"[$#]?\{([\w.]++)\}|\$(\w++)|%\(([\w.]++)\)s", re.ASCII)
_VARIABLE = re.compile(r"[A-Za-z_][\w.]*+(?:\+[A-Za-z_][\w.]*+)*+", re.ASCII)
_PLAIN_WORD = re.compile(r"[^\W\d]++(?:[.-][^\W\d]++)*+\W*+")


@dataclass(eq=False)
class Assignment:
    """An assigned name, the spans of its value's literals, and the constants it references."""

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    uses: list[Assignment] = field(default_factory=list)


def lex_assignments(text: str) -> list[Assignment]:
    """Return all assignments in order, resolving each reference to its latest prior assignment.

    Calls, unknown variables and a single word after a space (likely prose) have no constant value.
    """
    return list(map(_Lexer(text).read, _ASSIGNMENT_TARGET.finditer(text)))


class _Lexer:
    """Parses the value of each assignment target in order, tracking the constants seen so far."""

    def __init__(self, text: str):
        self._text = text
        self._constants: dict[str, Assignment] = {}
        self._block_end = 0

    def read(self, target: re.Match) -> Assignment:
        assignment = Assignment(
            next(filter(None, target.group(*_NAME_KINDS)), "password")
        )
        if target["operator"] == "+=" and assignment.name in self._constants:
            assignment.uses.append(self._constants[assignment.name])
        if target["tag"]:
            self._add_string(assignment, target.span("content"))
        elif target["url_password"]:
            self._add_string(assignment, target.span("url_password"))
        elif block := self._block_after(target):
            self._add_string(assignment, block.span("lines"))
            self._block_end = block.end()
        elif open_paren := _PARENTHESIS.match(self._text, target.end()):
            self._add_expression(assignment, open_paren.end(), enclosed=True)
        else:
            self._add_expression(
                assignment, target.end(), enclosed=bool(target["argument"])
            )
        # A key passed to a getter or setter does not shadow a variable of the same name.
        if not (target["argument"] and assignment.name in self._constants):
            self._constants[assignment.name] = assignment
        return assignment

    def _block_after(self, target: re.Match) -> re.Match | None:
        """Match a YAML block scalar (``|`` or ``>``) indented past the name. Blocks do not nest."""
        header = _BLOCK_HEADER.match(self._text, target.end())
        if not header or target.start() < self._block_end:
            return None
        column = target.start() - self._text.rfind("\n", 0, target.start()) - 1
        return (
            _BLOCK.match(self._text, header.end())
            if len(header["indent"]) > column
            else None
        )

    def _add_expression(
        self, assignment: Assignment, position: int, enclosed: bool
    ) -> None:
        """Add each operand. If ``enclosed`` in parentheses, bare words are code, never literals."""
        text = self._text
        concat_pattern = _CONCAT_IN_PARENTHESES if enclosed else _CONCAT_OPERATOR
        while (operand := _OPERAND.match(text, position)) and not operand["call"]:
            kind = next(kind for kind in _OPERAND_KINDS if operand[kind] is not None)
            word = operand["bare"] or ""
            names = word.split("+")
            is_prose = _PLAIN_WORD.fullmatch(word) and text[position - 1].isspace()
            if _VARIABLE.fullmatch(word) and all(
                name in self._constants for name in names
            ):
                assignment.uses += [self._constants[name] for name in names]
            elif not word or word.startswith("$") or not (enclosed or is_prose):
                self._add_string(assignment, operand.span(kind))
            separator = concat_pattern.match(text, operand.end())
            if not (separator or word):
                separator = _IMPLICIT_CONCAT.match(text, operand.end())
            if word.endswith("=") or not separator:
                return
            position = separator.end()

    def _add_string(self, assignment: Assignment, span: tuple[int, int]) -> None:
        """Add a string's literal segments and interpolated constants to the assignment."""
        start, end = span
        for variable in _INTERPOLATION.finditer(self._text, start, end):
            name = variable[variable.lastindex]
            if name in self._constants:
                assignment.uses.append(self._constants[name])
            elif variable[2] and variable.span() != span:
                # Treat the dollar sign as part of the literal, e.g. in a password.
                continue
            if start < variable.start():
                assignment.literals.append((start, variable.start()))
            start = variable.end()
        if start < end:
            assignment.literals.append((start, end))
