"""Regex grammar for parsing N-Triples lines.

All unbounded quantifiers are possessive. Otherwise Java's regex engine would use one stack frame per character and
overflow the stack on long literals.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    decode,
    length,
    lit,
    lpad,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
)

URI, BLANK, LITERAL = "uri", "blank", "literal"

_OPTIONAL_WHITESPACE = r"[ \t]*+"
_HEX4 = "[0-9a-fA-F]{4}"
_NO_SURROGATE = "(?![dD][89a-fA-F])"
_ESCAPE = rf"""\\(?:[tbnrf"'\\]|u{_NO_SURROGATE}{_HEX4}|U(?:0000{_NO_SURROGATE}|000[1-9a-fA-F]|0010){_HEX4})"""
# List characters individually: Java checks them with a single bit set, which is faster than adding a range.
_NOT_IN_URI = "".join(rf"\x{code:02x}" for code in [*range(0x21), *b'<>"{}|^`\\'])
_URI = f"<([^{_NOT_IN_URI}]++)>"
_BLANK = r"_:([A-Za-z0-9_-]++)"
_LITERAL = rf'"((?:[^"\\\r\n]++|{_ESCAPE})*+)"(?:@([A-Za-z]++(?:-[A-Za-z0-9]++)*+)|\^\^{_URI})?'

_THROUGH_SUBJECT = rf"\A{_OPTIONAL_WHITESPACE}(?:{_URI}|{_BLANK})"
_THROUGH_PREDICATE = rf"{_THROUGH_SUBJECT}{_OPTIONAL_WHITESPACE}{_URI}"
_THROUGH_OBJECT = (
    rf"{_THROUGH_PREDICATE}{_OPTIONAL_WHITESPACE}(?:{_URI}|{_BLANK}|{_LITERAL})"
)
_THROUGH_DOT = rf"{_THROUGH_OBJECT}{_OPTIONAL_WHITESPACE}\."
_STATEMENT = rf"{_THROUGH_DOT}{_OPTIONAL_WHITESPACE}(?:#[^\r\n]*+)?\z"

# Names of the capture groups in _STATEMENT, in order.
PARTS = ("s_uri", "s_blank", "p", "o_uri", "o_blank", "text", "tag", "datatype")


def extract_statement_parts(line: Column) -> Column:
    """Extract the ``PARTS`` of a line into an array in a single regex pass.

    Missing parts are empty strings, and all parts are empty if the line is not a valid statement. Statements cannot
    contain a newline, so it is safe to use as the delimiter.
    """
    replacement = "\n".join(f"${group}" for group in range(1, len(PARTS) + 1))
    return split(
        regexp_replace(
            coalesce(line, lit("")), rf"{_STATEMENT}|\A(?s:.*+)", replacement
        ),
        "\n",
    )


def is_skipped(line: Column) -> Column:
    """Check whether a line is null, empty, only spaces and tabs, or a comment."""
    return line.isNull() | line.rlike(rf"\A{_OPTIONAL_WHITESPACE}(?:#|\z)")


def decode_escapes(text: Column) -> Column:
    """Decode the escape sequences in a well-formed literal in a single left-to-right pass."""

    def decode_token(token: Column) -> Column:
        code_point = unhex(lpad(substring(token, 3, 8), 8, "0"))
        return (
            when(~token.startswith("\\"), token).when(
                length(token) == 2,
                translate(substring(token, 2, 1), "tbnrf", "\t\b\n\r\f"),
            )
            # The decoder strips a leading byte order mark, so prepend one to preserve an escaped U+FEFF.
            .otherwise(decode(concat(lit(b"\x00\x00\xfe\xff"), code_point), "UTF-32"))
        )

    tokens = regexp_extract_all(text, lit(r"[^\\]++|\\u.{4}|\\U.{8}|\\."), 0)
    return when(
        text.contains("\\"), array_join(transform(tokens, decode_token), "")
    ).otherwise(text)


def describe_parse_error(line: Column) -> Column:
    """Return a message describing the first syntax error in a malformed line."""
    return (
        when(line.rlike(r"[\r\n]"), "line break inside the line")
        .when(~line.rlike(_THROUGH_SUBJECT), "subject is no URI or blank node")
        .when(~line.rlike(_THROUGH_PREDICATE), "predicate is no URI")
        .when(
            ~line.rlike(_THROUGH_OBJECT),
            "object is no URI, blank node or well-formed literal",
        )
        .when(~line.rlike(_THROUGH_DOT), "no dot after the object")
        .otherwise("text after the final dot")
    )
