"""Parsing helpers for lines delimited by one or more spaces or tabs, as in training and vector files."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, split

NAME = r"[^ \t]++"
NUMBER = "[0-9]{1,18}"
DECIMAL = r"[+-]?[0-9]++(?:\.[0-9]*+)?(?:[eE][+-]?[0-9]++)?"

_SEPARATOR = r"[ \t]++"


def has_fields(line: Column, *patterns: str) -> Column:
    """Check that a line has exactly one matching field per pattern. Returns false for null."""
    return coalesce(
        line.rlike(rf"\A[ \t]*+{_SEPARATOR.join(patterns)}[ \t]*+\z"), lit(False)
    )


def one_or_more(pattern: str) -> str:
    """Build a regex for one or more consecutive fields that match ``pattern``."""
    return f"{pattern}(?:{_SEPARATOR}{pattern})*+"


def split_fields(line: Column) -> Column:
    """Split a line into fields, ignoring leading and trailing spaces and tabs."""
    return split(btrim(line, lit(" \t")), _SEPARATOR)
