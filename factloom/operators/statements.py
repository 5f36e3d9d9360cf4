"""Parse raw dump lines into typed triples.

Input DataFrames have a ``line`` column; other columns, such as language and dataset, are passed through.
A triple is ``s, s_kind, p, o, o_kind, o_lang, o_datatype``: term values without brackets, quotes or escapes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from factloom.functions import ntriples
from factloom.functions.ntriples import BLANK, LITERAL, URI

STATEMENT = "statement"
MALFORMED = "malformed"
SKIPPED = "skipped"
TRIPLE_COLUMNS = ("s", "s_kind", "p", "o", "o_kind", "o_lang", "o_datatype")


def parse_lines(lines: DataFrame, literals: bool = True) -> DataFrame:
    """Add each line's parse ``status`` and, if the status is 'statement', its triple.

    ``flush`` flags lines that start with '<': dictionaries are built from those statements only.
    Jobs that don't need literal values pass ``literals=False`` and get a null ``o`` for them.
    """
    line = col("line")
    # Exploding a one-element array stops Catalyst from inlining the regex into every downstream filter and column.
    matched = lines.withColumn(
        "_parts", explode(array(ntriples.extract_statement_parts(line)))
    )
    parts = {name: col("_parts")[index] for index, name in enumerate(ntriples.PARTS)}
    has_part = {name: value != "" for name, value in parts.items()}
    text = ntriples.decode_escapes(parts["text"]) if literals else lit(None)
    return matched.withColumns(
        {
            "status": when(has_part["p"], STATEMENT)
            .when(ntriples.is_skipped(line), SKIPPED)
            .otherwise(MALFORMED),
            "flush": line.startswith("<"),
            "s": when(has_part["s_uri"], parts["s_uri"]).when(
                has_part["p"], parts["s_blank"]
            ),
            "s_kind": when(has_part["s_uri"], URI).when(has_part["p"], BLANK),
            "p": when(has_part["p"], parts["p"]),
            "o": when(has_part["o_uri"], parts["o_uri"])
            .when(has_part["o_blank"], parts["o_blank"])
            .when(has_part["p"], text),
            "o_kind": when(has_part["o_uri"], URI)
            .when(has_part["o_blank"], BLANK)
            .when(has_part["p"], LITERAL),
            "o_lang": when(has_part["tag"], parts["tag"]),
            "o_datatype": when(has_part["datatype"], parts["datatype"]),
        }
    ).drop("_parts")


def has_status(status: str) -> Column:
    """Return whether a parsed line has the given status."""
    return col("status") == status


def statements(lines: DataFrame, literals: bool = True) -> DataFrame:
    """Parse the lines and return the triples of the valid statements."""
    return (
        parse_lines(lines, literals)
        .filter(has_status(STATEMENT))
        .drop("line", "status", "flush")
    )


def parse_unindented_statements(lines: DataFrame) -> DataFrame:
    """Parse the statements that start with '<' (unindented, with a URI subject), omitting literal values."""
    return statements(lines.filter(col("line").startswith("<")), literals=False)


def with_malformed_reason(malformed: DataFrame) -> DataFrame:
    """Drop the parser's columns from malformed lines and add the parse error ``reason``."""
    return malformed.drop("status", "flush", *TRIPLE_COLUMNS).withColumn(
        "reason", ntriples.describe_parse_error(col("line"))
    )


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are neither statements nor skipped, each with a ``reason``."""
    return with_malformed_reason(
        parse_lines(lines, literals=False).filter(has_status(MALFORMED))
    )


def count_lines_by_status(
    lines: DataFrame, languages: Sequence[str], datasets: Sequence[str]
) -> DataFrame:
    """Count lines by status for each requested file (``lang, dataset``), and flag whether it has any lines.

    ``unguarded`` counts the statements that don't start with '<', which are excluded from encoding.
    """
    counts = (
        parse_lines(lines, literals=False)
        .groupBy("lang", "dataset")
        .agg(
            lit(True).alias("present"),
            count("*").alias("lines"),
            count_if(has_status(SKIPPED)).alias("skipped"),
            count_if(has_status(MALFORMED)).alias("malformed"),
            count_if(has_status(STATEMENT)).alias("statements"),
            count_if(has_status(STATEMENT) & ~col("flush")).alias("unguarded"),
        )
    )
    expected = lines.sparkSession.range(1).drop("id")
    for column, values in (("lang", languages), ("dataset", datasets)):
        expected = expected.withColumn(
            column, explode(array_distinct(lit(list(values)).cast("array<string>")))
        )
    return expected.join(counts, ["lang", "dataset"], "left").fillna(0).fillna(False)
