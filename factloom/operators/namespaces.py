"""Filter a namespace, such as the raw uncurated properties namespace, out of a corpus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from factloom.functions.ntriples import LITERAL, URI
from factloom.operators.statements import STATEMENT, has_status, parse_lines


def drop_lines_with_namespace(lines: DataFrame, namespace: str) -> DataFrame:
    """Return the non-null lines that don't contain ``namespace`` anywhere. Lines are not parsed."""
    return lines.filter(~col("line").contains(namespace))


def drop_predicates_in_namespace(triples: DataFrame, namespace: str) -> DataFrame:
    """Return the triples whose predicate is outside ``namespace``. Subjects and objects are not checked."""
    return triples.filter(~col("p").startswith(namespace))


def count_namespace_mentions(lines: DataFrame, namespace: str) -> DataFrame:
    """Count the lines that ``drop_lines_with_namespace`` drops, by dataset and first matching ``place``."""
    in_object = col("o").contains(namespace)
    match_location = (
        when(~has_status(STATEMENT), "not_statement")
        .when(col("p").contains(namespace), "predicate")
        .when(col("s").contains(namespace), "subject")
        .when(in_object & (col("o_kind") == URI), "object")
        .when(in_object & (col("o_kind") == LITERAL), "literal")
        .otherwise("other")
    )
    mentions = parse_lines(lines.filter(col("line").contains(namespace)))
    return mentions.groupBy("lang", "dataset", match_location.alias("place")).agg(
        count("*").alias("lines")
    )
