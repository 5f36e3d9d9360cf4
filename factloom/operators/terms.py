"""Filter and profile triples by term kind."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    sort_array,
    struct,
)

from factloom.functions.ntriples import BLANK, LITERAL, URI
from factloom.operators.statements import TRIPLE_COLUMNS


class Term(NamedTuple):
    """The columns of a subject or object. Only literals have a language tag or a datatype."""

    kind: Column
    value: Column
    tag: Column
    datatype: Column


TermRule = Callable[[Term], Column]
RowMapping = Callable[[Term, Column, Term], Sequence[Column | str]]


def subject_term() -> Term:
    """Return the subject columns of a triple as a ``Term``."""
    null_string = lit(None).cast("string")
    return Term(col("s_kind"), col("s"), null_string, null_string)


def object_term() -> Term:
    """Return the object columns of a triple as a ``Term``."""
    return Term(col("o_kind"), col("o"), col("o_lang"), col("o_datatype"))


def make_kind_rule(kind: str) -> TermRule:
    """Build a rule that matches all terms of the given kind."""
    return lambda term: term.kind == kind


def is_link() -> Column:
    """Return whether a triple's subject and object are both URIs."""
    return (col("s_kind") == URI) & (col("o_kind") == URI)


def select_triples(
    triples: DataFrame,
    subject_rule: TermRule | None = None,
    object_rule: TermRule | None = None,
    mapping: RowMapping | None = None,
) -> DataFrame:
    """Filter triples by both rules and project them with ``mapping(subject, predicate, object)``.

    The rules and mapping build column expressions, so they are pushed down to the scan like any other filter.
    """
    if subject_rule:
        triples = triples.filter(subject_rule(subject_term()))
    if object_rule:
        triples = triples.filter(object_rule(object_term()))
    return (
        triples.select(*mapping(subject_term(), col("p"), object_term()))
        if mapping
        else triples
    )


def links(triples: DataFrame) -> DataFrame:
    """Return the entity-to-entity triples as plain names ``s, p, o``."""
    return triples.filter(is_link()).drop("s_kind", "o_kind", "o_lang", "o_datatype")


def select_literal_attributes(triples: DataFrame) -> DataFrame:
    """Return the triples with a URI subject and a literal object."""
    return select_triples(triples, make_kind_rule(URI), make_kind_rule(LITERAL)).drop(
        "s_kind", "o_kind"
    )


def select_blank_node_triples(triples: DataFrame) -> DataFrame:
    """Return the distinct triples per language whose subject or object is a blank node."""
    blank_node_triples = triples.filter(
        (col("s_kind") == BLANK) | (col("o_kind") == BLANK)
    )
    return blank_node_triples.select("lang", *TRIPLE_COLUMNS).distinct()


def profile_term_kinds(triples: DataFrame) -> DataFrame:
    """Count triples and distinct subjects, predicates and objects per dataset and pair of term kinds."""
    return triples.groupBy("lang", "dataset", "s_kind", "o_kind").agg(
        count("*").alias("triples"),
        count_distinct("s").alias("subjects"),
        count_distinct("p").alias("predicates"),
        count_distinct(struct("o", "o_lang", "o_datatype")).alias("objects"),
    )


def deduplicate_across_datasets(triples: DataFrame) -> DataFrame:
    """Deduplicate triples within each language, adding the occurrence count ``copies`` and the source ``datasets``."""
    return triples.groupBy("lang", *TRIPLE_COLUMNS).agg(
        count("*").alias("copies"), sort_array(collect_set("dataset")).alias("datasets")
    )
