"""Dictionary encoding: assign contiguous ids to entities and relations, and map between names and ids.

A dictionary has the columns ``name`` and ``id``. ``by`` lists the grouping columns, usually just the language, that
separate independent dictionaries within one table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from factloom.functions.ntriples import URI
from factloom.operators.id_sets import IdSet, build_id_set
from factloom.operators.numbering import number_rows
from factloom.operators.terms import is_link
from factloom.storage.scratch import materialize, materialize_partitioned

ENTITY, RELATION = "entity", "relation"
KINDS = (ENTITY, RELATION)
PER_LANGUAGE = ("lang",)


@dataclass(frozen=True)
class Dictionaries:
    """An entity dictionary and its corresponding relation dictionary."""

    entities: DataFrame
    relations: DataFrame
    by: Sequence[str] = ()

    @classmethod
    def from_entries(cls, entries: DataFrame, by: Sequence[str] = ()) -> "Dictionaries":
        """Partition ``entries`` by ``kind``. Storing the small relation dictionary separately lets it be broadcast."""
        return cls(*materialize_partitioned(entries, "kind", KINDS), by)

    def entries(self) -> DataFrame:
        """Union both dictionaries into one table with a ``kind`` column."""
        entities = self.entities.withColumn("kind", lit(ENTITY))
        return entities.unionByName(self.relations.withColumn("kind", lit(RELATION)))

    def sizes(self) -> DataFrame:
        """Count ``entities`` and ``relations`` per ``by`` group."""
        return count_entries(self.entries(), self.by)

    @cached_property
    def entity_ids(self) -> IdSet:
        """The set of entity ids. Only valid for a single dictionary, without ``by``."""
        return build_id_set(self.entities)

    @cached_property
    def relation_ids(self) -> IdSet:
        """The set of relation ids. Only valid for a single dictionary, without ``by``."""
        return build_id_set(self.relations)

    def keep_known(self, triples: DataFrame) -> DataFrame:
        """Filter to rows whose ``h``, ``r`` and ``t`` are all in the dictionaries."""
        triples = self.relation_ids.keep(triples, "r")
        return self.entity_ids.keep(self.entity_ids.keep(triples, "h"), "t")

    def flag_known(
        self, df: DataFrame, entity_columns: Sequence[str] = ("h", "t")
    ) -> DataFrame:
        """Add a ``known`` column indicating whether ``r`` and all ``entity_columns`` are in the dictionaries."""
        flagged = self.relation_ids.flag(df, "r", "_known_r")
        for column in entity_columns:
            flagged = self.entity_ids.flag(flagged, column, f"_known_{column}")
        is_known = reduce(
            and_, (col(f"_known_{column}") for column in ("r", *entity_columns))
        )
        return flagged.select(*df.columns, is_known.alias("known"))

    def encode(self, links: DataFrame) -> DataFrame:
        """Add the ids ``h, r, t`` of the names ``s, p, o``; null where a name is unknown."""
        return self._translate(links, "name", ("s", "p", "o"), "id", ("h", "r", "t"))

    def decode(self, triples: DataFrame) -> DataFrame:
        """Add the names ``head, relation, tail`` of the ids ``h, r, t``; null where an id is unknown."""
        return self._translate(
            triples, "id", ("h", "r", "t"), "name", ("head", "relation", "tail")
        )

    def _translate(
        self,
        df: DataFrame,
        key: str,
        input_cols: Sequence[str],
        value: str,
        output_cols: Sequence[str],
    ) -> DataFrame:
        joined = df
        for dictionary, source, target in zip(
            (self.entities, self.relations, self.entities), input_cols, output_cols
        ):
            lookup = dictionary.select(
                *self.by, col(key).alias(source), col(value).alias(target)
            )
            joined = joined.join(lookup, [*self.by, source], "left")
        return joined.select(*df.columns, *output_cols)


def count_entries(entries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``entities`` and ``relations`` in a table with a ``kind`` column."""
    kind = col("kind")
    return entries.groupBy(*by).agg(
        count_if(kind == ENTITY).alias("entities"),
        count_if(kind == RELATION).alias("relations"),
    )


def _uri_or_null(column: str) -> Column:
    return when(col(f"{column}_kind") == URI, col(column))


def extract_entity_mentions(triples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one ``name`` row per URI subject and URI object, including duplicates."""
    return triples.select(
        *by, explode(array(_uri_or_null("s"), _uri_or_null("o"))).alias("name")
    ).dropna(subset="name")


def extract_mentions(triples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one ``kind, name`` row per URI subject, predicate and URI object, including duplicates."""
    roles = (
        (ENTITY, _uri_or_null("s")),
        (RELATION, col("p")),
        (ENTITY, _uri_or_null("o")),
    )
    mentions = [
        struct(lit(kind).alias("kind"), name.alias("name")) for kind, name in roles
    ]
    return triples.select(*by, inline(array(*mentions))).dropna(subset="name")


def build_dictionaries(
    triples: DataFrame, by: Sequence[str] = PER_LANGUAGE
) -> Dictionaries:
    """Assign zero-based ids to the entities and the relations of ``triples``, in code point order of their names.

    Subjects and predicates that occur only with literals or blank nodes get ids too.
    """
    entries = number_rows(
        extract_mentions(triples, by).distinct(), "id", ["name"], [*by, "kind"]
    )
    return Dictionaries.from_entries(entries, by)


def build_entity_dictionary(
    triples: DataFrame, by: Sequence[str] = PER_LANGUAGE
) -> DataFrame:
    """Build only the entity dictionary."""
    return number_rows(
        extract_entity_mentions(triples, by).distinct(), "id", ["name"], by
    )


def build_relation_dictionary(
    triples: DataFrame, by: Sequence[str] = PER_LANGUAGE
) -> DataFrame:
    """Build only the relation dictionary, with ``triples`` and ``links`` counts for each relation."""
    counts = triples.groupBy(*by, col("p").alias("name")).agg(
        count("*").alias("triples"), count_if(is_link()).alias("links")
    )
    return number_rows(counts, "id", ["name"], by).select(
        *by, "name", "id", "triples", "links"
    )


def build_new_entries(
    names: DataFrame, entries: DataFrame | None, by: Sequence[str] = PER_LANGUAGE
) -> DataFrame:
    """Build entries for the distinct ``kind, name`` rows of ``names`` that are missing from ``entries``.

    Ids are assigned in name order after the current maximum, so existing ids stay stable.
    """
    if entries is not None:
        join_keys = [*by, "kind", "name"]
        # Semi-joining first lets Spark broadcast a small batch and scan a large dictionary without shuffling it.
        names = names.join(
            entries.join(names, join_keys, "left_semi"), join_keys, "left_anti"
        )
    return assign_next_ids(names, entries, by)


def assign_next_ids(
    names: DataFrame, entries: DataFrame | None, by: Sequence[str] = PER_LANGUAGE
) -> DataFrame:
    """Like ``build_new_entries``, but assumes all ``names`` are new. ``entries`` only needs the maximum ids."""
    group_cols = [*by, "kind"]
    key_cols = [*group_cols, "name"]
    new_names = names.select(key_cols)
    if entries is None:
        return number_rows(new_names, "id", ["name"], group_cols)
    next_ids = materialize(
        entries.groupBy(group_cols).agg((F.max("id") + 1).alias("next_id"))
    )
    numbered = number_rows(new_names, "nth", ["name"], group_cols).join(
        next_ids, group_cols, "left"
    )
    return numbered.select(
        *key_cols, (coalesce("next_id", lit(0)) + col("nth")).alias("id")
    )
