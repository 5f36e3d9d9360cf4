"""Queries that read the triple store (``stored_triples``) and compare or merge it with a new dump."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, split, substring_index, when

from factloom.functions.ntriples import LITERAL, URI
from factloom.jobs import upkeep
from factloom.operators import dictionaries, namespaces, releases, terms
from factloom.operators.dictionaries import PER_LANGUAGE
from factloom.operators.statements import parse_unindented_statements, statements
from factloom.operators.terms import RowMapping, Term, TermRule
from factloom.plans.dumps import RAW_PROPERTY_NAMESPACE
from factloom.sources.tables import read_dump, read_table
from factloom.storage.scratch import materialize, resolve_output_folder
from factloom.storage.versions import VersionedTable, write_partitioned

_RESOURCE_SEGMENT = "/resource/"


def _read_stored_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_triples")


def entity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entity-to-entity links as triples of names."""
    return terms.links(_read_stored_triples(spark, data_dir))


def literal_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the literal values of entities, with their language tags and datatypes."""
    return terms.select_literal_attributes(_read_stored_triples(spark, data_dir))


def blank_node_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct triples per language whose subject or object is a blank node."""
    return terms.select_blank_node_triples(_read_stored_triples(spark, data_dir))


def term_kind_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each dataset by triple type: links, attributes and blank-node triples."""
    return terms.profile_term_kinds(_read_stored_triples(spark, data_dir))


def _is_resource(subject: Term) -> Column:
    return (subject.kind == URI) & subject.value.contains(_RESOURCE_SEGMENT)


def _is_in_own_language(value: Term) -> Column:
    return (value.kind == LITERAL) & (substring_index(value.tag, "-", 1) == col("lang"))


def _resource_text_columns(
    subject: Term, predicate: Column, value: Term
) -> list[Column]:
    resource = split(subject.value, _RESOURCE_SEGMENT, 2)[1]
    return [
        col("lang"),
        resource.alias("resource"),
        predicate,
        value.value.alias("text"),
    ]


def select_by_term_rules(
    spark: SparkSession,
    data_dir: str,
    subject_rule: TermRule = _is_resource,
    object_rule: TermRule = _is_in_own_language,
    mapping: RowMapping = _resource_text_columns,
) -> DataFrame:
    """Filter and project triples with the given rules. Defaults to resource literals in each edition's language."""
    return terms.select_triples(
        _read_stored_triples(spark, data_dir), subject_rule, object_rule, mapping
    )


def filter_by_predicate_namespace(
    spark: SparkSession, data_dir: str, namespace: str = RAW_PROPERTY_NAMESPACE
) -> DataFrame:
    """Drop triples whose predicate is in ``namespace``."""
    return namespaces.drop_predicates_in_namespace(
        _read_stored_triples(spark, data_dir), namespace
    )


def union_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate triples per language, adding each triple's occurrence count and source datasets."""
    return terms.deduplicate_across_datasets(_read_stored_triples(spark, data_dir))


def entity_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the entity dictionary per language. Ids are assigned in name order to be deterministic."""
    entries = dictionaries.build_entity_dictionary(
        _read_stored_triples(spark, data_dir)
    )
    return write_partitioned(
        entries, resolve_output_folder(spark, output), PER_LANGUAGE
    )


def relation_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the relation dictionary per language, with usage counts and ids assigned in name order."""
    entries = dictionaries.build_relation_dictionary(
        _read_stored_triples(spark, data_dir)
    )
    return write_partitioned(
        entries, resolve_output_folder(spark, output), PER_LANGUAGE
    )


def encode_stored_triples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode links with ids assigned in name order and write them partitioned by language and dataset."""
    triples = _read_stored_triples(spark, data_dir)
    encoded = dictionaries.build_dictionaries(triples).encode(terms.links(triples))
    return write_partitioned(
        encoded.drop("s", "p", "o"),
        resolve_output_folder(spark, output),
        ["lang", "dataset"],
    )


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts added or removed in the new dump relative to the stored release."""
    return releases.diff(
        _read_stored_triples(spark, data_dir), statements(read_dump(spark, data_dir))
    )


def merge_release(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the new dump into a copy of the store at ``output/store`` and return each triple with its ``origin``."""
    output = resolve_output_folder(spark, output)
    store = VersionedTable(spark, f"{output}/store", split_by=["lang", "dataset"])
    if not store.exists():
        store.replace(_read_stored_triples(spark, data_dir))
    return upkeep.merge_release(
        store,
        read_dump(spark, data_dir),
        release=data_dir,
        quarantine=f"{output}/malformed",
    )


def extend_dictionaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the old release's dictionaries and append the new dump's names, preserving the ids embeddings rely on."""
    join_keys = ["lang", "kind", "name"]
    old_mentions = dictionaries.extract_mentions(
        _read_stored_triples(spark, data_dir), PER_LANGUAGE
    )
    new_mentions = dictionaries.extract_mentions(
        parse_unindented_statements(read_dump(spark, data_dir)), PER_LANGUAGE
    )
    names = materialize(releases.compare_rows(old_mentions, new_mentions, join_keys))
    table = VersionedTable(spark, resolve_output_folder(spark, output))
    upkeep.extend_dictionary(table, names.filter("in_old"))
    entries = upkeep.extend_dictionary(table, names.filter("in_new"))
    status = (
        when(~col("in_old"), "added").when(~col("in_new"), "retired").otherwise("kept")
    )
    return entries.join(names, join_keys).select(
        *join_keys, "id", status.alias("status")
    )
