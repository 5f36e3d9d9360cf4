"""Queries over the raw dump lines in the ``dump_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from factloom.jobs import corpus, encoding, unification
from factloom.operators import namespaces, sketches
from factloom.operators.statements import (
    TRIPLE_COLUMNS,
    parse_unindented_statements,
    get_malformed_lines,
    statements,
)
from factloom.sources.dumps import reject_any
from factloom.sources.tables import read_dump
from factloom.storage.scratch import materialize, resolve_output_folder, write_table
from factloom.storage.versions import write_partitioned

RAW_PROPERTY_NAMESPACE = "http://kb.example/property/"
IDENTITY_PREDICATES = (
    "http://vocab.example/core#sameAs",
    "http://kb.example/ontology/redirect",
)


def parse_statements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the lines into typed triples and write them to a table partitioned by language and dataset."""
    triples = statements(read_dump(spark, data_dir)).select(
        "line_id", "lang", "dataset", *TRIPLE_COLUMNS
    )
    return write_partitioned(
        triples, resolve_output_folder(spark, output), ["lang", "dataset"]
    )


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine malformed lines with their source and rejection reason. With ``strict``, raise if any are found."""
    malformed = get_malformed_lines(
        read_dump(spark, data_dir).select("line_id", "file_name", "line")
    )
    quarantined = write_table(malformed, resolve_output_folder(spark, output))
    if strict:
        reject_any(quarantined)
    return quarantined


def encode_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write dictionaries per language and id triples per dataset. Return each link with its names and ids.

    ``encoding.encode_editions`` runs the same job directly on dump files.
    """
    lines = read_dump(spark, data_dir)
    dictionaries, triples = encoding.encode_to_text(
        lines, resolve_output_folder(spark, output), reuse=True
    )
    return triples.join(materialize(dictionaries.sizes()), "lang").select(
        "line_id",
        "lang",
        "dataset",
        "s",
        "p",
        "o",
        "h",
        "r",
        "t",
        "entities",
        "relations",
    )


def dump_to_training_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each language's three training files, read them back, and return per-relation statistics."""
    return encoding.make_training_files(
        read_dump(spark, data_dir), resolve_output_folder(spark, output)
    )


def filter_corpus(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    namespace: str = RAW_PROPERTY_NAMESPACE,
) -> DataFrame:
    """Filter out lines containing ``namespace`` and write the rest as one compressed corpus across all languages.

    ``corpus.filter_files`` runs the same job directly on dump files.
    """
    filtered_lines = corpus.write_corpus(
        read_dump(spark, data_dir), namespace, resolve_output_folder(spark, output)
    )
    return filtered_lines.select("line_id", "lang", "line")


def unify_language_editions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all languages into one training set, resolving resources linked by same-as or redirect to one entity."""
    lines = namespaces.drop_lines_with_namespace(
        read_dump(spark, data_dir), RAW_PROPERTY_NAMESPACE
    )
    return unification.unify(
        lines, IDENTITY_PREDICATES, resolve_output_folder(spark, output)
    )


def index_filtered_corpus(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    namespace: str = RAW_PROPERTY_NAMESPACE,
) -> DataFrame:
    """Build one entity and one relation dictionary, across all languages, from the filtered corpus."""
    filtered_lines = namespaces.drop_lines_with_namespace(
        read_dump(spark, data_dir), namespace
    )
    return (
        corpus.index_corpus(filtered_lines, resolve_output_folder(spark, output))
        .entries()
        .select("kind", "name", "id")
    )


def namespace_filter_audit(
    spark: SparkSession, data_dir: str, namespace: str = RAW_PROPERTY_NAMESPACE
) -> DataFrame:
    """Count the lines the corpus filter removes from each dataset, grouped by where the namespace appears."""
    return namespaces.count_namespace_mentions(read_dump(spark, data_dir), namespace)


def approx_dictionary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dictionary sizes, per language and overall, without building the dictionaries."""
    return sketches.estimate_dictionary_sizes(
        parse_unindented_statements(read_dump(spark, data_dir))
    )


def approx_hub_entities(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the entities that account for at least ``min_share`` of all occurrences, without counting every entity."""
    return sketches.find_hub_entities(
        parse_unindented_statements(read_dump(spark, data_dir)), min_share
    )
