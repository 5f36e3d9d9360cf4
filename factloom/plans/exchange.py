"""Queries that import and export training sets and models as files, for exchange with other teams."""

from pyspark.sql import DataFrame, SparkSession

from factloom.embedding.checkpoints import Checkpoint, ModelStore
from factloom.jobs import upkeep
from factloom.operators.numbering import number_rows
from factloom.sources import bundle_checks, bundle_writer, bundles
from factloom.sources.tables import read_parameters, read_table, read_training_set
from factloom.sources.text import read_in_order
from factloom.storage.scratch import resolve_output_folder
from factloom.storage.versions import VersionedTable, write_rejects


def validate_training_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the training files of every bundle, and write the invalid lines with file name and line number."""
    return bundle_checks.validate(
        read_table(spark, data_dir, "bundle_lines"),
        resolve_output_folder(spark, output),
    )


def merge_bundles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all bundles by name into a copy of the training set at ``output/dictionary`` and ``output/triples``."""
    output = resolve_output_folder(spark, output)
    training_set = read_training_set(spark, data_dir)
    dictionary_table = VersionedTable(spark, f"{output}/dictionary")
    triples_table = VersionedTable(spark, f"{output}/triples")
    if not triples_table.exists():
        dictionary_table.replace(training_set.dictionaries.entries())
        # Copy only valid rows: a stale id could collide with an id assigned to a new name.
        triples_table.replace(training_set.valid())
    lines = read_table(spark, data_dir, "bundle_lines")
    return upkeep.merge_bundles(
        lines, dictionary_table, triples_table, f"{output}/undecodable"
    )


def export_training_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training set as three text files with count headers and contiguous ids, and return their lines."""
    output = resolve_output_folder(spark, output)
    training_set = read_training_set(spark, data_dir)
    write_rejects(training_set.invalid(), f"{output}/unknown_ids")
    reindexed = training_set.without_gaps()
    lines = bundle_writer.write_training_files(
        reindexed.triples, reindexed.dictionaries, output
    )
    return number_rows(lines, "nth", ["line_no"], ["file_name"]).selectExpr(
        "file_name", "nth + 1 AS line_no", "line"
    )


def export_vector_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the saved entity and relation vectors as text, read them back, and return each line with its id."""
    output = resolve_output_folder(spark, output)
    line_ids = bundle_writer.write_vector_files(
        read_parameters(spark, data_dir), output
    )
    lines = bundles.with_vector(
        read_in_order(spark, output, list(bundles.VECTOR_FILES.values()))
    )
    return lines.join(line_ids, ["file_name", "line_no"]).select(
        "file_name", "line_no", "id", "line", "vals"
    )


def save_and_restore_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save all parameter tables as one checkpoint, restore it, and return its valid parameter arrays."""
    store = ModelStore(spark, resolve_output_folder(spark, output))
    store.save(Checkpoint(read_parameters(spark, data_dir)))
    return store.restore().parameters.rows()
