"""Readers for the Parquet tables in a data directory, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from factloom.embedding.models import standard_parameters
from factloom.embedding.parameters import Parameters
from factloom.operators.dictionaries import ENTITY, RELATION, Dictionaries
from factloom.operators.training_set import TrainingSet
from factloom.session import apply_defaults, ensure_min_partitions

SCHEMAS = {
    "dump_lines": "line_id long, file_name string, lang string, dataset string, fetched_at timestamp_ntz, line string",
    "stored_triples": "lang string, dataset string, s string, s_kind string, p string, o string, o_kind string, "
    "o_lang string, o_datatype string",
    "entity_names": "entity_id long, name string",
    "relation_names": "relation_id long, name string",
    "train_triples": "h long, r long, t long",
    "example_pairs": "pair_id long, batch_no int, h long, r long, t long, nh long, nt long",
    "test_triples": "test_id long, h long, r long, t long",
    "test_lines": "line_id long, sent_at timestamp_ntz, line string",
    "entity_params": "entity_id long, vec array<float>, transfer array<float>",
    "relation_params": "relation_id long, vec array<float>, normal array<float>, transfer array<float>, "
    "matrix array<float>",
    "bundle_lines": "bundle_id long, file_name string, line_no long, line string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``data_dir/name.parquet``. Raises if it is missing."""
    return (
        apply_defaults(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dump lines with enough partitions to parse or compress them on all cores."""
    return ensure_min_partitions(read_table(spark, data_dir, "dump_lines"), "line_id")


def read_dictionaries(spark: SparkSession, data_dir: str) -> Dictionaries:
    """Read the training set's entity and relation dictionaries."""
    entities = read_table(spark, data_dir, "entity_names").toDF("id", "name")
    return Dictionaries(
        entities, read_table(spark, data_dir, "relation_names").toDF("id", "name")
    )


def read_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Read the training triples and their dictionaries."""
    return TrainingSet(
        read_table(spark, data_dir, "train_triples"), read_dictionaries(spark, data_dir)
    )


def read_parameters(spark: SparkSession, data_dir: str) -> Parameters:
    """Read the saved parameters of the four built-in models. Values stay in single precision until computation."""
    entities = read_table(spark, data_dir, "entity_params")
    relations = read_table(spark, data_dir, "relation_params")
    tables = {
        ENTITY: entities.toDF("id", "entity", "entity_transfer"),
        RELATION: relations.toDF(
            "id", "relation", "normal", "relation_transfer", "matrix"
        ),
    }
    return Parameters(standard_parameters(), tables)
