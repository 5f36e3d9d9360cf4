"""Readers and parsers for bundles: training sets and exported models stored as folders of text files.

=======================================  ==============================================
``entity2id.txt``, ``relation2id.txt``   count header, then ``name id``
``triple2id.txt``                        count header, then ``head tail relation`` ids
``test2id.txt``                          ``head tail relation`` ids
``ent_embeddings.txt`` and ``rel_...``   line n holds the vector of id n - 1
=======================================  ==============================================

The parsers take the lines of any number of bundles as one DataFrame: ``bundle_id, file_name, line_no, line``.
Count headers are optional and do not limit the number of records read.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, max_by, when

from factloom.embedding.models import DIMENSION, built_in_model
from factloom.embedding.parameters import Parameters
from factloom.functions.fields import (
    DECIMAL,
    NAME,
    NUMBER,
    has_fields,
    one_or_more,
    split_fields,
)
from factloom.functions.vectors import is_valid_vector
from factloom.operators.dictionaries import ENTITY, KINDS, RELATION, Dictionaries
from factloom.operators.training_set import TRIPLE, TrainingSet
from factloom.sources.text import read_in_order
from factloom.storage import files
from factloom.storage.scratch import materialize, materialize_partitioned
from factloom.storage.versions import write_rejects

DICTIONARY_FILES = {ENTITY: "entity2id.txt", RELATION: "relation2id.txt"}
TRIPLE_FILES = {"train": "triple2id.txt", "test": "test2id.txt"}
VECTOR_FILES = {ENTITY: "ent_embeddings.txt", RELATION: "rel_embeddings.txt"}
TRAINING_FILES = (*DICTIONARY_FILES.values(), TRIPLE_FILES["train"])
EVALUATION_FILES = (*VECTOR_FILES.values(), TRIPLE_FILES["test"])


def read_bundles(
    spark: SparkSession, folder_glob: str, file_names: Sequence[str]
) -> DataFrame:
    """Read the lines of the named files from a folder path or glob pattern. ``bundle_id`` is the folder name."""
    return read_in_order(spark, folder_glob, file_names).withColumnRenamed(
        "folder", "bundle_id"
    )


def _is_in_files(files_by_label: Mapping[str, str]) -> Column:
    return col("file_name").isin(*files_by_label.values())


def _file_label(files_by_label: Mapping[str, str]) -> Column:
    """Map the row's file name to its key in ``files_by_label``."""
    return coalesce(
        *[
            when(col("file_name") == name, label)
            for label, name in files_by_label.items()
        ]
    )


def field(index: int) -> Column:
    """Return the line's field at the zero-based ``index``, or null if out of range."""
    return get(split_fields(col("line")), index)


def number(index: int) -> Column:
    """Return the line's field at ``index`` cast to long, or null if the cast fails."""
    return field(index).try_cast("long")


def is_header() -> Column:
    """Check whether the row is the count header of a training file."""
    return (
        col("file_name").isin(*TRAINING_FILES)
        & (col("line_no") == 1)
        & has_fields(col("line"), NUMBER)
    )


def is_entry() -> Column:
    """Check whether the row is a dictionary entry."""
    return _is_in_files(DICTIONARY_FILES) & has_fields(col("line"), NAME, NUMBER)


def is_triple() -> Column:
    """Check whether the row is a training or test triple."""
    return _is_in_files(TRIPLE_FILES) & has_fields(col("line"), NUMBER, NUMBER, NUMBER)


def get_unparseable_lines(lines: DataFrame) -> DataFrame:
    """Return the lines of dictionary and triple files that do not parse as a header, entry or triple."""
    is_parseable = is_header() | is_entry() | is_triple()
    return lines.filter(
        (_is_in_files(DICTIONARY_FILES) | _is_in_files(TRIPLE_FILES)) & ~is_parseable
    )


def parse_entries(lines: DataFrame) -> DataFrame:
    """Parse dictionary entries into ``bundle_id, kind, name, id, line_no``."""
    return lines.filter(is_entry()).select(
        "bundle_id",
        _file_label(DICTIONARY_FILES).alias("kind"),
        field(0).alias("name"),
        number(1).alias("id"),
        "line_no",
    )


def get_latest_ids_by_name(lines: DataFrame) -> DataFrame:
    """Return the last entry's ``id`` and ``line_no``, and the ``entries`` count, per bundle, kind and name."""
    return (
        parse_entries(lines)
        .groupBy("bundle_id", "kind", "name")
        .agg(
            max_by("id", "line_no").alias("id"),
            F.max("line_no").alias("line_no"),
            count("*").alias("entries"),
        )
    )


def get_latest_names_by_id(lines: DataFrame) -> DataFrame:
    """Return the last entry's ``name`` per bundle, kind and id."""
    return (
        parse_entries(lines)
        .groupBy("bundle_id", "kind", "id")
        .agg(max_by("name", "line_no").alias("name"))
    )


def parse_triples(lines: DataFrame, order: str = "htr") -> DataFrame:
    """Parse triples into ``bundle_id, split, line_no, h, r, t``. ``order`` is the field order in the files."""
    if sorted(order) != sorted(TRIPLE):
        raise ValueError(
            f"order must be an arrangement of 'h', 'r' and 't', not {order!r}"
        )
    id_cols = [number(order.index(name)).alias(name) for name in TRIPLE]
    return lines.filter(is_triple()).select(
        "bundle_id", _file_label(TRIPLE_FILES).alias("split"), "line_no", *id_cols
    )


def with_vector(lines: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Add ``vals``: the line parsed as a vector, or null unless it has exactly ``dimension`` finite decimals."""
    line = col("line")
    parsed = when(
        has_fields(line, one_or_more(DECIMAL)),
        split_fields(line).try_cast("array<double>"),
    )
    vals = col("vals")
    return lines.withColumn("vals", parsed).withColumn(
        "vals", when(is_valid_vector(vals, dimension), vals)
    )


def parse_vectors(lines: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Parse each vector file line into ``bundle_id, param, id, vals``. Malformed lines do not shift later ids."""
    return with_vector(lines.filter(_is_in_files(VECTOR_FILES)), dimension).select(
        "bundle_id",
        _file_label(VECTOR_FILES).alias("param"),
        (col("line_no") - 1).alias("id"),
        "vals",
    )


def parse_models(lines: DataFrame, dimension: int = DIMENSION) -> Parameters:
    """Parse the exported translation models, one per bundle."""
    vectors = materialize_partitioned(parse_vectors(lines, dimension), "param", KINDS)
    tables = {
        kind: table.withColumnRenamed("vals", kind)
        for kind, table in zip(KINDS, vectors)
    }
    return Parameters(
        built_in_model(dimension=dimension).parameters, tables, by=("bundle_id",)
    )


def read_training_files(
    spark: SparkSession,
    folder: str,
    rejects_path: str | None = None,
    order: str = "htr",
) -> TrainingSet:
    """Read the training set in ``folder``. Unparseable lines are written to ``rejects_path``, if given."""
    files.require_paths(spark, *[f"{folder}/{name}" for name in TRAINING_FILES])
    lines = read_bundles(spark, folder, TRAINING_FILES)
    if rejects_path:
        write_rejects(get_unparseable_lines(lines), rejects_path)
    triples = materialize(parse_triples(lines, order).select(*TRIPLE))
    return TrainingSet(
        triples,
        Dictionaries.from_entries(
            get_latest_names_by_id(lines).select("kind", "id", "name")
        ),
    )


def read_dictionary_files(spark: SparkSession, folder: str) -> Dictionaries:
    """Read the dictionaries in ``folder`` for lookups by name. Raises if either file is missing."""
    file_names = list(DICTIONARY_FILES.values())
    files.require_paths(spark, *[f"{folder}/{name}" for name in file_names])
    return Dictionaries.from_entries(
        get_latest_ids_by_name(read_bundles(spark, folder, file_names)).select(
            "kind", "id", "name"
        )
    )
