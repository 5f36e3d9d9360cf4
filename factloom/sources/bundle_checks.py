"""Validation of the three training files in each bundle before use."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from factloom.operators.dictionaries import ENTITY, RELATION
from factloom.session import run_concurrently
from factloom.sources.bundles import (
    DICTIONARY_FILES,
    TRAINING_FILES,
    field,
    is_entry,
    is_header,
    is_triple,
    number,
    get_unparseable_lines,
)
from factloom.storage.scratch import materialize, write_table

_FILE_KEY = ["bundle_id", "file_name"]
_LINE_COLUMNS = [*_FILE_KEY, "line_no", "line"]


def _find_invalid_entries(
    entries: DataFrame, summary: DataFrame, ids: DataFrame, duplicate_names: DataFrame
) -> DataFrame:
    joined = (
        entries.join(duplicate_names, [*_FILE_KEY, "name"], "left")
        .join(ids.filter(col("id_uses") > 1), [*_FILE_KEY, "id"], "left")
        .join(summary, _FILE_KEY)
    )
    error = (
        when(col("name_uses").isNotNull(), "name stands in another entry")
        .when(col("id_uses").isNotNull(), "id stands in another entry")
        .when(col("id") >= col("records"), "id is not below the number of entries")
    )
    return joined.select(*_LINE_COLUMNS, error.alias("problem")).dropna(
        subset="problem"
    )


def _find_invalid_triples(lines: DataFrame, ids: DataFrame) -> DataFrame:
    triples = lines.filter(is_triple())
    errors = []
    for index, (role, kind) in enumerate(
        (("head", ENTITY), ("tail", ENTITY), ("relation", RELATION))
    ):
        known_ids = ids.filter(col("file_name") == DICTIONARY_FILES[kind]).drop(
            "file_name"
        )
        triples = triples.withColumn(role, number(index))
        triples = triples.join(
            known_ids.toDF("bundle_id", role, f"{role}_uses"),
            ["bundle_id", role],
            "left",
        )
        errors.append(when(col(f"{role}_uses").isNull(), f"{role} id has no entry"))
    return triples.select(*_LINE_COLUMNS, coalesce(*errors).alias("problem")).dropna(
        subset="problem"
    )


def validate(lines: DataFrame, rejects_path: str) -> DataFrame:
    """Return one validation result per bundle and training file, and write invalid lines to ``rejects_path``.

    A file is ``ok`` if its header's ``declared`` count equals its ``records``, it has no unparseable lines
    (``bad_lines``), and no record has ``faults``: a duplicate name or id, an id out of range, or, in a triple,
    an id missing from the dictionaries.
    """
    lines = lines.filter(col("file_name").isin(*TRAINING_FILES))
    entries = lines.filter(is_entry()).withColumns({"name": field(0), "id": number(1)})
    classified = lines.withColumns(
        {"header": is_header(), "record": is_entry() | is_triple()}
    )
    file_stats = classified.groupBy(_FILE_KEY).agg(
        F.max(when(col("header"), number(0))).alias("declared"),
        count_if("record").alias("records"),
        count_if(~col("header") & ~col("record")).alias("bad_lines"),
    )
    id_counts = entries.groupBy(*_FILE_KEY, "id").agg(count("*").alias("id_uses"))
    name_counts = entries.groupBy(*_FILE_KEY, "name").agg(count("*").alias("name_uses"))
    summary, ids, duplicate_names = run_concurrently(
        lines.sparkSession,
        lambda: materialize(file_stats),
        lambda: materialize(id_counts),
        lambda: materialize(name_counts.filter(col("name_uses") > 1)),
    )
    invalid = _find_invalid_entries(entries, summary, ids, duplicate_names).union(
        _find_invalid_triples(lines, ids)
    )
    unparseable = get_unparseable_lines(lines).select(
        *_LINE_COLUMNS, lit("neither header nor record"), lit(False)
    )
    rejects = write_table(
        invalid.withColumn("is_record", lit(True)).union(unparseable), rejects_path
    )

    invalid_counts = rejects.groupBy(_FILE_KEY).agg(
        count_if("is_record").alias("faults")
    )
    report = summary.join(invalid_counts, _FILE_KEY, "left").fillna(0, "faults")
    has_no_errors = (col("bad_lines") == 0) & (col("faults") == 0)
    return report.withColumn(
        "ok", col("declared").eqNullSafe(col("records")) & has_no_errors
    )
