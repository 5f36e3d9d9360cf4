"""Parse and encode test triples given as lines of head, tail and relation names, separated by single tabs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, get, lit, split, when

from factloom.operators.dictionaries import Dictionaries
from factloom.operators.training_set import TRIPLE

# How to handle a name missing from the dictionaries: map it to id 0, or drop its line.
POLICIES = ("zero", "drop")


def _is_well_formed() -> Column:
    return coalesce(col("line").rlike(r"\A[^\t]++\t[^\t]++\t[^\t]++\z"), lit(False))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that don't have exactly three non-empty fields."""
    return lines.filter(~_is_well_formed())


def encode_lines(lines: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Encode well-formed lines as ids ``h, t, r``. Names are matched exactly, without trimming.

    Unmatched names map to 0 and are counted in ``unknown``, which distinguishes them from an actual id 0.
    """
    fields = split("line", "\t")
    parsed = lines.filter(_is_well_formed()).withColumns(
        {name: get(fields, index) for index, name in enumerate("sop")}
    )
    unknown_count = sum(col(name).isNull().cast("int") for name in TRIPLE)
    ids = [coalesce(name, lit(0)).alias(name) for name in ("h", "t", "r")]
    return dictionaries.encode(parsed).select(
        *lines.drop("line").columns, *ids, unknown_count.alias("unknown")
    )


def explode_by_policy(encoded: DataFrame) -> DataFrame:
    """Explode each encoded row into one row per ``policy`` that retains it."""
    policies = when(col("unknown") == 0, lit(list(POLICIES))).otherwise(
        array(lit("zero"))
    )
    return encoded.withColumn("policy", explode(policies))
