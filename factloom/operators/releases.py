"""Compare and merge two releases of the same triples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from factloom.functions.ntriples import LITERAL, URI
from factloom.operators.statements import TRIPLE_COLUMNS
from factloom.storage.scratch import materialize

STORE_COLUMNS = ("lang", "dataset", *TRIPLE_COLUMNS)
MERGE_KEY = ("lang", "dataset", "s", "s_kind", "p")


def compare_rows(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct rows of both tables, flagged ``in_old`` and ``in_new``. Null-safe; uses one shuffle."""
    combined = old.select(*columns, lit(False).alias("_new")).union(
        new.select(*columns, lit(True))
    )
    return combined.groupBy(*columns).agg(
        (~F.min("_new")).alias("in_old"), F.max("_new").alias("in_new")
    )


def diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the facts present in only one release, with ``change`` set to 'added' or 'removed'.

    Facts with a blank node are excluded because blank node labels are not stable across releases.
    """
    is_comparable = (col("s_kind") == URI) & col("o_kind").isin(URI, LITERAL)
    fact_cols = [column for column in STORE_COLUMNS if column != "s_kind"]
    facts = compare_rows(
        old.filter(is_comparable), new.filter(is_comparable), fact_cols
    )
    change = when(col("in_new"), "added").otherwise("removed")
    return facts.filter(col("in_old") != col("in_new")).select(
        change.alias("change"), *fact_cols
    )


def upsert(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge ``new`` into ``old`` and deduplicate, replacing all objects of each merge key present in ``new``.

    ``origin`` is 'both' or 'new' for triples in the new release, and 'kept' for those retained from the old one.
    """
    new_keys = materialize(new.select(*MERGE_KEY).distinct()).withColumn(
        "_stated", lit(True)
    )
    flagged_old = old.join(new_keys, list(MERGE_KEY), "left")
    triples = compare_rows(
        flagged_old, new.withColumn("_stated", lit(True)), [*STORE_COLUMNS, "_stated"]
    )
    origin = when(~col("in_new"), "kept").when(col("in_old"), "both").otherwise("new")
    return triples.filter(col("in_new") | col("_stated").isNull()).select(
        *STORE_COLUMNS, origin.alias("origin")
    )
