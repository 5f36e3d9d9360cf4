"""Entity resolution job that merges the language editions of a dump into one training set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
)

from factloom.functions.ntriples import URI
from factloom.operators.components import find_connected_components
from factloom.operators.dictionaries import build_dictionaries
from factloom.operators.terms import links
from factloom.sources.bundle_writer import write_training_files
from factloom.sources.dumps import load_statements
from factloom.sources.text import Layout
from factloom.storage.scratch import temporary_tables, write_table


def _map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF(column, "root"), column, "left")
    return joined.withColumn(column, coalesce("root", column)).select(df.columns)


@temporary_tables()
def unify(
    lines: DataFrame,
    identities: Sequence[str],
    output: str,
    layout: Layout = Layout.FILE,
) -> DataFrame:
    """Return deduplicated ``s, p, o`` facts between URIs, with counts of their source ``statements`` and ``langs``.

    URIs transitively linked by the ``identities`` predicates resolve to one entity, identified by the smallest URI.
    Writes ``facts``, ``malformed`` lines, the URI mapping ``entities`` and the ``training`` files under ``output``.
    """
    uri_links = links(
        load_statements(lines, f"{output}/malformed", literals=False)
    ).select("lang", "s", "p", "o")
    is_identity = col("p").isin(*identities)
    roots = find_connected_components(
        uri_links.filter(is_identity).select("s", "o").toDF("a", "b")
    )
    uris = uri_links.select(explode(array("s", "o")).alias("uri")).distinct()
    _map_to_roots(uris.withColumn("entity", col("uri")), "entity", roots).write.parquet(
        f"{output}/entities"
    )

    resolved_links = _map_to_roots(
        _map_to_roots(uri_links.filter(~is_identity), "s", roots), "o", roots
    )
    support_counts = count("*").alias("statements"), count_distinct("lang").alias(
        "langs"
    )
    facts = write_table(
        resolved_links.groupBy("s", "p", "o").agg(*support_counts), f"{output}/facts"
    )
    dictionaries = build_dictionaries(
        facts.withColumns({"s_kind": lit(URI), "o_kind": lit(URI)}), by=()
    )
    write_training_files(
        dictionaries.encode(facts), dictionaries, f"{output}/training", layout
    )
    return facts
