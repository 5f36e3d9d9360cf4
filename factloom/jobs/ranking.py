"""Jobs that compute PageRank for the resources in a dump and track ranks across releases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from factloom.operators.graphs import build_term_graph
from factloom.operators.pagerank import TOLERANCE, rank_to_convergence
from factloom.sources.dumps import load_statements, read_lines
from factloom.storage.scratch import write_table
from factloom.storage.versions import VersionedTable


def rank_terms(
    lines: DataFrame, quarantine: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute PageRank for every subject and object, returning ``kind, value, tag, datatype, rank``."""
    graph = build_term_graph(load_statements(lines, quarantine))
    return rank_to_convergence(graph, tolerance=tolerance).drop(
        "vertex_id", "out_degree", "in_degree"
    )


def rank_file(
    spark: SparkSession, path: str, output: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Rank the terms in an N-Triples file and write the result to the ``output/ranks`` table."""
    return write_table(
        rank_terms(read_lines(spark, [path]), f"{output}/malformed", tolerance),
        f"{output}/ranks",
    )


def record_ranks(table: VersionedTable, ranks: DataFrame, release: str) -> DataFrame:
    """Store a release's ``name, rank`` rows as ``new_rank`` and move the previous ranks to ``old_rank``.

    Rerunning with the same release is a no-op.
    """
    if table.notes().get("release") != release:
        new_df = ranks.select("name", col("rank").alias("new_rank"))
        old_df = (table.read() if table.exists() else new_df.limit(0)).select(
            "name", col("new_rank").alias("old_rank")
        )
        table.replace(old_df.dropna().join(new_df, "name", "full"), release=release)
    return table.read()
