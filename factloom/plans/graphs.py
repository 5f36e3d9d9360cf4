"""Queries that treat triples as a graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from factloom.jobs import ranking
from factloom.operators import graphs, pagerank
from factloom.operators.statements import statements
from factloom.operators.terms import Term, links
from factloom.sources.tables import read_dump, read_table, read_training_set
from factloom.storage.scratch import materialize, resolve_output_folder, write_table
from factloom.storage.versions import VersionedTable


def term_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the triple store as ``output/vertices`` and ``output/edges``. Return the vertices with their degrees."""
    output = resolve_output_folder(spark, output)
    graph = graphs.build_term_graph(read_table(spark, data_dir, "stored_triples"))
    graph.edges.select("src", "dst", "predicate").write.parquet(f"{output}/edges")
    return write_table(graph.vertices, f"{output}/vertices")


def rank_resources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the converged PageRank of every URI, blank node and literal in the dump.

    ``ranking.rank_file``, used by the ``rank`` command, runs the same job on an N-Triples file.
    """
    return ranking.rank_terms(
        read_dump(spark, data_dir), f"{resolve_output_folder(spark, output)}/malformed"
    )


def top_ranked_resources(
    spark: SparkSession, data_dir: str, output: str | None = None, count: int = 50
) -> DataFrame:
    """Return the top ``count`` terms in the dump by PageRank."""
    return pagerank.get_top_ranked(
        rank_resources(spark, data_dir, output), Term._fields, count
    )


def rank_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the converged PageRank of the stored entities, treating each language edition as a separate graph."""
    graph = graphs.build_link_graph(
        links(read_table(spark, data_dir, "stored_triples")), by=["lang"]
    )
    return pagerank.rank_to_convergence(graph, by=["lang"]).select(
        "lang", "name", "rank"
    )


def rank_fixed_iterations(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Run PageRank on the training set's entities for a fixed number of iterations."""
    ranks = pagerank.rank_for_iterations(
        graphs.build_training_graph(read_training_set(spark, data_dir)), iterations
    )
    return ranks.select(
        col("vertex_id").alias("entity_id"), "name", "out_degree", "rank"
    )


def rank_change_between_releases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the entity ranks of the stored release, then update them with the ranks from the new dump.

    Both graphs are ranked in one PageRank run, which takes half as many shuffles as ranking them sequentially.
    """
    old_links = links(read_table(spark, data_dir, "stored_triples")).select(
        lit("old").alias("release"), "s", "o"
    )
    new_links = links(statements(read_dump(spark, data_dir), literals=False)).select(
        lit("new").alias("release"), "s", "o"
    )
    graph = graphs.build_link_graph(
        old_links.union(materialize(new_links)), by=["release"]
    )
    ranks = pagerank.rank_to_convergence(graph, by=["release"])
    table = VersionedTable(spark, resolve_output_folder(spark, output))
    for release in ("old", "new"):
        ranking.record_ranks(table, ranks.filter(col("release") == release), release)
    return table.read()
