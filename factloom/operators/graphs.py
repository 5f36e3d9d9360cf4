"""Build directed multigraphs from triples. Every triple is an edge, including duplicates and self-loops."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    xxhash64,
)

from factloom.operators.terms import Term, object_term, subject_term
from factloom.operators.training_set import TrainingSet, compute_entity_frequencies
from factloom.storage.scratch import materialize


@dataclass(frozen=True)
class Graph:
    """``vertices`` has ``vertex_id, out_degree, in_degree`` and the natural key columns of a vertex.

    ``edges`` has the vertex ids ``src, dst`` and their out-degrees, ``src_degree, dst_degree``.
    """

    vertices: DataFrame
    edges: DataFrame


def _encode_edges(edges: DataFrame, vertices: DataFrame, join_key: Column) -> DataFrame:
    """Replace the vertex keys in ``src`` and ``dst`` with ids, and add the out-degrees."""
    for endpoint in ("src", "dst"):
        lookup = vertices.select(
            join_key.alias(endpoint),
            "vertex_id",
            col("out_degree").alias(f"{endpoint}_degree"),
        )
        # Every endpoint matches a vertex. The left join is only there to prevent Spark from broadcasting the edges.
        edges = (
            edges.join(lookup, endpoint, "left")
            .drop(endpoint)
            .withColumnRenamed("vertex_id", endpoint)
        )
    return edges


def _hash_name(name: Column) -> Column:
    return xxhash64(name)


def _build_graph_from_edges(edges: DataFrame) -> Graph:
    """Build a graph whose vertices are the distinct structs in the columns ``src`` and ``dst``."""
    endpoints = edges.select(posexplode(array("src", "dst")).alias("end", "vertex"))
    key_cols = endpoints.select("vertex.*").columns
    degrees = (
        endpoints.select("end", "vertex.*")
        .groupBy(key_cols)
        .agg(
            count_if(col("end") == 0).alias("out_degree"),
            count_if(col("end") == 1).alias("in_degree"),
        )
    )
    vertices = materialize(
        degrees.select(
            *key_cols,
            monotonically_increasing_id().alias("vertex_id"),
            "out_degree",
            "in_degree",
        )
    )
    # Hashes are much cheaper to shuffle than full keys. Join on them only if there are no hash collisions.
    key = struct(key_cols)
    if vertices.groupBy(_hash_name(key)).count().filter("count > 1").isEmpty():
        edges = edges.withColumns(
            {column: _hash_name(col(column)) for column in ("src", "dst")}
        )
        key = _hash_name(key)
    return Graph(vertices, _encode_edges(edges, vertices, key))


def build_term_graph(triples: DataFrame) -> Graph:
    """Build a graph of URIs, blank nodes and literals (``kind, value, tag, datatype``). Edges keep ``predicate``."""

    def to_vertex(term: Term) -> Column:
        return struct(
            *[
                coalesce(column, lit("")).alias(name)
                for name, column in term._asdict().items()
            ]
        )

    endpoints = to_vertex(subject_term()).alias("src"), to_vertex(object_term()).alias(
        "dst"
    )
    return _build_graph_from_edges(
        triples.select(*endpoints, col("p").alias("predicate"))
    )


def build_link_graph(links: DataFrame, by: Sequence[str] = ()) -> Graph:
    """Build a graph of linked entities, keyed by ``name``. Each ``by`` group forms a separate graph."""
    endpoints = [
        struct(*by, col(column).alias("name")).alias(alias)
        for column, alias in (("s", "src"), ("o", "dst"))
    ]
    return _build_graph_from_edges(links.select(endpoints))


def build_training_graph(training_set: TrainingSet) -> Graph:
    """Build a graph with valid rows as edges. Every dictionary entity, even if isolated, is a vertex keeping its id."""
    renames = {"id": "vertex_id", "as_head": "out_degree", "as_tail": "in_degree"}
    vertices = materialize(
        compute_entity_frequencies(training_set)
        .drop("freq")
        .withColumnsRenamed(renames)
    )
    edges = training_set.valid().select(col("h").alias("src"), col("t").alias("dst"))
    return Graph(vertices, _encode_edges(edges, vertices, col("vertex_id")))
