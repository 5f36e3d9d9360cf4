import random
from collections import Counter

import pytest

from factloom.operators import pagerank
from factloom.operators.graphs import build_link_graph
from factloom.plans import dumps_sql, graphs, store_sql
from tests import brute_force
from tests.compare import collect_rows, run_sql, read_table_rows
from tests.test_descent import get_shuffle_write_bytes


def build_term_edges(triples):
    return [
        ((s_kind, s, "", ""), (o_kind, o, lang_tag or "", datatype or ""))
        for s, s_kind, _, o, o_kind, lang_tag, datatype in triples
    ]


def read_dump_triples(data_dir):
    return [row[3:] for row in run_sql(dumps_sql.PARSE_STATEMENTS, data_dir)[1]]


def test_term_ranks_match_linear_system_solution(spark, odd_dir):
    ranks = {
        row[:4]: row[4] for row in collect_rows(graphs.rank_resources(spark, odd_dir))
    }
    assert ranks == pytest.approx(
        brute_force.pagerank(build_term_edges(read_dump_triples(odd_dir))), rel=1e-4
    )


def test_top_ranked_resources_match_reference(spark, small_dir):
    expected = brute_force.pagerank(build_term_edges(read_dump_triples(small_dir)))
    top_rows = sorted(collect_rows(graphs.top_ranked_resources(spark, small_dir)))
    assert [row[0] for row in top_rows] == list(range(1, 51))
    assert [row[1] for row in top_rows] == pytest.approx(
        sorted(expected.values(), reverse=True)[:50], rel=1e-4
    )
    assert [row[1] for row in top_rows] == pytest.approx(
        [expected[row[2:]] for row in top_rows], rel=1e-4
    )


def test_languages_are_ranked_independently(spark, odd_dir):
    links = run_sql(store_sql.ENTITY_LINKS, odd_dir)[1]
    expected = {
        (lang, name): rank
        for lang in {link[0] for link in links}
        for name, rank in brute_force.pagerank(
            [(s, o) for link_lang, _, s, _, o in links if link_lang == lang]
        ).items()
    }
    ranks = {
        row[:2]: row[2]
        for row in collect_rows(graphs.rank_per_language(spark, odd_dir))
    }
    assert ranks == pytest.approx(expected, rel=1e-4)


def test_rank_change_reports_ranks_for_both_releases(spark, small_dir):
    old_edges = [
        (s, o) for _, _, s, _, o in run_sql(store_sql.ENTITY_LINKS, small_dir)[1]
    ]
    new_edges = [
        (s, o)
        for s, s_kind, _, o, o_kind, *_ in read_dump_triples(small_dir)
        if s_kind == o_kind == "uri"
    ]
    rows = collect_rows(graphs.rank_change_between_releases(spark, small_dir))
    for column, edges in ((1, old_edges), (2, new_edges)):
        ranks = {row[0]: row[column] for row in rows if row[column] is not None}
        assert ranks == pytest.approx(brute_force.pagerank(edges), rel=1e-4)


def test_pagerank_converges_with_split_hubs_and_closed_cycles(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "EDGES_PER_SMALL_TASK", 28)
    rng = random.Random(2)
    edges = [("hub", f"v{rng.randrange(30)}") for _ in range(60)] + [
        (f"v{n}", "hub") for n in range(12)
    ]
    for length in (1, 2, 3, 4):
        cycle = [f"c{length}.{n}" for n in range(length)]
        edges += zip(["hub", *cycle], [*cycle, cycle[0]])
    ranks_df = pagerank.rank_to_convergence(
        build_link_graph(spark.createDataFrame(edges, "s string, o string"))
    )
    assert dict(collect_rows(ranks_df.select("name", "rank"))) == pytest.approx(
        brute_force.pagerank(edges), rel=1e-4
    )


def test_written_edges_decode_to_source_triples(spark, odd_dir, tmp_path):
    vertices = collect_rows(graphs.term_graph(spark, odd_dir, str(tmp_path)))
    term_by_id = {row[4]: row[:4] for row in vertices}
    assert len(term_by_id) == len(vertices)
    triples = read_table_rows(
        odd_dir,
        "stored_triples",
        "s",
        "s_kind",
        "p",
        "o",
        "o_kind",
        "o_lang",
        "o_datatype",
    )
    edges = collect_rows(spark.read.parquet(str(tmp_path / "edges")))
    expected = Counter(
        zip(build_term_edges(triples), (triple[2] for triple in triples))
    )
    assert (
        Counter(
            ((term_by_id[src], term_by_id[dst]), predicate)
            for src, dst, predicate in edges
        )
        == expected
    )


def test_long_names_are_not_shuffled_with_edges(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    graph = build_link_graph(
        spark.range(3000).selectExpr(
            "sha2(string(id), 512) AS s", "sha2(string(id + 1), 512) AS o"
        )
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert len(set(collect_rows(graph.edges.select("src", "dst")))) == 3000
    assert get_shuffle_write_bytes(spark) - bytes_before < 3000 * 128


def test_hash_collisions_do_not_merge_vertices(spark):
    # Spark's hash functions skip nulls, so ("a", null) and (null, "a") collide.
    links = [("a", None, "b"), (None, "a", "c")]
    graph = build_link_graph(
        spark.createDataFrame(links, "lang string, s string, o string"), by=["lang"]
    )
    vertex_ids = {
        row[:2]: row[2]
        for row in collect_rows(graph.vertices.select("lang", "name", "vertex_id"))
    }
    expected = [(vertex_ids[lang, s], vertex_ids[lang, o]) for lang, s, o in links]
    assert sorted(collect_rows(graph.edges.select("src", "dst"))) == sorted(expected)


def test_zero_in_degree_vertices_do_not_increase_per_iteration_shuffle(spark):
    graph = build_link_graph(
        spark.range(5000).selectExpr("string(id) AS s", "'0' AS o")
    )
    shuffle_bytes = [get_shuffle_write_bytes(spark)]
    for iterations in (2, 7):
        pagerank.rank_for_iterations(graph, iterations)
        shuffle_bytes.append(get_shuffle_write_bytes(spark))
    assert (shuffle_bytes[2] - shuffle_bytes[1]) - (
        shuffle_bytes[1] - shuffle_bytes[0]
    ) < 5 * 5000
