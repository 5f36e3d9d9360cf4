from collections import Counter

import pytest

from factloom.operators import sketches
from factloom.plans import dumps, streams_sql, training_data
from factloom.plans.shared_sql import PARSE_CTES
from tests.compare import assert_matches_sql, collect_rows, run_sql


def query_parsed_statements(data_dir):
    return run_sql(
        f"WITH {PARSE_CTES} SELECT lang, s, p, if(o_kind = 'uri', o, NULL) FROM flush",
        data_dir,
    )[1]


def test_small_dictionaries_are_counted_exactly(spark, odd_dir):
    statements = query_parsed_statements(odd_dir)
    expected = {}
    for lang in {None, *(row[0] for row in statements)}:
        lang_rows = [row for row in statements if lang in (None, row[0])]
        entities = {name for _, s, _, o in lang_rows for name in (s, o) if name}
        expected[lang] = (
            len(lang_rows),
            len(entities),
            len({row[2] for row in lang_rows}),
        )
    assert {
        row[0]: row[1:]
        for row in collect_rows(dumps.approx_dictionary_sizes(spark, odd_dir))
    } == expected


def test_empty_dump_returns_only_grand_total_row(spark, empty_dir):
    assert collect_rows(dumps.approx_dictionary_sizes(spark, empty_dir)) == [
        (None, 0, 0, 0)
    ]
    assert dumps.approx_hub_entities(spark, empty_dir).isEmpty()


def test_small_relations_are_counted_exactly(spark, odd_dir):
    estimates_df = training_data.approx_relation_statistics(spark, odd_dir)
    assert_matches_sql(estimates_df, streams_sql.STREAM_RELATION_STATISTICS, odd_dir)


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    triples_df = spark.range(300_000).selectExpr(
        "id AS h", "0L AS r", "id % 50000 AS t"
    )
    baseline, duplicated = (
        sketches.estimate_relation_counts(df).first()
        for df in (triples_df, triples_df.union(triples_df).repartition(7))
    )
    assert (baseline.heads, baseline.tails) == pytest.approx(
        (300_000, 50_000), rel=0.03
    )
    assert (duplicated.freq, duplicated.heads, duplicated.tails) == (
        600_000,
        baseline.heads,
        baseline.tails,
    )


def assert_heavy_hitters(rows, exact_counts):
    total = exact_counts.total()
    reported_names = {name for name, _, _ in rows}
    assert {
        name for name, count in exact_counts.items() if count >= 0.002 * total
    } <= reported_names
    for name, occurrences, reported_total in rows:
        assert reported_total == total
        assert (
            exact_counts[name] >= 0.001 * total
            and abs(occurrences - exact_counts[name]) <= 0.0005 * total
        )


def test_finds_hub_entities_in_dump(spark, small_dir):
    exact_counts = Counter(
        name
        for _, s, _, o in query_parsed_statements(small_dir)
        for name in (s, o)
        if name
    )
    assert_heavy_hitters(
        collect_rows(dumps.approx_hub_entities(spark, small_dir)), exact_counts
    )


def test_finds_hub_entities_when_cardinality_exceeds_sketch_capacity(spark):
    triples_df = spark.range(1, 150_000).selectExpr(
        "concat('s', id) AS s",
        "'uri' AS s_kind",
        "string(150000 div id) AS o",
        "'uri' AS o_kind",
    )
    exact_counts = Counter(
        name for n in range(1, 150_000) for name in (f"s{n}", str(150_000 // n))
    )
    assert_heavy_hitters(
        collect_rows(sketches.find_hub_entities(triples_df.repartition(4), 0.002)),
        exact_counts,
    )
