"""Tests that force the query plans used for large inputs to run on small datasets."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, rand, spark_partition_id

from factloom.embedding import tiles
from factloom.embedding.models import built_in_model
from factloom.embedding.parameters import Parameters
from factloom.embedding.scoring import Scorer
from factloom.embedding.tasks import extend_schema
from factloom.operators.dictionaries import build_dictionaries
from factloom.operators.graphs import build_link_graph
from factloom.operators.id_sets import IdRange
from factloom.operators.sampling import PairSampler
from factloom.operators.statements import statements
from factloom.plans import evaluation, scores, store, training_data
from factloom.sources.tables import read_table
from factloom.storage import scratch
from factloom.storage.scratch import materialize
from tests.compare import assert_matches_sql, collect_rows
from tests.test_queries_match_sql import SQL_BY_QUERY


@pytest.fixture
def final_plan(capsys):
    """Provide a function that runs a query and returns its final adaptive query execution (AQE) plan."""

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def nothing_is_small(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.shuffle.partitions", "16")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")


@pytest.fixture(scope="module")
def hub_triples(spark):
    """Return skewed triples in which a third of the rows share the same tail and relation."""
    return materialize(
        spark.range(9000).selectExpr(
            "id AS h", "id % 3 AS r", "if(id % 3 = 0, 0, id) AS t"
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        scores.score_transfer,
        evaluation.predict_relations,
        evaluation.rank_true_relation,
        evaluation.rank_true_entities,
    ],
)
def test_tiled_join_matches_broadcast_result(spark, odd_dir, monkeypatch, query):
    monkeypatch.setattr(tiles, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        tiles, "TILE_BYTES", 20_000 if query is evaluation.rank_true_entities else 3200
    )
    assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)


@pytest.mark.usefixtures("nothing_is_small", "several_partitions")
class TestHubsAreSplit:
    def named(self, triples_df):
        name_exprs = [
            f"string({id_col}) AS {name_col}" for id_col, name_col in zip("hrt", "spo")
        ]
        return triples_df.selectExpr(*name_exprs, "'uri' AS s_kind", "'uri' AS o_kind")

    def test_encoding_uses_skew_join(self, hub_triples, final_plan):
        links_df = self.named(hub_triples)
        assert (
            final_plan(build_dictionaries(links_df, by=()).encode(links_df)).count(
                "skew=true"
            )
            >= 2
        )

    def test_graph_construction_uses_skew_join(self, hub_triples, final_plan):
        assert "skew=true" in final_plan(
            build_link_graph(self.named(hub_triples)).edges
        )

    def test_negative_sampling_uses_skew_join(self, hub_triples, final_plan):
        pools = PairSampler.over(hub_triples, IdRange(0, 9000), seed=0).pools
        requests_df = hub_triples.selectExpr(
            "'head' AS side", "t AS anchor", "r", "h AS draw"
        )
        assert "skew=true" in final_plan(pools.pick(requests_df))

    def test_vector_lookup_uses_skew_join(self, spark, hub_triples, final_plan):
        model = built_in_model(dimension=1)
        vectors_df = materialize(
            spark.range(9000).select("id", array(rand(0)).alias("vals"))
        )
        tables = {
            owner: vectors_df.toDF("id", owner) for owner in ("entity", "relation")
        }
        scorer = Scorer(Parameters(model.parameters, tables), {"score": model})
        assert "skew=true" in final_plan(scorer.score(hub_triples))


def test_tiled_join_covers_all_pairs_without_cross_join(hub_triples, final_plan):
    def count_right(left, right):
        return left.append_column("met", [[len(right)] * len(left)])

    schema = extend_schema(hub_triples, "met long")
    joined_df = tiles.join_in_tiles(
        hub_triples, hub_triples, [], count_right, schema, (100, 100)
    )
    totals_df = joined_df.groupBy("h").agg(
        F.sum("met").alias("all"), F.max("met").alias("at_once")
    )
    assert "Join" not in final_plan(totals_df)
    assert [(row.all, row.at_once < 4500) for row in totals_df.collect()] == [
        (9000, True)
    ] * 9000


def test_parsing_regex_is_evaluated_once_per_line(spark, odd_dir, final_plan):
    links_df = statements(read_table(spark, odd_dir, "dump_lines")).filter(
        "s_kind = 'uri' AND o_kind = 'uri'"
    )
    assert final_plan(links_df).count("regexp_replace") == 1


def test_kind_filters_are_pushed_down_to_scan(spark, odd_dir, set_conf, final_plan):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    plan = final_plan(store.entity_links(spark, odd_dir))
    assert "EqualTo(o_kind,uri)" in plan and "o_datatype" not in plan


def test_contiguous_ids_are_validated_without_join(spark, small_dir, final_plan):
    assert "Join" not in final_plan(
        training_data.approx_relation_statistics(spark, small_dir)
    )


def test_large_tiled_join_runs_in_chunks_covering_each_pair_once(
    hub_triples, monkeypatch
):
    def sum_right(left, right):
        return left.append_column("met", [[right["h"].to_numpy().sum()] * len(left)])

    monkeypatch.setattr(scratch, "PORTION_BYTES", 1)
    joined_df = tiles.join_in_tiles(
        hub_triples,
        hub_triples,
        [],
        sum_right,
        extend_schema(hub_triples, "met long"),
        (100, 100),
    )
    assert len({path.rpartition("/")[0] for path in joined_df.inputFiles()}) > 1
    assert sorted(collect_rows(joined_df.groupBy("h").sum("met"))) == [
        (h, 8999 * 4500) for h in range(9000)
    ]


def test_tiles_are_balanced_across_tasks(spark, hub_triples):
    def take_first_left_row(left, right):
        return left.slice(0, 1)

    joined_df = tiles.join_in_tiles(
        hub_triples,
        hub_triples,
        [],
        take_first_left_row,
        hub_triples.schema,
        (100, 100),
    )
    tiles_per_task = [
        count
        for _, count in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert (
        len(tiles_per_task) > 2 * spark.sparkContext.defaultParallelism
        and max(tiles_per_task) <= sum(tiles_per_task) / 8
    )
