"""Tests for the side outputs that queries write, and for results that are too slow to verify in SQL."""

import json

import pytest

from factloom.plans import (
    dumps,
    dumps_sql,
    evaluation,
    evaluation_sql,
    exchange,
    training_data,
)
from tests import brute_force
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    read_table_rows,
)


def test_invalid_lines_match_validation_counts(spark, odd_dir, tmp_path):
    validation_df = exchange.validate_training_files(
        spark, odd_dir, str(tmp_path / "out")
    )
    error_counts_df = validation_df.selectExpr(
        "bundle_id", "file_name", "bad_lines + faults AS count"
    ).filter("count > 0")
    invalid_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(
        collect_rows(invalid_df.groupBy("bundle_id", "file_name").count()),
        collect_rows(error_counts_df),
    )
    columns = ["bundle_id", "file_name", "line_no", "line"]
    assert (
        set()
        < set(collect_rows(invalid_df.select(columns)))
        <= set(read_table_rows(odd_dir, "bundle_lines", *columns))
    )


def test_export_quarantines_exactly_the_rows_with_unknown_ids(spark, odd_dir, tmp_path):
    exchange.export_training_files(spark, odd_dir, str(tmp_path))
    quarantined = collect_rows(
        spark.read.parquet(str(tmp_path / "unknown_ids")).select("h", "r", "t")
    )
    assert_same_rows(
        quarantined + brute_force.read_valid_rows(odd_dir),
        read_table_rows(odd_dir, "train_triples", "h", "r", "t"),
    )


@pytest.mark.usefixtures("several_partitions")
def test_triples_are_written_sorted_by_head_and_by_tail(spark, odd_dir, tmp_path):
    training_data.sorted_triples(spark, odd_dir, str(tmp_path))
    triples = set(brute_force.read_valid_rows(odd_dir))
    for name, direction in (("by_head", 1), ("by_tail", -1)):
        part_files = sorted((tmp_path / name).glob("part-*"))
        stored = [
            row
            for path in part_files
            for row in read_table_rows(path.parent, path.stem, "h", "r", "t")
        ]
        assert [row[::direction] for row in stored] == sorted(
            row[::direction] for row in triples
        )


@pytest.mark.parametrize("model", ["hyperplane", "matrix", "transfer"])
def test_stored_hit_rate_matches_ranks(spark, odd_dir, tmp_path, model):
    ranks = [
        row.rank
        for row in getattr(evaluation, f"evaluate_{model}")(
            spark, odd_dir, str(tmp_path)
        ).collect()
    ]
    stored = json.loads(
        "".join(path.read_text() for path in (tmp_path / "hit_rate").glob("part-*"))
    )
    hits = ranks.count(1)
    assert stored == pytest.approx(
        {"tests": len(ranks), "hits": hits, "hit_rate": 100 * hits / len(ranks)}
    )


@pytest.mark.usefixtures("several_partitions")
def test_thresholds_are_fitted_across_partitions_and_saved(spark, medium_dir, tmp_path):
    result_df = evaluation.classify_triples(spark, medium_dir, str(tmp_path))
    assert_matches_sql(result_df, evaluation_sql.CLASSIFY_TRIPLES, medium_dir)
    thresholds = dict(collect_rows(spark.read.parquet(str(tmp_path / "thresholds"))))
    assert None in thresholds and {row.threshold for row in result_df.collect()} <= set(
        thresholds.values()
    )


def test_unified_editions_are_written_as_a_training_set(spark, small_dir, tmp_path):
    triples_df = dumps.unify_language_editions(spark, small_dir, str(tmp_path))
    assert_matches_sql(triples_df, dumps_sql.UNIFY_LANGUAGE_EDITIONS, small_dir)
    entity_by_uri = dict(collect_rows(spark.read.parquet(str(tmp_path / "entities"))))
    assert all(
        entity_by_uri[entity] == entity <= uri for uri, entity in entity_by_uri.items()
    )
    assert len(set(entity_by_uri.values())) < len(entity_by_uri)

    def read_records(name, separator):
        return [
            line.split(separator)
            for line in (tmp_path / "training" / name)
            .read_text("utf-8")
            .split("\n")[1:-1]
        ]

    entities, relations = (
        dict(map(reversed, read_records(f"{kind}2id.txt", "\t")))
        for kind in ("entity", "relation")
    )
    written = [
        (entities[h], relations[r], entities[t])
        for h, t, r in read_records("triple2id.txt", " ")
    ]
    assert sorted(written) == sorted(collect_rows(triples_df.select("s", "p", "o")))


def compute_expected_entity_ranks(data_dir, model):
    arrays = brute_force.read_saved_arrays(data_dir, model)
    known_triples = {
        row
        for table in ("train_triples", "test_triples")
        for row in read_table_rows(data_dir, table, "h", "r", "t")
    }

    def get_ids_with_all_params(for_entities):
        params = [
            param
            for param in brute_force.PARAMS[model]
            if (param in brute_force.ENTITY_PARAMS) == for_entities
        ]
        return {
            key for _, key in arrays if all((param, key) in arrays for param in params)
        }

    entities = get_ids_with_all_params(True)
    relations = get_ids_with_all_params(False)
    for test_id, h, r, t in read_table_rows(
        data_dir, "test_triples", "test_id", "h", "r", "t"
    ):
        for side, true_id in (
            (("head", h), ("tail", t)) if {h, t} <= entities and r in relations else ()
        ):
            candidates = {
                e: (e, r, t) if side == "head" else (h, r, e) for e in entities
            }
            scores = {
                e: float(brute_force.score(model, "l1", arrays, *triple)[0])
                for e, triple in candidates.items()
            }
            score_diffs = {e: scores[true_id] - score for e, score in scores.items()}
            ranked_above = [
                candidates[e]
                for e, diff in score_diffs.items()
                if diff > 1e-9 or (abs(diff) <= 1e-9 and e < true_id)
            ]
            yield model, test_id, side, scores[true_id], 1 + len(ranked_above), 1 + len(
                set(ranked_above) - known_triples
            )


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir", "empty_dir"])
def test_projection_model_entity_ranks_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        row
        for model in ("hyperplane", "matrix", "transfer")
        for row in compute_expected_entity_ranks(data_dir, model)
    ]
    assert_same_rows(
        collect_rows(evaluation.rank_true_entities_by_model(spark, data_dir)), expected
    )
