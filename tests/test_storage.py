from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from factloom.embedding.checkpoints import Checkpoint, ModelStore
from factloom.embedding.models import built_in_model
from factloom.plans import exchange, store
from factloom.session import run_concurrently
from factloom.sources.tables import read_parameters
from factloom.storage import scratch
from factloom.storage.versions import CommitLog, VersionedTable
from tests.compare import (
    collect_arrays,
    assert_same_arrays,
    assert_same_rows,
    collect_rows,
    read_table_rows,
)


def stop(*_):
    raise InterruptedError


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    paths = scratch.materialize(spark.range(3)).inputFiles()
    assert all(
        urlparse(path).path.startswith(spark.conf.get("spark.checkpoint.dir"))
        for path in paths
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(cluster_session)


def test_loop_retains_only_latest_state(spark):
    state = scratch.LoopState()
    first_df = state.save(spark.range(3))
    second_df = state.save(first_df.selectExpr("id + 1"))
    assert sorted(collect_rows(second_df)) == [(1,), (2,), (3,)]
    assert not any(Path(urlparse(path).path).exists() for path in first_df.inputFiles())


def test_materialize_steps_retains_only_result_and_persistent_tables(spark):
    tables = {}

    def run_steps():
        (tables["passing"],) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(3))
        )
        tables["lasting"] = scratch.lasting(lambda: scratch.materialize(spark.range(2)))
        return tables["passing"].union(tables["lasting"])

    assert (
        scratch.materialize_steps(spark, run_steps).count() == 5
        and tables["lasting"].count() == 2
    )
    assert not any(
        Path(urlparse(path).path).exists() for path in tables["passing"].inputFiles()
    )


def test_partitioned_table_versioning(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path), split_by=["lang"])
    rows = [("", 1), ("01", 2), ("a/b=c", 3)]
    df = spark.createDataFrame(rows, "lang string, n int")
    table.append(df.limit(0))
    table.append(df, batch=4)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "commit", stop)
        table.append(df, batch=5)
    assert (sorted(collect_rows(table.read())), table.notes()) == (rows, {"batch": 4})
    table.replace(table.read().filter("n = 2"))
    assert [sorted(collect_rows(table.read(version))) for version in (1, 2, None)] == [
        [],
        rows,
        [("01", 2)],
    ]


def test_uncommitted_checkpoint_is_never_restored(
    spark, odd_dir, tmp_path, monkeypatch
):
    model_store = ModelStore(spark, str(tmp_path))
    params = read_parameters(spark, odd_dir)
    with pytest.raises(FileNotFoundError):
        model_store.restore()
    model_store.save(
        Checkpoint(model_store.save(Checkpoint(params, step=1)).parameters, step=2)
    )
    monkeypatch.setattr(CommitLog, "commit", stop)
    with pytest.raises(InterruptedError):
        model_store.save(Checkpoint(params.only(params.specs[1:3]), step=3))
    assert model_store.restore().step == 2
    assert_same_arrays(
        collect_arrays(model_store.restore().parameters.rows()),
        collect_arrays(params.rows()),
    )


def test_model_store_prunes_only_its_own_old_checkpoints(spark, odd_dir, tmp_path):
    params = read_parameters(spark, odd_dir)
    ModelStore(spark, str(tmp_path)).save(Checkpoint(params))
    model_store = ModelStore(spark, str(tmp_path), keep=2)
    for step in range(1, 5):
        model_store.save(Checkpoint(params, step))
    assert [checkpoint.step for checkpoint in model_store.history()] == [0, 3, 4]


def test_parameters_with_mismatched_shape_are_rejected(spark, odd_dir):
    with pytest.raises(ValueError, match=r"entity of shape \(50,\)"):
        read_parameters(spark, odd_dir).only(built_in_model(dimension=50).parameters)


@pytest.mark.parametrize("query", [store.merge_release, store.extend_dictionaries])
def test_query_recovers_from_interruption_and_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch, query
):
    original_commit = CommitLog.commit
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            CommitLog,
            "commit",
            lambda log, record: (
                stop() if log.versions() else original_commit(log, record)
            ),
        )
        query(spark, odd_dir, str(tmp_path))
    expected = collect_rows(query(spark, odd_dir))
    for _ in range(2):
        assert_same_rows(collect_rows(query(spark, odd_dir, str(tmp_path))), expected)


def test_merge_bundles_preserves_ids_and_is_idempotent(spark, odd_dir, tmp_path):
    triples, dictionary = (
        VersionedTable(spark, str(tmp_path / name))
        for name in ("triples", "dictionary")
    )
    assert (
        exchange.merge_bundles(spark, odd_dir, str(tmp_path)).filter("inserted").count()
        == 3
    )
    row_counts = triples.read().count(), dictionary.read().count()
    assert (
        exchange.merge_bundles(spark, odd_dir, str(tmp_path))
        .filter("inserted")
        .isEmpty()
    )
    assert (triples.read().count(), dictionary.read().count()) == row_counts

    entities = collect_rows(
        dictionary.read().filter("kind = 'entity'").select("id", "name")
    )
    assert set(read_table_rows(odd_dir, "entity_names", "entity_id", "name")) < set(
        entities
    )
    assert len(dict(entities)) == len(entities)
    undecodable_df = spark.read.parquet(
        str(tmp_path / "undecodable" / "into_version=1")
    ).select("bundle_id", "line_no")
    assert sorted(collect_rows(undecodable_df)) == [
        *[(2, n) for n in range(3, 10)],
        (5, 2),
    ]
