"""Tests for distributed gradient descent, which must match a sequential pair-by-pair reference."""

import gc
import os
import sys
import tracemalloc
from pathlib import Path
from types import ModuleType

import numpy as np
import pyarrow as pa
import pytest

from factloom.embedding import descent, parcels
from factloom.embedding.arrays import to_list_array
from factloom.embedding.checkpoints import Checkpoint
from factloom.embedding.descent import Batches
from factloom.embedding.models import built_in_model
from factloom.embedding.objective import MarginLoss
from factloom.embedding.optimizers import Adam, GradientDescent
from factloom.embedding.parameters import Parameters
from factloom.embedding.tasks import prepare_task_function, map_batches
from factloom.operators.sampling import PairSampler
from factloom.sources.tables import read_table, read_training_set
from tests import brute_force
from tests.compare import collect_arrays, assert_same_arrays


def expected_from_log(data_dir, model, norm="l1", single_batch=False, use_adam=False):
    saved_arrays = brute_force.read_saved_arrays(data_dir, model)
    return brute_force.descend(
        model,
        norm,
        saved_arrays,
        brute_force.read_logged_batches(data_dir, model, saved_arrays, single_batch),
        use_adam,
    )


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by the session's executors so far."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorList(True).head().totalShuffleWrite()


def test_unused_entities_do_not_increase_per_step_shuffle(spark):
    objective = MarginLoss(built_in_model())
    vectors_df = spark.range(3000).selectExpr(
        "id", "transform(sequence(1, 100), at -> sin(id * at + 1)) AS vals"
    )
    tables = {
        "entity": vectors_df.toDF("id", "entity"),
        "relation": vectors_df.filter("id = 0").toDF("id", "relation"),
    }
    pairs_df = spark.range(6).selectExpr(
        "int(id) batch_no", "1L h", "2L t", "1L nh", "3L nt", "0L r", "0.0 share"
    )
    batches = Batches(pairs_df, dict.fromkeys(range(6), 1))
    shuffle_bytes = [get_shuffle_write_bytes(spark)]
    initial_checkpoint = Checkpoint(Parameters(objective.parameters, tables))
    for num_steps in (1, 6):
        descent.run_gradient_descent(
            initial_checkpoint, batches.only(range(num_steps)), objective, Adam()
        )
        shuffle_bytes.append(get_shuffle_write_bytes(spark))
    one_step_bytes, six_step_bytes = np.diff(shuffle_bytes)
    assert (
        one_step_bytes > 3000 * 100 * 8 and six_step_bytes - one_step_bytes < 5 * 20_000
    )


def list_shuffle_files(spark):
    """Return the paths of the shuffle data files currently on disk."""
    manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    return {
        path
        for local_dir in manager.localDirsString()
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_large_steps_clean_up_shuffle_files_incrementally(spark, monkeypatch):
    objective = MarginLoss(built_in_model(dimension=4), margin=9.0)
    vectors_df = spark.range(30).selectExpr(
        "id", "transform(sequence(1, 4), at -> sin(id * at + 1)) AS vals"
    )
    tables = {
        "entity": vectors_df.toDF("id", "entity"),
        "relation": vectors_df.filter("id = 0").toDF("id", "relation"),
    }
    pairs_df = spark.range(6).selectExpr(
        "int(id) batch_no", "1L h", "id + 2 t", "1L nh", "9L nt", "0L r", "0.0 share"
    )
    initial_params = Parameters(objective.parameters, tables)
    existing_files = list_shuffle_files(spark)
    shuffle_counts = []

    class LoopStateSpy(descent.LoopState):
        def save(self, rows):
            saved = super().save(rows)
            shuffle_counts.append(
                len(
                    {
                        path.name.split("_")[1]
                        for path in list_shuffle_files(spark) - existing_files
                    }
                )
            )
            return saved

    monkeypatch.setattr(descent, "LoopState", LoopStateSpy)
    monkeypatch.setattr(descent, "JOB_BYTES_PER_CORE", 1)
    batches = Batches(pairs_df, dict.fromkeys(range(6), 1))
    multi_job_result, _ = descent.run_gradient_descent(
        Checkpoint(initial_params), batches, objective, GradientDescent()
    )
    # Allow two shuffles from the last step, plus one from counting each of the two tables.
    assert max(shuffle_counts) <= 4
    monkeypatch.undo()
    single_job_result, _ = descent.run_gradient_descent(
        Checkpoint(initial_params), batches, objective, GradientDescent()
    )
    assert_same_arrays(
        collect_arrays(multi_job_result.parameters.rows()),
        collect_arrays(single_job_result.parameters.rows()),
    )


def measure_peak_memory(results):
    """Return the peak memory, in bytes, allocated while consuming ``results`` one item at a time."""
    tracemalloc.start()
    try:
        assert sum(1 for _ in results)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_adam_step_does_not_copy_task_state():
    step_tasks = parcels.StepTasks(MarginLoss(built_in_model()), Adam(), tasks=1)
    state = parcels.Parcel(
        parcels.STATE, 0, 0, np.arange(10_000), np.zeros((10_000, 300))
    )
    gradient = parcels.Parcel(
        parcels.GRADIENT, 0, 0, np.array([0, 5000, 9999]), np.ones((3, 100))
    )
    records = [(0, parcel) for parcel in (*state.pieces(), gradient)]
    assert (
        measure_peak_memory(step_tasks.update(0, records, step=1, batch_no=0))
        < state.vals.nbytes / 4
    )
    assert np.flatnonzero(state.vals[:, 0]).tolist() == [0, 5000, 9999]


@pytest.mark.parametrize(
    ("number", "size"),
    [(-2.0, 1), (128.0, 2), (0.5, 4), (0.1, 8), (1e300, 8), (np.nan, 8)],
)
def test_shuffled_values_are_downcast_to_smallest_lossless_dtype(number, size):
    step_tasks = parcels.StepTasks(MarginLoss(built_in_model()), GradientDescent(), 1)
    vals = np.array([[1.0], [number]])
    ((_, sent),) = step_tasks.send_home(
        parcels.Parcel(parcels.GRADIENT, 0, 0, np.arange(2), vals)
    )
    assert sent.vals.itemsize == size and np.array_equal(
        sent.vals, vals, equal_nan=True
    )


def test_gradients_from_many_tasks_are_summed_without_full_copy():
    step_tasks = parcels.StepTasks(
        MarginLoss(built_in_model()), GradientDescent(), tasks=40
    )
    partial_gradients = [
        (0, parcels.Parcel(parcels.GRADIENT, 0, 0, np.arange(500), np.ones((500, 100))))
    ] * 40
    assert (
        measure_peak_memory(step_tasks.total(0, partial_gradients))
        < 40 * 500 * 100 * 8 / 3
    )
    ((_, total),) = step_tasks.total(0, partial_gradients)
    assert (total.vals == 40).all()


def test_loss_downcast_to_integer_round_trips_through_storage():
    loss = parcels.Parcel(parcels.LOSS, 0, 7, np.array([5]), np.array([[3.0]]))
    (row,) = parcels.to_stored_rows(loss.narrowed())
    assert parcels.from_stored_row(*row).vals.tolist() == [[3.0]]


def test_union_of_state_and_gradients_needs_no_extra_python_worker(spark):
    builder = descent._StepBuilder(
        spark, MarginLoss(built_in_model()), GradientDescent(), step_bytes=1
    )
    shuffled_rdd = builder._deliver(
        spark.sparkContext.parallelize([(0, "a"), (1, "b"), (1, "c")], 2)
    )
    union_rdd = builder._run(
        shuffled_rdd, lambda task, records: records, in_place=True
    ).union(shuffled_rdd)
    # One PythonRDD for the state, plus the map-side one, which appears in both branches of the lineage.
    assert union_rdd.toDebugString().count(b"PythonRDD[") == 3
    assert [sorted(records) for records in union_rdd.glom().collect()] == [
        [(0, "a")] * 2,
        [(1, "b")] * 2 + [(1, "c")] * 2,
    ]


def test_dataframe_and_rdd_functions_share_python_worker_pool(spark):
    def get_daemon_pid(batches):
        return (pa.record_batch({"pool": [os.getppid()]}) for _ in batches)

    (pid_row,) = map_batches(spark.range(1), get_daemon_pid, "pool long").collect()
    assert spark.sparkContext.range(1).map(lambda _: os.getppid()).collect() == [
        pid_row.pool
    ]


def test_task_finishes_packing_state_before_sending_it(spark, tmp_path):
    packed_marker = tmp_path / "packed"
    overlap_marker = tmp_path / "overlapped"

    def pack(batches):
        yield from parcels.pack_state(batches, owner=0)
        packed_marker.touch()

    class StepTasksSpy(parcels.StepTasks):
        def send_home(self, parcel):
            if not packed_marker.exists():
                overlap_marker.touch()
            return super().send_home(parcel)

    objective = MarginLoss(built_in_model())
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    builder = descent._StepBuilder(spark, objective, GradientDescent(), step_bytes=1)
    builder._work = StepTasksSpy(objective, GradientDescent(), builder.tasks)
    vectors_df = spark.range(50_000, numPartitions=1).selectExpr(
        "id", "array_repeat(0.5d, 100) AS vals"
    )
    state_rdd = builder._move_in(
        map_batches(vectors_df, pack, parcels.STORED_SCHEMA), shares=spark.range(0)
    )
    assert state_rdd.map(lambda record: len(record[1].ids)).sum() == 50_000
    assert not overlap_marker.exists()
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_state_batch_is_packed_without_full_copy():
    vals = np.random.default_rng(0).random((10_000, 200), np.float32)
    batch = pa.record_batch({"id": np.arange(len(vals)), "vals": to_list_array(vals)})
    stored_rows = pa.Table.from_batches(
        parcels.pack_state([batch], owner=0)
    ).to_pylist()
    assert np.array_equal(
        np.vstack([parcels.from_stored_row(**row).vals for row in stored_rows]), vals
    )
    assert measure_peak_memory(parcels.pack_state([batch], owner=0)) < vals.nbytes / 2


def test_gradients_are_sent_without_full_copy():
    step_tasks = parcels.StepTasks(
        MarginLoss(built_in_model("transfer"), margin=1e6), GradientDescent(), tasks=40
    )
    ids = np.arange(8000)
    vals = np.random.default_rng(0).random((8000, 200))
    pairs = np.column_stack([ids.reshape(-1, 4), np.zeros(2000, np.int64)])
    records = [
        (0, parcels.Parcel(parcels.PAIRS, 0, 0, pairs)),
        (0, parcels.Parcel(parcels.VALUES, 0, 0, ids, vals)),
        (0, parcels.Parcel(parcels.VALUES, 1, 0, ids[:1], vals[:1])),
    ]
    tracemalloc.start()
    try:
        memory_samples = [
            tracemalloc.get_traced_memory()[0]
            for _ in step_tasks.differentiate(0, records)
        ]
    finally:
        tracemalloc.stop()
    assert len(memory_samples) > 40 and max(memory_samples) < 1.25 * vals.nbytes


def test_new_imports_trigger_one_gc_freeze_in_next_task(spark, monkeypatch):
    task = prepare_task_function(spark, lambda: None)
    freeze_calls = []
    monkeypatch.setattr(
        gc, "freeze", lambda: freeze_calls.append("imported_late" in sys.modules)
    )
    task()
    monkeypatch.setitem(sys.modules, "imported_late", ModuleType("imported_late"))
    task()
    task()
    assert freeze_calls.count(True) == 1
