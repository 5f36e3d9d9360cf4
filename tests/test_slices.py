"""Test that slicing a model by embedding dimension matches unsliced training and shuffles far less data."""

import tracemalloc

import numpy as np
import pytest

from factloom.embedding import descent, slices
from factloom.embedding.checkpoints import Checkpoint
from factloom.embedding.descent import Batches
from factloom.embedding.models import built_in_model
from factloom.embedding.objective import MarginLoss
from factloom.embedding.optimizers import Adam, GradientDescent
from factloom.embedding.parameters import Parameters
from factloom.embedding.parcels import Parcel
from tests import brute_force
from tests.compare import collect_arrays, assert_same_arrays, collect_rows
from tests.test_descent import get_shuffle_write_bytes


def create_model_parameters(spark, objective, num_entities):
    vector_expr = f"transform(sequence(1, {objective.parameters[0].length}), at -> sin(id * at + sqrt(at)))"
    vectors_df = spark.range(num_entities, numPartitions=2).selectExpr(
        "id", vector_expr
    )
    tables = {
        "entity": vectors_df.toDF("id", "entity"),
        "relation": vectors_df.filter("id < 3").toDF("id", "relation"),
    }
    return Parameters(objective.parameters, tables)


def create_pairs_df(spark, num_pairs, batches, num_entities):
    h, t, negative = (
        f"pmod(xxhash64(id, {salt}), {num_entities})" for salt in range(3)
    )
    entity_exprs = (
        f"{h} h",
        f"{t} t",
        f"if(id % 7 < 3, {h}, {negative}) nh",
        f"if(id % 7 > 3, {t}, {negative}) nt",
    )
    return spark.range(num_pairs).selectExpr(
        f"int(id % {batches}) batch_no",
        *entity_exprs,
        "id % 3 r",
        f"id / {num_pairs} share",
    )


@pytest.mark.parametrize("norm", ["l1", "l2"])
def test_sliced_steps_match_brute_force_across_checkpoints_and_empty_batch(
    spark, monkeypatch, norm
):
    monkeypatch.setattr(descent, "SMALL_TASK_BYTES", 2000)
    monkeypatch.setattr(descent, "SLICED_STEPS_PER_SAVE", 3)
    monkeypatch.setattr(descent, "JOB_BYTES_PER_CORE", 40_000)
    monkeypatch.delattr(descent._StepBuilder, "_gradients")
    objective = MarginLoss(built_in_model(norm=norm, dimension=43))
    initial_params = create_model_parameters(spark, objective, 60)
    pairs_df = create_pairs_df(spark, 415, 5, 50).filter("batch_no != 1")
    batches = Batches(pairs_df, dict.fromkeys(range(5), 83))
    trained, losses = descent.run_gradient_descent(
        Checkpoint(initial_params), batches, objective, GradientDescent()
    )

    pair_rows = collect_rows(pairs_df.select("batch_no", "h", "r", "t", "nh", "nt"))
    pairs_by_batch = [
        [pair[1:] for pair in pair_rows if pair[0] == batch_no]
        for batch_no in (0, 2, 3, 4)
    ]
    expected, expected_losses = brute_force.descend(
        "translation", norm, collect_arrays(initial_params.rows()), pairs_by_batch
    )
    assert trained.step == 5
    assert_same_arrays(collect_arrays(trained.parameters.rows()), expected)
    assert [batch.losses[0] for batch in losses] == pytest.approx(expected_losses)
    assert [batch[:2] for batch in losses] == [(0, 83), (2, 83), (3, 83), (4, 83)]


def test_shuffle_bytes_per_pair_are_far_below_vector_size(spark):
    objective = MarginLoss(built_in_model())
    shuffle_bytes = [get_shuffle_write_bytes(spark)]
    initial_checkpoint = Checkpoint(create_model_parameters(spark, objective, 3000))
    batches = Batches(
        create_pairs_df(spark, 6000, 6, 3000), dict.fromkeys(range(6), 1000)
    )
    for num_steps in (3, 6):
        descent.run_gradient_descent(
            initial_checkpoint,
            batches.only(range(num_steps)),
            objective,
            GradientDescent(),
        )
        shuffle_bytes.append(get_shuffle_write_bytes(spark))
    three_step_bytes, six_step_bytes = np.diff(shuffle_bytes)
    assert (six_step_bytes - three_step_bytes) / 3000 < 100


@pytest.mark.parametrize(
    ("model", "optimizer", "pairs", "sliced"),
    [
        ("translation", GradientDescent(), 1_000_000, True),
        ("translation", GradientDescent(), 10_000_000, False),
        ("translation", GradientDescent(), 100, False),
        ("translation", GradientDescent(max_stride=0.1), 1_000_000, False),
        ("translation", Adam(), 1_000_000, False),
        ("hyperplane", GradientDescent(), 1_000_000, False),
    ],
)
def test_slicing_is_used_only_when_exact_bounded_and_cheaper(
    spark, model, optimizer, pairs, sliced
):
    batches = Batches(spark.range(0), dict.fromkeys(range(100), pairs))
    step_builder = descent._plan_steps(
        batches, MarginLoss(built_in_model(model)), optimizer, (8 << 30) + 3200 * pairs
    )
    assert isinstance(step_builder, descent._SlicedStepBuilder) == sliced


def test_pair_compression_preserves_full_int64_range():
    pairs = np.random.default_rng(0).choice(
        [-(2**63), -1, 0, 7, 2**40, 2**63 - 1], (200, 5)
    )
    assert sorted(
        slices._decompress_pairs(slices._compress_pairs(pairs)).tolist()
    ) == sorted(pairs.tolist())
    assert np.array_equal(
        slices._compress_pairs(pairs), slices._compress_pairs(pairs[::-1])
    )


def generate_slice_blocks(slice_tasks, pair, pieces):
    yield next(slice_tasks.request(0, 0, pair))
    yield 0, Parcel(slices.SLICE, 1, 0, np.arange(1), np.zeros((1, 50)))
    for block_no in range(pieces):
        yield 0, Parcel(
            slices.SLICE,
            0,
            0,
            1000 * block_no + np.arange(1000),
            np.full((1000, 50), float(block_no)),
        )


def test_slice_lookup_rejects_pair_with_unknown_id():
    slice_tasks = slices.SliceTasks(
        MarginLoss(built_in_model()), GradientDescent(), tasks=2, judges=1
    )
    with pytest.raises(ValueError, match="no usable parameters"):
        list(
            slice_tasks.look_up(
                0,
                generate_slice_blocks(slice_tasks, [1, 2, 1, 5000, 0], pieces=2),
                batch_no=0,
            )
        )


def test_large_slice_is_never_fully_loaded_into_memory(monkeypatch):
    monkeypatch.setattr(slices, "_WAITING_BYTES", 1 << 20)
    slice_tasks = slices.SliceTasks(
        MarginLoss(built_in_model()), GradientDescent(), tasks=2, judges=1
    )
    tracemalloc.start()
    try:
        blocks = slice_tasks.look_up(
            0,
            generate_slice_blocks(slice_tasks, [1, 2, 1, 99_999, 0], pieces=100),
            batch_no=0,
        )
        assert [
            block.vals[0, 0] for _, block in blocks if block[:2] == (slices.SLICE, 0)
        ] == list(range(100))
        assert tracemalloc.get_traced_memory()[1] < 100 * 1000 * 50 * 8 / 8
    finally:
        tracemalloc.stop()
