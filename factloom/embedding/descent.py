"""Exact, synchronous mini-batch training with both parameters and batches distributed across the cluster.

Parameters are hash-partitioned by id and stay in their home partition. The pairs of a batch are ordered by relation
and split evenly across tasks, so a hot relation spans several tasks and each task needs few relations. A step consists
of two shuffles, which include only the ids referenced by its pairs:

1. Home partitions send each task the deduplicated parameter values that its pairs need.
2. Those tasks compute the loss and send one summed gradient per id back to its home partition, where it is applied.

A high-degree entity therefore costs one row per task, regardless of how many pairs reference it. Nothing is broadcast
or collected except the losses. The state is checkpointed to shared storage every few steps. Between checkpoints,
executors keep only the states and shuffle files of the running Spark job, so losing an executor means recomputing the
steps since the last checkpoint.

Plain gradient descent on a separable model shuffles no vectors. Each task holds a slice (a few dimensions of every
id), and the two shuffles send one scalar per pair and slice and return one bit. Every slice processes all pairs of a
batch, so very large batches, and runs too short to amortize slicing the model, fall back to partitioning by id. The
two strategies differ only in summation order.

The steps use RDDs because a DataFrame loses its partitioning after every Python function, which would force a shuffle
of the whole model to join it with the next gradients.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, explode, flatten, floor

from factloom.embedding import parcels
from factloom.embedding.checkpoints import Checkpoint
from factloom.embedding.models import PackedLayout
from factloom.embedding.objective import MarginLoss, Objective
from factloom.embedding.optimizers import GradientDescent, Optimizer
from factloom.embedding.parameters import Parameters
from factloom.embedding.slices import SliceTasks
from factloom.embedding.tasks import prepare_task_function, map_batches
from factloom.functions.vectors import filled_vector
from factloom.operators.dictionaries import ENTITY, KINDS, RELATION
from factloom.operators.numbering import number_rows
from factloom.operators.sampling import PAIR_ENTITIES, PairSampler
from factloom.session import compute_task_count
from factloom.storage.scratch import LoopState, materialize, materialize_steps

# Approximate maximum and minimum data size per task. A small model uses fewer cores to stay above the minimum.
TASK_BYTES = 64 << 20
SMALL_TASK_BYTES = 4 << 20
# Executors retain each step's state and shuffle files until its job ends, so larger steps mean fewer steps per job.
JOB_BYTES_PER_CORE = 256 << 20
STEPS_PER_CHECKPOINT = 20
# A slice holds all pairs of one batch and its portion of their values. These limit the pair count and the value size.
MAX_SLICED_PAIRS = 1 << 21
SLICE_BYTES = 256 << 20
# Sliced steps shuffle so little data that one checkpoint costs about as much as this many steps.
SLICED_STEPS_PER_SAVE = 50
# A slice receives the compressed ids of a pair and returns one double.
_BYTES_PER_PAIR_AND_SLICE = 16


@dataclass(frozen=True)
class Batches:
    """Training pairs ``h, t, nh, nt, r`` with a ``batch_no``. ``sizes`` maps each batch to its maximum pair count.

    ``share`` is a pair's relative position within its batch, ordered by relation and evenly distributed over [0, 1).
    """

    pairs: DataFrame
    sizes: Mapping[int, int]

    @classmethod
    def drawn(cls, sampler: PairSampler, epoch: int, batches: int) -> "Batches":
        """Randomly sample one epoch of batches, dropping pairs that have no negative sample."""
        batch_size = sampler.urn.size // batches
        pairs = sampler.epoch(epoch, batches).dropna(subset=["nh", "nt"])
        relative_position = col("position") / max(sampler.urn.size, 1)
        return cls(
            pairs.withColumn("share", relative_position),
            dict.fromkeys(range(batches if batch_size else 0), batch_size),
        )

    @classmethod
    def dealt(cls, sampler: PairSampler, purpose: str, batches: int) -> "Batches":
        """Assign each row that has a negative sample to exactly one batch, round-robin."""
        num_rows = sampler.urn.size
        pairs = sampler.every_row(purpose, either_side=True).dropna(subset=["nh", "nt"])
        batch_cols = {
            "batch_no": (col("pair_id") % batches).cast("int"),
            "share": col("pair_id") / max(num_rows, 1),
        }
        return cls(
            pairs.withColumns(batch_cols),
            dict.fromkeys(range(min(batches, num_rows)), -(-num_rows // batches)),
        )

    @classmethod
    def logged(cls, pairs: DataFrame, parameters: Parameters) -> "Batches":
        """Build batches from the logged pairs whose ids all have complete ``parameters``. ``pair_id`` must be unique."""
        pairs = pairs.dropna(subset=list(PAIR_ENTITIES))
        # Ids with missing parameters are usually few enough to broadcast, unlike ids with complete parameters.
        referenced_ids = pairs.select(
            explode(array(*PAIR_ENTITIES)).alias("id")
        ).distinct()
        missing_ids = materialize(
            referenced_ids.join(parameters.complete(ENTITY), "id", "left_anti")
        )
        valid_pairs = pairs.join(
            parameters.complete(RELATION).select(col("id").alias("r")), "r", "left_semi"
        )
        for column in PAIR_ENTITIES:
            valid_pairs = valid_pairs.join(
                missing_ids.toDF(column), column, "left_anti"
            )
        numbered_pairs = number_rows(
            valid_pairs, "nth", ["r", "pair_id"], ["batch_no"], size="size"
        )
        sizes = dict(numbered_pairs.select("batch_no", "size").distinct().collect())
        return cls(numbered_pairs.withColumn("share", col("nth") / col("size")), sizes)

    def only(self, batch_numbers: Sequence[int]) -> "Batches":
        """Filter to the given batch numbers, which must be consecutive."""
        pairs = self.pairs.filter(
            col("batch_no").between(min(batch_numbers), max(batch_numbers))
        )
        return Batches(
            pairs, {batch_no: self.sizes[batch_no] for batch_no in batch_numbers}
        )


class BatchLoss(NamedTuple):
    """The total loss of a batch for each model, computed before that batch's update."""

    batch_no: int
    pairs: int
    losses: list[float]


def _serialize_state(state: Parameters) -> DataFrame:
    packers = {
        kind: partial(parcels.pack_state, owner=owner)
        for owner, kind in enumerate(KINDS)
    }
    return DataFrame.union(
        *(
            map_batches(state.packed(kind), pack, parcels.STORED_SCHEMA)
            for kind, pack in packers.items()
        )
    )


def _unpack_state(stored_df: DataFrame, role: int, owner: int = 0) -> DataFrame:
    return map_batches(
        stored_df.filter(f"role = {role} AND owner = {owner}"),
        parcels.unpack,
        parcels.UNPACKED_SCHEMA,
    )


def _split_batches_by_task(batches: Batches, tasks: int) -> DataFrame:
    """Return one ``batch_no, task, ids`` row per batch and task. The task count bounds the row size."""
    grouped_pairs = batches.pairs.groupBy(
        "batch_no", floor(col("share") * tasks).alias("task")
    )
    return grouped_pairs.agg(
        flatten(collect_list(array(*PAIR_ENTITIES, "r"))).alias("ids")
    )


def _estimate_step_bytes(state: Parameters, objective: Objective, pairs: int) -> int:
    """Estimate the size in bytes of the state plus the entity values needed to process ``pairs`` pairs at once."""
    num_values = sum(
        PackedLayout(state.specs, owner).width * table.count()
        for owner, table in state.tables.items()
    )
    return 8 * (
        num_values
        + pairs * len(PAIR_ENTITIES) * PackedLayout(objective.parameters, ENTITY).width
    )


def _with_moments(
    parameters: Parameters, objective: Objective, optimizer: Optimizer
) -> Parameters:
    """Return the objective's parameters followed by their optimizer moments, initializing missing moments to zero."""
    moments = [
        spec._replace(name=f"{spec.name}_{moment}")
        for moment in optimizer.moments
        for spec in objective.parameters
    ]
    tables = dict(parameters.tables)
    for spec in moments:
        if spec not in parameters.specs:
            tables[spec.owner] = tables[spec.owner].withColumn(
                spec.name, filled_vector(0.0, spec.length)
            )
    extended = replace(parameters, specs=(*parameters.specs, *moments), tables=tables)
    return extended.only([*objective.parameters, *moments])


def _materialize_last_state(states: Sequence[RDD]) -> None:
    """Materialize the last cached state, then clean up the shuffle files of all states and evict the earlier ones."""
    states[-1].count()
    for rdd in states:
        rdd.cleanShuffleDependencies(blocking=True)
    for rdd in states[:-1]:
        # Persist again so that each state is computed only once if the steps ever have to be recomputed.
        rdd.unpersist().persist(StorageLevel.DISK_ONLY)


class _StepBuilder:
    """Builds the shuffles for training steps. All of its RDDs contain parcels keyed by task index."""

    def __init__(
        self,
        spark: SparkSession,
        objective: Objective,
        optimizer: Optimizer,
        step_bytes: int,
    ):
        tasks = compute_task_count(spark, step_bytes, SMALL_TASK_BYTES, TASK_BYTES)
        self._spark = spark
        self._work = parcels.StepTasks(objective, optimizer, tasks)
        self.tasks = tasks
        self.steps_per_save = STEPS_PER_CHECKPOINT
        self._steps_per_job = max(
            1,
            JOB_BYTES_PER_CORE
            * spark.sparkContext.defaultParallelism
            // max(step_bytes, 1),
        )

    def _run(self, rdd: RDD, function: Callable, in_place: bool = False) -> RDD:
        return rdd.mapPartitionsWithIndex(
            prepare_task_function(self._spark, function), preservesPartitioning=in_place
        )

    def _deliver(self, keyed_rdd: RDD, tasks: int | None = None) -> RDD:
        partitioned_rdd = keyed_rdd.partitionBy(tasks or self._work.tasks, int)
        # Both serializers use pickled batches. Unless they match, a union with the state starts a second Python
        # worker in each task just to deserialize and reserialize the parcels.
        partitioned_rdd._jrdd_deserializer = keyed_rdd.context.serializer
        return partitioned_rdd

    def _store(self, rdd: RDD) -> DataFrame:
        rows = rdd.flatMap(lambda kv: parcels.to_stored_rows(kv[1]))
        return self._spark.createDataFrame(
            rows, parcels.STORED_SCHEMA, verifySchema=False
        )

    def _send_home(self, stored_df: DataFrame) -> RDD:
        """Eagerly shuffle the state in ``stored_df`` to its home partitions."""
        # A task populates its cache before reading it, so one Python worker can both pack and shuffle the rows.
        work = self._work
        rows = stored_df.rdd.persist(StorageLevel.DISK_ONLY)
        try:
            state = self._deliver(
                rows.flatMap(lambda row: work.send_home(parcels.from_stored_row(*row)))
            )
            state.context.runJob(
                state, lambda records: [sum(1 for _ in records)], partitions=[0]
            )
            return state
        finally:
            rows.unpersist()

    def _move_in(self, stored_df: DataFrame, shares: DataFrame) -> RDD:
        """Initialize each home partition with its state, its pairs and the lookup requests it must serve."""
        work = self._work
        requests = shares.rdd.flatMap(lambda row: work.request(*row))
        # A union before the shuffle would start a second Python worker in each task.
        return self._run(
            self._send_home(stored_df).union(self._deliver(requests)),
            work.settle,
            in_place=True,
        )

    def _gradients(self, state_rdd: RDD, batch_numbers: Sequence[int]) -> RDD:
        values = self._deliver(
            self._run(state_rdd, partial(self._work.serve, batches=batch_numbers))
        )
        grads = self._deliver(self._run(values, self._work.differentiate))
        return (
            grads.union(self._deliver(self._run(grads, self._work.relay)))
            if self._work.sums_twice
            else grads
        )

    def _prepare(self, state_rdd: RDD, batch_no: int) -> RDD:
        """Return the RDD to cache for the step on the given batch."""
        return state_rdd

    def _meet(self, state_rdd: RDD, batch_no: int) -> RDD:
        """Co-locate each state partition with the inputs for its update."""
        # A union of co-partitioned RDDs merges matching partitions without a shuffle.
        return state_rdd.union(self._gradients(state_rdd, [batch_no]))

    def _move_out(self, state_rdd: RDD, batch_no: int) -> RDD:
        """Return the RDD to checkpoint after the given batch."""
        return state_rdd

    def summed_gradients(
        self, stored_df: DataFrame, shares: DataFrame, batch_numbers: Sequence[int]
    ) -> DataFrame:
        """Compute the summed gradients of the given batches, all evaluated at the state in ``stored_df``."""
        grads = self._gradients(self._move_in(stored_df, shares), batch_numbers)
        return self._store(self._run(grads, self._work.total))

    def take(
        self,
        stored_df: DataFrame,
        shares: DataFrame,
        batch_numbers: list[int],
        step: int,
        loop_state: LoopState,
    ) -> DataFrame:
        """Train on the given batches and checkpoint the result. ``stored_df`` is the state after ``step`` updates."""
        state_rdd = self._move_in(
            stored_df,
            shares.filter(col("batch_no").between(batch_numbers[0], batch_numbers[-1])),
        )
        cached_rdds = []
        try:
            for step_no, batch_no in enumerate(batch_numbers, step + 1):
                state_rdd = self._prepare(state_rdd, batch_no)
                cached_rdds.append(state_rdd.persist(StorageLevel.DISK_ONLY))
                if len(cached_rdds) % self._steps_per_job == 0:
                    _materialize_last_state(cached_rdds[-self._steps_per_job - 1 :])
                update_inputs = self._meet(state_rdd, batch_no)
                state_rdd = self._run(
                    update_inputs,
                    partial(self._work.update, step=step_no, batch_no=batch_no),
                    in_place=True,
                )
            state_rdd = self._move_out(state_rdd, batch_numbers[-1])
            return loop_state.save(self._store(state_rdd))
        finally:
            for rdd in [*cached_rdds, state_rdd]:
                rdd.cleanShuffleDependencies(blocking=True)
            for rdd in cached_rdds:
                rdd.unpersist()


class _SlicedStepBuilder(_StepBuilder):
    """Builds training steps for a model that is sliced by dimension and reassembled after ``last_batch``."""

    def __init__(
        self,
        spark: SparkSession,
        work: SliceTasks,
        optimizer: Optimizer,
        step_bytes: int,
        last_batch: int,
    ):
        super().__init__(spark, work.objective, optimizer, step_bytes)
        self._by_id = self._work
        self._work = work
        self.tasks = work.tasks
        self.steps_per_save = SLICED_STEPS_PER_SAVE
        self._last_batch = last_batch

    def _move_in(self, stored_df: DataFrame, shares: DataFrame) -> RDD:
        work = self._work
        pairs = self._deliver(shares.rdd.flatMap(lambda row: work.request(*row)))
        return self._run(
            pairs.union(self._send_home(stored_df)), work.settle, in_place=True
        )

    def _prepare(self, state_rdd: RDD, batch_no: int) -> RDD:
        # Caching the values separately from the state would double the number of lineage paths at every step.
        return self._run(
            state_rdd, partial(self._work.look_up, batch_no=batch_no), in_place=True
        )

    def _meet(self, state_rdd: RDD, batch_no: int) -> RDD:
        partial_scores = self._deliver(
            self._run(state_rdd, self._work.score), self._work.judges
        )
        return self._deliver(self._run(partial_scores, self._work.judge)).union(
            state_rdd
        )

    def _move_out(self, state_rdd: RDD, batch_no: int) -> RDD:
        if batch_no != self._last_batch:
            return state_rdd
        by_id = self._by_id
        slices_by_id = self._deliver(
            state_rdd.flatMap(lambda kv: by_id.send_home(kv[1])), by_id.tasks
        )
        return self._run(slices_by_id, self._work.put_together)


def _plan_steps(
    batches: Batches, objective: Objective, optimizer: Optimizer, step_bytes: int
) -> _StepBuilder:
    """Choose the sliced builder if it is supported and at least halves the shuffle size, else the full-vector one."""
    spark = batches.pairs.sparkSession
    width = PackedLayout(objective.parameters, ENTITY).width
    default_builder = _StepBuilder(spark, objective, optimizer, step_bytes)
    max_batch_size = max(batches.sizes.values())
    is_separable = isinstance(objective, MarginLoss) and objective.model.separable
    if (
        not is_separable
        or optimizer != GradientDescent(optimizer.rate)
        or max_batch_size > MAX_SLICED_PAIRS
    ):
        return default_builder
    batch_bytes = 8 * width * len(PAIR_ENTITIES) * max_batch_size
    num_slices = max(
        min(default_builder.tasks, spark.sparkContext.defaultParallelism),
        math.ceil(batch_bytes / SLICE_BYTES),
    )
    # Most pairs reference three entities. Reassembling the slices shuffles the state one more time.
    num_pairs = sum(batches.sizes.values())
    state_bytes = step_bytes - batch_bytes
    if (
        2 * (num_pairs * num_slices * _BYTES_PER_PAIR_AND_SLICE + state_bytes)
        >= num_pairs * 3 * 8 * width
    ):
        return default_builder
    work = SliceTasks(
        objective,
        optimizer,
        num_slices,
        min(num_slices, math.ceil(8 * num_slices * max_batch_size / SMALL_TASK_BYTES)),
    )
    return _SlicedStepBuilder(spark, work, optimizer, step_bytes, max(batches.sizes))


def _collect_losses(stored_df: DataFrame, model_count: int) -> list[BatchLoss]:
    loss_sums = array(*[F.sum(col("vals")[index]) for index in range(model_count)])
    totals = (
        _unpack_state(stored_df, parcels.LOSS)
        .groupBy("batch_no")
        .agg(F.sum("id"), loss_sums)
    )
    return sorted(BatchLoss(*row) for row in totals.collect())


def run_gradient_descent(
    start: Checkpoint,
    batches: Batches,
    objective: Objective,
    optimizer: Optimizer,
    give_up: Callable[[list[BatchLoss]], bool] | None = None,
) -> tuple[Checkpoint, list[BatchLoss]]:
    """Run one optimizer step per batch, in ascending batch order.

    Ids with a missing parameter array are left unchanged and must not be referenced by any pair. ``give_up`` is an
    early-stopping callback: it receives the losses so far every few steps and returns true to stop training.
    """
    state = _with_moments(start.parameters, objective, optimizer)
    batch_order = sorted(batches.sizes)
    if not batch_order:
        return replace(start, parameters=state), []
    spark = batches.pairs.sparkSession
    step_bytes = _estimate_step_bytes(state, objective, max(batches.sizes.values()))
    # Early stopping requires full vectors in every checkpoint.
    builder = (
        _StepBuilder(spark, objective, optimizer, step_bytes)
        if give_up
        else _plan_steps(batches, objective, optimizer, step_bytes)
    )
    stored_df, shares, loop_state = (
        _serialize_state(state),
        _split_batches_by_task(batches, builder.tasks),
        LoopState(),
    )
    if len(batch_order) > builder.steps_per_save:
        shares = materialize_steps(
            spark, partial(shares.sortWithinPartitions, "batch_no")
        )
    step = start.step
    for offset in range(0, len(batch_order), builder.steps_per_save):
        batch_numbers = batch_order[offset : offset + builder.steps_per_save]
        stored_df, step = builder.take(
            stored_df, shares, batch_numbers, step, loop_state
        ), step + len(batch_numbers)
        if give_up and give_up(_collect_losses(stored_df, objective.model_count)):
            break
    trained = state.with_packed(
        {
            kind: _unpack_state(stored_df, parcels.STATE, owner)
            for owner, kind in enumerate(KINDS)
        }
    )
    return replace(start, parameters=trained, step=step), _collect_losses(
        stored_df, objective.model_count
    )


def gradients_by_batch(
    parameters: Parameters, batches: Batches, objective: MarginLoss
) -> DataFrame:
    """Return the summed ``grad`` per ``batch_no``, ``param`` and ``id`` over active pairs, without applying updates."""
    state = parameters.only(objective.parameters)
    step_bytes = _estimate_step_bytes(state, objective, sum(batches.sizes.values()))
    builder = _StepBuilder(
        batches.pairs.sparkSession, objective, GradientDescent(), step_bytes
    )
    shares = _split_batches_by_task(batches, builder.tasks)
    stored_df = materialize(
        builder.summed_gradients(_serialize_state(state), shares, list(batches.sizes))
    )
    packed = {
        kind: _unpack_state(stored_df, parcels.GRADIENT, owner)
        for owner, kind in enumerate(KINDS)
    }
    return (
        replace(state, by=("batch_no",), flawless=True)
        .with_packed(packed)
        .rows()
        .withColumnRenamed("vals", "grad")
    )
