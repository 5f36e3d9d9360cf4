"""PageRank: ``x(v) = reset + (1 - reset) * sum of x(u) / out_degree(u) over the edges u -> v``.

Sinks (vertices without out-edges, such as literals and classes) propagate no rank. Sinks and their in-edges,
often most of a graph, are excluded from the iterations. Their values come from one final pass over all edges.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from factloom.operators.graphs import Graph
from factloom.session import create_non_adaptive_session, compute_task_count
from factloom.storage.scratch import LoopState, materialize, materialize_partitioned

RESET_PROBABILITY = 0.15
TOLERANCE = 1e-5
# A multiple of the common cycle lengths 1, 2 and 3, so their error decays between checkpoints without oscillating.
CHECKPOINT_INTERVAL = 6
# Approximate maximum and minimum edges per task. A small graph uses fewer cores to stay above the minimum.
EDGES_PER_TASK = 4_000_000
EDGES_PER_SMALL_TASK = 50_000


class _PowerIteration:
    """Propagates rank along the weighted edges of a graph.

    Edges between non-sink vertices are cached and partitioned by source, so a pass shuffles only aggregated messages.
    To limit skew, a hub's out-edges are salted into slices across partitions, and its value is replicated to each.
    """

    def __init__(self, graph: Graph, reset: float):
        self._graph = graph
        self._reset = reset
        self._state = LoopState()
        spark = graph.vertices.sparkSession
        num_edges, max_out_degree = (
            graph.vertices.agg(F.sum("out_degree"), F.max("out_degree"))
            .fillna(0)
            .first()
        )
        num_tasks = compute_task_count(
            spark, num_edges, EDGES_PER_SMALL_TASK, EDGES_PER_TASK
        )
        self._per_slice = max(EDGES_PER_SMALL_TASK, num_edges // num_tasks) // 4
        self._sliced = max_out_degree > self._per_slice
        self._key = ["src", "slice"] if self._sliced else ["src"]
        self._vertex = ["src", "slices"] if self._sliced else ["src"]
        non_adaptive_session = create_non_adaptive_session(spark, num_tasks)
        non_sink_edges, sink_edges = materialize_partitioned(
            self._placed_edges(), "into", ("sender", "sink"), non_adaptive_session
        )
        self._cached, self._outer = self._weighted(
            non_sink_edges, num_tasks
        ).persist(), self._weighted(sink_edges, num_tasks)

    def _slices(self, degree_col: str) -> Column:
        return ceil(col(degree_col) / self._per_slice).cast("int")

    def _placed_edges(self) -> DataFrame:
        """Assign each edge to a slice of its source, salting by row id so that duplicate edges are distributed too."""
        return self._graph.edges.select(
            "src",
            pmod(xxhash64(monotonically_increasing_id()), self._slices("src_degree"))
            .cast("int")
            .alias("slice"),
            "dst",
            self._slices("dst_degree").alias("slices"),
            "src_degree",
            when(col("dst_degree") > 0, "sender").otherwise("sink").alias("into"),
        )

    def _weighted(self, edges: DataFrame, tasks: int) -> DataFrame:
        edge_counts = (
            edges.repartition(tasks, *self._key).groupBy(edges.columns).count()
        )
        return edge_counts.select(
            *self._key,
            "dst",
            "slices",
            (col("count") / col("src_degree")).alias("weight"),
        )

    def start(self, initial_value: float) -> DataFrame:
        """Initialize ``x`` to ``initial_value`` for every non-sink vertex."""
        non_sinks = self._graph.vertices.filter(col("out_degree") > 0)
        columns = {
            "src": col("vertex_id"),
            "slices": self._slices("out_degree"),
            "x": lit(float(initial_value)),
        }
        return non_sinks.withColumns(columns).select(*self._vertex, "x")

    def _pass(self, values: DataFrame, *edge_dfs: DataFrame) -> DataFrame:
        """Compute the next ``x`` of each destination in ``edge_dfs``. Omitted vertices implicitly have ``reset``."""
        if self._sliced:
            values = values.withColumn(
                "slice", explode(sequence(lit(0), col("slices") - 1))
            ).drop("slices")
        messages = reduce(
            DataFrame.union,
            [
                edges.join(values.hint("shuffle_hash"), self._key, "left")
                for edges in edge_dfs
            ],
        )
        update_expr = f"{self._reset}D + {1 - self._reset}D * sum(weight * coalesce(x, {self._reset}D))"
        return (
            messages.groupBy("dst", *self._vertex[1:])
            .agg(expr(update_expr))
            .toDF(*self._vertex, "x")
        )

    def advance(self, values: DataFrame, iterations: int) -> DataFrame:
        """Run ``iterations`` passes over the non-sink vertices as one job.

        Return the updated ``x`` with its value before the last pass (``previous``) and before all passes (``first``).
        """
        initial = previous = values = values.select(*self._vertex, "x")
        for _ in range(iterations):
            previous = values
            values = self._pass(values, self._cached)
        # These joins reuse the shuffle output that the passes have already written.
        for name, snapshot in (("previous", previous), ("first", initial)):
            values = values.join(
                snapshot.toDF(*self._vertex, name).hint("shuffle_hash"),
                self._vertex,
                "left",
            )
        return self._state.save(values)

    def finish(self, values: DataFrame, by: Sequence[str]) -> DataFrame:
        """Run a final iteration over all vertices and normalize each graph's ranks to a mean of 1."""
        vertices = self._graph.vertices
        final_values = self._pass(values, self._cached, self._outer).select(
            col("src").alias("vertex_id"), "x"
        )
        checkpointed = self._state.save(final_values, vertices.sparkSession)
        self._cached.unpersist()
        unscaled = vertices.join(checkpointed, "vertex_id", "left").fillna(
            self._reset, "x"
        )
        means = unscaled.groupBy(*by).agg(avg("x").alias("mean"))
        if by:
            with_mean = unscaled.join(materialize(means), list(by))
        else:
            with_mean = unscaled.withColumn(
                "mean", lit(means.first()["mean"]).cast("double")
            )
        return with_mean.select(
            *vertices.columns, (col("x") / col("mean")).alias("rank")
        )


class _Extrapolation:
    """Accelerates convergence in the late iterations, when only rank circulating in closed components still changes.

    That change decays geometrically between checkpoints, so the rest of the series can be added in one step.
    """

    # Decay ratios per checkpoint. Below _SLOW_DECAY there is little to gain; exceeding _MAX_DECAY amplifies other errors.
    _SLOW_DECAY, _MAX_DECAY = 0.1, 0.4

    def __init__(self, reset: float):
        self._limit = min((1 - reset) ** CHECKPOINT_INTERVAL, self._MAX_DECAY)
        self._earlier = self._expected = math.inf

    def factor(self, max_delta: float) -> float:
        """Return the multiple of the change since the last checkpoint to add, given the latest pass's ``max_delta``."""
        if max_delta > self._expected:
            # Extrapolation did not help (e.g. on a longer cycle), so disable it.
            self._limit = 0.0
        decay = min(max_delta / self._earlier, self._limit)
        if decay < self._SLOW_DECAY:
            self._earlier, self._expected = max_delta, math.inf
            return 0.0
        self._earlier, self._expected = math.inf, max_delta * decay
        return decay / (1 - decay)


def rank_to_convergence(
    graph: Graph,
    by: Sequence[str] = (),
    tolerance: float = TOLERANCE,
    reset: float = RESET_PROBABILITY,
) -> DataFrame:
    """Return the vertices with their ``rank``, iterating until no non-sink value changes by more than ``tolerance``.

    Before normalization, every value is then within a relative error of ``tolerance / reset`` of the exact solution.
    Ranks sum to the number of vertices within each group of the vertex columns ``by``.
    """
    if tolerance <= 0 or not 0 < reset <= 1:
        raise ValueError("tolerance must be positive, and reset above 0 and at most 1")
    solver = _PowerIteration(graph, reset)
    # The lower bound is a better initial value than 1 when much of the rank flows into literals and classes.
    values, x = solver.start(reset), col("x")
    extrapolation = _Extrapolation(reset)
    while True:
        values = solver.advance(values, CHECKPOINT_INTERVAL)
        # Ignore floating-point noise: summation order affects the last digits of very large values.
        max_delta = (
            values.agg(F.max(F.abs(x - col("previous")) - 1e-12 * x)).first()[0] or 0.0
        )
        if max_delta <= tolerance:
            return solver.finish(values, by)
        values = values.withColumn(
            "x", x + (x - col("first")) * extrapolation.factor(max_delta)
        )


def rank_for_iterations(
    graph: Graph,
    iterations: int,
    by: Sequence[str] = (),
    reset: float = RESET_PROBABILITY,
) -> DataFrame:
    """Return the vertices with their ``rank`` after exactly ``iterations`` synchronous updates, starting from 1."""
    if iterations < 1:
        return graph.vertices.withColumn("rank", lit(1.0))
    solver = _PowerIteration(graph, reset)
    values = solver.start(1.0)
    for completed in range(0, iterations - 1, CHECKPOINT_INTERVAL):
        values = solver.advance(
            values, min(CHECKPOINT_INTERVAL, iterations - 1 - completed)
        )
    return solver.finish(values, by)


def get_top_ranked(
    ranks: DataFrame, label_cols: Sequence[str], count: int
) -> DataFrame:
    """Return the top ``count`` vertices by rank with a one-based ``position``. Ties are broken by ``label_cols``."""
    top_ranked = ranks.orderBy(desc("rank"), *label_cols).limit(count)
    collected = top_ranked.agg(
        sort_array(collect_list(struct(-col("rank"), "rank", *label_cols))).alias(
            "vertices"
        )
    )
    return collected.select(posexplode("vertices")).select(
        (col("pos") + 1).alias("position"),
        *[f"col.{column}" for column in ("rank", *label_cols)],
    )
