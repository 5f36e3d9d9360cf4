"""Tiled joins that process row pairs in NumPy without materializing them as Spark rows.

A *cell* is a group of rows with the same join key, given by the ``cell`` columns. A *kernel* takes left and right rows
from one cell and returns a few summary rows per left row. Each matching pair of rows is in exactly one kernel call.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from factloom.embedding.tasks import map_batches, ship_package
from factloom.session import get_shuffle_partitions
from factloom.storage.scratch import process_in_chunks, materialize

Kernel = Callable[[pa.Table, pa.Table], pa.Table]

BROADCAST_BYTES = 128 << 20
TILE_BYTES = 16 << 20
MIN_TILE_ROWS = 1024
COPIED_BYTES_PER_TASK = 256 << 20
TILE_TASKS_PER_CORE = 16


def _group_indices_by_cell(
    table: pa.Table, cell: Sequence[str]
) -> dict[tuple, np.ndarray]:
    """Map each join key in an Arrow table to its row indices."""
    if not cell or not len(table):
        return {(): np.arange(len(table))} if len(table) else {}
    return table.select(cell).to_pandas().groupby(list(cell)).indices


def _meet(
    left_tables: Iterable[pa.Table],
    right: pa.Table,
    cell: Sequence[str],
    kernel: Kernel,
    schema: pa.Schema,
) -> Iterator[pa.Table]:
    """Yield one result per left table by applying ``kernel`` to each cell it shares with ``right``."""
    right_indices = _group_indices_by_cell(right, cell)
    for left in left_tables:
        results = [
            kernel(left.take(left_indices), right.take(right_indices[key])).select(
                schema.names
            )
            for key, left_indices in _group_indices_by_cell(left, cell).items()
            if key in right_indices
        ]
        yield (
            pa.concat_tables(results).combine_chunks().cast(schema)
            if results
            else schema.empty_table()
        )


def _row_hash(df: DataFrame) -> Column:
    return xxhash64(
        *[
            field.name
            for field in df.schema
            if not isinstance(field.dataType, ArrayType)
        ]
    )


def repartition_for_replication(
    rows: DataFrame, count: int, replicated_count: int, width: int
) -> DataFrame:
    """Repartition ``count`` rows ahead of a large fan-out to ``replicated_count`` rows, to limit output per task."""
    if replicated_count <= 4 * count:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        num_cores, math.ceil(8 * width * replicated_count / COPIED_BYTES_PER_TASK)
    )
    return rows.repartition(min(num_partitions, count), _row_hash(rows))


def _plan_grid(
    left: DataFrame, right: DataFrame, cell: list[str], widths: tuple[int, int]
) -> tuple[DataFrame, Row]:
    """Compute each cell's number of left blocks (``_across``) and right blocks (``_down``), and its bucket (``_lot``).

    Each large cell gets its own bucket. Small cells are hashed into shared buckets to avoid one Python call per cell.
    Also returns the total row count of each side before and after replication.
    """
    tagged_keys = left.select(*cell, lit(True).alias("is_left")).union(
        right.select(*cell, lit(False))
    )
    counts = tagged_keys.groupBy(cell).agg(
        expr("count_if(is_left) AS _left"), expr("count_if(NOT is_left) AS _right")
    )
    matched_cells = counts.where("_left > 0 AND _right > 0")
    counts = materialize(
        matched_cells.withColumn("_number", monotonically_increasing_id())
    )
    num_pairs = counts.selectExpr("sum(double(_left) * _right)").first()[0] or 0
    max_left_rows, max_right_rows = (
        max(1, TILE_BYTES // (8 * width)) for width in widths
    )
    num_cores = left.sparkSession.sparkContext.defaultParallelism
    target_rows = max(math.ceil(math.sqrt(num_pairs / (3 * num_cores))), MIN_TILE_ROWS)
    bucket_rows = min(MIN_TILE_ROWS, max_left_rows, max_right_rows)
    cells = counts.selectExpr(
        "*",
        f"ceil(_left / least({target_rows}, {max_left_rows})) AS _across",
        f"ceil(_right / least({target_rows}, {max_right_rows})) AS _down",
        f"_left + _right < {bucket_rows} AS _small",
    )
    totals = cells.selectExpr(
        "sum(_left) AS left_rows",
        "sum(_left * _down) AS left_copies",
        "sum(_right) AS right_rows",
        "sum(_right * _across) AS right_copies",
        "sum(_left + _right) FILTER (WHERE _small) AS small_rows",
    )
    totals = totals.fillna(0).first()
    bucket_expr = f"if(_small, -1 - pmod(xxhash64(_number), {1 + totals.small_rows // bucket_rows}), _number) AS _lot"
    return cells.selectExpr(*cell, "_across", "_down", bucket_expr), totals


def join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    cell: Sequence[str],
    kernel: Kernel,
    schema: StructType,
    widths: tuple[int, int],
) -> DataFrame:
    """Apply ``kernel`` to a grid of tiles for each cell. If ``cell`` is empty, all rows belong to one cell.

    Both sides of a cell are counted and split into enough blocks to keep each tile within ``TILE_BYTES`` per side,
    where ``widths`` is the number of values per row on each side. This spreads a skewed key across many tasks.
    Rows are assigned to blocks by hashing their scalar columns, so those columns should identify a row. Large grids
    are processed in chunks, so the replicated rows are never all on disk at once.
    """
    schema = schema.toNullable()
    arrow_schema, cell = to_arrow_schema(schema), list(cell)
    grid, totals = _plan_grid(left, right, cell, widths)
    single_cell = None if cell else grid.first() or dict.fromkeys(grid.columns, 1)

    def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        """Hash each row to one block on ``hash_axis`` and replicate it to every block on ``replica_axis``."""
        if cell:
            with_grid = df.join(grid, cell)
        else:
            with_grid = df.withColumns(
                {name: lit(single_cell[name]).cast("long") for name in grid.columns}
            )
        block_ids = pmod(_row_hash(df), col(hash_axis)), expr(
            f"explode(sequence(0, {replica_axis} - 1))"
        )
        return with_grid.select(*df.columns, "_lot", *block_ids).toDF(
            *df.columns, "_lot", hash_axis, replica_axis
        )

    left = repartition_for_replication(
        left, totals.left_rows, totals.left_copies, widths[0]
    )
    right = repartition_for_replication(
        right, totals.right_rows, totals.right_copies, widths[1]
    )
    left_tiles = assign_tiles(left, "_across", "_down")
    right_tiles = assign_tiles(right, "_down", "_across")

    def join_tile(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        return next(
            _meet(
                [left_block.combine_chunks()],
                right_block.combine_chunks(),
                cell,
                kernel,
                arrow_schema,
            )
        )

    def join_chunk(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        tile_keys = ["_lot", "_across", "_down"]
        spark = left_df.sparkSession
        num_cores = spark.sparkContext.defaultParallelism
        if not cell and single_cell["_across"] * single_cell["_down"] > num_cores:
            # Tiles are compute-heavy for their size. With only a few large tasks, stragglers leave most cores idle.
            num_tasks = max(
                TILE_TASKS_PER_CORE * num_cores, get_shuffle_partitions(spark)
            )
            left_df = left_df.repartition(num_tasks, *tile_keys)
            right_df = right_df.repartition(num_tasks, *tile_keys)
        return (
            left_df.groupBy(tile_keys)
            .cogroup(right_df.groupBy(tile_keys))
            .applyInArrow(join_tile, schema)
        )

    ship_package(left.sparkSession)
    replicated_bytes = 8 * (
        totals.left_copies * widths[0] + totals.right_copies * widths[1]
    )
    input_bytes = 8 * (totals.left_rows * widths[0] + totals.right_rows * widths[1])
    return process_in_chunks(
        join_chunk,
        [left_tiles, right_tiles],
        xxhash64("_lot", "_across", "_down"),
        replicated_bytes,
        input_bytes,
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables of about ``size`` bytes to amortize the per-cell overhead."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= size:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


class AdaptiveBroadcastTable:
    """The right side of a join, such as the relation parameters, broadcast if its row count and width allow.

    Tables larger than ``BROADCAST_BYTES`` fall back to a tiled join with the same kernels.
    """

    def __init__(self, df: DataFrame, width: int):
        self._table, self._width = df, width
        self.is_broadcast = df.count() * width * 8 <= BROADCAST_BYTES
        if self.is_broadcast:
            self._shared = df.sparkSession.sparkContext.broadcast(
                df.toArrow().combine_chunks()
            )

    def meet(
        self,
        left: DataFrame,
        cell: Sequence[str],
        kernel: Kernel,
        schema: StructType,
        width: int,
    ) -> DataFrame:
        """Join ``left`` to this table using ``kernel``. When broadcast, one call sees all matches of a left row."""
        if not self.is_broadcast:
            return join_in_tiles(
                materialize(left),
                self._table,
                cell,
                kernel,
                schema,
                (width, self._width),
            )
        schema = schema.toNullable()
        broadcast_table = self._shared
        arrow_schema = to_arrow_schema(schema)
        size = TILE_BYTES if cell else 0

        def broadcast_join(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for results in _meet(
                _coalesce_batches(batches, size),
                broadcast_table.value,
                cell,
                kernel,
                arrow_schema,
            ):
                yield from results.to_batches()

        return map_batches(left, broadcast_join, schema)
