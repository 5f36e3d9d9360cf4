"""Assign consecutive row numbers to tables and groups of any size.

``row_number()`` sends a whole group to one task. This module range-partitions on the full sort key instead, so
a skewed group spans many partitions, and offsets each partition by the row counts of the preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from factloom.storage.scratch import materialize


def range_partition_and_sort(df: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Sort by ``sort_keys``, which must be unique, and add the partition id ``_range`` and row id ``_row``.

    The result is materialized because range boundaries are sampled and would differ on recomputation.
    """
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )


def compute_group_offsets(
    partitioned: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the offset ``_shift`` and the total group size ``_size`` for each partition and group.

    Adding ``_shift`` to ``_row`` gives a row's position in its group. ``group_cols`` must be a prefix of the
    sort keys. Each group's window holds at most one row per range partition.
    """
    partition_stats = partitioned.groupBy("_range", *group_cols).agg(
        F.count("*").alias("rows"), F.min("_row").alias("first")
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_rows = F.sum("rows").over(group_window.orderBy("_range")) - col("rows")
    offsets = partition_stats.select(
        "_range",
        *group_cols,
        (preceding_rows - col("first")).alias("_shift"),
        F.sum("rows").over(group_window).alias("_size")
    )
    return materialize(offsets)


def _with_global_offsets(partitioned: DataFrame) -> DataFrame:
    """Add ``_shift`` and ``_size`` for the whole table, collecting one row per partition to the driver."""
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.count("*"), F.min("_row")).collect()
    )
    starts = [0, *accumulate(count for _, count, _ in partition_stats)]
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, _, first_row_id), start in zip(partition_stats, starts):
        offsets[partition_id] = start - first_row_id
    lookup = from_json(lit(str(offsets)), "array<long>")
    return partitioned.withColumns(
        {"_shift": lookup[col("_range")], "_size": lit(starts[-1]).cast("long")}
    )


def number_rows(
    df: DataFrame,
    output_col: str,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add ``output_col``, the zero-based row number within each ``group_cols`` group by ascending ``order_cols``.

    Rows must be unique on the group and order columns combined, and ``group_cols`` must not contain nulls.
    ``size`` names an optional second column with the group's row count.
    """
    partitioned = range_partition_and_sort(df, [*group_cols, *order_cols])
    with_offsets = (
        partitioned.join(
            compute_group_offsets(partitioned, group_cols), ["_range", *group_cols]
        )
        if group_cols
        else _with_global_offsets(partitioned)
    )
    size_cols = [col("_size").alias(size)] if size else []
    return with_offsets.select(
        *df.columns, (col("_row") + col("_shift")).alias(output_col), *size_cols
    )


def number_rows_with_duplicates(
    df: DataFrame,
    output_col: str,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Like ``number_rows``, but allow duplicate rows. A unique tiebreaker lets duplicates span partitions too."""
    with_tiebreaker = materialize(df.withColumn("_copy", monotonically_increasing_id()))
    return number_rows(
        with_tiebreaker, output_col, [*order_cols, "_copy"], group_cols, size
    ).drop("_copy")
