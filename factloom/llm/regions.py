"""Exact metric-space similarity join over regions of any size.

A region that fits in one task is joined locally. A larger one is hash-partitioned, with the same pivots replicated to
each partition, and split into Voronoi cells that become the next level's regions. A cell that pivots cannot shrink is
a dense cluster: its unresolved pairs are compared in tiles of bounded size.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from factloom.llm import voronoi
from factloom.llm.corpus import broadcast_if_small
from factloom.llm.hashing import combine, mix
from factloom.storage.scratch import materialize

_SET_COLUMNS = ["id", "size", "shingles"]
# Fixed overhead added to each set's shingle count, so that a region is bounded in row count as well as in bytes.
_SET_LOAD = 500
_CELL_SCHEMA = "region long, parent_load long, id long, size int, shingles array<long>, marks long, a long, b long"


def _links_table(pairs: np.ndarray) -> pa.Table:
    return pa.table({"a": pairs.min(1), "b": pairs.max(1)})


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(count_col) - 1))


@dataclass(frozen=True)
class RegionJoin:
    """Finds pairs with a Jaccard similarity of at least ``threshold``, using about ``capacity`` shingles per task.

    With ``spanning``, links between sets that are already transitively connected in the output may be omitted.
    """

    threshold: Fraction
    spanning: bool
    capacity: int

    def links(self, members: DataFrame) -> DataFrame:
        """Return links ``(a, b)``, possibly duplicated, between same-region rows ``(region, id, size, shingles, marks)``."""
        members = materialize(members).withColumn("parent_load", lit(None).cast("long"))
        link_dfs = []
        for depth in count():
            oversized = materialize(self._crowded_regions(members, depth))
            next_steps = {
                step for (step,) in oversized.select("next_step").distinct().collect()
            }
            oversized = broadcast_if_small(oversized)
            link_dfs.append(
                self._join_in_tasks(members.join(oversized, "region", "anti"), depth)
            )
            partitioned = members.join(oversized, "region").withColumn(
                "part", pmod(xxhash64("id"), "parts")
            )
            if "tile" in next_steps:
                link_dfs.append(
                    self._join_in_tasks(
                        self._tiles(partitioned.filter("next_step = 'tile'")), depth=1
                    )
                )
            if "split" not in next_steps:
                return reduce(DataFrame.union, link_dfs)
            cells = materialize(
                self._cells(partitioned.filter("next_step = 'split'"), depth)
            )
            link_dfs.append(cells.filter("a is not null").select("a", "b"))
            members = cells.filter("a is null").drop("a", "b")

    def _loads(self) -> list[Column]:
        load = F.sum(size("shingles") + _SET_LOAD)
        return [
            load.alias("load"),
            least(ceil(load / self.capacity), F.count("*")).alias("parts"),
        ]

    def _crowded_regions(self, members: DataFrame, depth: int) -> DataFrame:
        should_split = voronoi.should_split(
            lit(depth), col("load"), coalesce("parent_load", 2 * col("load"))
        )
        next_step = (
            when(col("common") != 0, "none")
            .when(should_split, "split")
            .otherwise("tile")
        )
        regions = members.groupBy("region").agg(
            *self._loads(),
            bit_and("marks").alias("common"),
            F.min("parent_load").alias("parent_load")
        )
        return regions.filter("parts > 1").select(
            "region", "load", "parts", next_step.alias("next_step")
        )

    def _join_in_tasks(self, members: DataFrame, depth: int) -> DataFrame:
        def join_region(rows: pa.Table) -> pa.Table:
            return _links_table(
                voronoi.LocalJoin(
                    voronoi.ShingleSets(rows, self.threshold), self.spanning
                ).links(depth)
            )

        return (
            members.select("region", *_SET_COLUMNS, "marks")
            .groupBy("region")
            .applyInArrow(join_region, "a long, b long")
        )

    def _cells(self, members: DataFrame, depth: int) -> DataFrame:
        """Split regions into cells, returning the next level's members and, as separate rows, the links to pivots."""
        # Hash each region's sets into slots. Each slot's pivot is its most typical set: the fewest unshared shingles.
        slot = pmod(xxhash64("id", "region"), lit(voronoi.PIVOTS)).alias("slot")
        rank = struct(col("size") - size("shingles"), xxhash64("region", "id"))
        selected = members.groupBy("region", "load", "parts", slot).agg(
            min_by(struct(*_SET_COLUMNS), rank).alias("set")
        )
        pivots = selected.select(
            "region", "load", "slot", "set.*", _explode_range("parts").alias("part")
        )
        rows = members.select("region", "load", "part", *_SET_COLUMNS, "marks")
        rows = rows.unionByName(
            pivots.withColumn("marks", lit(0)), allowMissingColumns=True
        )
        return rows.groupBy("region", "part").applyInArrow(
            lambda part: self._split_part(depth, part), _CELL_SCHEMA
        )

    def _split_part(self, depth: int, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("slot")
        sets = voronoi.ShingleSets(rows, self.threshold)
        pivots, members = np.split(
            np.arange(len(rows)), [len(rows) - rows["slot"].null_count]
        )
        cells, links = voronoi.split(
            sets, pivots, members, sets.marks[members], depth, self.spanning
        )
        region_ids = combine(mix(rows["region"].to_numpy()), sets.ids).view(np.int64)
        cell_tables = [
            rows.select(["load", *_SET_COLUMNS])
            .rename_columns({"load": "parent_load"})
            .take(cell.members)
            .append_column(
                "region", [np.full(len(cell.members), region_ids[cell.pivot])]
            )
            .append_column("marks", [cell.marks])
            for cell in cells
        ]
        return pa.concat_tables(
            [*cell_tables, _links_table(sets.ids[links])], promote_options="default"
        ).combine_chunks()

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Create one small region per pair of a cluster's blocks that still need comparing (disjoint ``marks`` bits)."""
        groups = materialize(
            members.groupBy("region", "marks").agg(*self._loads()).drop("load")
        )
        group_pairs = groups.join(
            groups.toDF("region", "other_marks", "other_parts"), "region"
        )
        group_pairs = broadcast_if_small(
            materialize(group_pairs.filter("marks & other_marks = 0"))
        )
        replicated = members.select("region", *_SET_COLUMNS, "marks").join(
            group_pairs, ["region", "marks"]
        )
        replicated = replicated.withColumn("other_part", _explode_range("other_parts"))
        block = array("marks", pmod(xxhash64("id"), "parts"))
        other_block = array("other_marks", "other_part")
        tile_id = xxhash64(
            "region", least(block, other_block), greatest(block, other_block)
        )
        join_side = (
            when(block < other_block, 1)
            .when(block > other_block, 2)
            .otherwise(0)
            .cast("long")
        )
        return replicated.select(
            tile_id.alias("region"), *_SET_COLUMNS, join_side.alias("marks")
        )
