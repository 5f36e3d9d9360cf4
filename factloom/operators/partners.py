"""Index known partners and select negatives from the remaining entities.

On side 'tail', a fact ``(h, r, t)`` makes ``t`` a partner of the anchor ``h`` under ``r``. On side 'head', it
makes ``h`` a partner of the anchor ``t``. All other entities form that group's *pool* of negative candidates:
replacing the partner with one of them gives a triple that is guaranteed not to be a known fact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from factloom.operators.id_sets import IdSet
from factloom.operators.numbering import (
    compute_group_offsets,
    number_rows,
    range_partition_and_sort,
)
from factloom.operators.training_set import TRIPLE
from factloom.storage.scratch import materialize

HEAD, TAIL = "head", "tail"
SIDES = (TAIL, HEAD)
GROUP = ("side", "anchor", "r")

# Chunk size: the maximum number of known partners per row, regardless of group size.
PARTNERS_PER_ROW = 64
# Approximate partner count above which a group is sorted across tasks instead of within one.
LARGE_GROUP = 32_768
_SAMPLED_PER_LARGE_GROUP = 128


def explode_by_side(triples: DataFrame, sides: Sequence[str] = SIDES) -> DataFrame:
    """Return one row per triple and side, adding the columns ``side, anchor, partner``."""
    fields_by_side = {
        TAIL: "h AS anchor, t AS partner",
        HEAD: "t AS anchor, h AS partner",
    }
    side_structs = [
        expr(f"struct('{side}' AS side, {fields_by_side[side]})") for side in sides
    ]
    return triples.select("*", inline(array(*side_structs)))


def filter_to_matching_groups(facts: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the rows of ``explode_by_side(facts)`` whose ``side, anchor, r`` key also occurs in ``groups``."""
    return explode_by_side(facts).join(
        materialize(groups.select(*GROUP).distinct()), list(GROUP), "left_semi"
    )


def get_side_value(side: str, column: str) -> Column:
    """Return an aggregate that selects ``column`` for one side when ``explode_by_side`` rows are regrouped by triple."""
    return F.max(when(col("side") == side, col(column)))


def compute_sort_positions(triples: DataFrame) -> DataFrame:
    """Return the distinct triples with their occurrence count ``copies`` and four zero-based positions.

    ``head_pos`` is the position in ``(h, r, t)`` order and ``nth_tail`` the position within ``(h, r)``;
    ``tail_pos`` is the position in ``(t, r, h)`` order and ``nth_head`` the position within ``(t, r)``.
    """
    triple_counts = triples.groupBy(*TRIPLE).agg(count("*").alias("copies"))
    partitioned = numbered = range_partition_and_sort(
        explode_by_side(triple_counts), [*GROUP, "partner"]
    )
    for output_col, group_cols in (("position", ["side"]), ("nth", GROUP)):
        with_offsets = numbered.join(
            compute_group_offsets(partitioned, group_cols), ["_range", *group_cols]
        )
        numbered = with_offsets.withColumn(
            output_col, col("_row") + col("_shift")
        ).drop("_shift", "_size")
    return numbered.groupBy(*TRIPLE, "copies").agg(
        get_side_value(TAIL, "position").alias("head_pos"),
        get_side_value(HEAD, "position").alias("tail_pos"),
        get_side_value(TAIL, "nth").alias("nth_tail"),
        get_side_value(HEAD, "nth").alias("nth_head"),
    )


def _find_large_groups(partners: DataFrame) -> DataFrame:
    """Detect large groups from a sample. This only affects a group's sort strategy, never the result."""
    sample_modulus = max(1, LARGE_GROUP // _SAMPLED_PER_LARGE_GROUP)
    sample = partners.filter(
        pmod(xxhash64(*GROUP, "partner"), lit(sample_modulus)) == 0
    )
    sample_counts = sample.groupBy(*GROUP).agg(
        count_distinct("partner").alias("sampled")
    )
    return sample_counts.filter(col("sampled") * sample_modulus > LARGE_GROUP).select(
        *GROUP
    )


def _chunk_small_groups(partners: DataFrame) -> DataFrame:
    candidates_below = transform(
        sort_array(collect_set("partner")), lambda partner, index: partner - index
    )
    groups = partners.groupBy(*GROUP, "entities").agg(candidates_below.alias("free"))
    chunks = groups.selectExpr(
        "*", f"explode(sequence(0, (size(free) - 1) div {PARTNERS_PER_ROW})) AS row"
    )
    chunk_values = F.slice(
        "free", col("row").cast("int") * PARTNERS_PER_ROW + 1, PARTNERS_PER_ROW + 1
    )
    return chunks.select(
        *GROUP,
        "entities",
        size("free").cast("long").alias("known"),
        "row",
        chunk_values.alias("free"),
    )


def _chunk_large_groups(partners: DataFrame) -> DataFrame:
    numbered = number_rows(partners.distinct(), "nth", ["partner"], GROUP, size="known")
    index = col("nth")
    chunk_id = expr(f"nth div {PARTNERS_PER_ROW}")
    chunk_ids = when(
        (index > 0) & (index % PARTNERS_PER_ROW == 0), array(chunk_id, chunk_id - 1)
    ).otherwise(array(chunk_id))
    by_chunk = numbered.withColumn("row", explode(chunk_ids)).groupBy(
        *GROUP, "entities", "known", "row"
    )
    return by_chunk.agg(collect_list(col("partner") - index).alias("free"))


def _build_partner_chunks(
    facts: DataFrame, entities: IdSet, sides: Sequence[str]
) -> DataFrame:
    """Split each group's distinct partners, in ascending order, into small chunks of one row each.

    For each partner in a chunk, plus the first of the next chunk, ``free`` holds the number of pool entities below it.
    ``earlier`` counts the partners in preceding chunks. A chunk covers the pool indices in ``[start, stop)``.
    """
    partners = entities.to_positions(explode_by_side(facts, sides), "partner")
    partners = partners.select(
        *GROUP, "partner", lit(entities.size).cast("long").alias("entities")
    )
    large_groups = materialize(_find_large_groups(partners))
    if large_groups.isEmpty():
        chunks = _chunk_small_groups(partners)
    else:
        chunks = _chunk_small_groups(
            partners.join(large_groups, list(GROUP), "left_anti")
        )
        chunks = chunks.union(
            _chunk_large_groups(partners.join(large_groups, list(GROUP), "left_semi"))
        )
    intervals = chunks.selectExpr(
        *GROUP,
        "known",
        "entities - known AS pool",
        "free",
        f"row * {PARTNERS_PER_ROW} AS earlier",
        "if(row = 0, 0, array_min(free)) AS start",
        # Keep the last chunk of an empty pool to record that the pool is empty.
        f"if((row + 1) * {PARTNERS_PER_ROW} >= known, greatest(entities - known, 1), array_max(free)) AS stop",
    )
    return intervals.filter(col("start") < col("stop"))


def _resolve_entity_position(pool_index: Column) -> Column:
    """Convert ``pool_index`` to a position among all entities, using the chunk that covers it, if any."""
    partners_below = col("earlier") + size(
        F.filter("free", lambda candidates_below: candidates_below <= pool_index)
    )
    return pool_index + coalesce(partners_below, lit(0))


def compute_pool_sizes(facts: DataFrame, entities: IdSet) -> DataFrame:
    """Return each group's ``known`` partner count, ``pool`` size and smallest candidate id, ``first_free``."""
    first_chunks = _build_partner_chunks(facts, entities, SIDES).filter(
        col("start") == 0
    )
    first_candidate = when(col("pool") > 0, _resolve_entity_position(lit(0)))
    return entities.to_ids(
        first_chunks.select(
            *GROUP, "known", "pool", first_candidate.alias("first_free")
        ),
        "first_free",
    )


class NegativePools:
    """Looks up the n-th entity of any pool without enumerating the pool or using rejection sampling.

    The entity at pool index ``n`` has position ``n`` plus the number of partners with at most ``n`` pool entities
    below them. Each partner chunk provides that count for one interval of ``n``. The pool is also split into
    equal-width buckets (``cell``), about one per chunk, so a draw finds its chunk through an equi-join on the
    bucket and matches about two chunks on average. A hub linked to nearly every entity therefore costs no more
    per draw than any other group.
    """

    def __init__(self, facts: DataFrame, entities: IdSet, sides: Sequence[str] = SIDES):
        self._entities = entities
        chunks = _build_partner_chunks(facts, entities, sides)
        chunks = chunks.withColumn(
            "cell_width", expr(f"pool div (known div {PARTNERS_PER_ROW} + 1) + 1")
        )
        buckets = expr("sequence(start div cell_width, (stop - 1) div cell_width)")
        self._rows = materialize(chunks.withColumn("cell", explode(buckets)))

    def pick(self, requests: DataFrame) -> DataFrame:
        """For rows with ``side, anchor, r, draw``, add the ``pool`` size and the ``negative`` that the draw selects.

        The negative is the pool entity at index ``draw`` modulo the pool size, in id order, or null for an empty pool.
        """
        pool_sizes = self._rows.filter((col("start") == 0) & (col("cell") == 0)).select(
            *GROUP, "pool", "cell_width"
        )
        bucketed_requests = (
            requests.join(pool_sizes, list(GROUP), "left")
            .withColumn("pool", coalesce("pool", lit(self._entities.size)))
            .withColumn("_n", when(col("pool") > 0, pmod("draw", "pool")))
            .withColumn("cell", expr("_n div cell_width"))
        )
        join_keys = [*GROUP, "cell"]
        chunks = self._rows.select(
            *[col(name).alias(f"_{name}") for name in join_keys],
            "start",
            "stop",
            "earlier",
            "free",
        )
        pool_index = col("_n")
        same_bucket = [col(name) == col(f"_{name}") for name in join_keys]
        matched = bucketed_requests.join(
            chunks,
            [*same_bucket, pool_index >= col("start"), pool_index < col("stop")],
            "left",
        )
        negatives = matched.select(
            *requests.columns,
            "pool",
            _resolve_entity_position(pool_index).alias("negative"),
        )
        return self._entities.to_ids(negatives, "negative")
