"""Approximate aggregations that scan once and shuffle only fixed-size sketches, never the raw names or ids.

Sketches are merged in two stages, so the final task receives a bounded number regardless of the input split count.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from factloom.operators.dictionaries import (
    ENTITY,
    RELATION,
    extract_entity_mentions,
    extract_mentions,
)
from factloom.operators.training_set import tail_probability
from factloom.storage.scratch import materialize

# A theta sketch keeps the 2**14 smallest hashes: exact up to that many values, with about 0.8% error beyond. Unlike
# a streaming HyperLogLog estimate, it depends only on the set of values and not on their order or duplicates.
THETA_BITS = 14
MERGE_BUCKETS = 256


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", spark_partition_id() % MERGE_BUCKETS)


def _estimate_distinct_count(sketch_col: str) -> Column:
    return theta_sketch_estimate(theta_union_agg(sketch_col, THETA_BITS)).alias(
        sketch_col
    )


def estimate_dictionary_sizes(triples: DataFrame) -> DataFrame:
    """Count ``statements`` and estimate distinct ``entities, relations`` per ``lang``. Totals have a null ``lang``."""

    def build_sketch(kind: str) -> Column:
        return theta_sketch_agg(when(col("kind") == kind, col("name")), THETA_BITS)

    partial_sketches = (
        _with_merge_bucket(extract_mentions(triples, ["lang"]))
        .groupBy("lang", "lane")
        .agg(
            count_if(col("kind") == RELATION).alias("statements"),
            build_sketch(ENTITY).alias("entities"),
            build_sketch(RELATION).alias("relations"),
        )
    )
    partial_sketches = materialize(partial_sketches)
    size_aggs = [
        coalesce(F.sum("statements"), lit(0)).alias("statements"),
        _estimate_distinct_count("entities"),
        _estimate_distinct_count("relations"),
    ]
    return (
        partial_sketches.groupBy("lang")
        .agg(*size_aggs)
        .unionByName(partial_sketches.agg(*size_aggs), allowMissingColumns=True)
    )


def estimate_relation_counts(triples: DataFrame) -> DataFrame:
    """Return the exact ``freq``, estimated distinct ``heads`` and ``tails``, and ``p_tail`` for each relation ``r``."""
    partial_sketches = (
        _with_merge_bucket(triples)
        .groupBy("r", "lane")
        .agg(
            count("*").alias("freq"),
            theta_sketch_agg("h", THETA_BITS).alias("heads"),
            theta_sketch_agg("t", THETA_BITS).alias("tails"),
        )
    )
    counts = partial_sketches.groupBy("r").agg(
        F.sum("freq").alias("freq"),
        _estimate_distinct_count("heads"),
        _estimate_distinct_count("tails"),
    )
    return counts.withColumn("p_tail", tail_probability())


def find_hub_entities(triples: DataFrame, min_share: float) -> DataFrame:
    """Return the entities with at least ``min_share`` of all entity mentions, and their estimated ``occurrences``.

    Entities below half that share are never reported. The frequent-items sketch is sized so that the worst-case
    error is less than ``min_share / 4`` of the exact ``total``.
    """
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        _with_merge_bucket(extract_entity_mentions(triples))
        .groupBy("lane")
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k_accumulate(name, {max_items_tracked})").alias("sketch"),
        )
    )
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("total").alias("total"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_entities = merged.select(
        inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "total"
    )
    return top_entities.toDF("name", "occurrences", "total").filter(
        col("occurrences") >= 0.75 * min_share * col("total")
    )
