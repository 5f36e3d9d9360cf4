"""Triple classification: accept a triple if its score does not exceed the threshold fitted for its relation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    when,
)

from factloom.embedding.scoring import Scorer
from factloom.operators.numbering import range_partition_and_sort

# Scores may exceed a threshold by this much, so that rounding error cannot reject the example that defined it.
TOLERANCE = 1e-9


def _score_labeled_examples(pairs_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Return ``r, score, sign`` for the positive (1) and negative (-1) triple of each pair where both can be scored."""
    (model_name,) = scorer.models
    labeled_triples = expr(
        "inline(array(struct(h, t, 1 AS sign), struct(nh AS h, nt AS t, -1 AS sign)))"
    )
    scored_df = scorer.score(
        pairs_df.select("pair_id", "r", labeled_triples)
    ).withColumnRenamed(model_name, "score")
    grouped_df = scored_df.groupBy("pair_id", "r").agg(
        collect_list(struct("score", "sign")).alias("both")
    )
    return grouped_df.filter(size("both") == 2).select("r", inline("both"))


def fit_thresholds(pairs_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Return ``r, threshold`` with the lowest positive-example score that maximizes accuracy for each relation.

    The row with a null ``r`` holds the global threshold. A threshold's gain is the cumulative sum of the labels
    (``sign``) up to it. The sum is range-partitioned by score, so a skewed relation is spread over many tasks.
    """
    examples_df = _score_labeled_examples(pairs_df, scorer).withColumn(
        "r", explode(array("r", lit(None)))
    )
    scores_df = examples_df.groupBy("r", "score").agg(
        F.sum("sign").alias("gain"), F.max("sign").alias("sign")
    )
    delta = struct(
        col("score").alias("at"), lit(None).cast("double").alias("threshold"), "gain"
    )
    candidate = expr(
        f"struct(score + {TOLERANCE} AS at, score AS threshold, 0L AS gain)"
    )
    events_df = scores_df.select(
        "r", inline(array_compact(array(delta, when(col("sign") > 0, candidate))))
    )
    sorted_df = range_partition_and_sort(events_df, ["r", "at", "threshold"])

    cumulative_df = sorted_df.withColumn(
        "sum", F.sum("gain").over(Window.partitionBy("r", "_range").orderBy("_row"))
    )
    best_candidate = F.min(
        when(isnotnull("threshold"), struct((-col("sum")).alias("loss"), "threshold"))
    )
    ranges_df = cumulative_df.groupBy("r", "_range").agg(
        F.sum("gain").alias("gain"), best_candidate.alias("best")
    )
    offset = F.sum("gain").over(Window.partitionBy("r").orderBy("_range")) - col("gain")
    losses_df = ranges_df.select(
        "r", (col("best.loss") - offset).alias("loss"), "best.threshold"
    ).dropna(subset="loss")
    return losses_df.groupBy("r").agg(
        F.min(struct("loss", "threshold"))["threshold"].alias("threshold")
    )


def classify(
    triples_df: DataFrame, scorer: Scorer, thresholds_df: DataFrame
) -> DataFrame:
    """Return the triples that can be scored, with ``score``, ``threshold`` and ``accepted`` columns added.

    Relations without a threshold fall back to the global one. If that is also missing, the last two columns are null.
    """
    (model_name,) = scorer.models
    fallback = lit(thresholds_df.filter("r IS NULL").agg(F.min("threshold")).first()[0])
    scored_df = (
        scorer.score(triples_df)
        .withColumnRenamed(model_name, "score")
        .join(thresholds_df, "r", "left")
    )
    result_df = scored_df.select(
        *triples_df.columns, "score", coalesce("threshold", fallback).alias("threshold")
    )
    return result_df.withColumn(
        "accepted", col("score") <= col("threshold") + TOLERANCE
    )
