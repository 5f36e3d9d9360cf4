"""A training set of id triples ``h, r, t`` with their dictionaries, and the statistics needed for training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    posexplode,
    try_divide,
    when,
)

from factloom.operators.dictionaries import Dictionaries

TRIPLE = ("h", "r", "t")
# Conventional cutoff on mean heads per tail (or tails per head), at or above which that side is classified as "N".
CARDINALITY_THRESHOLD = 1.5


@dataclass(frozen=True)
class TrainingSet:
    """Id triples and their entity and relation dictionaries.

    ``triples`` may contain duplicates and null or unknown ids. A row is *valid* if all its ids are in the dictionaries.
    """

    triples: DataFrame
    dictionaries: Dictionaries

    def valid(self) -> DataFrame:
        """Return the valid rows, including duplicates."""
        return self.dictionaries.keep_known(self.triples.select(*TRIPLE))

    def invalid(self) -> DataFrame:
        """Return the rows with a null or unknown id."""
        return (
            self.dictionaries.flag_known(self.triples)
            .filter(~col("known"))
            .drop("known")
        )

    def without_gaps(self) -> "TrainingSet":
        """Return the valid rows and the dictionaries, reindexed to contiguous ids from 0 in the original id order."""
        entity_ids = self.dictionaries.entity_ids
        relation_ids = self.dictionaries.relation_ids
        triples = relation_ids.to_positions(self.valid(), "r")
        entities = entity_ids.to_positions(self.dictionaries.entities, "id")
        relations = relation_ids.to_positions(self.dictionaries.relations, "id")
        return TrainingSet(
            entity_ids.to_positions(entity_ids.to_positions(triples, "h"), "t"),
            Dictionaries(entities, relations),
        )


def compute_totals(training_set: TrainingSet, batches: int) -> DataFrame:
    """Return one row with the dictionary sizes, triple counts and batch size for a training run."""
    triple_counts = (
        training_set.dictionaries.flag_known(training_set.triples)
        .groupBy(*TRIPLE, "known")
        .count()
    )

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    return triple_counts.agg(
        lit(training_set.dictionaries.entity_ids.size).cast("long").alias("entities"),
        lit(training_set.dictionaries.relation_ids.size)
        .cast("long")
        .alias("relations"),
        count_rows_where(col("known")).alias("triples"),
        count_if("known").alias("distinct_triples"),
        count_rows_where(~col("known")).alias("invalid_rows"),
    ).withColumn("batch_size", floor(col("triples") / batches))


def count_entity_occurrences(triples: DataFrame) -> DataFrame:
    """Count how often each entity ``id`` in ``triples`` occurs ``as_head``, ``as_tail`` and in total (``freq``)."""
    endpoints = triples.select(posexplode(array("h", "t")).alias("end", "id"))
    return endpoints.groupBy("id").agg(
        count_if(col("end") == 0).alias("as_head"),
        count_if(col("end") == 1).alias("as_tail"),
        count("*").alias("freq"),
    )


def compute_entity_frequencies(training_set: TrainingSet) -> DataFrame:
    """Return every dictionary entity with its occurrence counts in the valid rows."""
    return training_set.dictionaries.entities.join(
        count_entity_occurrences(training_set.valid()), "id", "left"
    ).fillna(0)


def count_relations(triples: DataFrame) -> DataFrame:
    """Count the rows (``freq``) and the distinct ``heads`` and ``tails`` of each relation ``r`` in ``triples``."""
    return triples.groupBy("r").agg(
        count("*").alias("freq"),
        count_distinct("h").alias("heads"),
        count_distinct("t").alias("tails"),
    )


def tail_probability() -> Column:
    """Return the probability of corrupting the tail in negative sampling.

    The side with fewer distinct entities is corrupted more often, since that is less likely to yield a false negative.
    """
    return try_divide("heads", col("heads") + col("tails"))


def categorize_relations(triples: DataFrame) -> DataFrame:
    """Assign each relation ``r`` in ``triples`` a cardinality ``category``, such as 'N-1' for many heads per tail."""

    def side_cardinality(opposite_count_col: str) -> Column:
        return when(
            col("freq") / col(opposite_count_col) < CARDINALITY_THRESHOLD, "1"
        ).otherwise("N")

    category = concat_ws("-", side_cardinality("tails"), side_cardinality("heads"))
    return count_relations(triples.distinct()).select("r", category.alias("category"))


def profile_relations(training_set: TrainingSet) -> DataFrame:
    """Return counts and ratios for every dictionary relation. Unused relations have zero counts and null ratios."""
    relations = training_set.dictionaries.relations.select(col("id").alias("r"))
    counts = relations.join(count_relations(training_set.valid()), "r", "left").fillna(
        0
    )
    return counts.withColumns(
        {
            "tails_per_head": try_divide("freq", "heads"),
            "heads_per_tail": try_divide("freq", "tails"),
            "p_tail": tail_probability(),
        }
    )
