"""Sample training examples.

An example is a *pair*: a fact ``(h, r, t)`` and a negative ``(nh, r, nt)`` that replaces either its head or its
tail and is not a known fact. The same seed gives the same pairs, regardless of input order or partitioning.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    every,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    when,
)

from factloom.functions.draws import random_long, uniform
from factloom.operators.id_sets import IdSet
from factloom.operators.numbering import number_rows_with_duplicates
from factloom.operators.partners import (
    HEAD,
    TAIL,
    NegativePools,
    explode_by_side,
    get_side_value,
)
from factloom.operators.training_set import (
    TRIPLE,
    TrainingSet,
    count_entity_occurrences,
    count_relations,
    tail_probability,
)
from factloom.session import run_concurrently
from factloom.storage.scratch import materialize

PAIR_ENTITIES = ("h", "t", "nh", "nt")


class TripleSampler:
    """Samples from rows numbered in ``(r, h, t)`` order. A triple that occurs twice is twice as likely to be drawn."""

    def __init__(self, facts: DataFrame):
        self.rows = number_rows_with_duplicates(facts, "position", ["r", "h", "t"])

    @cached_property
    def size(self) -> int:
        return self.rows.count()

    def draw(self, num_samples: int, seed: int, stream_name: str = "draw") -> DataFrame:
        """Sample exactly ``num_samples`` rows uniformly with replacement, numbered by ``draw_no``.

        The result is empty if there are no rows to sample from.
        """
        draws = self.rows.sparkSession.range(num_samples if self.size else 0).toDF(
            "draw_no"
        )
        position = pmod(
            random_long(seed, stream_name, "draw_no"), lit(max(self.size, 1))
        )
        return draws.withColumn("position", position).join(self.rows, "position")


@dataclass(frozen=True)
class PairSampler:
    """Pairs positives from ``urn`` with negatives from ``pools``.

    ``odds`` holds the tail corruption probability ``p_tail`` for every relation ``r``.
    """

    urn: TripleSampler
    pools: NegativePools
    odds: DataFrame
    seed: int

    @classmethod
    def over(cls, facts: DataFrame, entities: IdSet, seed: int) -> "PairSampler":
        """Build a sampler from valid facts, including duplicates."""
        triple_sampler, pools, tail_probabilities = run_concurrently(
            facts.sparkSession,
            lambda: TripleSampler(facts),
            lambda: NegativePools(facts, entities),
            lambda: materialize(
                count_relations(facts).select("r", tail_probability().alias("p_tail"))
            ),
        )
        return cls(triple_sampler, pools, tail_probabilities, seed)

    def epoch(self, epoch_number: int, batches: int) -> DataFrame:
        """Sample ``batches`` batches of ``rows // batches`` pairs each, with their ``batch_no, slot, side``.

        ``position`` is the sampled row's index in ``urn``. If no negative exists, the corrupted entity is null.
        """
        batch_size = self.urn.size // batches
        positives = self.urn.draw(
            batches * batch_size, self.seed, f"epoch {epoch_number}"
        )
        return self._corrupt(positives, "draw_no", f"epoch {epoch_number}").withColumns(
            {
                "batch_no": expr(f"draw_no div {max(batch_size, 1)}").cast("int"),
                "slot": col("draw_no") % max(batch_size, 1),
            }
        )

    def every_row(self, stream_name: str, either_side: bool = False) -> DataFrame:
        """Return one pair per row of ``urn``, with a ``pair_id``. Each ``stream_name`` yields different negatives.

        With ``either_side``, a row with no negative on its sampled side falls back to the other side, if possible.
        """
        positives = self.urn.rows.withColumnRenamed("position", "pair_id")
        pairs = self._corrupt(positives, "pair_id", stream_name)
        if not either_side:
            return pairs
        pairs = materialize(pairs)
        missing_negative = isnull("nh") | isnull("nt")
        if pairs.filter(missing_negative).isEmpty():
            return pairs
        retried = self._corrupt(
            pairs.filter(missing_negative).select(positives.columns),
            "pair_id",
            stream_name,
            other_side=True,
        )
        return pairs.filter(~missing_negative).union(retried)

    def _corrupt(
        self,
        positives: DataFrame,
        key_col: str,
        stream_name: str,
        other_side: bool = False,
    ) -> DataFrame:
        is_tail = col("side") == TAIL
        tail_sampled = uniform(
            random_long(self.seed, f"{stream_name} side", key_col)
        ) < col("p_tail")
        side = when(tail_sampled != other_side, TAIL).otherwise(HEAD)
        requests = (
            positives.join(self.odds, "r")
            .withColumn("side", side)
            .withColumns(
                {
                    "anchor": when(is_tail, col("h")).otherwise(col("t")),
                    "draw": random_long(self.seed, f"{stream_name} entity", key_col),
                }
            )
        )
        return self.pools.pick(requests).select(
            *positives.columns,
            "side",
            when(is_tail, col("h")).otherwise(col("negative")).alias("nh"),
            when(is_tail, col("negative")).otherwise(col("t")).alias("nt"),
        )


def corrupt_side(training: TrainingSet, side: str, seed: int) -> DataFrame:
    """Return each distinct valid triple with its ``pool`` size on ``side`` and a uniformly sampled ``negative``."""
    facts = training.valid()
    requests = explode_by_side(facts.distinct(), [side]).withColumn(
        "draw", random_long(seed, side, *TRIPLE)
    )
    return (
        NegativePools(facts, training.dictionaries.entity_ids, [side])
        .pick(requests)
        .select(*TRIPLE, "pool", "negative")
    )


def select_negatives(
    training: TrainingSet, triples: DataFrame, draw_col: str
) -> DataFrame:
    """Select a negative tail and head for each triple with known ids, using its unique ``draw_col`` value."""
    known_triples = training.dictionaries.keep_known(triples)
    requests = explode_by_side(known_triples).select(
        col(draw_col).alias("draw"), "side", "anchor", "r"
    )
    negatives = NegativePools(training.valid(), training.dictionaries.entity_ids).pick(
        requests
    )
    return negatives.groupBy(col("draw").alias(draw_col)).agg(
        get_side_value(TAIL, "pool").alias("tail_pool"),
        get_side_value(TAIL, "negative").alias("nt"),
        get_side_value(HEAD, "pool").alias("head_pool"),
        get_side_value(HEAD, "negative").alias("nh"),
    )


def split_train_test(facts: DataFrame, test_fraction: float, seed: int) -> DataFrame:
    """Assign each distinct fact a ``split``: 'test' for up to about ``test_fraction`` of them, otherwise 'train'.

    All facts between the same two entities, in either direction, share a split to prevent leakage through
    inverse facts. A fact is held out only if its entities and its relation remain in the training set.
    """
    entity_pair = least("h", "t"), greatest("h", "t")
    flagged = materialize(
        facts.distinct().withColumn(
            "drawn",
            uniform(random_long(seed, "hold out", *entity_pair)) < test_fraction,
        )
    )
    train_facts = flagged.filter(~col("drawn"))
    test_candidates = flagged.filter("drawn")
    entity_counts = materialize(
        count_entity_occurrences(train_facts).select("id", "freq")
    )
    with_train_counts = (
        test_candidates.join(materialize(train_facts.groupBy("r").count()), "r", "left")
        .join(entity_counts.toDF("h", "h_count"), "h", "left")
        .join(entity_counts.toDF("t", "t_count"), "t", "left")
    )
    # An entity pair has at most two distinct facts per relation, which bounds the window size.
    seen_in_train = every(expr("count + h_count + t_count IS NOT NULL")).over(
        Window.partitionBy(*entity_pair)
    )
    assigned = with_train_counts.select(
        *TRIPLE, when(seen_in_train, "test").otherwise("train").alias("split")
    )
    return assigned.union(train_facts.select(*TRIPLE, lit("train")))


def audit_pairs(training: TrainingSet, pairs: DataFrame) -> DataFrame:
    """Add a ``verdict`` to logged pairs: 'ok', or the first sampling rule that the pair violates."""
    facts = materialize(
        training.triples.select(*TRIPLE).dropna().distinct()
    ).withColumn("found", lit(True))
    flagged_pairs = (
        training.dictionaries.flag_known(pairs, PAIR_ENTITIES)
        .join(facts.toDF("h", "r", "t", "positive_found"), ["h", "r", "t"], "left")
        .join(facts.toDF("nh", "r", "nt", "negative_found"), ["nh", "r", "nt"], "left")
    )
    same_head = col("nh") == col("h")
    same_tail = col("nt") == col("t")
    verdict = (
        when(~col("known"), "unknown_id")
        .when(col("positive_found").isNull(), "unknown_positive")
        .when(same_head & same_tail, "unchanged")
        .when(~same_head & ~same_tail, "both_changed")
        .when(col("negative_found"), "false_negative")
        .otherwise("ok")
    )
    return flagged_pairs.select(*pairs.columns, verdict.alias("verdict"))
