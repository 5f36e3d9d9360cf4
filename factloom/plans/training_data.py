"""Queries that profile the training set and sample examples from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from factloom.embedding.training import BATCHES_PER_EPOCH
from factloom.operators import partners, sampling, sketches, training_set
from factloom.operators.partners import HEAD, TAIL
from factloom.session import run_concurrently
from factloom.sources.tables import read_table, read_training_set
from factloom.storage.scratch import materialize, resolve_output_folder, write_table
from factloom.storage.versions import write_partitioned


def decode_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add entity and relation names to every training row. Ids missing from the dictionaries get null names."""
    training = read_training_set(spark, data_dir)
    return training.dictionaries.decode(training.triples)


def training_totals(
    spark: SparkSession, data_dir: str, batches: int = BATCHES_PER_EPOCH
) -> DataFrame:
    """Count the entities, relations and triples, and derive the batch size."""
    return training_set.compute_totals(read_training_set(spark, data_dir), batches)


def entity_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each entity's occurrences as head and as tail in the valid rows."""
    return training_set.compute_entity_frequencies(
        read_training_set(spark, data_dir)
    ).withColumnRenamed("id", "entity_id")


def relation_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tails per head, heads per tail and the tail corruption probability for each relation."""
    return training_set.profile_relations(
        read_training_set(spark, data_dir)
    ).withColumnRenamed("r", "relation_id")


def approx_relation_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each used relation's statistics with sketches, for training sets too large for exact distinct counts."""
    return sketches.estimate_relation_counts(
        read_training_set(spark, data_dir).valid()
    ).withColumnRenamed("r", "relation_id")


def sorted_triples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the distinct valid triples with their positions, sorted by head and by tail for known-partner lookups."""
    output = resolve_output_folder(spark, output)
    triples = materialize(
        partners.compute_sort_positions(read_training_set(spark, data_dir).valid())
    )
    run_concurrently(
        spark,
        lambda: triples.orderBy("head_pos").write.parquet(f"{output}/by_head"),
        lambda: triples.orderBy("tail_pos").write.parquet(f"{output}/by_tail"),
    )
    return triples


def split_held_out(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Split the distinct valid triples into a training set and a fair test set, and write them partitioned by split."""
    split_triples = sampling.split_train_test(
        read_training_set(spark, data_dir).valid(), test_fraction, seed
    )
    return write_partitioned(
        split_triples, resolve_output_folder(spark, output), ["split"]
    )


def negative_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the known partners and negative candidates for each (head, relation) and (tail, relation) pair."""
    training = read_training_set(spark, data_dir)
    return partners.compute_pool_sizes(
        training.valid(), training.dictionaries.entity_ids
    )


def negatives_by_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a negative tail and head for each held-out triple, deterministically by ``test_id``."""
    test_triples = read_table(spark, data_dir, "test_triples")
    return sampling.select_negatives(
        read_training_set(spark, data_dir), test_triples, "test_id"
    )


def draw_triples(
    spark: SparkSession, data_dir: str, num_samples: int | None = None, seed: int = 0
) -> DataFrame:
    """Sample exactly ``num_samples`` valid rows uniformly with replacement. Defaults to the valid row count."""
    sampler = sampling.TripleSampler(read_training_set(spark, data_dir).valid())
    return sampler.draw(
        sampler.size if num_samples is None else num_samples, seed
    ).select("draw_no", "h", "r", "t")


def corrupt_tails(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample a negative tail ``nt`` for each distinct valid triple, excluding known facts."""
    return sampling.corrupt_side(
        read_training_set(spark, data_dir), TAIL, seed
    ).withColumnRenamed("negative", "nt")


def corrupt_heads(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample a negative head ``nh`` for each distinct valid triple, excluding known facts."""
    return sampling.corrupt_side(
        read_training_set(spark, data_dir), HEAD, seed
    ).withColumnRenamed("negative", "nh")


def epoch_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BATCHES_PER_EPOCH,
    epoch: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Write one epoch of sampled pairs to ``output/pairs``; ``output/summary`` counts those without a negative."""
    output = resolve_output_folder(spark, output)
    training = read_training_set(spark, data_dir)
    sampled = sampling.PairSampler.over(
        training.valid(), training.dictionaries.entity_ids, seed
    ).epoch(epoch, batches)
    pairs = write_table(
        sampled.select("batch_no", "slot", "h", "r", "t", "side", "nh", "nt"),
        f"{output}/pairs",
    )
    without_negative = count_if(col("nh").isNull() | col("nt").isNull())
    pairs.agg(
        count("*").alias("draws"), without_negative.alias("without_negative")
    ).write.json(f"{output}/summary")
    return pairs


def audit_example_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate logged pairs against the sampler's rules: a known positive, one corrupted side and no false negative."""
    audited = sampling.audit_pairs(
        read_training_set(spark, data_dir), read_table(spark, data_dir, "example_pairs")
    )
    return audited.select("pair_id", "batch_no", "verdict")
