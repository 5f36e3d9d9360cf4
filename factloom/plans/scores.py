"""Queries that apply the saved model to the training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from factloom.embedding.descent import Batches, gradients_by_batch
from factloom.embedding.models import BUILT_IN, NORMS, built_in_model
from factloom.embedding.objective import MarginLoss
from factloom.embedding.parameters import compute_norms
from factloom.embedding.scoring import Scorer, losses_by_batch
from factloom.operators.top_k import top_k
from factloom.sources.tables import read_parameters, read_table, read_training_set
from factloom.storage.scratch import materialize


def _score_training_triples(
    spark: SparkSession, data_dir: str, model: str
) -> DataFrame:
    scorer = Scorer(
        read_parameters(spark, data_dir),
        {norm: built_in_model(model, norm) for norm in NORMS},
    )
    return scorer.score(read_table(spark, data_dir, "train_triples").distinct())


def score_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every distinct training triple with the plain translation model, under both norms."""
    return _score_training_triples(spark, data_dir, "translation")


def score_hyperplane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every distinct training triple projected onto its relation's hyperplane, under both norms."""
    return _score_training_triples(spark, data_dir, "hyperplane")


def score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every distinct training triple projected by its relation's matrix, under both norms."""
    return _score_training_triples(spark, data_dir, "matrix")


def score_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every distinct training triple with its head and tail projected by transfer vectors, under both norms."""
    return _score_training_triples(spark, data_dir, "transfer")


def least_plausible_triples(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the ``count`` least plausible training triples per relation under the translation model, as names."""
    training_set = read_training_set(spark, data_dir)
    scored_triples = Scorer(
        read_parameters(spark, data_dir), {"score": built_in_model()}
    ).score(training_set.valid().distinct())
    least_plausible = materialize(
        top_k(scored_triples, ["r"], [desc("score"), "h", "t"], count)
    )
    return training_set.dictionaries.decode(least_plausible).select(
        "r", "position", "head", "relation", "tail", "score"
    )


def batch_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin loss of each logged batch under each of the four models, using the saved parameters."""
    scorer = Scorer(
        read_parameters(spark, data_dir),
        {name: built_in_model(name) for name in BUILT_IN},
    )
    return losses_by_batch(read_table(spark, data_dir, "example_pairs"), scorer)


def summed_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each logged batch's loss gradients per entity and relation, for the translation model with squared L2."""
    model = built_in_model(norm="l2")
    params = read_parameters(spark, data_dir).only(model.parameters)
    batches = Batches.logged(read_table(spark, data_dir, "example_pairs"), params)
    return gradients_by_batch(params, batches, MarginLoss(model))


def normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute norms and unit vectors for entity vectors and relation normals, which training leaves unconstrained."""
    params = read_parameters(spark, data_dir)
    return compute_norms(
        params.only(
            [spec for spec in params.specs if spec.name in ("entity", "normal")]
        )
    )
