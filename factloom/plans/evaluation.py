"""Queries that evaluate the saved model on held-out triples or use it for prediction."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from factloom.embedding import (
    classification,
    link_prediction,
    neighbors,
    projected_links,
    relation_prediction,
)
from factloom.embedding.models import NORMS, built_in_model
from factloom.embedding.relation_prediction import rank_relations
from factloom.embedding.scoring import Scorer
from factloom.jobs import evaluation
from factloom.operators.training_set import (
    TRIPLE,
    count_entity_occurrences,
    categorize_relations,
)
from factloom.sources.tables import (
    read_dictionaries,
    read_parameters,
    read_table,
    read_training_set,
)
from factloom.storage.scratch import (
    materialize_steps,
    resolve_output_folder,
    write_table,
)


def _load_translation_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    return Scorer(read_parameters(spark, data_dir), {"translation": built_in_model()})


def _read_test_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_triples")


def _read_all_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_triples").unionByName(
        _read_test_triples(spark, data_dir).select(*TRIPLE)
    )


def encode_test_names(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode the names in the test triples as ids and write ``test2id.txt``. Unknown names map to id 0."""
    lines = read_table(spark, data_dir, "test_lines")
    return evaluation.make_test_file(
        lines, read_dictionaries(spark, data_dir), resolve_output_folder(spark, output)
    )


def evaluate_named_tests(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 1
) -> DataFrame:
    """Compute the hit rate on ``test_lines`` under both unknown-name policies: map to id 0, or drop the line."""
    lines = read_table(spark, data_dir, "test_lines")
    scorer = _load_translation_scorer(spark, data_dir)
    return evaluation.evaluate_named(
        lines,
        read_dictionaries(spark, data_dir),
        scorer,
        resolve_output_folder(spark, output),
        k,
    )


def predict_relations(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` predicted relations, with their names, for each held-out head-tail pair."""
    pairs = _read_test_triples(spark, data_dir).select("test_id", "h", "t")
    predictions = relation_prediction.best_relations(
        pairs, _load_translation_scorer(spark, data_dir), k
    )
    named_predictions = predictions.join(
        read_table(spark, data_dir, "relation_names"), "relation_id", "left"
    )
    return named_predictions.select(
        "test_id", "position", "relation_id", "name", "score"
    )


def rank_true_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw and filtered rank of each test triple's true relation.

    The filtered rank excludes other known triples with the same head and tail.
    """
    ranks = rank_relations(
        _read_test_triples(spark, data_dir),
        _load_translation_scorer(spark, data_dir),
        _read_all_facts(spark, data_dir),
    )
    return ranks.select(
        "test_id", "score", col("rank").alias("raw_rank"), "filtered_rank", "best"
    )


def hits_at_k(spark: SparkSession, data_dir: str, max_k: int = 10) -> DataFrame:
    """Compute relation prediction Hits@k for every k up to ``max_k``, under both norms."""
    scorer = Scorer(
        read_parameters(spark, data_dir),
        {norm: built_in_model(norm=norm) for norm in NORMS},
    )
    ranks = rank_relations(_read_test_triples(spark, data_dir), scorer)
    return relation_prediction.hit_curve(
        ranks, list(NORMS), range(1, max_k + 1)
    ).withColumnRenamed("model", "norm")


def hits_by_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate and the most frequent incorrect prediction for each true relation."""
    ranks = rank_relations(
        _read_test_triples(spark, data_dir), _load_translation_scorer(spark, data_dir)
    )
    return relation_prediction.hit_rates_by_relation(ranks)


def hits_by_entity_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate per entity frequency bucket, covering unseen, rare and frequent entities."""
    ranks = rank_relations(
        _read_test_triples(spark, data_dir), _load_translation_scorer(spark, data_dir)
    )
    return relation_prediction.hit_rates_by_frequency(
        ranks, count_entity_occurrences(read_training_set(spark, data_dir).valid())
    )


def _evaluate(
    spark: SparkSession, data_dir: str, output: str | None, model: str
) -> DataFrame:
    test_triples = _read_test_triples(spark, data_dir)
    params = read_parameters(spark, data_dir)
    return evaluation.evaluate_model(
        test_triples,
        params,
        built_in_model(model),
        resolve_output_folder(spark, output),
    )


def evaluate_hyperplane(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank each test triple's true relation with the hyperplane model, and save Hits@1."""
    return _evaluate(spark, data_dir, output, "hyperplane")


def evaluate_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank each test triple's true relation with the relation-matrix model, and save Hits@1."""
    return _evaluate(spark, data_dir, output, "matrix")


def evaluate_transfer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank each test triple's true relation with the transfer-vector model, and save Hits@1."""
    return _evaluate(spark, data_dir, output, "transfer")


def rank_true_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact raw and filtered ranks of each test triple's true tail and head among all entities."""
    params = read_parameters(spark, data_dir)
    return link_prediction.rank_entities(
        _read_test_triples(spark, data_dir), _read_all_facts(spark, data_dir), params
    ).drop(*TRIPLE)


def rank_true_entities_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test triple and rank its true tail and head under the hyperplane, matrix and transfer models."""
    test_triples = _read_test_triples(spark, data_dir)
    known_triples = _read_all_facts(spark, data_dir)
    params = read_parameters(spark, data_dir)

    def rank_with_model(model: str) -> DataFrame:
        ranks = projected_links.rank_entities(
            test_triples, known_triples, params, model, evaluation.TIE_TOLERANCE
        )
        return ranks.select(
            lit(model).alias("model"),
            "test_id",
            "side",
            "score",
            "raw_rank",
            "filtered_rank",
        )

    models = ("hyperplane", "matrix", "transfer")
    return reduce(
        DataFrame.union,
        [materialize_steps(spark, partial(rank_with_model, model)) for model in models],
    )


def classify_triples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit per-relation score thresholds on the logged pairs, save them, and classify each held-out triple."""
    scorer = _load_translation_scorer(spark, data_dir)
    fitted_thresholds = classification.fit_thresholds(
        read_table(spark, data_dir, "example_pairs"), scorer
    )
    thresholds = write_table(
        fitted_thresholds, f"{resolve_output_folder(spark, output)}/thresholds"
    )
    return classification.classify(
        _read_test_triples(spark, data_dir), scorer, thresholds
    ).drop(*TRIPLE)


def link_prediction_by_category(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Compute link prediction metrics for 1-1, 1-N, N-1 and N-N relations.

    The breakdown shows where the plain translation model performs poorly.
    """
    ranks = link_prediction.rank_entities(
        _read_test_triples(spark, data_dir),
        _read_all_facts(spark, data_dir),
        read_parameters(spark, data_dir),
    )
    categories = categorize_relations(read_training_set(spark, data_dir).valid())
    return link_prediction.summarize_by_category(ranks, categories, k)


def approx_tail_prediction(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Predict the approximate top ``k`` tails for each held-out head and relation, without scoring every entity."""
    return neighbors.likely_tails(
        _read_test_triples(spark, data_dir), read_parameters(spark, data_dir), k
    )


def approx_nearest_entities(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbors of each entity, without comparing all pairs."""
    return neighbors.similar_entities(read_parameters(spark, data_dir), k)
