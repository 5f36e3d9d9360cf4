"""Compare every query that can be expressed in SQL against its DuckDB reference result."""

import pytest

from factloom.plans import (
    dumps,
    dumps_sql,
    evaluation,
    evaluation_sql,
    exchange,
    exchange_sql,
    graphs,
    graphs_sql,
    scores,
    scores_sql,
    store,
    store_sql,
    training_data,
    training_data_sql,
)
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    dumps.parse_statements: dumps_sql.PARSE_STATEMENTS,
    dumps.quarantine_malformed_lines: dumps_sql.QUARANTINE_MALFORMED_LINES_WITHOUT_REASON,
    dumps.encode_dump: dumps_sql.ENCODE_DUMP,
    dumps.dump_to_training_files: dumps_sql.DUMP_TO_TRAINING_FILES,
    dumps.filter_corpus: dumps_sql.FILTER_CORPUS,
    dumps.index_filtered_corpus: dumps_sql.INDEX_FILTERED_CORPUS,
    dumps.unify_language_editions: dumps_sql.UNIFY_LANGUAGE_EDITIONS,
    dumps.namespace_filter_audit: dumps_sql.NAMESPACE_FILTER_AUDIT,
    store.entity_links: store_sql.ENTITY_LINKS,
    store.literal_attributes: store_sql.LITERAL_ATTRIBUTES,
    store.blank_node_triples: store_sql.BLANK_NODE_TRIPLES,
    store.term_kind_profile: store_sql.TERM_KIND_PROFILE,
    store.select_by_term_rules: store_sql.SELECT_BY_TERM_RULES,
    store.filter_by_predicate_namespace: store_sql.FILTER_BY_PREDICATE_NAMESPACE,
    store.union_datasets: store_sql.UNION_DATASETS,
    store.entity_dictionary: store_sql.ENTITY_DICTIONARY,
    store.relation_dictionary: store_sql.RELATION_DICTIONARY,
    store.encode_stored_triples: store_sql.ENCODE_STORED_TRIPLES,
    store.release_diff: store_sql.RELEASE_DIFF,
    store.merge_release: store_sql.MERGE_RELEASE,
    store.extend_dictionaries: store_sql.EXTEND_DICTIONARIES,
    graphs.term_graph: graphs_sql.TERM_GRAPH_WITHOUT_IDS,
    graphs.rank_fixed_iterations: graphs_sql.RANK_FIXED_ITERATIONS,
    training_data.decode_triples: training_data_sql.DECODE_TRIPLES,
    training_data.training_totals: training_data_sql.TRAINING_TOTALS,
    training_data.entity_frequency: training_data_sql.ENTITY_FREQUENCY,
    training_data.relation_statistics: training_data_sql.RELATION_STATISTICS,
    training_data.sorted_triples: training_data_sql.SORTED_TRIPLES,
    training_data.negative_pools: training_data_sql.NEGATIVE_POOLS,
    training_data.negatives_by_draw: training_data_sql.NEGATIVES_BY_DRAW,
    training_data.audit_example_pairs: training_data_sql.AUDIT_EXAMPLE_PAIRS,
    exchange.validate_training_files: exchange_sql.VALIDATE_TRAINING_FILES,
    exchange.merge_bundles: exchange_sql.MERGE_BUNDLES,
    exchange.export_training_files: exchange_sql.EXPORT_TRAINING_FILES,
    exchange.save_and_restore_model: exchange_sql.SAVE_AND_RESTORE_MODEL,
    scores.score_translation: scores_sql.SCORE_TRANSLATION,
    scores.score_hyperplane: scores_sql.SCORE_HYPERPLANE,
    scores.score_matrix: scores_sql.SCORE_MATRIX,
    scores.score_transfer: scores_sql.SCORE_TRANSFER,
    scores.least_plausible_triples: scores_sql.LEAST_PLAUSIBLE_TRIPLES,
    scores.batch_losses: scores_sql.BATCH_LOSSES,
    scores.summed_gradients: scores_sql.SUMMED_GRADIENTS,
    scores.normalize_vectors: scores_sql.NORMALIZE_VECTORS,
    evaluation.encode_test_names: evaluation_sql.ENCODE_TEST_NAMES,
    evaluation.evaluate_named_tests: evaluation_sql.EVALUATE_NAMED_TESTS,
    evaluation.predict_relations: evaluation_sql.PREDICT_RELATIONS,
    evaluation.rank_true_relation: evaluation_sql.RANK_TRUE_RELATION,
    evaluation.hits_at_k: evaluation_sql.HITS_AT_K,
    evaluation.hits_by_relation: evaluation_sql.HITS_BY_RELATION,
    evaluation.hits_by_entity_frequency: evaluation_sql.HITS_BY_ENTITY_FREQUENCY,
    evaluation.evaluate_hyperplane: evaluation_sql.EVALUATE_HYPERPLANE,
    evaluation.evaluate_matrix: evaluation_sql.EVALUATE_MATRIX,
    evaluation.evaluate_transfer: evaluation_sql.EVALUATE_TRANSFER,
    evaluation.rank_true_entities: evaluation_sql.RANK_TRUE_ENTITIES,
    evaluation.classify_triples: evaluation_sql.CLASSIFY_TRIPLES,
    evaluation.link_prediction_by_category: evaluation_sql.LINK_PREDICTION_BY_CATEGORY,
}
NON_EMPTY_QUERIES = (
    training_data.training_totals,
    exchange.export_training_files,
    evaluation.evaluate_named_tests,
    evaluation.hits_at_k,
)
EMPTY_ON_EMPTY_INPUT_QUERIES = (
    dumps.encode_dump,
    dumps.unify_language_editions,
    evaluation.classify_triples,
)


@pytest.fixture(scope="module")
def comparisons(spark, odd_dir, for_all_cases):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def compare(query):
        assert_matches_sql(query(session, odd_dir), SQL_BY_QUERY[query], odd_dir)

    return for_all_cases(test_result_matches_sql, compare)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_result_matches_sql(comparisons, query):
    comparisons[query].result()


@pytest.mark.parametrize("query", [*NON_EMPTY_QUERIES, *EMPTY_ON_EMPTY_INPUT_QUERIES])
def test_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), SQL_BY_QUERY[query], empty_dir)
