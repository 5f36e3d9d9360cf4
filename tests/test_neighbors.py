from collections import defaultdict

import numpy as np
import pytest
from factloom.plans import evaluation
from factloom.storage import scratch
from tests.brute_force import read_saved_arrays
from tests.compare import collect_rows, read_table_rows


def assert_valid_neighbors(rows, query_vectors, vectors, k, skip_self=False):
    """Check ``(*query, rank, id, distance)`` rows against the exact L1 nearest neighbors of each query vector."""
    neighbors_by_query = defaultdict(list)
    for *query, rank, key, distance in sorted(rows):
        neighbors_by_query[tuple(query)].append((distance, key))
        assert rank == len(neighbors_by_query[tuple(query)])
    assert neighbors_by_query.keys() == query_vectors.keys()
    matrix = np.array(list(vectors.values()))
    hits = []
    approx_total = 0.0
    exact_total = 0.0
    for query, neighbors in neighbors_by_query.items():
        distances = dict(
            zip(vectors, np.abs(matrix - query_vectors[query]).sum(axis=1))
        )
        if skip_self:
            del distances[query[0]]
        exact_top_k = sorted(distances.values())[:k]
        assert neighbors == sorted(set(neighbors)) and len(neighbors) == len(
            exact_top_k
        )
        assert [distance for distance, _ in neighbors] == pytest.approx(
            [distances[key] for _, key in neighbors]
        )
        hits += [distances[key] <= exact_top_k[-1] for _, key in neighbors]
        approx_total = approx_total + sum(distance for distance, _ in neighbors)
        exact_total = exact_total + sum(exact_top_k)
    assert np.mean(hits) >= 0.7 and approx_total <= 1.05 * exact_total


def entity_vectors(arrays):
    return {key: array for (param, key), array in arrays.items() if param == "entity"}


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_approx_nearest_entities(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    vectors = entity_vectors(read_saved_arrays(data_dir, "translation"))
    rows = collect_rows(evaluation.approx_nearest_entities(spark, data_dir))
    assert_valid_neighbors(
        rows,
        {(key,): array for key, array in vectors.items()},
        vectors,
        5,
        skip_self=True,
    )


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_approx_tail_prediction(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    arrays = read_saved_arrays(data_dir, "translation")
    query_vectors = {
        (h, r): arrays["entity", h] + arrays["relation", r]
        for h, r in read_table_rows(data_dir, "test_triples", "h", "r")
        if ("entity", h) in arrays and ("relation", r) in arrays
    }
    assert_valid_neighbors(
        collect_rows(evaluation.approx_tail_prediction(spark, data_dir)),
        query_vectors,
        entity_vectors(arrays),
        10,
    )


def random_vectors(spark, count, dimension):
    vectors = np.random.default_rng(0).normal(size=(count, dimension))
    return scratch.materialize(
        spark.createDataFrame(
            list(enumerate(vectors.tolist())), ["id", "vals"]
        ).coalesce(2)
    )
