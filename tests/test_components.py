import numpy as np

from factloom.operators.components import find_connected_components


def test_finds_components_of_shuffled_path_and_star_graphs(spark):
    path = np.random.default_rng(0).permutation(40).tolist()
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (7, 7),
        (300, 300),
    ]
    root_by_vertex = dict(
        find_connected_components(
            spark.createDataFrame(edges, "a long, b long")
        ).collect()
    )
    assert root_by_vertex == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 130), 200], 100
    )
