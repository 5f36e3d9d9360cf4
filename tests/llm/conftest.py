import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, edited, random_words, write_tables


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty corpus"))


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    base_words = random_words(0, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(" ".join(edited(base_words, edits, edits)) for edits in range(6)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd corpus"),
        documents=[
            (7 * i - 20, text, ["en", None][i % 2]) for i, text in enumerate(texts)
        ],
        labels=[
            (-20, 1, 1),
            (1, None, None),
            (8, 1, 0),
            (8, 1, 1),
            (None, 0, 1),
            (15, 0, 0),
            (9999, 1, 1),
        ],
        benchmark=[(0, None), (1, ""), (None, " ".join(base_words[:30])), (3, "?")],
        pages=[
            (i, None, text)
            for i, text in enumerate([*texts, *["é" * 500, "e" * 999] * 2])
        ],
    )
