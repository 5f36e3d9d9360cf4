"""Test the corpus pipeline on documents that each stage should drop, modify or pass through."""

import corpus_pipeline
from factloom.llm.corpus import read_table
from factloom.storage.scratch import materialize
from tests.llm.samples import (
    by_id,
    edited,
    random_words,
    with_conflicting_columns,
    write_tables,
)


def generate_prose(seed, num_words):
    """Return synthetic words that contain only letters."""
    return [
        word.translate(str.maketrans("0123456789", "aeioubdgkl"))
        for word in random_words(seed, num_words)
    ]


def test_each_stage_filters_documents_and_preserves_schema(spark, tmp_path):
    base = generate_prose(1, 300)
    benchmark_item = generate_prose(2, 25)
    words_by_id = {
        0: base,
        1: ["123", "!?"],
        2: edited(base, 2, 0),
        3: generate_prose(3, 40) + base[100:160] + generate_prose(4, 40),
        4: base[:120],
        5: generate_prose(5, 50) + benchmark_item,
        6: generate_prose(6, 40) + base[:20],
    }
    rows = [(key, " ".join(words), "xx", None, 0) for key, words in words_by_id.items()]
    rows += [rows[0], (7, None, None, None, None), (None, "no id", "xx", None, 0)]
    data_dir = write_tables(
        tmp_path, documents=rows, benchmark=[(0, " ".join(benchmark_item))]
    )
    docs = with_conflicting_columns(
        read_table(spark, data_dir, "documents"),
        "score",
        "others",
        "leak",
        "n_words",
        "_2",
    )
    expected_ids_by_stage = [
        {0, 2, 3, 4, 5, 6, None},
        {0, 3, 4, 5, 6},
        {0, 3, 5, 6},
        {0, 3, 6},
    ]
    for (_, stage), ids in zip(corpus_pipeline.PIPELINE_STAGES, expected_ids_by_stage):
        input_docs, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        assert {(row.doc_id, *row[5:]) for row in docs.collect()} == {
            (key, *["mine"] * 6) for key in ids
        }

    expected_texts = {
        0: " ".join(base),
        3: " ".join(generate_prose(3, 40) + generate_prose(4, 40)),
        6: " ".join(words_by_id[6]),
    }
    assert by_id(docs, "text", "n_chars") == {
        key: (text, len(text)) for key, text in expected_texts.items()
    }
    assert by_id(
        corpus_pipeline.encode_tokens(spark, docs, data_dir), "round_trip"
    ) == dict.fromkeys(expected_texts, True)


def test_end_to_end_on_edge_case_tables(spark, odd_corpus):
    encoded = corpus_pipeline.run(spark, odd_corpus).collect()
    assert encoded and all(
        row.round_trip and len(row.token_ids) == 4 * row.n_tokens > 0 for row in encoded
    )


def test_end_to_end_on_empty_tables(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
