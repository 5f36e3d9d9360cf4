"""Test the built-in queries end to end against reference SQL and labels, and on edge-case and empty tables."""

import re
import zlib
from hashlib import sha256

import pytest

from factloom.llm import queries, queries_sql
from factloom.llm.__main__ import main
from tests.compare import assert_matches_sql, read_table_rows
from tests.llm.samples import by_id

SQL_BY_QUERY = {
    queries.near_duplicate_components: queries_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.archive_pages: queries_sql.ARCHIVE_PAGES,
}
QUERIES_WITHOUT_SQL = [
    queries.benchmark_leaks,
    queries.byte_pair_round_trip,
    queries.document_languages,
    queries.document_toxicity,
    queries.store_token_ids,
]


@pytest.mark.parametrize("tables", ["small_dir", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_result_matches_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_returns_one_row_per_document(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    ids = [(row.doc_id,) for row in query(spark, data_dir).collect()]
    assert sorted(ids) == read_table_rows(data_dir, "documents", "doc_id")


def test_documents_are_flagged_iff_they_contain_benchmark_items(spark, medium_dir):
    def normalize_text(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize_text(text)
        for (text,) in read_table_rows(medium_dir, "benchmark", "text")
    ]
    texts = {
        key: normalize_text(text)
        for key, text in read_table_rows(medium_dir, "documents", "doc_id", "text")
    }
    expected = {key: any(item in text for item in items) for key, text in texts.items()}
    assert by_id(
        queries.benchmark_leaks(spark, medium_dir), "contaminated"
    ) == expected and any(expected.values())


def test_decoded_digests_match_source_text_digests(spark, small_dir):
    texts = read_table_rows(small_dir, "documents", "doc_id", "text")
    digests = by_id(queries.byte_pair_round_trip(spark, small_dir), "decoded_sha256")
    assert digests == {key: sha256(text.encode()).hexdigest() for key, text in texts}


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir):
    labels = dict(read_table_rows(medium_dir, "documents", "doc_id", "lang"))
    predictions = by_id(
        queries.document_languages(spark, medium_dir).filter("held_out"), "lang_pred"
    )
    assert predictions.keys() == {
        key for key in labels if zlib.crc32(str(key).encode()) % 5 == 0
    }
    assert sum(
        labels[key] == language for key, language in predictions.items()
    ) >= 0.98 * len(predictions)


def test_toxicity_recall_per_class_on_held_out_documents(spark, medium_dir):
    predictions = by_id(
        queries.document_toxicity(spark, medium_dir).filter("held_out"), "predicted"
    )
    labels = read_table_rows(medium_dir, "labels", "doc_id", "toxic")
    for label, min_recall in [(0, 0.95), (1, 0.7)]:
        is_correct = [
            predictions[key] == toxic
            for key, toxic in labels
            if key in predictions and toxic == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0


def test_cli_writes_result_and_archives_under_output_dir(spark, small_dir, tmp_path):
    main(["archive_pages", small_dir, "--output", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        read_table_rows(small_dir, "pages", "page_id")
    )
    assert list(tmp_path.glob("archives/*.warc.gz.idx"))
