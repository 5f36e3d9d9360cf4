"""Corpus preprocessing pipeline: filter by language, deduplicate, decontaminate and tokenize.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Every
stage except the last preserves its input columns and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from factloom.llm import byte_bpe, language_id
from factloom.llm.corpus import (
    read_table,
    get_tokenizer_path,
    apply_with_passthrough_columns,
)
from factloom.llm.decontamination import find_leaks
from factloom.llm.jaccard_join import JaccardJoin
from factloom.llm.substring_dedup import find_repeats
from factloom.session import ensure_min_partitions
from factloom.storage.scratch import LoopState

MIN_LANGUAGE_SCORE = 0.5
MIN_REPEATED_WORDS = 50


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below ``MIN_LANGUAGE_SCORE``.

    The language classifier is trained on rows with a non-null ``lang``. If there are none, the score filter is skipped.
    """
    model = language_id.train_language_model(docs)
    if not model.languages:
        return docs.filter(language_id.has_letter())
    is_confident = col("score") >= MIN_LANGUAGE_SCORE
    return apply_with_passthrough_columns(
        docs, lambda df: language_id.identify_languages(df, model).filter(is_confident)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles.

    Rows with a null id are dropped, and only one row is kept per id.
    """
    return apply_with_passthrough_columns(
        docs, JaccardJoin(words=5, threshold=0.8).deduplicate
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that appear in an earlier document, and drop documents that become empty as a result."""

    def remove_repeats(df: DataFrame) -> DataFrame:
        repeats_df = find_repeats(df, MIN_REPEATED_WORDS)
        return repeats_df.filter("n_removed = 0 or n_removed < n_words").withColumn(
            "text", col("kept_text")
        )

    return apply_with_passthrough_columns(docs, remove_repeats).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return apply_with_passthrough_columns(
        docs, lambda df: find_leaks(df, benchmark_df).filter("leak is null")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``(doc_id, token_ids, n_tokens)`` and a decode round-trip flag. Null text is treated as empty."""
    vocabulary = byte_bpe.Vocabulary.load(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    tokenized_df = byte_bpe.encode(
        docs.select("doc_id", "text"), vocabulary, and_decode=True
    )
    round_trip = col("decoded") == coalesce("text", lit("")).cast("binary")
    return tokenized_df.select(
        "doc_id", "token_ids", "n_tokens", round_trip.alias("round_trip")
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each result is written as Parquet and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    loop_state = LoopState()
    for _, stage in PIPELINE_STAGES:
        docs = loop_state.save(
            stage(spark, ensure_min_partitions(docs, "doc_id"), sf_dir)
        )
    return docs
