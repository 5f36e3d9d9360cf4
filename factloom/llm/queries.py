"""Predefined queries on a folder of corpus tables. Each applies one operator to a table and summarizes each row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    isnotnull,
    lit,
    octet_length,
    regexp_extract_all,
    sha1,
    sha2,
    size,
    substring_index,
    when,
)

from factloom.llm import byte_bpe, language_id, token_files, warc, warc_writer
from factloom.llm.corpus import (
    is_held_out,
    read_documents,
    read_table,
    get_tokenizer_path,
)
from factloom.llm.decontamination import find_leaks
from factloom.llm.jaccard_join import JaccardJoin
from factloom.llm.substring_dedup import find_repeats
from factloom.llm.toxicity import score_toxicity
from factloom.llm.toxicity_training import train_toxicity
from factloom.llm.words import WORD_PATTERN
from factloom.session import ensure_min_partitions
from factloom.storage.scratch import resolve_output_folder, create_work_folder


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components, linking pairs with Jaccard similarity >= 0.9 on 3-word shingles."""
    return JaccardJoin(words=3, threshold=0.9).components(
        read_documents(spark, data_dir)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-word passages duplicated from earlier documents, and hash the rest."""
    remaining = array_join(
        regexp_extract_all(coalesce("kept_text", lit("")), lit(WORD_PATTERN), 0), " "
    )
    repeats = find_repeats(
        read_documents(spark, data_dir).select("doc_id", "text"), window=13
    )
    return repeats.select(
        "doc_id", "n_words", "n_removed", sha2(remaining, 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination, returning the matched item and evidence, if any."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", isnotnull("leak").alias("contaminated"), "leak.*")


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and the digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.load(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return byte_bpe.encode(docs, vocabulary, and_decode=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as indexed WARC files under ``output``, then read them back and summarize each record."""
    archive_dir = f"{resolve_output_folder(spark, output)}/archives"
    staging = create_work_folder(spark, "monolithic")
    warc_writer.write_pages(
        ensure_min_partitions(read_table(spark, data_dir, "pages"), "page_id"),
        staging.path,
    )
    if (
        failure := warc.normalize(spark, staging.path, archive_dir)
        .filter("problem is not null")
        .first()
    ):
        raise warc.CorruptArchiveError(f"{failure.source}: {failure.problem}")
    staging.remove()

    headers = col("headers")
    is_response = headers["warc-type"] == "response"
    declared_bytes = col("http_headers")["content-length"].cast("long")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return warc.read_records(warc.read_index(spark, archive_dir)).select(
        warc_writer.extract_page_id(headers["warc-record-id"]).alias("page_id"),
        when(is_response, octet_length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        when(is_response, sha1("payload"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        warc_writer.extract_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language with a model trained on the documents that are not held out."""
    docs = read_documents(spark, data_dir)
    model = language_id.train_language_model(docs.filter(~is_held_out()))
    predictions = language_id.identify_languages(docs.select("doc_id", "text"), model)
    n_languages = size("languages").alias("n_languages")
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", n_languages
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a network trained on labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    model = train_toxicity(read_table(spark, data_dir, "documents"), labels)
    scored = score_toxicity(
        read_documents(spark, data_dir).select("doc_id", "text"), model
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token ids of all documents under ``output``, then read them back and summarize each document."""
    tokens_dir = f"{resolve_output_folder(spark, output)}/tokens"
    encoder = token_files.TextEncoder(
        get_tokenizer_path("word_bpe_49k.json", tokenizer_dir), by_word=True
    )
    token_files.write_tokens(
        read_table(spark, data_dir, "documents"), tokens_dir, encoder, end_id=2
    )
    tokens = token_files.read_tokens(spark, tokens_dir)
    return tokens.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )
