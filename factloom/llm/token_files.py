"""Tokenize a corpus into ordered shards of bit-plane files, and read them back.

A directory contains the shards, in ``bit_planes`` format, and a Parquet ``manifest`` that lists them. The manifest is
committed last and readers use only the shards it lists, so a failed task cannot corrupt the output.
"""

import json
import os
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import AddedToken, Tokenizer

from factloom.embedding.tasks import map_batches
from factloom.llm import bit_planes, ragged, task_files
from factloom.llm.batches import split_batches_by_size, to_bytes_list
from factloom.llm.corpus import deduplicate_by_key
from factloom.llm.piece_cache import TOKEN_TYPE, PieceCache, split_ids
from factloom.session import get_shuffle_partitions
from factloom.storage import files

_MANIFEST_SCHEMA = "file string, first_doc_id long, n_docs long, n_tokens long"
_WORDS_PER_CALL = 32
_TOKENS_PER_READ = 1 << 20


class TextEncoder:
    """Encodes whole texts with a tokenizer file from the ``tokenizers`` library, without adding special tokens.

    Use ``by_word`` for tokenizers that discard whitespace and never merge across it. Each distinct word is then
    encoded once and cached, which gives the same ids several times faster.
    """

    def __init__(self, path: str, by_word: bool = False):
        definition = json.loads(Path(path).read_text(encoding="utf-8"))
        self._definition = json.dumps(
            definition | {"truncation": None, "padding": None}
        )
        self._by_word = by_word

    def __getstate__(self) -> dict:
        return {"_definition": self._definition, "_by_word": self._by_word}

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each text, packed as bytes."""
        if self._by_word:
            return self._cache.encode(
                pc.ascii_split_whitespace(
                    pa.array(texts, pa.binary()).view(pa.string())
                )
            )
        return [np.array(self._ids(text), TOKEN_TYPE).tobytes() for text in texts]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, so the library's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        if self._by_word:
            # Words never contain a newline, so a newline token can delimit the words batched into one call.
            tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        return tokenizer

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._encode_words)

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )[0].ids

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        chunks = (
            b"\n".join(words[i : i + _WORDS_PER_CALL]) + b"\n"
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, chunks)), TOKEN_TYPE)
        return split_ids(ids, self._tokenizer.token_to_id("\n"))


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    encoder: TextEncoder,
    end_id: int,
    layout: bit_planes.Layout = bit_planes.Layout(),
    tokens_per_shard: int = 1 << 26,
) -> None:
    """Write each text's token ids, followed by ``end_id``, to a new ``output_dir`` in ascending ``doc_id`` order.

    Each task writes a ``doc_id`` range and starts a new shard after about ``tokens_per_shard`` tokens. A null or empty
    text yields only ``end_id``. Rows are deduplicated by id with ``deduplicate_by_key``, and other columns are ignored.
    """
    spark = docs.sparkSession
    output_dir, encoder_bc = task_files.resolve_output_dir(
        spark, output_dir
    ), spark.sparkContext.broadcast(encoder)
    eos_bytes = np.array([end_id], TOKEN_TYPE).tobytes()

    def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_iter = split_batches_by_size(batches, "text")
        for first_batch in batch_iter:
            first_id = first_batch["doc_id"][0].as_py()
            filename = f"from-{first_id:020d}.ids"
            with task_files.create_file(f"{output_dir}/{filename}") as sink:
                writer = bit_planes.Writer(sink, layout)
                for batch in chain([first_batch], batch_iter):
                    packed = encoder_bc.value.encode(to_bytes_list(batch["text"]))
                    counts = np.array(
                        [len(ids) // TOKEN_TYPE.itemsize + 1 for ids in packed]
                    )
                    ids = np.frombuffer(eos_bytes.join(packed) + eos_bytes, TOKEN_TYPE)
                    writer.add(batch["doc_id"].to_numpy(), counts, ids)
                    if writer.n_tokens >= tokens_per_shard:
                        break
                writer.finish()
            entry = {
                "file": filename,
                "first_doc_id": first_id,
                "n_docs": writer.n_docs,
                "n_tokens": writer.n_tokens,
            }
            yield pa.RecordBatch.from_pylist([entry])

    texts = deduplicate_by_key(
        docs.selectExpr("cast(doc_id as long) as doc_id", "text")
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_batches(sorted_texts, write_shards, _MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per shard, with ``start`` as the total number of tokens in the preceding shards."""
    shards = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
    return shards.withColumn(
        "start",
        F.sum("n_tokens").over(Window.orderBy("first_doc_id")) - col("n_tokens"),
    )


def _read_shard(path: str, shard_offset: int) -> Iterator[pa.RecordBatch]:
    with task_files.open_file(path) as source:
        reader = bit_planes.Reader(source)
        for first, count in zip(
            *ragged.find_runs(reader.offsets[:-1] // _TOKENS_PER_READ)
        ):
            offsets = reader.offsets[first : first + count + 1]
            doc_tokens = np.split(
                reader.read(offsets[0], offsets[-1]), offsets[1:-1] - offsets[0]
            )
            yield pa.record_batch(
                {
                    "doc_id": reader.doc_ids[first : first + count],
                    "start": shard_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": [ids.tobytes() for ids in doc_tokens],
                }
            )


def read_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, token_ids)`` per document, with token ids packed as little-endian uint32."""
    input_dir = files.qualify_path(spark, input_dir)

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(f"{input_dir}/{shard['file']}", shard["start"])

    shards = (
        read_manifest(spark, input_dir)
        .select("file", "start")
        .repartition(get_shuffle_partitions(spark))
    )
    return map_batches(
        shards, read_shards, "doc_id long, start long, n_tokens long, token_ids binary"
    )
