"""Table schemas and readers for a text corpus, and transformations shared by several operators."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
)

from factloom.session import apply_defaults, ensure_min_partitions
from factloom.storage.scratch import materialize

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
MAX_BROADCAST_ROWS = 1_000_000
_BYTES_PER_WORD = 6


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/name.parquet`` with its declared schema."""
    return (
        apply_defaults(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return ensure_min_partitions(read_table(spark, data_dir, "documents"), "doc_id")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set excluded from classifier training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def estimate_word_count(docs: DataFrame) -> float:
    """Estimate the total word count. The estimate is only used to size tasks and does not affect results."""
    return (docs.agg(F.sum(octet_length("text"))).first()[0] or 0) / _BYTES_PER_WORD


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows.

    This triggers a count. ``df`` should be materialized and have only a few fixed-width columns.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``order_col`` and dropping rows with a null key.

    Only the keys and the rows with a duplicate key are shuffled.
    """
    rows = rows.filter(col(key).isNotNull())
    dup_keys = rows.groupBy(key).count().filter("count > 1").select(key)
    if not dup_keys.count():
        return rows
    dup_keys = broadcast_if_small(materialize(dup_keys))
    sort_key = struct(order_col, to_json(struct("*")))
    duplicates = rows.select(
        key, struct("*").alias("row"), sort_key.alias("order")
    ).join(dup_keys, key, "semi")
    deduplicated = (
        duplicates.groupBy(key).agg(max_by("row", "order").alias("row")).select("row.*")
    )
    return rows.join(dup_keys, rows[key] == dup_keys[key], "anti").union(deduplicated)


def apply_with_passthrough_columns(
    docs: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step``, which may filter rows or modify ``text``, preserving the columns of ``docs`` and their order.

    The step receives ``doc_id``, ``text`` and a struct of the remaining columns, which avoids name collisions with any
    columns it adds.
    """
    step_cols = ("doc_id", "text")
    aliases = [
        name if name in step_cols else f"_{index}"
        for index, name in enumerate(docs.columns)
    ]
    passthrough = struct(
        lit(True).alias("_"), *(alias for alias in aliases if alias not in step_cols)
    )
    result = step(docs.toDF(*aliases).select(*step_cols, passthrough.alias("others")))
    return result.select(*step_cols, "others.*").select(aliases).toDF(*docs.columns)
