"""Small test corpora and helpers. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factloom.llm.corpus import SCHEMAS
from tests.compare import collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "12 345 !?",
    "Ünï çödé ΣΊΣΥΦΟΣ 漢字かな 😀 é ́x İstanbul",
    "no break here\x1c\x85 nul\x00 nul",
    "it's  spaced   out\n\n\n we'll <|endoftext|> see ",
    "x" * 30_000,
    "again " * 5_000,
]


def random_words(seed, count, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def edited(words, num_edits, seed):
    """Return a copy of ``words`` with ``num_edits`` random positions replaced by seed-specific words."""
    words = list(words)
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return words


def documents(spark, texts):
    """Build a ``doc_id, text`` DataFrame with three partitions from texts or ``(doc_id, text)`` tuples."""
    rows = [
        entry if isinstance(entry, tuple) else (doc_id, entry)
        for doc_id, entry in enumerate(texts)
    ]
    columns = {"doc_id": pa.array([row[0] for row in rows], pa.int64())}
    columns["text"] = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table(columns)).repartition(3, "doc_id")


def with_conflicting_columns(df, *names):
    """Add constant columns with the given names, plus one whose dotted name looks like a nested field path."""
    return df.select("*", *(lit("mine").alias(name) for name in (*names, "odd.name")))


def by_id(df, *columns, key="doc_id"):
    rows = collect_rows(df.select(key, *columns))
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def write_tables(output_dir, **tables):
    """Write every corpus table as Parquet and return the directory. Tables without given rows are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
