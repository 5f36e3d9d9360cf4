"""A streaming job interrupted between any two commits must produce the same tables as an uninterrupted run."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from factloom.embedding.descent import Batches
from factloom.operators.sampling import PairSampler
from factloom.sources.tables import read_table, read_training_set
from factloom.streaming.dumps import EncodeDump
from tests import brute_force
from tests.compare import collect_rows
from tests.test_descent import get_shuffle_write_bytes


def test_every_row_with_a_possible_negative_is_batched_exactly_once(spark, odd_dir):
    training_set = read_training_set(spark, odd_dir)
    triples = brute_force.read_valid_rows(odd_dir)
    batches = Batches.dealt(
        PairSampler.over(training_set.valid(), training_set.dictionaries.entity_ids, 0),
        "test",
        3,
    )
    entities = brute_force.read_dictionary_ids(odd_dir)[0]
    known_triples = set(triples)
    expected = [
        (h, r, t)
        for h, r, t in triples
        if any({(e, r, t), (h, r, e)} - known_triples for e in entities)
    ]
    assert sorted(collect_rows(batches.pairs.select("h", "r", "t"))) == sorted(expected)
    assert known_triples.isdisjoint(collect_rows(batches.pairs.select("nh", "r", "nt")))


def test_batch_shuffles_names_once_and_small_batch_avoids_dictionary_shuffle(
    spark, tmp_path, set_conf
):
    job = EncodeDump(spark, str(tmp_path))
    name_bytes = 4000 * 128

    def measure_shuffle_bytes(batch_id, start, end):
        lines_df = spark.range(start, end).selectExpr(
            "id AS line_id",
            "'en' AS lang",
            "'d' AS dataset",
            "'<' || sha2(string(id), 512) || '> <p> _:o .' AS line",
        )
        bytes_before = get_shuffle_write_bytes(spark)
        job.process(lines_df, batch_id)
        return get_shuffle_write_bytes(spark) - bytes_before

    set_conf("spark.sql.autoBroadcastJoinThreshold", "50k")
    measure_shuffle_bytes(0, 0, 4000)
    initial_entries = set(collect_rows(job.dictionary.read()))
    # Three tables are shuffled: the batch's names, the dictionary, and the entries used to encode the links.
    assert measure_shuffle_bytes(1, 10, 4010) < 3.3 * name_bytes
    assert measure_shuffle_bytes(2, 4000, 4020) < 0.2 * name_bytes
    assert initial_entries <= set(collect_rows(job.dictionary.read()))
    assert sorted(
        collect_rows(job.dictionary.read().filter("kind = 'entity'").select("id"))
    ) == [(n,) for n in range(4020)]
