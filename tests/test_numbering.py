import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from factloom.operators.dictionaries import build_new_entries
from factloom.operators.numbering import (
    number_rows_with_duplicates,
    number_rows,
    range_partition_and_sort,
)
from tests.compare import collect_rows

pytestmark = pytest.mark.usefixtures("several_partitions")


def test_groups_are_numbered_across_partition_boundaries(spark):
    rows = [("hot", n) for n in range(500)] + [(f"g{n % 40}", n) for n in range(200)]
    random.Random(0).shuffle(rows)
    numbered_df = number_rows(
        spark.createDataFrame(rows, "g string, n int"), "nth", ["n"], ["g"], size="size"
    )
    groups = {g: sorted(n for key, n in rows if key == g) for g, _ in rows}
    assert sorted(collect_rows(numbered_df)) == sorted(
        (g, n, groups[g].index(n), len(groups[g])) for g, n in rows
    )


def test_skewed_group_is_spread_across_partitions(spark):
    partitioned_df = range_partition_and_sort(
        spark.range(3000).withColumn("g", lit("hot")), ["g", "id"]
    )
    assert max(Counter(collect_rows(partitioned_df.select("_range"))).values()) < 1500


def test_duplicate_rows_get_consecutive_numbers(spark):
    values = [5] * 300 + list(range(10))
    numbered_df = number_rows_with_duplicates(
        spark.createDataFrame([(v,) for v in values], "v int"), "nth", ["v"]
    )
    assert sorted(collect_rows(numbered_df.select("nth", "v"))) == list(
        enumerate(sorted(values))
    )


def test_empty_table(spark):
    assert number_rows(spark.range(0), "nth", ["id"]).isEmpty()


def test_new_entries_get_ids_after_max_id_in_code_point_order(spark):
    existing_df = spark.createDataFrame(
        [("entity", "b", 7)], "kind string, name string, id long"
    )
    names = [
        ("entity", "\U0001f600"),
        ("entity", "\uff21"),
        ("entity", "b"),
        ("entity", "B"),
        ("relation", "b"),
    ]
    new_entries_df = build_new_entries(
        spark.createDataFrame(names, "kind string, name string"), existing_df, by=()
    )
    expected = [
        ("entity", "B", 8),
        ("entity", "\uff21", 9),
        ("entity", "\U0001f600", 10),
        ("relation", "b", 0),
    ]
    assert sorted(collect_rows(new_entries_df)) == expected
