import bz2
import random

import numpy as np
import pytest
from factloom.plans import exchange
from factloom.sources import bundles
from factloom.sources.tables import read_table
from factloom.sources.text import Layout, read_in_order, write_in_order
from tests.brute_force import read_saved_arrays
from tests.compare import collect_rows

pytestmark = pytest.mark.usefixtures("several_partitions")


@pytest.mark.parametrize("layout", Layout)
def test_preserves_line_order_across_part_files_and_splits(
    spark, tmp_path, set_conf, layout
):
    set_conf("spark.sql.files.maxPartitionBytes", "1500")
    lines = [
        (folder, "x.txt", n, f"é{n}" * (n % 4))
        for folder in ("a b+c", "d")
        for n in range(1, 900)
    ]
    rows = [(f"{folder}/{name}", 10 * n, line) for folder, name, n, line in lines]
    random.Random(0).shuffle(rows)
    lines_df = spark.createDataFrame(
        rows, "file_name string, line_no long, line string"
    )
    write_in_order(lines_df, str(tmp_path), layout=layout)
    assert (
        sorted(
            collect_rows(read_in_order(spark, f"{tmp_path}/*", ["x.txt", "absent.txt"]))
        )
        == lines
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["a b+c", "d"]
    if layout == Layout.FILE:
        assert (tmp_path / "d" / "x.txt").read_text("utf-8").splitlines() == [
            row[3] for row in lines if row[0] == "d"
        ]


@pytest.fixture
def file_system_that_concatenates(spark):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    settings = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    for key, value in settings.items():
        hadoop_conf.set(key, value)
    yield
    for key in settings:
        hadoop_conf.unset(key)


@pytest.mark.usefixtures("file_system_that_concatenates")
def test_merges_part_files_when_file_system_supports_concat(spark, tmp_path):
    lines_df = spark.range(300).selectExpr(
        "'x.txt' AS file_name", "id AS line_no", "string(id) AS line"
    )
    write_in_order(lines_df, str(tmp_path))
    assert (tmp_path / "x.txt").read_text().split() == [str(n) for n in range(300)]


@pytest.mark.parametrize("count", [0, 1, 400_000])
@pytest.mark.parametrize("layout", Layout)
def test_writes_requested_layout_regardless_of_row_count(
    spark, tmp_path, layout, count
):
    lines_df = spark.range(count).selectExpr(
        "'x.txt' AS file_name", "id AS line_no", "string(id) AS line"
    )
    write_in_order(lines_df, str(tmp_path), layout=layout, expected=["x.txt"])
    assert (tmp_path / "x.txt").is_file() == (layout == Layout.FILE)
    parts = (
        [tmp_path / "x.txt"]
        if layout == Layout.FILE
        else sorted((tmp_path / "x.txt").glob("part-*"))
    )
    assert "".join(part.read_text() for part in parts).split() == [
        str(n) for n in range(count)
    ]


def test_does_not_overwrite_existing_file(spark, tmp_path):
    (tmp_path / "x.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_in_order(
            spark.sql("SELECT 'x.txt' AS file_name, 1 AS line_no, 'other' AS line"),
            str(tmp_path),
        )
    assert (tmp_path / "x.txt").read_text() == "mine"


def test_reads_training_files_with_and_without_headers(spark, tmp_path):
    # Synthetic files with one deliberately malformed line.
    (tmp_path / "entity2id.txt").write_text("a\t0\n b   1 \nbroken line here\nc\t1\n")
    (tmp_path / "triple2id.txt").write_text("1\n0 7 1\n1\t7\t0")
    with pytest.raises(FileNotFoundError, match="relation2id.txt"):
        bundles.read_training_files(spark, str(tmp_path))
    (tmp_path / "relation2id.txt").write_text("1\np\t7\n")
    training_set = bundles.read_training_files(
        spark, str(tmp_path), str(tmp_path / "rejects"), order="hrt"
    )
    assert sorted(collect_rows(training_set.valid())) == [(0, 7, 1), (1, 7, 0)]
    assert sorted(collect_rows(training_set.dictionaries.entities)) == [
        (0, "a"),
        (1, "c"),
    ]
    rejects_df = spark.read.parquet(str(tmp_path / "rejects"))
    assert collect_rows(rejects_df.select("file_name", "line_no")) == [
        ("entity2id.txt", 3)
    ]


def test_exported_vectors_round_trip_exactly(spark, odd_dir, tmp_path):
    saved_arrays = read_saved_arrays(odd_dir, "translation")
    rows = sorted(
        collect_rows(exchange.export_vector_files(spark, odd_dir, str(tmp_path)))
    )
    for kind, file_name in bundles.VECTOR_FILES.items():
        ids = sorted(key for param, key in saved_arrays if param == kind)
        file_rows = [row[1:] for row in rows if row[0] == file_name]
        assert [row[:2] for row in file_rows] == list(enumerate(ids, 1))
        assert [row[2] for row in file_rows] == (
            tmp_path / file_name
        ).read_text().splitlines()
        assert [row[3] for row in file_rows] == np.loadtxt(
            tmp_path / file_name, np.float32
        ).tolist()
        assert np.array_equal(
            [row[3] for row in file_rows], [saved_arrays[kind, key] for key in ids]
        )
    assert spark.read.parquet(str(tmp_path / "unusable")).count() == 8
