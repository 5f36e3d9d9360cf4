"""End-to-end CLI tests that chain commands as a user would, from synthetic dump files to a hit rate."""

import bz2
import re
import shutil

import numpy as np
import pytest

from factloom.cli import main
from factloom.embedding.checkpoints import Checkpoint, ModelStore
from factloom.embedding.models import built_in_model
from factloom.embedding.parameters import Parameters
from factloom.embedding.training import Settings
from tests.compare import read_vector_parts

PEOPLE = range(30)
RESIDENCE_FACTS = [(f"person{n}", "lives_in", f"town{n % 3}") for n in PEOPLE]
FACTS = RESIDENCE_FACTS + [
    (town, "hosts", person) for person, _, town in RESIDENCE_FACTS
]


def read_part_lines(directory):
    """Return the sorted lines of all part files under ``directory``."""
    parts = {part: part.read_bytes() for part in directory.rglob("part-*")}
    contents = [
        bz2.decompress(content) if part.suffix == ".bz2" else content
        for part, content in parts.items()
    ]
    return sorted(
        line for content in contents for line in content.decode().splitlines()
    )


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command in the test session and returns the printed table rows."""

    def run_command(*args):
        main([str(arg) for arg in args])
        table_lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in line.split("|")[1:-1]] for line in table_lines[1:]
        ]

    return run_command


@pytest.fixture
def dump(tmp_path):
    lines = [f"<{s}> <{p}> <{o}> ." for s, p, o in FACTS]
    (tmp_path / "dump" / "en").mkdir(parents=True)
    (tmp_path / "dump/en/homes_en.ttl").write_text(
        "\n".join([*lines[:30], "<cut> <off"])
    )
    (tmp_path / "dump/en/towns_en.ttl.bz2").write_bytes(
        bz2.compress("\n".join(lines[30:]).encode())
    )
    return [
        tmp_path / "dump",
        "--languages",
        "en",
        "de",
        "--datasets",
        "homes",
        "towns",
    ]


@pytest.mark.usefixtures("dump")
def test_filter_and_index_corpus(run, tmp_path):
    run(
        "filter-corpus",
        tmp_path / "dump/*/*.ttl*",
        "--namespace",
        "lives_",
        "--output",
        tmp_path / "corpus",
    )
    assert len(read_part_lines(tmp_path / "corpus")) == 31
    run("index-corpus", tmp_path / "corpus", "--output", tmp_path / "index")
    assert read_part_lines(tmp_path / "index/relation2id") == ["hosts\t0"]


@pytest.mark.usefixtures("dump")
def test_rank(run, tmp_path):
    top_rows = run(
        "rank", tmp_path / "dump/en/homes_en.ttl", "--output", tmp_path / "out"
    )
    assert [row[3] for row in top_rows[:3]] == ["town0", "town1", "town2"]
    with pytest.raises(SystemExit):
        run(
            "rank",
            tmp_path / "dump/en/homes_en.ttl",
            "--output",
            tmp_path / "other",
            "--damping=0.5",
        )


def add_id_gaps(training_dir):
    """Copy a training set to its parent directory, mapping each id n to 3n + 2, and return that directory."""
    for name, id_pattern in (
        ("entity2id.txt", r"\d+$"),
        ("relation2id.txt", r"\d+$"),
        ("triple2id.txt", r"\d+"),
    ):
        header, *lines = (training_dir / name).read_text().splitlines()
        remapped_lines = [
            re.sub(id_pattern, lambda match: str(3 * int(match[0]) + 2), line)
            for line in lines
        ]
        (training_dir.parent / name).write_text("\n".join([header, *remapped_lines]))
    return training_dir.parent


@pytest.mark.parametrize("gaps", [False, True])
def test_pipeline_from_dump_to_hit_rate(run, dump, tmp_path, gaps):
    training_dir, model_dir, test_file = (
        tmp_path / "files/lang=en",
        tmp_path / "trained",
        tmp_path / "test.txt",
    )
    run("training-files", *dump, "--output", training_dir.parent)
    assert [
        row[-1]
        for row in run("validate", training_dir, "--output", tmp_path / "offenders")
    ] == ["true"] * 3
    training_dir = add_id_gaps(training_dir) if gaps else training_dir
    for extra_args in ([], ["--further"]):
        run(
            "train",
            training_dir,
            "--dimension",
            6,
            "--batches",
            3,
            "--rate",
            0.01,
            *extra_args,
            "--output",
            model_dir,
        )
    entity_vectors = read_vector_parts(model_dir / "vectors-6/ent_embeddings.txt")
    assert entity_vectors.shape == (33, 6)

    test_file.write_text("".join(f"{s}\t{o}\t{p}\n" for s, p, o in FACTS) + "no tabs\n")
    inputs = [
        test_file,
        "--dictionaries",
        training_dir,
        "--checkpoints",
        model_dir / "model",
    ]
    metrics_from_names = run("evaluate", *inputs, "--output", tmp_path / "named")
    run(
        "encode-tests",
        test_file,
        "--dictionaries",
        training_dir,
        "--output",
        tmp_path / "ids",
    )
    shutil.copy(tmp_path / "ids/test2id.txt", model_dir / "vectors-6")
    (metrics_from_ids,) = run(
        "evaluate-files",
        model_dir / "vectors-6",
        "--dimension",
        6,
        "--output",
        tmp_path / "by_id",
    )
    _, count, skipped, hits, hit_rate = metrics_from_ids
    entities = sorted({name for s, _, o in FACTS for name in (s, o)})
    head_tail_diffs = np.array(
        [
            entity_vectors[entities.index(s)] - entity_vectors[entities.index(o)]
            for s, _, o in FACTS
        ]
    )
    predictions = (
        np.abs(
            head_tail_diffs[:, None]
            + read_vector_parts(model_dir / "vectors-6/rel_embeddings.txt")
        )
        .sum(2)
        .argmin(1)
    )
    assert (count, skipped, int(hits)) == (
        "60",
        "0",
        (predictions == [p == "lives_in" for _, p, _ in FACTS]).sum(),
    )
    assert sorted(metrics_from_names) == [
        [policy, "60", "1", hits, hit_rate] for policy in ("drop", "zero")
    ]


def test_evaluate_reads_model_config_from_checkpoint(run, spark, tmp_path):
    model = built_in_model("hyperplane", "l2", dimension=3)
    # Relation 2 scores best only if both the projection and the squared norm are applied.
    entities_df = spark.createDataFrame(
        [(0, [0.0, 0.0, 9.0]), (1, [0.0, 0.0, 0.0])], ["id", "entity"]
    )
    translations = [[0.0, 0.0, -9.0], [3.0, 0.0, 0.0], [2.0, 2.0, 0.0]]
    rows = [
        (relation_id, translation, [0.0, 0.0, 1.0])
        for relation_id, translation in enumerate(translations)
    ]
    relations_df = spark.createDataFrame(rows, ["id", "relation", "normal"])
    params = Parameters(
        model.parameters, {"entity": entities_df, "relation": relations_df}
    )
    ModelStore(spark, str(tmp_path / "model")).save(
        Checkpoint(params, recipe=Settings(model).recipe())
    )
    for name, text in {
        "entity2id.txt": "a 0\nb 1",
        "relation2id.txt": "near 2",
        "test.txt": "a\tb\tnear",
    }.items():
        (tmp_path / name).write_text(text)
    inputs = [
        tmp_path / "test.txt",
        "--dictionaries",
        tmp_path,
        "--checkpoints",
        tmp_path / "model",
    ]
    assert [
        row[-1] for row in run("evaluate", *inputs, "--output", tmp_path / "out")
    ] == ["100.0"] * 2
    with pytest.raises(ValueError, match="norm l2, not l1"):
        run("evaluate", *inputs, "--norm", "l1", "--output", tmp_path / "other")


def test_embed(run, dump, tmp_path):
    options = [
        "--dimension",
        4,
        "--batches",
        2,
        "--epochs",
        1,
        "--layout",
        "file",
        "--output",
        tmp_path / "out",
    ]
    run("embed", *dump, *options)
    assert np.loadtxt(
        tmp_path / "out/result/vectors/lang=en/rel_embeddings.txt"
    ).shape == (2, 4)
    with pytest.raises(ValueError, match="seed 0, not 1"):
        run("embed", *dump, *options, "--seed", 1)


def test_error_lists_missing_files(run, tmp_path):
    (tmp_path / "test2id.txt").write_text("0\t1\t0\n")
    with pytest.raises(
        FileNotFoundError, match="ent_embeddings.txt.*rel_embeddings.txt"
    ):
        run("evaluate-files", tmp_path, "--output", tmp_path / "out")
    with pytest.raises(FileNotFoundError, match="entity2id.txt"):
        run(
            "encode-tests",
            tmp_path / "test2id.txt",
            "--dictionaries",
            tmp_path,
            "--output",
            tmp_path / "out",
        )


def test_unknown_names_encode_as_zero_unless_strict(run, tmp_path):
    (tmp_path / "entity2id.txt").write_text("2\nperson0\t0\ntown0\t1\n")
    (tmp_path / "relation2id.txt").write_text("hosts\t4\n")
    (tmp_path / "test.txt").write_text("town0\tperson0\thosts\nnobody\ttown0\thosts")
    inputs = [tmp_path / "test.txt", "--dictionaries", tmp_path]
    run("encode-tests", *inputs, "--output", tmp_path / "out")
    assert (tmp_path / "out/test2id.txt").read_text() == "1\t0\t4\n0\t1\t4\n"
    with pytest.raises(LookupError, match="line 2"):
        run("encode-tests", *inputs, "--strict", "--output", tmp_path / "strict")


def test_query(run, spark, odd_dir, tmp_path):
    run(
        "query",
        "training_data.relation_statistics",
        odd_dir,
        "--output",
        tmp_path / "out",
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6
    with pytest.raises(SystemExit):
        run("query", "store.no_such_query", odd_dir, "--output", tmp_path / "other")
