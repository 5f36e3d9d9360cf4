"""The command line: ``python -m factloom COMMAND``, or the same file under ``spark-submit``."""

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from factloom.embedding.checkpoints import ModelStore
from factloom.embedding.models import BUILT_IN, DIMENSION, NORMS
from factloom.embedding.scoring import Scorer
from factloom.embedding.training import MAX_EPOCHS, LossTarget, Settings
from factloom.jobs import corpus, embed, encoding, evaluation, ranking, training
from factloom.operators import pagerank
from factloom.operators.terms import Term
from factloom.session import start_session
from factloom.sources import bundle_checks, bundles, dumps, tables
from factloom.sources.text import Layout, read_in_order
from factloom.storage import files

Arguments = argparse.Namespace

_MAX_DISPLAY_ROWS = 50
_SETTING_OPTIONS = {
    "model": {"choices": list(BUILT_IN)},
    "norm": {"choices": list(NORMS)},
    "dimension": {"type": int},
    "margin": {"type": float},
    "batches": {"type": int, "help": "steps per epoch"},
    "epochs": {"type": int},
    "rate": {"type": float},
    "seed": {"type": int},
}


def _build_settings(args: Arguments, defaults: Settings) -> Settings:
    chosen = {
        name: getattr(args, name)
        for name in _SETTING_OPTIONS
        if getattr(args, name) is not None
    }
    if args.target_loss is not None:
        chosen["target"] = replace(
            defaults.target or LossTarget(args.target_loss), mean=args.target_loss
        )
        chosen.setdefault("epochs", MAX_EPOCHS)
    return defaults.changed(**chosen)


def _read_test_lines(spark: SparkSession, path: str) -> DataFrame:
    files.require_paths(spark, path)
    folder, _, name = path.rpartition("/")
    return read_in_order(spark, folder or ".", [name]).selectExpr(
        "line_no AS line_id", "line"
    )


def _encode(spark: SparkSession, args: Arguments) -> None:
    """Turn dump files into dictionaries per language and id triples per dataset."""
    encoding.encode_editions(
        spark, args.languages, args.datasets, args.source, args.output, args.strict
    )


def _training_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Turn dump files into the three counted training files of each language."""
    lines = dumps.read_editions(spark, args.source, args.languages, args.datasets)
    return encoding.make_training_files(lines, args.output, args.layout)


def _embed(spark: SparkSession, args: Arguments) -> None:
    """Turn dump files into vectors, with one model per language."""
    settings = _build_settings(args, embed.DEFAULT_SETTINGS)
    embed.embed_editions(
        spark,
        args.languages,
        args.datasets,
        args.source,
        args.output,
        settings,
        args.layout,
    )


def _filter_corpus(spark: SparkSession, args: Arguments) -> None:
    """Join files into one compressed corpus without the lines that mention a namespace."""
    corpus.filter_files(spark, args.files, args.namespace, args.output)


def _index_corpus(spark: SparkSession, args: Arguments) -> None:
    """Build one entity and one relation dictionary from a corpus."""
    corpus.index_corpus(dumps.read_lines(spark, args.files), args.output)


def _rank(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute the PageRank of every term of an N-Triples file and show the highest."""
    ranks = ranking.rank_file(spark, args.file, args.output, args.tolerance)
    return pagerank.get_top_ranked(ranks, Term._fields, _MAX_DISPLAY_ROWS)


def _validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check the training files in a folder, or in all folders that match a pattern."""
    return bundle_checks.validate(
        bundles.read_bundles(spark, args.folder, bundles.TRAINING_FILES), args.output
    )


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train a model, save it, and export its vectors as text."""
    if args.tables:
        training_set = tables.read_training_set(spark, args.folder)
    else:
        training_set = bundles.read_training_files(
            spark, args.folder, f"{args.output}/unreadable", args.order
        )
    run = training.train_further if args.further else training.train
    run(
        training_set, args.output, _build_settings(args, Settings()), export=args.layout
    )


def _encode_tests(spark: SparkSession, args: Arguments) -> None:
    """Translate a test file from names to ids."""
    dictionaries = bundles.read_dictionary_files(spark, args.dictionaries)
    evaluation.make_test_file(
        _read_test_lines(spark, args.file),
        dictionaries,
        args.output,
        args.strict,
        args.layout,
    )


def _evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the hit rate of a saved model on a test file of names."""
    named = {key: getattr(args, key) for key in ("model", "norm") if getattr(args, key)}
    saved = ModelStore(spark, args.checkpoints).restore().following(named)
    scorer = Scorer(saved.parameters, {"saved": saved.model()})
    dictionaries = bundles.read_dictionary_files(spark, args.dictionaries)
    return evaluation.evaluate_named(
        _read_test_lines(spark, args.file), dictionaries, scorer, args.output, args.k
    )


def _evaluate_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the hit rate of exported vector files on the id test file beside them."""
    return evaluation.evaluate_folder(
        spark, args.folder, args.output, args.k, args.dimension
    )


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a query of factloom.plans on a folder of tables and write its result as Parquet."""
    args.name(spark, args.folder).write.parquet(args.output)


def _find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"factloom.plans.{module}"), function)
    except (ImportError, AttributeError):
        raise argparse.ArgumentTypeError(f"no such query: {name}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="factloom", description="Knowledge graph jobs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *groups: dict[str, dict]) -> None:
        name = run.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, allow_abbrev=False
        )
        options.set_defaults(run=run)
        options.add_argument("--output", required=True, help="folder for the results")
        for group in groups:
            for flag, details in group.items():
                options.add_argument(flag, **details)

    def switch(flag: str, purpose: str) -> dict[str, dict]:
        return {flag: {"action": "store_true", "help": purpose}}

    def layout(default: Layout) -> dict[str, dict]:
        purpose = f"write each text file whole, or as a folder of ordered parts; default: {default}"
        return {
            "--layout": {
                "type": Layout,
                "choices": list(Layout),
                "default": default,
                "help": purpose,
            }
        }

    editions = {
        "source": {"help": "folder with LANG/DATASET_LANG.ttl[.bz2] files"},
        "--languages": {"nargs": "+", "required": True},
        "--datasets": {"nargs": "+", "required": True},
    }
    settings = {f"--{name}": details for name, details in _SETTING_OPTIONS.items()}
    settings["--target-loss"] = {
        "type": float,
        "help": "stop once the mean loss is below this, or fail",
    }
    corpus_files = {
        "files": {"nargs": "+", "help": "files, folders or patterns; plain or bzip2"}
    }
    named_tests = {
        "file": {"help": "lines of head TAB tail TAB relation"},
        "--dictionaries": {
            "required": True,
            "help": "folder with entity2id.txt and relation2id.txt",
        },
    }
    saved_model = {
        "--checkpoints": {
            "required": True,
            "help": "the model folder of a training run",
        },
        "--model": {
            "choices": list(BUILT_IN),
            "help": "only for a checkpoint that does not name its model",
        },
        "--norm": {"choices": list(NORMS), "help": "likewise"},
    }
    folder = {"folder": {}}
    cutoff = {
        "--k": {"type": int, "default": 1, "help": "the worst rank that is a hit"}
    }

    command(_encode, editions, switch("--strict", "fail on a malformed line"))
    command(_training_files, editions, layout(Layout.FILE))
    command(_embed, editions, settings, layout(Layout.PARTS))
    command(_filter_corpus, corpus_files, {"--namespace": {"required": True}})
    command(_index_corpus, corpus_files)
    command(
        _rank,
        {"file": {}, "--tolerance": {"type": float, "default": pagerank.TOLERANCE}},
    )
    command(_validate, folder)
    command(
        _train,
        folder,
        settings,
        layout(Layout.PARTS),
        {
            "--order": {
                "choices": ["htr", "hrt"],
                "default": "htr",
                "help": "field order of triple2id.txt",
            }
        },
        switch("--tables", "the folder holds Parquet tables, not the three text files"),
        switch("--further", "add epochs to the model already in the output folder"),
    )
    command(
        _encode_tests,
        named_tests,
        layout(Layout.FILE),
        switch("--strict", "fail on an unknown name"),
    )
    command(_evaluate, named_tests, saved_model, cutoff)
    command(
        _evaluate_files,
        folder,
        cutoff,
        {"--dimension": {"type": int, "default": DIMENSION}},
    )
    command(
        _query,
        {"name": {"type": _find_query, "help": "such as store.release_diff"}},
        folder,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Unknown options are rejected before Spark starts."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("factloom").setLevel(logging.INFO)
    report = args.run(start_session(), args)
    if report is not None:
        report.show(_MAX_DISPLAY_ROWS, truncate=100)
