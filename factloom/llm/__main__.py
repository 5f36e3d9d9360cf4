"""``python -m factloom.llm QUERY FOLDER --output PATH`` runs a built-in query and writes its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from factloom.llm import queries
from factloom.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and write its result to ``OUTPUT/result``. Any additional files are written under ``OUTPUT``."""
    parser = argparse.ArgumentParser(
        prog="python -m factloom.llm", description="Text operators on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(
        queries, lambda member: inspect.getmodule(member) is queries
    ):
        subparser = subparsers.add_parser(
            name, help=query.__doc__.replace("%", "%%"), description=query.__doc__
        )
        subparser.add_argument("folder", help="folder with the corpus tables")
        subparser.add_argument("--output", required=True, help="folder for the results")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    options = (
        {"output": args.output}
        if "output" in inspect.signature(args.query).parameters
        else {}
    )
    args.query(start_session(), args.folder, **options).write.parquet(
        f"{args.output}/result"
    )


if __name__ == "__main__":
    main()
