"""CLI entry point: ``python -m kerbline.llm QUERY FOLDER OUTPUT`` runs one corpus operator on a directory of tables."""

import argparse
import inspect
from collections.abc import Sequence

from kerbline.llm.queries import QUERIES
from kerbline.session import build_session
from kerbline.sources.filesystem import FileSystem


def main(argv: Sequence[str] | None = None) -> None:
    """Write a query's result as Parquet to ``OUTPUT/result``, and any archives or token files to ``OUTPUT/files``."""
    parser = argparse.ArgumentParser(
        prog="kerbline.llm", description="Prepare a text corpus for model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("folder", help="folder of Parquet tables")
        subparser.add_argument("output", help="new folder for the results")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    spark = build_session(f"kerbline {args.query.__name__}")
    FileSystem(spark).require_absent(args.output)
    query_kwargs = (
        {"output": f"{args.output}/files"}
        if "output" in inspect.signature(args.query).parameters
        else {}
    )
    args.query(spark, args.folder, **query_kwargs).write.parquet(
        f"{args.output}/result"
    )


if __name__ == "__main__":
    main()
