"""CLI that runs a corpus operator on a directory of tables and writes the result."""

import argparse
from collections.abc import Sequence

from geomarts.llm import queries
from geomarts.reports import discover_queries
from geomarts.session import get_or_create_session
from geomarts.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="geomarts.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(metavar="name", required=True)
    for name, query in discover_queries(queries).items():
        command = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        command.add_argument("--data-dir", required=True)
        command.add_argument(
            "--output-path", required=True, help="a new folder, for Parquet"
        )
        command.set_defaults(query=query)

    args = parser.parse_args(argv)
    spark = get_or_create_session("geomarts.llm")
    with scratch_scope(spark):
        args.query(spark, args.data_dir).write.parquet(
            args.output_path, "errorifexists"
        )


if __name__ == "__main__":
    main()
