"""Run a corpus operator on a data directory and write the result as a Parquet table."""

import argparse
import inspect
from collections.abc import Sequence

from halfstar.llm import queries
from halfstar.session import build_session
from halfstar.sources.scratch import scratch_scope
from halfstar.sources.tables import StoredTable


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="halfstar.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.set_defaults(query=query)
            subparser.add_argument(
                "data", metavar="DATA", help="a folder that holds documents.parquet"
            )
            subparser.add_argument("output", metavar="OUTPUT")
    args = parser.parse_args(argv)

    spark = build_session()
    with scratch_scope(spark):
        StoredTable(spark, args.output).replace(args.query(spark, args.data)).show()


if __name__ == "__main__":
    main()
