"""Command-line interface for corpus reports; see ``python -m cytoweave.llm --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from cytoweave.llm import queries
from cytoweave.queries.catalog import discover_queries
from cytoweave.session import get_job_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="cytoweave.llm", description="Run one report on a corpus."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="REPORT")
    for name, report in discover_queries([queries]).items():
        summary = inspect.getdoc(report).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name.replace("_", "-"), help=summary)
        subparser.add_argument("input", help="the corpus folder")
        subparser.add_argument("output", help="a new folder for the report's rows")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(get_job_session(args.command), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
