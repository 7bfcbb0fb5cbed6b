"""Run one of the corpus reports over a data folder and write it as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from courtstar.catalogue import get_module_queries
from courtstar.llm import queries
from courtstar.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    reports = get_module_queries(queries)
    parser = argparse.ArgumentParser(
        prog="python -m courtstar.llm", description=__doc__
    )
    parser.add_argument("report", choices=reports)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the report")
    args = parser.parse_args(argv)
    reports[args.report](get_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
