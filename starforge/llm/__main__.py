"""CLI for the corpus queries: ``python -m starforge.llm <query> --data <folder>``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starforge.catalog import get_module_queries
from starforge.cli import add_query_subcommands
from starforge.llm import queries
from starforge.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query. Cluster configuration comes from ``spark-submit``."""
    parser = argparse.ArgumentParser(
        prog="starforge.llm", description="Prepare a text corpus."
    )
    add_query_subcommands(parser, get_module_queries(queries))
    args = parser.parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)


if __name__ == "__main__":
    main()
