"""Command-line interface. Run ``python -m viewmart --help`` to list the commands."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from viewmart.cli.arguments import build_parser
from viewmart.cli.settings import Settings


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster settings come from ``spark-submit`` or Spark's defaults."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("viewmart").setLevel(logging.INFO)
    args.command(Settings(SparkSession.builder.appName("viewmart").getOrCreate(), args))
