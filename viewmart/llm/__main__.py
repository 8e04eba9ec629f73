"""Command-line interface for the corpus jobs: ``python -m viewmart.llm JOB DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from viewmart.llm import jobs

JOBS = (
    jobs.html_extraction,
    jobs.quality_rules,
    jobs.personal_data,
    jobs.line_dedup,
    jobs.suffix_array_dedup,
    jobs.jaccard_join,
    jobs.decontamination,
    jobs.token_counts,
    jobs.best_fit_packing,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Option names match the job's parameter names."""
    parser = argparse.ArgumentParser(
        "python -m viewmart.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "data_dir", help="folder with documents, pages and benchmark tables"
        )
        subparser.add_argument("output", help="new folder for the result, as Parquet")
        subparser.set_defaults(job=job)
    subparsers.choices["token_counts"].add_argument(
        "--cache-dir", help="folder that keeps the counts between runs"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result. Fail if the output directory already exists."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    spark = SparkSession.builder.appName("viewmart").getOrCreate()
    job(spark, **options).write.parquet(output)


if __name__ == "__main__":
    main()
