"""CLI subcommand and argument definitions."""

import datetime
import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable

from viewmart.analytics.reports import TODAY
from viewmart.analytics.star_reports import REPORT_NAMES
from viewmart.cli import commands, streams
from viewmart.plans.catalog import discover_jobs
from viewmart.streaming.runner import DEFAULT_TRIGGER_SECONDS


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The parsed ``command`` attribute is a handler that takes ``Settings``."""
    parser = ArgumentParser(
        prog="viewmart", description="Clickstream analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *arg_groups: Callable, **kwargs
    ) -> ArgumentParser:
        summary = _get_docstring_summary(handler)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, **kwargs
        )
        subparser.set_defaults(command=handler)
        for add_arg_group in arg_groups:
            add_arg_group(subparser)
        return subparser

    add_command(
        "stream-load",
        commands.stream_load,
        _add_topic_args,
        _warehouse,
        _add_countries_arg,
        _add_agent_args,
    )

    backfill_parser = add_command(
        "backfill", commands.backfill, _warehouse, _add_countries_arg, _add_agent_args
    )
    input_group = backfill_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--events", metavar="PATH", help="decoded events in Parquet"
    )
    input_group.add_argument(
        "--messages", metavar="PATH", help="raw messages in Parquet"
    )
    backfill_parser.add_argument(
        "--name", help="a name is loaded only once (default: the input's path)"
    )

    publish_parser = add_command("publish", commands.publish, _warehouse)
    publish_parser.add_argument(
        "--output", required=True, help="new folder for the six reports"
    )
    _add_report_args(publish_parser, needs_product=True)

    report_parser = add_command(
        "report", commands.report, _warehouse, _add_report_args, _add_output_args
    )
    report_parser.add_argument("report", choices=REPORT_NAMES)

    stream_parser = add_command(
        "stream", commands.stream, _add_topic_args, _add_agent_args
    )
    stream_parser.add_argument("job", choices=streams.JOBS)
    stream_parser.add_argument(
        "--target", required=True, help="folder for the job's tables"
    )
    stream_parser.add_argument(
        "--max-wait", help="how long cart-pairs waits, such as '7 days'"
    )
    _add_countries_arg(stream_parser, required=False)

    show_parser = add_command("show", commands.show, _add_output_args)
    show_parser.add_argument("job", choices=streams.JOBS)
    show_parser.add_argument(
        "--target", required=True, help="folder of the job's tables"
    )

    add_command("audit", commands.audit, _warehouse, _add_output_args).add_argument(
        "check", choices=commands.AUDITS
    )
    add_command("compact", commands.compact, _add_warehouse_args)
    add_command("merge-referrers", commands.merge_referrers, _add_warehouse_args)
    reload_parser = add_command(
        "reload",
        commands.reload,
        _add_warehouse_args,
        _add_countries_arg,
        _add_agent_args,
    )
    reload_parser.add_argument(
        "--mends", required=True, metavar="PATH", help="new payloads in Parquet"
    )
    rebuild_parser = add_command(
        "rebuild",
        commands.rebuild,
        _add_warehouse_args,
        _add_countries_arg,
        _add_agent_args,
        _add_output_args,
    )
    rebuild_parser.add_argument(
        "--events", required=True, metavar="PATH", help="archived events"
    )
    add_command("expire", commands.expire, _add_warehouse_args).add_argument(
        "--before",
        required=True,
        type=datetime.date.fromisoformat,
        help="first day to keep in full",
    )
    add_command(
        "import", commands.import_export, _add_warehouse_args, _add_data_folder_arg
    )
    export_parser = add_command("export", commands.export, _add_data_folder_arg)
    export_parser.add_argument(
        "--database", required=True, metavar="FILE", help="JDBC settings"
    )

    jobs = discover_jobs()
    epilog = "jobs:\n" + "\n".join(
        f"  {name:32}{_get_docstring_summary(job)}" for name, job in jobs.items()
    )
    help_options = {"epilog": epilog, "formatter_class": RawDescriptionHelpFormatter}
    run_parser = add_command(
        "run", commands.run, _add_data_folder_arg, _add_output_args, **help_options
    )
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as day=2024-03-14",
    )
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_topic_args(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="FILE", help="options of Spark's Kafka source"
    )
    source_group.add_argument(
        "--folder", metavar="PATH", help="folder that message files arrive in"
    )
    parser.add_argument(
        "--checkpoint", required=True, help="where progress is recorded"
    )
    parser.add_argument(
        "--trigger-seconds",
        type=float,
        default=DEFAULT_TRIGGER_SECONDS,
        help="time between batches (default: %(default)s)",
    )
    parser.add_argument(
        "--drain", action="store_true", help="stop when no message is left"
    )
    parser.add_argument(
        "--share-target",
        action="store_true",
        help="add to a target that another stream has loaded with other messages",
    )


def _add_report_args(parser: ArgumentParser, needs_product: bool = False) -> None:
    parser.add_argument(
        "--product", required=needs_product, help="product for the hourly report"
    )
    parser.add_argument("--day", default=TODAY, help="YYYY-MM-DD (default: today)")
    parser.add_argument("--country", help="country for the store list (default: all)")


def _warehouse(parser: ArgumentParser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--warehouse", metavar="PATH", help="folder of a Parquet warehouse"
    )
    backend_group.add_argument(
        "--database", metavar="FILE", help="JDBC settings of a relational one"
    )


def _add_warehouse_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder of a Parquet warehouse"
    )


def _add_countries_arg(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--countries", required=required, help="country list, CSV or Parquet"
    )


def _add_agent_args(parser: ArgumentParser) -> None:
    agent_group = parser.add_mutually_exclusive_group()
    agent_group.add_argument(
        "--agent-rules", metavar="PATH", help="token rules, CSV or Parquet"
    )
    agent_group.add_argument(
        "--agent-catalog",
        metavar="FILE",
        help="a regexes.yaml (default: the built-in catalogue)",
    )


def _add_data_folder_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per table"
    )


def _add_output_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new Parquet folder (default: print the first rows)"
    )
