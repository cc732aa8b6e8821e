"""Command-line interface."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from orderloom.plans.batch import create_views, read_tables, run_batch
from orderloom.registry import QUERIES, STREAMS
from orderloom.session import build_session
from orderloom.settings import HOME_RULES, Settings
from orderloom.sources.filesystem import exists
from orderloom.sources.sinks import FORMATS, write_table

log = logging.getLogger(__name__)

_SETTINGS = (
    "churn_window_days",
    "valid_statuses",
    "snapshot",
    "lifespan_years",
    "time_formats",
    "home_rule",
    "multiline_csv",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 for missing or invalid input."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    try:
        options.command(options)
    except (FileNotFoundError, ValueError) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _run_build(options: argparse.Namespace) -> None:
    """Build and write the five reporting tables."""
    result = run_batch(
        build_session(),
        options.data_dir,
        options.output_dir,
        Settings(**_get_setting_overrides(options)),
        options.format,
        dict(options.file),
    )
    result.manifest().show(truncate=False)


def _run_query(options: argparse.Namespace) -> None:
    """Run a named query on the raw exports."""
    query = QUERIES[options.name]
    overrides = _get_setting_overrides(options)
    optional_args = {
        "settings": overrides and Settings(**overrides),
        "output_dir": options.output_dir,
    }
    kwargs = {name: value for name, value in optional_args.items() if value}
    unsupported = sorted(kwargs.keys() - inspect.signature(query).parameters.keys())
    if unsupported:
        raise ValueError(f"{options.name} takes no {' and no '.join(unsupported)}")
    _output_result(query(build_session(), options.data_dir, **kwargs), options)


def _run_sql(options: argparse.Namespace) -> None:
    """Run Spark SQL on the five reporting tables written by the build command."""
    spark = build_session()
    create_views(read_tables(spark, options.output_dir, options.format))
    _output_result(spark.sql(options.statement), options)


def _run_follow(options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table until stopped."""
    settings = Settings(**_get_setting_overrides(options))
    job = STREAMS[options.name](
        build_session(), options.data_dir, settings, options.output_dir
    )
    job.start(processingTime=options.every).awaitTermination()


def _list_queries(_: argparse.Namespace) -> None:
    """List the available queries."""
    for name, query in QUERIES.items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _get_setting_overrides(options: argparse.Namespace) -> dict:
    return {
        name: value
        for name in _SETTINGS
        if (value := getattr(options, name)) is not None
    }


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if not options.save:
        df.show(options.show, truncate=False)
    elif exists(df.sparkSession, options.save):
        raise ValueError(f"{options.save} exists already")
    else:
        write_table(df, options.save, options.format)


def _parse_comma_separated(text: str) -> tuple[str, ...]:
    return tuple(text.split(","))


def _build_parser() -> argparse.ArgumentParser:
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--data-dir", required=True, help="folder of the raw exports"
    )
    input_parser.add_argument("--churn-window-days", type=int, metavar="DAYS")
    input_parser.add_argument(
        "--valid-statuses", type=_parse_comma_separated, metavar="A,B"
    )
    input_parser.add_argument("--snapshot", type=datetime.fromisoformat, metavar="TIME")
    input_parser.add_argument("--lifespan-years", type=float, metavar="YEARS")
    input_parser.add_argument(
        "--time-formats", type=_parse_comma_separated, metavar="A,B"
    )
    input_parser.add_argument("--home-rule", choices=HOME_RULES)
    input_parser.add_argument(
        "--multiline-csv",
        action=argparse.BooleanOptionalAction,
        help="whether fields may hold line breaks; if not, large files are read in parallel",
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output-dir", required=True, help="folder of the stored tables"
    )
    format_parser = argparse.ArgumentParser(add_help=False)
    format_parser.add_argument("--format", choices=FORMATS, default="csv")
    result_parser = argparse.ArgumentParser(add_help=False, parents=[format_parser])
    result_parser.add_argument(
        "--save", metavar="PATH", help="write the whole result to a new folder"
    )
    result_parser.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="rows to print"
    )

    parser = argparse.ArgumentParser(prog="orderloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    add_command(
        "build", _run_build, input_parser, output_parser, format_parser
    ).add_argument(
        "--file",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "FILE"),
        help="an export whose file is not named after its table",
    )
    query_parser = add_command("query", _run_query, input_parser, result_parser)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument(
        "--output-dir", help="folder for the tables or model that the query keeps"
    )
    add_command("sql", _run_sql, output_parser, result_parser).add_argument("statement")
    follow_parser = add_command("follow", _run_follow, input_parser, output_parser)
    follow_parser.add_argument("name", choices=STREAMS)
    follow_parser.add_argument(
        "--every", default="1 minute", help="time between micro-batches"
    )
    add_command("list", _list_queries)
    return parser
