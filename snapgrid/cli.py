"""The command line: export a report, or list and run any of the jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException

from snapgrid.catalog import JOBS
from snapgrid.operators.periods import resolve_period
from snapgrid.reports.export import export_database, export_report
from snapgrid.session import build_session
from snapgrid.sinks.targets import CsvSheet, ParquetFolder, TextTable
from snapgrid.sources.tables import SNAPSHOT_TABLES, read_snapshots


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, exiting with status 2 on invalid arguments or missing input."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("snapgrid").setLevel(logging.INFO)
    parser = _parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except (ValueError, AnalysisException) as error:
        parser.error(str(error))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="snapgrid", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    data_help = "folder with listings.parquet and the others"

    export = subparsers.add_parser("export", help="export the report of a period")
    source = export.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help=data_help)
    source.add_argument("--database", help="SQLite file with the three snapshot tables")
    export.add_argument(
        "--names",
        nargs=3,
        default=[],
        help="its names for listings, valuations and ratings",
    )
    export.add_argument(
        "--period", required=True, help="20250825, 20250801-0831 or the like"
    )
    target = export.add_mutually_exclusive_group(required=True)
    target.add_argument(
        "--folder", dest="target", type=CsvSheet, help="CSV folder to replace"
    )
    target.add_argument(
        "--table", dest="target", type=TextTable, help="catalog table to replace"
    )
    export.set_defaults(command=_export)

    run = subparsers.add_parser("run", help="run a job and show or save its result")
    run.add_argument("--data", required=True, help=data_help)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="job option"
    )
    run.add_argument(
        "--save", type=ParquetFolder, help="Parquet folder to replace by the result"
    )
    run.set_defaults(command=_run)

    subparsers.add_parser("list", help="describe the jobs").set_defaults(command=_list)
    return parser


def _export(arguments: argparse.Namespace) -> None:
    period = resolve_period(arguments.period)
    spark = build_session()
    if arguments.database:
        table_names = {
            table.name: name for table, name in zip(SNAPSHOT_TABLES, arguments.names)
        }
        result = export_database(
            spark, arguments.database, period, arguments.target, table_names
        )
    else:
        result = export_report(
            read_snapshots(spark, arguments.data), period, arguments.target
        )
    print(
        f"{result.row_count} rows exported"
        if result.dates
        else "No listings; nothing was written"
    )


def _run(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    options = dict(_parse_option(job, assignment) for assignment in arguments.set)
    result_df = job(build_session(), arguments.data, **options)
    if arguments.save:
        print(f"{arguments.save.replace(result_df)} rows saved")
    else:
        result_df.show()


def _list(_arguments: argparse.Namespace) -> None:
    print("".join(map(_described, JOBS.values())), end="")


def _described(job: Callable) -> str:
    options = "".join(f" [{option}]" for option in _get_default_options(job))
    return f"{job.__name__}{options}\n    {inspect.getdoc(job).splitlines()[0]}\n"


def _get_default_options(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _parse_option(job: Callable, assignment: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE`` using the type of the option's default; lists are comma-separated."""
    name, _, value = assignment.partition("=")
    defaults = _get_default_options(job)
    if name not in defaults:
        raise ValueError(
            f"{job.__name__} has no option {name!r}; it takes {list(defaults)}"
        )
    if isinstance(defaults[name], tuple):
        return name, value.split(",")
    return name, int(value) if isinstance(defaults[name], int) else value
