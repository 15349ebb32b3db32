"""Command-line interface with one subcommand per job and options derived from the job's signature."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_type_hints

from caretrail.functions.dates import Periods
from caretrail.registry import JOBS
from caretrail.session import get_spark_session
from caretrail.sources.versions import publish_table


def month(text: str) -> date:
    """Parse a ``YYYY-MM`` string into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


def periods(text: str) -> Periods:
    """Parse period names and their exclusive end dates, e.g. ``q1=2017-05-01,q2=2017-08-01``."""
    return {
        name: date.fromisoformat(end)
        for name, end in (period.split("=") for period in text.split(","))
    }


_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
    Sequence[int] | None: {"nargs": "+", "type": int},
    Sequence[date]: {"nargs": "+", "type": month, "metavar": "YYYY-MM"},
    Periods: {"type": periods, "metavar": "NAME=END,..."},
}


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, program: str = "caretrail"
) -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run one job and show the start of its result."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print (default: 20)"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "caretrail",
) -> None:
    """Run the job named on the command line."""
    options = vars(build_parser(jobs, program).parse_args(argv))
    job_name = options.pop("job")
    rows_to_show = options.pop("show")
    spark = get_spark_session(
        settings=dict(setting.split("=", 1) for setting in options.pop("conf"))
    )
    table_dir = options.pop("table_dir", None)

    result_df = jobs[job_name](spark, **options)
    if table_dir:
        result_df = publish_table(result_df, table_dir, job_name)
    if rows_to_show:
        result_df.show(rows_to_show, truncate=40)


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    type_hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        required = parameter.default is parameter.empty
        kwargs = _ARGPARSE_KWARGS_BY_TYPE[type_hints[name]]
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            required=required,
            default=argparse.SUPPRESS,
            **kwargs,
        )
    if "output_dir" not in type_hints:
        subparser.add_argument(
            "--output-dir",
            dest="table_dir",
            help="store the result there as a Parquet table",
        )
