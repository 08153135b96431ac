"""The command line: ``python -m hazardlake JOB --source-dir DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame

from hazardlake import jobs, streaming
from hazardlake.errors import JobError
from hazardlake.runs import RunRange
from hazardlake.session import build_session
from hazardlake.storage.warehouse import DATABASE_CONF_KEY
from hazardlake.streaming.runner import Pace

log = logging.getLogger("hazardlake")

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (jobs, streaming)
    for name in package.__all__
}


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


_DATE_OPTION = {"type": date.fromisoformat, "metavar": "DAY"}
_DATETIME_OPTION = {"type": datetime.fromisoformat, "metavar": "TIME"}
_RANGE_OPTION = {"type": int, "nargs": 2, "metavar": ("FIRST", "LAST")}

# One option per job parameter. Each job exposes only the options in its signature.
OPTIONS: dict[str, dict[str, Any]] = {
    "source_dir": {"help": "the folder of the input tables"},
    "landing_dir": {
        "help": "the landing zone: one file per response, and their manifests"
    },
    "inbox_dir": {
        "help": "the folder of input tables that gets the responses taken in"
    },
    "warehouse_dir": {
        "help": "the folder of the tables that jobs keep (default: a new one)"
    },
    "since": {**_DATETIME_OPTION, "help": "the first run to take"},
    "until": {**_DATETIME_OPTION, "help": "the last run to take"},
    "run_at": {**_DATETIME_OPTION, "help": "the time of this run"},
    "run_day": {**_DATE_OPTION, "help": "the day of this run"},
    "run_days": {**_DATE_OPTION, "nargs": "+", "help": "the days to run for"},
    "first_day": {
        **_DATE_OPTION,
        "help": "the first day to predict; earlier days are learnt from",
    },
    "month": {**_DATE_OPTION, "help": "any day of the one month to export"},
    "years": {**_RANGE_OPTION, "help": "the whole years to load"},
    "cells": {**_RANGE_OPTION, "help": "the table cells to add up, counted from 1"},
    "groups": {"type": int, "help": "the number of groups"},
    "sheet_csv": {"help": "a CSV export of the province sheets"},
    "existing_csv": {"help": "CSV files that a new archive starts with"},
    "encoding": {"help": "the encoding of those files"},
    "files_per_batch": {
        "type": int,
        "help": "the most files to read in one micro-batch",
    },
    "interval": {
        "type": _parse_seconds,
        "help": "keep running; look for files every so many seconds",
    },
}
# Dataclass parameters that expand to one option per field.
COMPOSITE_OPTIONS = {"runs": RunRange, "pace": Pace}


def _option_names(parameter: str) -> list[str]:
    if parameter in COMPOSITE_OPTIONS:
        return [field.name for field in fields(COMPOSITE_OPTIONS[parameter])]
    return [parameter]


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="hazardlake", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--output-dir", help="write the result to this new Parquet folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            for option in _option_names(parameter.name):
                flag = f"--{option.replace('_', '-')}"
                subparser.add_argument(flag, required=required, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job, show or write its result, and return the exit code."""
    args = vars(build_parser().parse_args(argv))
    job = JOBS[args.pop("job")]
    output_dir = args.pop("output_dir", None)
    for parameter, option_cls in COMPOSITE_OPTIONS.items():
        if parameter in inspect.signature(job).parameters:
            kwargs = {
                name: args.pop(name)
                for name in _option_names(parameter)
                if name in args
            }
            args[parameter] = option_cls(**kwargs)

    logging.basicConfig(format="%(asctime)s %(levelname)s - %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session().newSession()
    # Temporary views do not outlive the process, so use catalog views for a persistent warehouse.
    if "warehouse_dir" in args and spark.conf.get(DATABASE_CONF_KEY, None) is None:
        spark.conf.set(DATABASE_CONF_KEY, spark.catalog.currentDatabase())
    try:
        result = job(spark, **args)
    except JobError as error:
        log.error("%s", error)
        return 1
    if output_dir is None:
        result.show()
    else:
        result.write.parquet(output_dir)
    return 0
