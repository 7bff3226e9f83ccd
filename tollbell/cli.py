"""Command-line interface: `python -m tollbell JOB DATA_DIR [options]`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from tollbell.plans.catalog import Job, get_jobs
from tollbell.session import build_session


def build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser("tollbell", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in offered.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        type_hints = typing.get_type_hints(job)
        for param in _get_keyword_params(job):
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=_get_arg_parser(type_hints[param.name]),
                default=param.default,
                help=f"default: {json.dumps(param.default, default=dict)}",
            )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job and save its result or print the first rows.

    `offered` maps names to the available jobs and defaults to the monitoring jobs.
    """
    offered = offered or get_jobs()
    args = build_parser(offered).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tollbell").setLevel(logging.INFO)
    job = offered[args.job]
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_keyword_params(job)
    }
    result_df = job(build_session(args.master), args.data_dir, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=False)


def _get_keyword_params(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _get_arg_parser(type_hint: object) -> Callable[[str], object]:
    """Return the argparse converter: the type itself for str, int and float, else `json.loads`."""
    for scalar_type in (str, int, float):
        if type_hint in (scalar_type, scalar_type | None):
            return scalar_type
    return json.loads
