"""Run one job: ``python -m assayer JOB LOCATION... [--set NAME=VALUE] [--result PATH]``."""

import argparse
import ast
import dataclasses
import inspect
import logging
from collections.abc import Sequence
from typing import Any

from assayer.jobs import JOBS, WORKLOADS, Job
from assayer.session import build_session


def _usage(job: Job) -> str:
    """Format a job's help entry from its name, location arguments and docstring summary."""
    _, *parameters = inspect.signature(job).parameters.values()
    locations = [
        p.name.upper() if p.default is p.empty else f"[{p.name.upper()}]"
        for p in parameters
        if p.kind is not p.KEYWORD_ONLY
    ]
    return f"  {job.__name__} {' '.join(locations)}\n      {inspect.getdoc(job).splitlines()[0]}"


def _build_parser() -> argparse.ArgumentParser:
    sections = [
        f"{name}:\n" + "\n".join(map(_usage, jobs)) for name, jobs in WORKLOADS.items()
    ]
    parser = argparse.ArgumentParser(
        prog="assayer",
        description="Run one of the jobs listed below.",
        epilog="\n\n".join(sections),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("locations", nargs="+", metavar="LOCATION")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a keyword setting of the job; the value is a Python literal or plain text",
    )
    parser.add_argument(
        "--result", help="write the result to this new folder instead of showing it"
    )
    parser.add_argument(
        "--master", help="a Spark master, if not started through spark-submit"
    )
    return parser


def _parse_settings(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``NAME=VALUE`` pairs; a dict for a dataclass setting overrides only the given fields."""
    parameters = inspect.signature(job).parameters
    settings = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in parameters:
            raise TypeError(f"{job.__name__} has no setting {name!r}")
        try:
            value = ast.literal_eval(raw_value)
        except (ValueError, SyntaxError):
            value = raw_value
        default = parameters[name].default
        is_dataclass = dataclasses.is_dataclass(default)
        settings[name] = (
            dataclasses.replace(default, **value) if is_dataclass else value
        )
    return settings


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    try:
        settings = _parse_settings(job, args.set)
        inspect.signature(job).bind(None, *args.locations, **settings)
    except TypeError as exc:
        parser.error(str(exc))

    logging.basicConfig(format="%(message)s")
    logging.getLogger("assayer").setLevel(logging.INFO)
    result_df = job(build_session(args.master), *args.locations, **settings)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
