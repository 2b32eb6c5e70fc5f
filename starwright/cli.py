"""Command-line interface: one subcommand per job, with the job's parameters as options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from starwright import audits, jobs, models, reports, streaming
from starwright.plans.rules import LoadRules
from starwright.session import build_session

COMMANDS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (jobs, streaming, audits, reports, models)
    for name in package.__all__
}

_OPTION_KWARGS_BY_TYPE = {
    "str": dict(type=str),
    "int": dict(type=int),
    "bool": dict(action=argparse.BooleanOptionalAction),
    "date": dict(type=date.fromisoformat),
    "datetime": dict(type=datetime.fromisoformat),
    "tuple[str, ...]": dict(
        type=lambda value: tuple(value.split(",")), metavar="A,B,..."
    ),
}


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_name: str, default: object
) -> None:
    if (
        name == "today"
    ):  # jobs never read the system clock, so the CLI supplies the date
        default = date.today()
    if default is inspect.Parameter.empty:
        kwargs = dict(required=True)
    else:
        kwargs = dict(default=default, help="default: %(default)s")
    flag = "--" + name.replace("_", "-")
    parser.add_argument(
        flag, **_OPTION_KWARGS_BY_TYPE[type_name.removesuffix(" | None")], **kwargs
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="starwright", description="Run one warehouse job."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="JOB", required=True)
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="a store's root, or a folder of <table>.parquet"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; default: show its start"
        )
        subparser.add_argument(
            "--log-file", help="file to append the log to; default: stderr"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name == "rules":
                for rule in dataclasses.fields(LoadRules):
                    _add_option(subparser, rule.name, rule.type, rule.default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected by ``argv``. Exceptions propagate, giving a non-zero exit status."""
    options = vars(build_parser().parse_args(argv))
    job = COMMANDS[options.pop("command")]
    output = options.pop("output")
    logging.basicConfig(
        filename=options.pop("log_file"),
        format="%(asctime)s %(levelname)s %(name)s: %(message)s",
    )
    logging.getLogger("starwright").setLevel(logging.INFO)
    if "rules" in inspect.signature(job).parameters:
        rule_kwargs = {
            rule.name: options.pop(rule.name) for rule in dataclasses.fields(LoadRules)
        }
        options["rules"] = LoadRules(**rule_kwargs)

    result = job(build_session(f"starwright {job.__name__}"), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show()
