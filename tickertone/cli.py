"""Command-line interface that exposes each plan as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from tickertone.plans import (
    checks,
    history,
    language,
    learning,
    loading,
    markets,
    monitoring,
    network,
    reports,
    searches,
    steps,
    streams,
)
from tickertone.session import build_session
from tickertone.settings import SettingError

Plan = Callable[..., DataFrame]

PLAN_MODULES = (
    monitoring,
    history,
    loading,
    checks,
    searches,
    language,
    reports,
    markets,
    network,
    learning,
    streams,
    steps,
)

_ARG_PARSERS = {int: int, datetime: datetime.fromisoformat}

# These options are required because their defaults in the plans are only examples.
_REQUIRED_OPTIONS = ("ticker", "since")


def discover_plans(module: ModuleType) -> dict[str, Plan]:
    """Find the public functions defined in a module that are annotated to return a DataFrame."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per plan."""
    parser = argparse.ArgumentParser(
        prog="tickertone", description="Forum sentiment about stocks, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="plan")
    for module in PLAN_MODULES:
        for name, plan in discover_plans(module).items():
            subparser = subparsers.add_parser(
                name, help=plan.__doc__.splitlines()[0], description=plan.__doc__
            )
            subparser.set_defaults(plan=plan)
            subparser.add_argument("data_dir", help="the folder of input tables")
            subparser.add_argument(
                "--output",
                help="a new folder for the result as Parquet; else its first rows are shown",
            )
            _add_plan_arguments(subparser, plan)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected plan."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    plan = options.pop("plan")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickertone").setLevel(logging.INFO)
    try:
        result_df = plan(build_session(), **options)
    except SettingError as error:
        parser.error(str(error))
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


def _add_plan_arguments(subparser: argparse.ArgumentParser, plan: Plan) -> None:
    for name, param in list(inspect.signature(plan).parameters.items())[2:]:
        option = f"--{name.replace('_', '-')}"
        if param.annotation is bool:
            subparser.add_argument(option, action="store_true")
        elif name == "run_time":
            subparser.add_argument(
                option,
                type=datetime.fromisoformat,
                default=datetime.now(UTC),
                help="default: now",
            )
        elif name in _REQUIRED_OPTIONS:
            subparser.add_argument(
                option, type=_ARG_PARSERS.get(param.annotation, str), required=True
            )
        else:
            arg_type = _ARG_PARSERS.get(param.annotation, str)
            subparser.add_argument(
                option,
                type=arg_type,
                default=param.default,
                help="default: %(default)s",
            )
