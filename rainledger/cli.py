"""Command-line interface. Each public function in the plan modules becomes a subcommand."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

import rainledger
from rainledger.errors import UsageError
from rainledger.filesystem import require_new_folder
from rainledger.plans import (
    climate,
    dashboard,
    extremes,
    loading,
    modelling,
    quality,
    reports,
    scenarios,
    streams,
    upkeep,
    warehouse,
)
from rainledger.session import build_session

PLAN_MODULES = (
    loading,
    reports,
    warehouse,
    dashboard,
    climate,
    extremes,
    quality,
    upkeep,
    modelling,
    scenarios,
    streams,
)


def commands(
    modules: Sequence[ModuleType] = PLAN_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name.replace("_", "-"): plan
        for module in modules
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(
    package: ModuleType = rainledger, modules: Sequence[ModuleType] = PLAN_MODULES
) -> argparse.ArgumentParser:
    """Build the parser. Required plan parameters are positional; the rest become options."""
    parser = argparse.ArgumentParser(
        package.__name__, description=package.__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for name, plan in commands(modules).items():
        description = inspect.getdoc(plan)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(plan=plan)
        _, *parameters = inspect.signature(plan).parameters.values()
        for parameter in parameters:
            arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
            if parameter.default is inspect.Parameter.empty:
                subparser.add_argument(parameter.name, type=arg_type)
            else:
                option = f"--{parameter.name.replace('_', '-')}"
                help_text = (
                    None if parameter.default is None else "default: %(default)s"
                )
                subparser.add_argument(
                    option, type=arg_type, default=parameter.default, help=help_text
                )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="also write the result as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="N", type=int, default=20, help="rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    parser = parser or build_parser()
    arguments = vars(parser.parse_args(argv))
    plan, save_path, show_rows = (
        arguments.pop(name) for name in ("plan", "save", "show")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("rainledger").setLevel(logging.INFO)

    spark = build_session()
    try:
        if save_path:
            require_new_folder(spark, save_path)
        result = plan(spark, **arguments)
    except (FileExistsError, FileNotFoundError, UsageError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
    except AnalysisException as analysis_exc:
        if not (analysis_exc.getCondition() or "").startswith("PATH_"):
            raise
        parser.exit(1, f"{parser.prog}: {analysis_exc}\n")
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    if show_rows:
        result.show(show_rows, truncate=False)
