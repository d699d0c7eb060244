"""Command-line interface. Subcommands are generated from command and plan function signatures."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from shoptrail import commands
from shoptrail.plans.catalog import PLANS, get_public_functions
from shoptrail.runtime import build_session

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def span(text: str) -> timedelta:
    """Parse a duration such as ``10s``, ``30m``, ``2h`` or ``7d``."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a span such as 10s, 30m, 2h or 7d"
        )
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


_ARG_PARSERS = {
    timedelta: span,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for ``shoptrail COMMAND ...`` and ``shoptrail run PLAN DATA_DIR ...``."""
    parser = argparse.ArgumentParser(
        prog="shoptrail", description="Clickstream analytics on Spark"
    )
    parser.add_argument(
        "--log-level", default="ERROR", help="of Spark's own log [%(default)s]"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in get_public_functions(commands).values():
        _add_subcommand(subparsers, command)
    run_parser = subparsers.add_parser(
        "run", help="Run a ready-made plan on a data folder."
    )
    plan_subparsers = run_parser.add_subparsers(required=True, metavar="PLAN")
    for plan in PLANS.values():
        _add_subcommand(plan_subparsers, plan).add_argument(
            "--output", help="a new folder for the result as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command or plan, and print its result or write it as Parquet."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    function = args.pop("function")
    num_rows = args.pop("show")
    output_path = args.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    spark = build_session()
    spark.sparkContext.setLogLevel(args.pop("log_level"))
    try:
        result = function(spark, **args)
    except (FileNotFoundError, ValueError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    except KeyboardInterrupt:
        parser.exit(130, f"{parser.prog}: stopped\n")
    if output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(num_rows, truncate=False)
    elif isinstance(result, Mapping):
        for title, df in result.items():
            print(title)
            df.show(num_rows, truncate=False)


def _add_subcommand(
    subparsers: argparse.Action, function: Callable
) -> argparse.ArgumentParser:
    """Add a subcommand, mapping required parameters to positionals and the rest to options."""
    doc = inspect.getdoc(function)
    parser = subparsers.add_parser(
        function.__name__, help=doc.splitlines()[0], description=doc
    )
    parser.set_defaults(function=function)
    _, *params = inspect.signature(function).parameters.values()
    for param in params:
        param_type, *_ = get_args(param.annotation) or [param.annotation]
        converter = _ARG_PARSERS.get(param_type, param_type)
        if param.default is param.empty:
            parser.add_argument(param.name, type=converter)
        else:
            flag = "--" + param.name.replace("_", "-")
            parser.add_argument(
                flag, type=converter, default=param.default, help="[%(default)s]"
            )
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="[%(default)s]"
    )
    return parser
