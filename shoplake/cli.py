"""Command-line interface: ``python -m shoplake <job> --data-dir ...``. Options are derived from job parameters."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from typing import Any

from shoplake import plans, streaming
from shoplake.models.price import PriceLimits
from shoplake.session import build_session
from shoplake.streaming.runner import Pace

PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}

# Supported types for NAME:TYPE=VALUE arguments.
VALUE_TYPES = {
    "string": str,
    "int": int,
    "double": float,
    "decimal": Decimal,
    "boolean": {"true": True, "false": False}.__getitem__,
    "date": date.fromisoformat,
    "timestamp": datetime.fromisoformat,
}


def discover_jobs() -> dict[str, Callable]:
    """Return all jobs in ``plans`` and ``streaming``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs |= get_module_jobs(importlib.import_module(module.name))
    return jobs


def get_module_jobs(module: types.ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``module`` that take a ``spark`` parameter."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if "spark" in inspect.signature(function).parameters
    }


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run a job from ``offered`` (default: all discovered jobs) and show its first rows. Exit on failure."""
    options = vars(_build_parser(offered or discover_jobs()).parse_args(argv))
    job, cores, n_rows, result_dir = (
        options.pop(name) for name in ("job", "cores", "show", "result_dir")
    )
    if "max_files" in options:
        options["pace"] = Pace(options.pop("max_files"), options.pop("interval"))
    options = {
        name: dict(value) if isinstance(value, list) else value
        for name, value in options.items()
    }
    if "limits" in options:
        options["limits"] = PriceLimits(**options["limits"] or {})

    logging.basicConfig()
    logging.getLogger("shoplake").setLevel(logging.INFO)
    spark = build_session(cores)
    result = job(spark, **options)
    if result_dir:
        result.write.parquet(result_dir)
        result = spark.read.parquet(result_dir)
    result.show(n_rows)


def _build_parser(offered: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shoplake",
        fromfile_prefix_chars="@",
        epilog="@FILE reads further arguments, such as passwords, from a file.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    now = datetime.now().replace(microsecond=0)
    for name, job in offered.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            time_default = {"run_time": now, "report_date": now.date()}.get(
                parameter.name
            )
            _add_option(
                subparser,
                parameter.replace(default=time_default) if time_default else parameter,
            )
        subparser.add_argument(
            "--result-dir", help="also write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows of the result to print"
        )
        subparser.add_argument(
            "--cores", type=int, help="run on this many local threads"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type = parameter.annotation
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    if param_type is Pace:
        parser.add_argument("--max-files", type=int, help="files per micro-batch")
        parser.add_argument(
            "--interval", help="keep running, and look for new files this often"
        )
    elif param_type is PriceLimits or typing.get_origin(param_type) is Mapping:
        parser.add_argument(
            flag, type=_named_value, nargs="+", metavar="NAME[:TYPE]=VALUE"
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=PARSERS[param_type], required=True)
    else:
        parser.add_argument(
            flag,
            type=PARSERS[param_type],
            default=parameter.default,
            help="default: %(default)s",
        )


def _named_value(text: str) -> tuple[str, Any]:
    try:
        key, value = text.split("=", 1)
        name, _, type_name = key.partition(":")
        return name, VALUE_TYPES[type_name or "string"](value)
    except (ArithmeticError, KeyError, ValueError):
        raise argparse.ArgumentTypeError(
            f"expected NAME[:TYPE]=VALUE; types: {', '.join(VALUE_TYPES)}"
        ) from None
