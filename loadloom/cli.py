"""Run any job from the command line: ``loadloom <job> <data folder> [options]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from loadloom import plans, streaming
from loadloom.plans.inputs import Scope

Jobs = dict[str, Callable[..., DataFrame]]

_JOB_PARAMETERS = ["spark", "data_dir"]
# Job parameters exposed as CLI options, mapped to (type, help text).
_OPTIONS = {
    "output_dir": (
        str,
        "where the job stores its tables; give the same folder again to resume",
    ),
    "experiment": (
        str,
        "the name under which the run is logged (default: %(default)s)",
    ),
    "candidates": (int, "settings to try per series (default: %(default)s)"),
    "folds": (
        int,
        "time-ordered folds to score each setting on (default: %(default)s)",
    ),
    "batches": (int, "batches to cut the new rows into (default: %(default)s)"),
    "weeks": (int, "weekly retrainings to replay (default: %(default)s)"),
}


def get_module_jobs(module: ModuleType) -> Jobs:
    """Return the public functions defined in a module whose first parameters are ``spark`` and ``data_dir``."""
    functions = inspect.getmembers(module, inspect.isfunction)
    public = {
        name: func
        for name, func in functions
        if func.__module__ == module.__name__ and not name.startswith("_")
    }
    return {
        name: func
        for name, func in public.items()
        if list(inspect.signature(func).parameters)[:2] == _JOB_PARAMETERS
    }


def find_jobs() -> Jobs:
    """Discover all load and weather jobs in the ``plans`` and ``streaming`` packages."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job (default: :func:`find_jobs`), using job docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="loadloom", description="Run one job over a data folder on Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in (jobs or find_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--result",
            help="a new folder to write the result to; without it, a preview is shown",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in _OPTIONS:
                option, (arg_type, help_text) = (
                    f"--{parameter.name.replace('_', '-')}",
                    _OPTIONS[parameter.name],
                )
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    option,
                    type=arg_type,
                    default=parameter.default,
                    required=required,
                    help=help_text,
                )
            elif parameter.name in ("scope", "preparation"):
                subparser.set_defaults(**{parameter.name: parameter.default})
                _add_scope_options(
                    subparser, getattr(parameter.default, "scope", parameter.default)
                )
    return parser


def _add_scope_options(parser: argparse.ArgumentParser, default_scope: Scope) -> None:
    def series(text: str) -> int | str:
        return text.upper() if text.isalpha() else int(text)

    parser.add_argument(
        "--series",
        nargs="+",
        type=series,
        help="zone ids, or countries of wide files (default: all)",
    )
    for name, bound in zip(("start", "end"), default_scope.period):
        help_text = f"the UTC time at which the readings used {name}, inclusive (default: {bound or 'no bound'})"
        parser.add_argument(
            f"--{name}", type=datetime.fromisoformat, default=bound, help=help_text
        )


def parse_arguments(argv: Sequence[str] | None, jobs: Jobs | None = None) -> dict:
    """Parse ``argv`` into a dict of the ``job``, the ``result`` path, and the job's keyword arguments."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    if "series" in arguments:
        series = arguments.pop("series")
        scope = Scope(
            series and tuple(series), (arguments.pop("start"), arguments.pop("end"))
        )
        if "scope" in arguments:
            arguments["scope"] = scope
        else:
            arguments["preparation"] = replace(arguments["preparation"], scope=scope)
    return arguments


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run one job in the SparkSession configured by ``spark-submit``, falling back to a local session."""
    arguments = parse_arguments(argv, jobs)
    job = arguments.pop("job")
    result_path = arguments.pop("result")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loadloom").setLevel(logging.INFO)

    result_df = job(
        SparkSession.builder.appName(f"loadloom {job.__name__}").getOrCreate(),
        **arguments,
    )
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()
