"""Command-line interface: one subcommand per job, with its keyword-only arguments as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from cropledger.cleaning import jobs as cleaning
from cropledger.errors import InputError
from cropledger.evaluation import jobs as evaluation
from cropledger.evaluation.exports import export_csv
from cropledger.features import jobs as features
from cropledger.history import jobs as history
from cropledger.marketplace import jobs as marketplace
from cropledger.models import jobs as models
from cropledger.plans import jobs as plans
from cropledger.profiling import jobs as profiling
from cropledger.session import get_session
from cropledger.sources.store import Store
from cropledger.streaming import jobs as streaming

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    cleaning,
    profiling,
    features,
    history,
    models,
    evaluation,
    marketplace,
    plans,
    streaming,
)


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the public functions in ``modules`` whose first parameter is ``spark``, by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(job).parameters)) == "spark"
    }


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="cropledger", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, source_param, *other_params = inspect.signature(job).parameters.values()
        subparser.add_argument(
            "source", metavar=source_param.name.upper(), help="where the input is"
        )
        subparser.add_argument(
            "--out", help="the folder to write to; without it nothing is kept"
        )
        subparser.add_argument(
            "--csv", action="store_true", help="also write the result as CSV"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        for param in other_params:
            if param.kind is inspect.Parameter.KEYWORD_ONLY:
                _add_option(subparser, param)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> int:
    """Run the job specified on the command line and return the exit status."""
    jobs = discover_jobs(modules)
    options = vars(build_parser(jobs).parse_args(argv))
    as_csv = options.pop("csv")
    name, source, out_dir, show_rows = (
        options.pop(key) for key in ("job", "source", "out", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cropledger").setLevel(logging.INFO)
    job = jobs[name]
    spark = get_session(f"cropledger {name}")
    try:
        if as_csv and not out_dir:
            raise InputError("--csv needs --out")
        if "out_dir" in inspect.signature(job).parameters:
            result_df = job(spark, source, out_dir, **options)
        else:
            result_df = job(spark, source, **options)
            if out_dir:
                result_df = Store(spark, out_dir).replace(name, result_df)
        if as_csv:
            export_csv({name: result_df}, Store(spark, out_dir))
    except InputError as error:
        print(f"cropledger {name}: {error}", file=sys.stderr)
        return 1
    if show_rows:
        result_df.show(show_rows, truncate=40)
    return 0


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = "--" + param.name.replace("_", "-")
    default = param.default
    if default is False:
        parser.add_argument(flag, action="store_true")
    elif default is None:
        parser.add_argument(flag)
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )
