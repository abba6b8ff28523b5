"""Command-line interface: `python -m shelfloom <job> --data-dir ... [--out-dir ...]`.

Each job function is exposed as a subcommand, with its parameters as options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from shelfloom.plans.audit import jobs as audit
from shelfloom.plans.audit import report
from shelfloom.plans.encodings import jobs as encodings
from shelfloom.plans.features import jobs as features
from shelfloom.plans.ingest import jobs as ingest
from shelfloom.plans.maintenance import catalog, neighbors, ratings
from shelfloom.plans.models import catalog as catalog_model
from shelfloom.plans.models import jobs as models
from shelfloom.plans.models import reviews as review_model
from shelfloom.plans.network import jobs as network
from shelfloom.plans.profiles import jobs as profiles
from shelfloom.plans.tasks import jobs as tasks
from shelfloom.plans.tasks import suite
from shelfloom.plans.titles import jobs as titles
from shelfloom.session import build_session
from shelfloom.streaming import (
    product_ratings,
    rating_scoring,
    review_audit,
    review_ingest,
    review_quality,
)

Jobs = dict[str, Callable[..., DataFrame]]

_MODULES = (
    *(ingest, audit, report, profiles, features, network, titles, encodings),
    *(models, catalog_model, review_model, tasks, suite, catalog, ratings, neighbors),
    *(review_ingest, product_ratings, review_audit, review_quality, rating_scoring),
)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    takes_session = next(iter(signature.parameters), None) == "spark"
    is_public = not function.__name__.startswith("_")
    return is_public and takes_session and signature.return_annotation is DataFrame


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the job functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


JOBS = discover_jobs(*_MODULES)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type = parameter.annotation
    if parameter.default is inspect.Parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if param_type is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    elif get_origin(param_type) is Sequence:
        parser.add_argument(flag, nargs="+", type=get_args(param_type)[0], **kwargs)
    else:
        parser.add_argument(
            flag, type=int if param_type in (int, int | None) else str, **kwargs
        )


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="shelfloom", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-as", help="write the result to this new Parquet table"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run a job and either save its result or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    save_as = options.pop("save_as")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfloom").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if save_as:
        result.write.parquet(save_as)
    else:
        result.show(truncate=60)
