"""Command-line interface: ``python -m casemill JOB --data-dir IN --out-dir OUT``.

A job's options are derived from its function signature. Each field of a settings dataclass becomes
a separate option.
"""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from casemill.plans import (
    coherence,
    collection,
    corpus,
    discovery,
    exchange,
    fitting,
    handoffs,
    imports,
    labelling,
    models,
    prediction,
    refresh,
    related,
    search,
    search_themes,
    terms,
    themes,
)
from casemill.runtime import build_session
from casemill.sources.outputs import OutputFolder
from casemill.streaming import collection as streaming_collection
from casemill.streaming import corpus as streaming_corpus
from casemill.streaming import topics as streaming_topics

JOB_MODULES = (
    imports,
    collection,
    corpus,
    refresh,
    exchange,
    search,
    terms,
    fitting,
    models,
    coherence,
    prediction,
    labelling,
    themes,
    related,
    discovery,
    handoffs,
    search_themes,
    streaming_collection,
    streaming_corpus,
    streaming_topics,
)


def find_jobs(modules: Sequence[ModuleType]) -> dict[str, Callable[..., DataFrame]]:
    """Return the functions marked as jobs in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and hasattr(member, "is_job")
    }


JOBS = find_jobs(JOB_MODULES)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one job, save its result in ``<out_dir>/results/<job>`` and show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("casemill").setLevel(logging.INFO)

    job = jobs[options["job"]]
    kwargs = {
        parameter.name: _resolve_argument(parameter, options)
        for parameter in _job_parameters(job)
    }
    spark = build_session()
    result_df = job(spark, **kwargs)
    if options["out_dir"]:
        result_df = OutputFolder(spark, options["out_dir"]).save(
            f"results/{job.__name__}", result_df
        )
    result_df.show(options["show"], truncate=60)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="casemill", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        parameters = {parameter.name: parameter for parameter in _job_parameters(job)}
        out_dir = parameters.pop("out_dir", None)
        for parameter in parameters.values():
            _add_option(
                subparser, parameter.name, parameter.annotation, parameter.default
            )
        subparser.add_argument(
            "--out-dir",
            required=out_dir is not None and out_dir.default is out_dir.empty,
            help="where to save; give the same folder again to resume",
        )
        subparser.add_argument(
            "--show", type=int, default=10, help="rows to print (default: 10)"
        )
    return parser


def _job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: type, default: object
) -> None:
    flag = "--" + name.replace("_", "-")
    if default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True)
    elif dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
    else:
        parser.add_argument(
            flag,
            type=next(iter(typing.get_args(type_hint)), type_hint),
            nargs="+" if isinstance(default, tuple) else None,
            default=default,
            help="default: %(default)s",
        )


def _resolve_argument(parameter: inspect.Parameter, options: dict) -> object:
    if not dataclasses.is_dataclass(parameter.default):
        return options[parameter.name]
    fields = {
        field.name: options[field.name]
        for field in dataclasses.fields(parameter.default)
    }
    return dataclasses.replace(parameter.default, **fields)
