"""Command-line interface: ``python -m pulseloom JOB --data FOLDER [--output FOLDER] [options]``.

Options are generated from each job's keyword-only parameters, so the two stay in sync. A dataclass
parameter expands to one option per field, such as ``--pace-live`` or ``--goals-steps``.
"""

import argparse
import dataclasses
import inspect
import json
import types
import typing
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pulseloom.jobs import Job, all_jobs
from pulseloom.session import build_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job named in ``argv``. The ``jobs`` registry defaults to the wellness jobs."""
    jobs = jobs or all_jobs()
    args = vars(build_parser(jobs).parse_args(argv))
    job = jobs[args["job"]]
    spark = build_session(f"pulseloom {args['job']}", args["master"])
    result = job(spark, args["data"], **_job_options(job, args))
    if args["save"]:
        result.write.parquet(args["save"])
    else:
        result.show()


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("pulseloom", description="Run one job on Spark.")
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        command.add_argument(
            "--data", nargs="+", required=True, help="folders of input tables"
        )
        command.add_argument(
            "--save", help="write the result to this new folder, not the screen"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        if "output_dir" in inspect.signature(job).parameters:
            command.add_argument(
                "--output", required=True, help="folder for the job's own tables"
            )
        for parameter in _keyword_parameters(job):
            for option, setting in _expand_settings(parameter).items():
                _add_option(command, option, setting)
    return parser


def _keyword_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    ]


def _primary_type(parameter: inspect.Parameter) -> Any:
    """Return the parameter's annotated type, using the first member if it is a union."""
    annotation = parameter.annotation
    if typing.get_origin(annotation) in (types.UnionType, typing.Union):
        annotation = typing.get_args(annotation)[0]
    return typing.get_origin(annotation) or annotation


def _expand_settings(parameter: inspect.Parameter) -> dict[str, inspect.Parameter]:
    if not dataclasses.is_dataclass(_primary_type(parameter)):
        return {parameter.name: parameter}
    settings = inspect.signature(_primary_type(parameter)).parameters
    return {f"{parameter.name}_{name}": setting for name, setting in settings.items()}


def _add_option(
    command: argparse.ArgumentParser, name: str, setting: inspect.Parameter
) -> None:
    type_ = _primary_type(setting)
    type_kwargs = {
        bool: {"action": "store_true"},
        datetime: {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
        Sequence: {"nargs": "+"},
        Mapping: {"type": json.loads, "metavar": "JSON"},
    }.get(type_, {"type": type_})
    if setting.default is setting.empty:
        default_kwargs = {"required": True}
    else:
        default_kwargs = {"default": setting.default, "help": "default: %(default)s"}
    command.add_argument(f"--{name.replace('_', '-')}", **type_kwargs, **default_kwargs)


def _job_options(job: Job, args: Mapping[str, Any]) -> dict[str, Any]:
    options = {"output_dir": args["output"]} if "output" in args else {}
    for parameter in _keyword_parameters(job):
        kwargs = {
            s.name: args[option] for option, s in _expand_settings(parameter).items()
        }
        type_ = _primary_type(parameter)
        options |= (
            {parameter.name: type_(**kwargs)}
            if dataclasses.is_dataclass(type_)
            else kwargs
        )
    return options
