"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

import argparse
import dataclasses
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from typing import Any

from stampbook.catalogue import Job, discover_jobs
from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.errors import RejectedRowsError
from stampbook.plans.export.nightly import nightly_deliveries
from stampbook.plans.export.readback import delivered_items
from stampbook.session import build_session
from stampbook.sinks.files import write_table
from stampbook.sources.files import get_table_suffix

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code, which is 1 if strict mode rejected the input."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    args = vars(build_parser().parse_args(argv))
    job = args["job"]
    spark = build_session(f"stampbook {job.__name__}")
    try:
        result = job(spark, args["source"], **build_job_kwargs(job, args))
    except RejectedRowsError as error:
        log.error("%s", error)
        return 1
    if args["output"]:
        write_table(result, args["output"])
    else:
        result.show(truncate=60)
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stampbook", description="Run a loyalty-programme job."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in (*discover_jobs().values(), delivered_items, nightly_deliveries):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        subparser.set_defaults(job=job)
        _, source_param, *_ = inspect.signature(job).parameters
        subparser.add_argument(
            "source", metavar=source_param, help="where to read from"
        )
        subparser.add_argument(
            "--output",
            type=_table_path,
            help="save the result as .parquet, .csv or .csv.gz instead of showing its first rows",
        )
        for param in _get_keyword_only_params(job):
            if dataclasses.is_dataclass(param.default):
                for field in dataclasses.fields(param.default):
                    default = getattr(param.default, field.name)
                    _add_option(subparser, field.name, field.type, default)
            else:
                _add_option(subparser, param.name, param.annotation, param.default)
    return parser


def build_job_kwargs(job: Job, args: dict[str, Any]) -> dict[str, Any]:
    """Build the job's keyword arguments, assembling settings dataclasses from their fields."""

    def resolve_value(param: inspect.Parameter) -> Any:
        if not dataclasses.is_dataclass(param.default):
            return args[param.name]
        fields = {
            field.name: args[field.name] for field in dataclasses.fields(param.default)
        }
        return dataclasses.replace(param.default, **fields)

    return {param.name: resolve_value(param) for param in _get_keyword_only_params(job)}


def _get_keyword_only_params(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    flag = "--" + name.replace("_", "-")
    # Scheduled runs default to today. Only Python API calls fall back to the fixed date.
    if default is DEFAULT_RUN_DATE:
        default = datetime.now(UTC).date()
    if annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        parser.add_argument(
            flag,
            type=_get_type_parser(annotation),
            default=default,
            help="default: %(default)s",
        )


def _get_type_parser(annotation: Any) -> Callable[[str], Any]:
    """Return a function that parses an option value to the annotated type.

    Dates are ISO 8601, tuples are comma-separated, mappings are JSON, and `none` is None.
    """
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)

    def value(text: str) -> Any:
        if origin is types.UnionType:
            return None if text == "none" else _get_type_parser(type_args[0])(text)
        if origin is tuple:
            return tuple(
                _get_type_parser(type_args[0])(item) for item in text.split(",") if item
            )
        if origin is Mapping:
            return json.loads(text)
        return date.fromisoformat(text) if annotation is date else annotation(text)

    return value


def _table_path(path: str) -> str:
    try:
        get_table_suffix(path)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return path
