"""Command-line interface: ``python -m readerpulse JOB --data-dir FOLDER [options]``.

Options are generated from each job's keyword arguments, and help text from its docstring. Date
options are required so that a scheduled run can't accidentally publish a default period.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import get_args, get_origin

from readerpulse.catalog import JOBS, Job
from readerpulse.session import build_session
from readerpulse.sources.stored import StoredTable, save_in_catalog

UNBOUNDED = "open"


def _get_value_parser(kind: type) -> Callable[[str], object]:
    """Return a parser for the given type. ``open`` parses to None and ``a..b`` to a tuple."""
    if get_origin(kind) is Mapping:
        return json.loads
    if get_origin(kind) is UnionType:
        [parse] = [
            _get_value_parser(arg) for arg in get_args(kind) if arg is not NoneType
        ]

        def optional_value(text: str) -> object:
            return None if text == UNBOUNDED else parse(text)

        return optional_value
    if get_origin(kind) is tuple:
        parsers = [_get_value_parser(arg) for arg in get_args(kind)]

        def value_range(text: str) -> tuple:
            return tuple(
                parse(part)
                for parse, part in zip(parsers, text.split(".."), strict=True)
            )

        return value_range
    return kind.fromisoformat if kind in (date, datetime) else kind


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    _spark, _data_dir, *options = inspect.signature(job).parameters.values()
    return options


def _format_value(value: object) -> str:
    if isinstance(value, tuple):
        return "..".join(map(_format_value, value))
    return UNBOUNDED if value is None else value.isoformat()


def _contains_date(value: object) -> bool:
    return (
        any(map(_contains_date, value))
        if isinstance(value, tuple)
        else isinstance(value, date)
    )


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    is_list = get_origin(option.annotation) is Sequence
    if option.annotation is bool:
        type_kwargs = {"action": argparse.BooleanOptionalAction}
    elif is_list:
        type_kwargs = {
            "type": _get_value_parser(get_args(option.annotation)[0]),
            "nargs": "*",
        }
    else:
        type_kwargs = {"type": _get_value_parser(option.annotation)}
    if _contains_date(option.default):
        examples = option.default[:2] if is_list else [option.default]
        kwargs = {
            "required": True,
            "help": f"such as {' '.join(map(_format_value, examples))}",
        }
    else:
        kwargs = {"default": option.default, "help": "default: %(default)s"}
    parser.add_argument(f"--{option.name.replace('_', '-')}", **type_kwargs, **kwargs)


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="readerpulse", description="Run one reporting job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data-dir", required=True, help="a folder, or catalog:DATABASE"
        )
        output = subparser.add_mutually_exclusive_group()
        output.add_argument(
            "--save-to", metavar="FOLDER", help="store the result as Parquet"
        )
        output.add_argument(
            "--save-as", metavar="TABLE", help="store it as a catalog table"
        )
        subparser.add_argument(
            "--partition-by",
            metavar="COLUMN",
            help="with --save-as, replace only the partitions that the result has",
        )
        for option in _get_job_options(job):
            _add_option(subparser, option)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    args = build_parser(jobs).parse_args(argv)
    job = jobs[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    spark = build_session()
    result_df = job(spark, args.data_dir, **options)
    if args.save_to:
        StoredTable(spark, args.save_to).replace(result_df)
    elif args.save_as:
        save_in_catalog(result_df, args.save_as, args.partition_by)
    else:
        result_df.show(truncate=False)
