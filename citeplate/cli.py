"""Command-line interface. Each job is a subcommand whose arguments are derived from its signature."""

import argparse
import dataclasses
import inspect
import pkgutil
import shlex
import sys
import typing
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from citeplate import plans
from citeplate.jobs import (
    deliveries,
    indexes,
    locality,
    lookups,
    photos,
    stores,
    upkeep,
)
from citeplate.photos.recognizers import CommandRecognizer, Recognizer
from citeplate.session import build_session
from citeplate.sources.filesystem import fail_if_exists
from citeplate.streaming import photos as photo_streams
from citeplate.streaming import scans as scan_streams
from citeplate.streaming import totals as total_streams
from citeplate.streaming.runner import await_queries


def run_plan(spark: SparkSession, plan: str, data_folder: str, output: str) -> None:
    """Run a predefined plan on a data folder and write its result as a Parquet table."""
    catalog = plans.catalog()
    if plan not in catalog:
        raise ValueError(f"there is no plan named {plan!r}; run-plan --help lists them")
    fail_if_exists(spark, output)
    catalog[plan](spark, data_folder).write.parquet(output)


BATCH_JOBS = (
    lookups.lookup_adjusted_sum,
    lookups.check_field_counts,
    locality.same_state_percent,
    locality.same_state_fraction,
    locality.sample_patents,
    locality.sample_citation_graph,
    locality.sampled_same_state_percent,
    locality.stage_citation_states,
    locality.audit_citation_graph,
    deliveries.load_patent_files,
    deliveries.load_citation_files,
    deliveries.import_patents,
    deliveries.import_citations,
    deliveries.merge_patent_delivery,
    deliveries.merge_citation_delivery,
    deliveries.refresh_same_state_counts,
    photos.publish_photo_folder,
    photos.index_photos,
    photos.recognize_plates,
    photos.archive_reports,
    photos.write_scan_log,
    photos.retry_failed_photos,
    photos.geotag_photos,
    photos.extract_exif,
    indexes.extract_sightings,
    indexes.build_indexes,
    indexes.answer_lookups,
    indexes.build_key_filters,
    indexes.screen_lookups,
    indexes.merge_index_increment,
    stores.merge_scans,
    stores.serve_lookups,
    stores.answer_live_lookups,
    stores.expire_scans,
    stores.export_stream_table,
    upkeep.list_superseded,
    run_plan,
)
STREAMING_JOBS = (
    total_streams.stream_lookup_adjusted_sum,
    total_streams.stream_same_state_percent,
    photo_streams.stream_upload_publish,
    photo_streams.stream_folder_publish,
    photo_streams.stream_photo_worker,
    photo_streams.stream_photo_service,
    scan_streams.stream_index_append,
    scan_streams.stream_subscriber,
    scan_streams.stream_hourly_scan_counts,
    scan_streams.stream_plate_visits,
    scan_streams.stream_plate_watch,
)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run one command. The exit status is 1 if the job fails and 2 if the arguments are invalid."""
    job, options = parse_command(argv, parser or build_parser())
    try:
        result = job(build_session(f"citeplate {job.__name__}"), **options)
        if job in STREAMING_JOBS:
            await_queries(result)
    except (PySparkException, OSError, ValueError) as error:
        print(f"citeplate: {error}", file=sys.stderr)
        return 1
    return 0


def parse_command(
    argv: Sequence[str] | None, parser: argparse.ArgumentParser
) -> tuple[Callable, dict]:
    """Parse the command line and return the selected job and its keyword arguments."""
    options = vars(parser.parse_args(argv))
    if (timeout := options.pop("recognizer_timeout", None)) is not None:
        if not isinstance(options["recognizer"], CommandRecognizer):
            parser.error("--recognizer-timeout applies to a program, not to a callable")
        options["recognizer"] = dataclasses.replace(
            options["recognizer"], timeout_seconds=timeout
        )
    return options.pop("job"), options


def build_parser(
    jobs: Sequence[Callable] = (*BATCH_JOBS, *STREAMING_JOBS),
    program: str = "citeplate",
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run one of the library's jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in jobs:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job),
            epilog=_format_plan_list() if job is run_plan else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _format_plan_list() -> str:
    return "plans:\n" + "\n".join(
        f"  {name}\n      {_get_docstring_summary(plan)}"
        for name, plan in plans.catalog().items()
    )


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as a positional argument, or as an option if it has a default."""
    name = parameter.name
    annotation = parameter.annotation
    default = parameter.default
    flag = f"--{name.replace('_', '-')}"
    if default is inspect.Parameter.empty:
        subparser.add_argument(name, nargs="+" if annotation == list[str] else None)
    elif annotation is bool:
        subparser.add_argument(flag, action="store_true")
    elif annotation == Recognizer:
        group = subparser.add_mutually_exclusive_group()
        group.add_argument(
            flag,
            type=pkgutil.resolve_name,
            default=default,
            help="a callable, as module:name",
        )
        group.add_argument(
            f"{flag}-command",
            dest=name,
            type=_command,
            default=default,
            help="a program to run",
        )
        subparser.add_argument(
            f"{flag}-timeout",
            type=float,
            help="the program's seconds per photo; 0 for no limit",
        )
    else:
        subparser.add_argument(
            flag,
            type=_unwrap_optional(annotation),
            default=default,
            help=f"default: {default}",
        )


def _command(text: str) -> Recognizer:
    return CommandRecognizer(tuple(shlex.split(text)))


def _unwrap_optional(annotation: type) -> Callable[[str], object]:
    return next(iter(typing.get_args(annotation)), annotation)
