"""Build geo marts and reports from a social network's event log."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wayfold import catalog
from wayfold.plans.incremental.friends import update_recommendations
from wayfold.plans.incremental.publication import publish_deliveries
from wayfold.plans.incremental.users import update_user_mart
from wayfold.plans.incremental.zones import update_zone_mart
from wayfold.plans.lake.cities import write_city_directory
from wayfold.plans.lake.erasure import erase_listed_users
from wayfold.plans.lake.importing import import_log
from wayfold.plans.lake.loading import append_deliveries, write_lake
from wayfold.plans.learning.clusters import write_learned_zones
from wayfold.plans.marts.friends import write_recommendations
from wayfold.plans.marts.refresh import refresh_marts, run_day
from wayfold.plans.marts.rezoning import restate_zones, store_zoned_tables
from wayfold.plans.marts.users import write_snapshots, write_user_mart
from wayfold.plans.marts.zones import write_zone_mart
from wayfold.plans.sketches.audiences import write_daily_sketches
from wayfold.session import build_session
from wayfold.sources.events import DateRange
from wayfold.sources.raw import RawLayer
from wayfold.sources.sinks import overwrite_table
from wayfold.sources.workspace import scratch_space
from wayfold.streaming.alerts import NearbyAlerts
from wayfold.streaming.enrichment import EventEnrichmentJob
from wayfold.streaming.friends import FriendRecommendationsJob
from wayfold.streaming.users import CurrentCityJob, SessionsJob, StaysJob
from wayfold.streaming.zones import NewUsersJob, ZoneActivityJob

# Each job takes the raw layer and an output path.
JOBS = {
    "refresh": refresh_marts,
    "daily": run_day,
    "user-mart": write_user_mart,
    "zone-mart": write_zone_mart,
    "recommendations": write_recommendations,
    "snapshots": write_snapshots,
    "update-user-mart": update_user_mart,
    "update-zone-mart": update_zone_mart,
    "update-recommendations": update_recommendations,
    "publish": publish_deliveries,
    "zone-tables": store_zoned_tables,
    "restate-zones": restate_zones,
    "erase-users": erase_listed_users,
    "load-cities": write_city_directory,
    "import-log": import_log,
    "load-lake": write_lake,
    "append-deliveries": append_deliveries,
    "sketch-users": write_daily_sketches,
    "learn-zones": write_learned_zones,
}
STREAMS = {
    "enrichment": EventEnrichmentJob,
    "zone-activity": ZoneActivityJob,
    "new-users": NewUsersJob,
    "current-city": CurrentCityJob,
    "stays": StaysJob,
    "sessions": SessionsJob,
    "recommendations": FriendRecommendationsJob,
    "nearby-alerts": NearbyAlerts,
}

_TABLES = ("events", "cities", "timezones", "places", "inbox")

# A command exposes an option only if its target has a parameter with the same name.
_OPTIONS = {
    "radius_km": {"type": float, "help": "how far apart two users may be"},
    "home_min_days": {
        "type": int,
        "help": "days from the first to the last day of a stay that make it a home",
    },
    "per_event": {
        "action": "store_true",
        "help": "count every event, not one per user, position and day",
    },
    "convert": {
        "action": "store_true",
        "help": "convert columns of other types, such as numbers kept as text",
    },
    "user_list": {
        "required": True,
        "metavar": "PATH",
        "help": "Parquet table with the user_id of each user to erase",
    },
    "count": {"type": int, "help": "number of clusters"},
    "depth": {"type": int, "help": "longest chain of contacts to look for"},
    "day": {"type": date.fromisoformat, "help": "the day to describe"},
    "cut_day": {
        "type": date.fromisoformat,
        "help": "the first day that counts as the future",
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a SparkSession with the recommended settings if none is provided."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wayfold").setLevel(logging.INFO)
    spark = spark or build_session(f"wayfold {options.command}")
    with scratch_space(spark):
        result = options.run(spark, options)
        if options.show:
            result.show(options.show)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return options.target(
        _build_raw_layer(spark, options), options.output, **_get_parameters(options)
    )


def _run_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    RawLayer.in_folder(spark, options.input).check_output(options.output)
    return overwrite_table(
        options.target(spark, options.input, **_get_parameters(options)), options.output
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = options.target(
        _build_raw_layer(spark, options), options.output, **_get_parameters(options)
    )
    job.start(
        options.files_per_batch, options.every, options.publish_to
    ).awaitTermination()
    return job.result()


def _build_raw_layer(spark: SparkSession, options: argparse.Namespace) -> RawLayer:
    raw = RawLayer.in_folder(spark, options.input) if options.input else RawLayer(spark)
    raw = replace(
        raw,
        **{
            f"{table}_path": getattr(options, table)
            for table in _TABLES
            if getattr(options, table)
        },
    )
    raw.check_output(options.output)
    return raw


def _get_parameters(options: argparse.Namespace) -> dict[str, object]:
    kwargs = {name: value for name, value in vars(options).items() if name in _OPTIONS}
    return (
        {**kwargs, "days": DateRange(options.first, options.last)}
        if "first" in options
        else kwargs
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wayfold", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        _add_table_arguments(
            _configure_command(
                commands.add_parser(name, help=catalog.get_doc_summary(job)),
                job,
                _run_job,
            )
        )

    stream_parser = commands.add_parser("stream", help="Start or resume a stream.")
    stream_commands = stream_parser.add_subparsers(required=True, metavar="STREAM")
    for name, stream in STREAMS.items():
        command = _configure_command(
            stream_commands.add_parser(name, help=catalog.get_doc_summary(stream)),
            stream,
            _run_stream,
        )
        command.add_argument(
            "--every", help="keep polling at an interval such as '5 minutes'"
        )
        command.add_argument(
            "--files-per-batch", type=int, help="most files in one micro-batch"
        )
        command.add_argument(
            "--publish-to",
            metavar="PATH",
            help="also keep the result there as plain Parquet",
        )
        _add_table_arguments(command)

    report_parser = commands.add_parser(
        "report", help="Store the result of any report as Parquet."
    )
    report_commands = report_parser.add_subparsers(required=True, metavar="REPORT")
    for name, report in catalog.reports().items():
        command = _configure_command(
            report_commands.add_parser(name, help=catalog.get_doc_summary(report)),
            report,
            _run_report,
        )
        command.add_argument(
            "--input", required=True, help="folder that holds the raw tables"
        )
    return parser


def _configure_command(
    command: argparse.ArgumentParser, target: Callable, run: Callable
) -> argparse.ArgumentParser:
    command.description = inspect.getdoc(target)
    command.set_defaults(target=target, run=run)
    command.add_argument("--output", required=True, help="folder to write to")
    command.add_argument(
        "--show", type=int, metavar="ROWS", help="print this many rows of the result"
    )
    parameters = inspect.signature(target).parameters
    if "days" in parameters:
        command.add_argument(
            "--from",
            dest="first",
            type=date.fromisoformat,
            metavar="DAY",
            help="first day to take",
        )
        command.add_argument(
            "--to",
            dest="last",
            type=date.fromisoformat,
            metavar="DAY",
            help="last day to take",
        )
    for name in filter(parameters.get, _OPTIONS):
        command.add_argument(
            f"--{name.replace('_', '-')}", default=argparse.SUPPRESS, **_OPTIONS[name]
        )
    return command


def _add_table_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--input", help="folder that holds the raw tables under their usual names"
    )
    for table in _TABLES:
        command.add_argument(
            f"--{table}",
            metavar="PATH",
            help=f"location of the {table}, if not in that folder",
        )
