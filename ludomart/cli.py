"""The command line: run any job, or operate a live warehouse step by step."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from types import NoneType
from typing import get_args

from pyspark.sql import SparkSession

from ludomart.entities import ENTITIES
from ludomart.ingest.loader import DEFAULT_PAGE_CAP, ALL_ENTITIES_LOAD
from ludomart.plans.directory import Job, discover_jobs
from ludomart.plans.live import LIVE_STREAMS, append_pages_to_inbox, follow
from ludomart.plans.places import open_store, open_warehouse
from ludomart.session import build_session
from ludomart.sources import jdbc, service
from ludomart.storage.exports import DailyExport
from ludomart.storage.tables import Table
from ludomart.warehouse.build import build_warehouse, count_model_rows
from ludomart.warehouse.layers import RAW
from ludomart.warehouse.replication import replicate

_TARGET_HELP = "folder that holds the store, the warehouse, exports and models"
_PAGE_CAP_HELP = "last page of a fetch of games or tags, or none"
_INBOX_HELP = (
    "data folder whose page and change tables are folders that files arrive in"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv`, which defaults to the process arguments, and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ludomart").setLevel(logging.INFO)
    args.command(
        SparkSession.getActiveSession() or build_session(args.master, dict(args.conf)),
        args,
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    result = args.job(
        spark,
        args.data,
        **{
            param.name: getattr(args, param.name)
            for param in _get_job_parameters(args.job)
        },
    )
    if args.output:
        result.write.format(args.format).option("header", args.format == "csv").save(
            args.output
        )
    else:
        result.show(args.rows, truncate=40)


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    fetch_requests = service.build_fetch_requests(
        spark, args.first_day, args.last_day or args.first_day
    )
    api_key = Path(args.key_file).read_text().strip()
    page_caps = ALL_ENTITIES_LOAD.capped_at(args.max_pages).page_caps
    append_pages_to_inbox(
        service.fetch_pages(
            fetch_requests, args.url, api_key, page_caps, args.connections
        ),
        args.inbox,
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    options = (args.every, args.max_pages, args.bytes_per_batch)
    follow(
        spark, args.stream, args.inbox, args.data, args.target, *options
    ).awaitTermination()


def _replicate(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.url:
        lines = (
            Path(args.properties).read_text().splitlines() if args.properties else []
        )
        properties = dict(
            _parse_setting(line)
            for line in lines
            if "=" in line and not line.startswith("#")
        )
        sources = {
            e: jdbc.read_entity(spark, args.url, e, args.connections, properties)
            for e in ENTITIES
        }
    else:
        sources = open_store(spark, args.target).read_all()
    replicate(sources, open_warehouse(spark, args.target))


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = open_warehouse(spark, args.target)
    build_warehouse(warehouse.entity_tables(RAW), warehouse, args.full_refresh)
    count_model_rows(warehouse).orderBy("layer", "model").show(truncate=False)


def _maintain(spark: SparkSession, args: argparse.Namespace) -> None:
    export = DailyExport(spark, args.table)
    table = Table(spark, args.table)
    if args.compact and not export.exists():
        table.compact()
    print(*(export if export.exists() else table).obsolete_folders(), sep="\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ludomart", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit, or local"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    job_parsers = subparsers.add_parser(
        "run", help="run a job over a data folder"
    ).add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        _add_job_arguments(
            job_parsers.add_parser(
                name, help=job.__doc__.splitlines()[0], description=job.__doc__
            ),
            job,
        )

    fetch_parser = subparsers.add_parser(
        "fetch", help="fetch the games of some release days, and the lookup lists"
    )
    fetch_parser.add_argument(
        "--url",
        required=True,
        help="address below which the service has its five lists",
    )
    fetch_parser.add_argument(
        "--key-file", required=True, help="file that holds the API key"
    )
    fetch_parser.add_argument("--first-day", required=True, type=date.fromisoformat)
    fetch_parser.add_argument(
        "--last-day", type=date.fromisoformat, help="default: the first day"
    )
    fetch_parser.add_argument(
        "--connections", type=int, default=8, help="fetches that run at once"
    )
    fetch_parser.add_argument("--inbox", required=True, help=_INBOX_HELP)
    fetch_parser.set_defaults(command=_fetch)

    follow_parser = subparsers.add_parser(
        "follow", help="keep tables current from Parquet files as they arrive"
    )
    follow_parser.add_argument("stream", choices=LIVE_STREAMS)
    follow_parser.add_argument("--inbox", required=True, help=_INBOX_HELP)
    follow_parser.add_argument(
        "--data",
        help="data folder that new tables start from; without it, they start empty",
    )
    follow_parser.add_argument("--target", required=True, help=_TARGET_HELP)
    follow_parser.add_argument(
        "--every",
        help="interval such as '1 minute'; without it, stop after catching up",
    )
    follow_parser.add_argument(
        "--bytes-per-batch",
        type=int,
        help="most input of one batch; default: by the number of cores",
    )
    follow_parser.set_defaults(command=_follow)

    for subparser in (fetch_parser, follow_parser):
        subparser.add_argument(
            "--max-pages",
            type=_get_type_converter(int | None),
            default=DEFAULT_PAGE_CAP,
            help=_PAGE_CAP_HELP,
        )

    replicate_parser = subparsers.add_parser(
        "replicate", help="copy the five keyed tables into the raw layer"
    )
    replicate_parser.add_argument(
        "--url",
        help="JDBC URL of their database; without it, the target's own store is copied",
    )
    replicate_parser.add_argument(
        "--properties", help="file of name=value lines for the connection, such as user"
    )
    replicate_parser.add_argument(
        "--connections",
        type=int,
        default=jdbc.DEFAULT_CONNECTIONS,
        help="parallel reads per table",
    )
    replicate_parser.add_argument("--target", required=True, help=_TARGET_HELP)
    replicate_parser.set_defaults(command=_replicate)

    build_parser = subparsers.add_parser(
        "build", help="advance staging from the raw layer, and rebuild all marts"
    )
    build_parser.add_argument("--target", required=True, help=_TARGET_HELP)
    build_parser.add_argument(
        "--full-refresh", action="store_true", help="stage every row again"
    )
    build_parser.set_defaults(command=_build)

    maintain_parser = subparsers.add_parser(
        "maintain", help="list the folders that a table or export no longer needs"
    )
    maintain_parser.add_argument("table", help="folder of the table or export")
    maintain_parser.add_argument(
        "--compact",
        action="store_true",
        help="first fold all changes into a new snapshot",
    )
    maintain_parser.set_defaults(command=_maintain)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add the common job options, plus one option per keyword parameter of `job`."""
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )
    parser.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "json", "csv"],
        help="format of --output",
    )
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    for param in _get_job_parameters(job):
        flag = "--" + param.name.replace("_", "-")
        if param.annotation is bool:
            parser.add_argument(flag, action="store_true")
        else:
            help_text = (
                _TARGET_HELP if param.name == "target" else f"default: {param.default}"
            )
            parser.add_argument(
                flag,
                type=_get_type_converter(param.annotation),
                default=param.default,
                help=help_text,
            )
    parser.set_defaults(command=_run, job=job)


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name.strip(), value.strip()


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _get_type_converter(annotation: object) -> Callable[[str], object]:
    """Return an argparse converter for the annotated type. Optional types also accept the string `none`."""
    base_type, *other_types = get_args(annotation) or (annotation,)
    parse = date.fromisoformat if base_type is date else base_type

    def value(text: str) -> object:
        return None if text == "none" and NoneType in other_types else parse(text)

    return value
