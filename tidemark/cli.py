"""Command-line interface: one command per job, ``show`` for published tables and ``query`` for predefined queries."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemark.catalog import Settings
from tidemark.jobs import backfill, build, daily, files, models
from tidemark.plans import all_queries
from tidemark.session import build_session
from tidemark.sources.store import OutputStore, SnapshotStore
from tidemark.streaming import ingest, logs, monitors
from tidemark.streaming.runner import MaterializedView, TriggerConfig

log = logging.getLogger(__name__)

JOBS = {
    "cold-start": daily.cold_start,
    "start-store": SnapshotStore.start_from,
    "daily-update": daily.daily_update,
    "ingest": daily.ingest,
    "backfill": backfill.backfill,
    "build": build.build_index,
    "build-from-files": build.build_index_from_files,
    "scan-files": files.scan_files,
    "import-files": files.import_files,
    "land-files": files.land_files,
    "export-files": files.export_files,
    "train": models.train,
    "score": models.score,
    "stream-ingest": ingest.ingest,
    "stream-update": ingest.daily_update,
    "stream-files": ingest.snapshot_files,
    "stream-cap-index": ingest.cap_weighted,
    "stream-reconcile": logs.reconcile,
    "stream-volatility": logs.rolling_volatility,
    "stream-index": logs.refresh_index,
    "stream-attempts": monitors.incomplete_attempts,
    "stream-health": monitors.feed_health,
}

LOCATION_HELP = {
    "landing": "folder of the tables that collectors write to",
    "store": "the snapshot store, or a folder of the four logs",
    "logs": "folder of the four logs",
    "raw": "folder of CSV snapshots, or of the snapshot_files table",
    "output": "folder of the published tables",
    "folders": "also write one CSV file per snapshot below this folder",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a step failed or a build aborted without publishing."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query_fn in all_queries().items():
            print(f"{name:28} {_format_help_summary(query_fn)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if args.command == "query":
        return _output_result(all_queries()[args.name](spark, args.tables), args.to)
    if args.command == "show":
        return _show(spark, args)
    return _run_job(spark, JOBS[args.command], vars(args))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidemark", description="Daily sentiment indices for crypto markets."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        _add_job_arguments(
            subparsers.add_parser(
                name,
                help=_format_help_summary(job),
                description=_format_help_summary(job),
            ),
            job,
        )

    show_parser = subparsers.add_parser(
        "show", help="Read a table of a store or an output location."
    )
    show_parser.add_argument("location", help="the folder that a job wrote to")
    show_parser.add_argument(
        "table", nargs="?", help="leave out to list the tables that are there"
    )
    query_parser = subparsers.add_parser("query", help="Run a ready-made query.")
    query_parser.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of those that 'queries' lists",
    )
    query_parser.add_argument("tables", help="folder of the input tables")
    for subparser in (show_parser, query_parser):
        subparser.add_argument(
            "--to",
            help="write all rows to this new Parquet folder instead of showing the first",
        )
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def _format_help_summary(func: Callable) -> str:
    """Return the first line of the docstring, with parameter references converted to uppercase metavars."""
    return re.sub(
        r"``(\w+)``",
        lambda match: match[1].upper(),
        inspect.getdoc(func).splitlines()[0],
    )


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add arguments for a job's location parameters, and options for its settings, trigger config and aliases."""
    for name, parameter in inspect.signature(job).parameters.items():
        if name in LOCATION_HELP:
            parser.add_argument(
                name if parameter.default is parameter.empty else f"--{name}",
                help=LOCATION_HELP[name],
            )
        elif name == "pace":
            parser.add_argument(
                "--interval",
                help="keep running, with a batch this often, e.g. '1 minute'",
            )
            parser.add_argument(
                "--files-per-batch",
                type=int,
                help="most new files to read per table and batch",
            )
        elif name == "aliases":
            help_text = "read the files named PREFIX_*.csv as those of SOURCE"
            parser.add_argument(
                "--alias",
                action="append",
                default=[],
                metavar="PREFIX=SOURCE",
                help=help_text,
            )
        elif name == "settings":
            _add_settings_arguments(parser)


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    kwargs_by_type = {
        type(None): {"type": date.fromisoformat},
        bool: {"action": "store_true"},
    }
    for field in dataclasses.fields(Settings):
        kwargs = kwargs_by_type.get(type(field.default), {"type": type(field.default)})
        flag = "--" + field.name.replace("_", "-")
        parser.add_argument(
            flag, default=field.default, help="default: %(default)s", **kwargs
        )


def _run_job(spark: SparkSession, job: Callable, options: dict) -> int:
    def resolve_argument(name: str) -> object:
        if name == "aliases":
            return {
                prefix: source
                for prefix, _, source in (
                    alias.partition("=") for alias in options["alias"]
                )
            }
        if config_cls := {"settings": Settings, "pace": TriggerConfig}.get(name):
            return config_cls(
                **{
                    field.name: options[field.name]
                    for field in dataclasses.fields(config_cls)
                }
            )
        return options[name]

    param_names = inspect.signature(job).parameters.keys() & {
        *LOCATION_HELP,
        "aliases",
        "settings",
        "pace",
    }
    try:
        result = job(spark, **{name: resolve_argument(name) for name in param_names})
    except build.MissingSourceError as exc:
        log.error("%s", exc)
        return 1
    if isinstance(result, MaterializedView):
        result.query.awaitTermination()
    return int(isinstance(result, list) and any(step.error for step in result))


def _show(spark: SparkSession, args: argparse.Namespace) -> int:
    readers = (
        SnapshotStore(spark, args.location).readers()
        | OutputStore(spark, args.location).readers()
    )
    if args.table in readers:
        return _output_result(readers[args.table](), args.to)
    print(f"Tables in {args.location}: {', '.join(readers) or 'none'}")
    return int(args.table is not None)


def _output_result(df: DataFrame, output_path: str | None) -> int:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()
    return 0
