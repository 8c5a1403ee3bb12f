"""Command-line interface for running a job or reading a store table by name."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from mailtide.plans import (
    cycle,
    daily,
    import_cycle,
    loading,
    reports,
    segmenting,
    sending,
    targeting,
    training,
    upkeep,
)
from mailtide.session import build_session
from mailtide.settings import Message, Settings, apply_overrides
from mailtide.sources import files
from mailtide.sources.store import Store
from mailtide.streaming import ingest, monitors, scoring

Job = Callable[[SparkSession, str, Settings], DataFrame]

READ_TABLE = "read_table"
JOB_MODULES = (
    cycle,
    daily,
    import_cycle,
    loading,
    upkeep,
    training,
    segmenting,
    targeting,
    sending,
    reports,
    ingest,
    monitors,
    scoring,
)
DRAFT_JOBS = (
    sending.send_campaign,
    sending.register_campaigns,
    sending.log_send_events,
)
MESSAGE_JOBS = (sending.send_one_message, targeting.score_message)


def discover_jobs() -> dict[str, Job]:
    """Return the functions whose signatures start with ``spark, data_dir, settings``, by name."""
    return {
        name: func
        for module in JOB_MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(func).parameters)[:3]
        == ["spark", "data_dir", "settings"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected command, and write or show its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("mailtide").setLevel(logging.INFO)
    spark = build_session(args.master)

    if args.command == READ_TABLE:
        result_df = _read_table(Store(spark, args.data_dir, args.store_dir), args.table)
    else:
        job = discover_jobs()[args.command]
        result_df = job(spark, args.data_dir, _resolve_settings(spark, job, args))
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _read_table(store: Store, name: str) -> DataFrame:
    tables = {table.name: table for table in store.written_tables()}
    if name not in tables:
        raise SystemExit(f"The store has no table {name}, only {sorted(tables)}")
    return store.read(tables[name])


def _resolve_settings(
    spark: SparkSession, job: Job, args: argparse.Namespace
) -> Settings:
    """Return the job's defaults, overridden by the settings file and then by CLI options."""
    overrides = files.read_json(spark, args.settings) if args.settings else {}
    if args.store_dir:
        overrides["store_dir"] = args.store_dir
    if args.draft:
        overrides["draft_ids"] = args.draft
    for field in fields(Message):
        if (value := getattr(args, field.name, None)) is not None:
            overrides.setdefault("message", {})[field.name] = value
    if args.as_of:
        now = datetime.now(UTC).replace(tzinfo=None).isoformat()
        overrides["as_of"] = now if args.as_of == "now" else args.as_of
    return apply_overrides(
        inspect.signature(job).parameters["settings"].default, overrides
    )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "data_dir", help="folder that holds the tables, as <name>.parquet"
    )
    common.add_argument(
        "--store-dir", help="folder that keeps changes and models between runs"
    )
    common.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    common.add_argument(
        "--master", help="Spark master, when not started by spark-submit"
    )

    parser = argparse.ArgumentParser(
        prog="mailtide", description="Run an email campaign job."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in discover_jobs().items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0]
        job_parser = subparsers.add_parser(
            name, parents=[common], help=summary, description=docstring
        )
        job_parser.add_argument(
            "--settings", help="JSON file whose settings override the defaults"
        )
        job_parser.add_argument(
            "--as-of", help="the run's now: an ISO time, or 'now' for UTC"
        )
        job_parser.set_defaults(draft=None)
        if job in DRAFT_JOBS:
            job_parser.add_argument(
                "--draft", type=int, action="append", help="send only this draft"
            )
        if job in MESSAGE_JOBS:
            for field in fields(Message):
                job_parser.add_argument(
                    f"--{field.name.replace('_', '-')}", help="of the message"
                )
    read_parser = subparsers.add_parser(
        READ_TABLE, parents=[common], help="Show or export a table."
    )
    read_parser.add_argument(
        "--table", required=True, help="name of a table that a job has written"
    )
    return parser
