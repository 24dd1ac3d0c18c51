"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hubloom.advertising.facts import Facts
from hubloom.advertising.feeds import FEEDS
from hubloom.advertising.model import build_advertising_model
from hubloom.analytics import queries as analytics
from hubloom.learning import queries as learning
from hubloom.marts import queries as marts
from hubloom.operators.constraints import ConstraintError
from hubloom.plans import cleansing, staging, transfers, vault_loads
from hubloom.plans.vault_loads import NothingToLoadError
from hubloom.plans.warehouse import Warehouse
from hubloom.quality import queries as quality
from hubloom.runtime import build_session
from hubloom.sources.databases import Database
from hubloom.sources.tables import replace_table
from hubloom.sources.topics import Pacing, open_topic
from hubloom.streaming.campaign_hours import CampaignMetricsJob
from hubloom.streaming.click_installs import ClickInstallJob
from hubloom.streaming.compaction import compact
from hubloom.streaming.frequency_caps import FrequencyCapJob
from hubloom.streaming.jobs import TopicJob
from hubloom.streaming.landing import LandingJob
from hubloom.streaming.publishing import publish_files
from hubloom.streaming.routing import ArchiveJob, DeadLetterJob, FieldCatalogJob
from hubloom.streaming.to_staging import stage_landed
from hubloom.streaming.vault_feeds import ShowLinkJob, UserHistoryJob
from hubloom.streaming.visits import VisitJob
from hubloom.streaming.zone import LandingZone
from hubloom.vault import ModelError, RunOrderError, Vault
from hubloom.vault.inspection import inspect_tables

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame | None]
Argument = tuple[str, dict[str, Any]]

REPORTS = {
    name: function
    for module in (quality, marts, analytics, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMING_JOBS = {
    "archive": ArchiveJob,
    "click-installs": ClickInstallJob,
    "dead-letters": DeadLetterJob,
    "fields": FieldCatalogJob,
    "frequency-caps": FrequencyCapJob,
    "show-links": ShowLinkJob,
    "user-history": UserHistoryJob,
    "visits": VisitJob,
}

_HANDLED_ERRORS = (
    AnalysisException,
    ConstraintError,
    ModelError,
    NothingToLoadError,
    RunOrderError,
)
_MAX_DISPLAY_ROWS = 50
_COMMANDS: dict[str, tuple[Command, Sequence[Argument]]] = {}


def _argument(name: str, help_text: str, **kwargs: Any) -> Argument:
    return name, {"help": help_text, **kwargs}


def _flag(name: str, help_text: str) -> Argument:
    return _argument(name, help_text, action="store_true")


def _register_command(name: str, *arguments: Argument) -> Callable[[Command], Command]:
    def decorator(handler: Command) -> Command:
        _COMMANDS[name] = handler, arguments
        return handler

    return decorator


_INBOX_ARG = _argument("inbox", "folder of CSV files, or of one such folder per sender")
_STAGING_ARG = _argument("staging", "folder of the staging tables")
_CLEANSED_ARG = _argument("cleansed", "folder of the cleansed tables")
_VAULT_ARG = _argument("vault", "folder of the vault")
_TABLES_ARG = _argument("tables", "folder of staged or cleansed tables")
_TOPIC_ARG = _argument(
    "topic", "kafka://host:port/name, or a folder that stands in for a topic"
)
_LANDING_ARG = _argument("landing", "folder of the landing zone")
_ROOT_ARG = _argument("root", "folder of the job's tables")
_LOAD_TIME_ARG = _argument(
    "--at",
    "load time, ISO 8601, by default in UTC",
    type=datetime.fromisoformat,
    required=True,
)
_STRICT_ARG = _flag("--strict", "fail on faulty input instead of setting it aside")
_LIMIT_TEXT_ARG = _flag(
    "--limit-text", "refuse a run with text beyond the vault's length limits"
)
_MULTILINE_ARG = _flag("--multiline", "allow line breaks in quoted fields")
_DATABASE_ARGS = (
    _argument("url", "JDBC URL of the database"),
    _argument("schema", "of its tables"),
)
_CONSUMER_ARGS = (
    _argument(
        "--progress", "folder for offsets and state; by default inside the output"
    ),
    _argument(
        "--max-messages",
        "most messages in a flush",
        type=int,
        default=Pacing.max_messages,
    ),
    _argument(
        "--max-wait",
        "seconds to fill a batch",
        type=float,
        default=Pacing.max_wait_seconds,
    ),
    _flag("--follow", "keep running until interrupted"),
)


def _open_vault(
    spark: SparkSession, options: Namespace, limit_text: bool = False
) -> Vault:
    return Vault(spark, options.vault, build_advertising_model(limit_text=limit_text))


def _run_streaming_job(job: TopicJob, options: Namespace) -> DataFrame:
    consume = job.run if options.follow else job.drain
    consume(open_topic(options.topic), Pacing(options.max_messages, options.max_wait))
    return job.result()


@_register_command("create", _ROOT_ARG)
def _create(spark: SparkSession, options: Namespace) -> None:
    """Create any missing staging, cleansed and vault tables as empty tables with their schemas."""
    Warehouse(spark, options.root).create_tables()


@_register_command(
    "warehouse", _INBOX_ARG, _ROOT_ARG, _LOAD_TIME_ARG, _STRICT_ARG, _MULTILINE_ARG
)
def _warehouse(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load a delivery through the staging, cleansed and vault layers."""
    return Warehouse(spark, options.root).load(
        options.inbox, options.at, strict=options.strict, multiline=options.multiline
    )


@_register_command(
    "warehouse-landed", _LANDING_ARG, _ROOT_ARG, _LOAD_TIME_ARG, _STRICT_ARG
)
def _warehouse_landed(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load new flushes from the landing zone through all warehouse layers."""
    zone = LandingZone(spark, options.landing)
    Warehouse(spark, options.root).load_landed(zone, options.at, strict=options.strict)


@_register_command(
    "stage", _INBOX_ARG, _STAGING_ARG, _LOAD_TIME_ARG, _STRICT_ARG, _MULTILINE_ARG
)
def _stage(spark: SparkSession, options: Namespace) -> DataFrame:
    """Overwrite the staging tables with the valid CSV files of a delivery."""
    load_options = {"strict": options.strict, "multiline": options.multiline}
    return staging.load_staging(
        spark, options.inbox, options.staging, options.at, **load_options
    )


@_register_command(
    "cleanse",
    _STAGING_ARG,
    _CLEANSED_ARG,
    _argument("--quarantine", "keep the dropped rows in this folder"),
    _argument(
        "--require",
        "fail if broken",
        nargs="+",
        choices=list(cleansing.Rule),
        default=[],
    ),
)
def _cleanse(spark: SparkSession, options: Namespace) -> DataFrame:
    """Overwrite the cleansed tables with the complete rows of the staging tables."""
    rules = [cleansing.Rule(name) for name in options.require]
    report = cleansing.load_cleansed(
        spark, options.staging, options.cleansed, rules=rules
    )
    if options.quarantine:
        cleansing.quarantine_incomplete(spark, options.staging, options.quarantine)
    return report


@_register_command(
    "load",
    _CLEANSED_ARG,
    _VAULT_ARG,
    _LOAD_TIME_ARG,
    _LIMIT_TEXT_ARG,
    _flag("--afresh", "redo a stopped attempt's work"),
)
def _load(spark: SparkSession, options: Namespace) -> None:
    """Run one vault load at the given time, using each cleansed table's latest load as of then."""
    vault = _open_vault(spark, options, options.limit_text)
    vault_loads.load_run(vault, options.cleansed, options.at, resume=not options.afresh)


@_register_command("catch-up", _CLEANSED_ARG, _VAULT_ARG, _LIMIT_TEXT_ARG)
def _catch_up(spark: SparkSession, options: Namespace) -> DataFrame:
    """Apply all pending loads to the vault, one run at a time."""
    vault = vault_loads.catch_up(
        _open_vault(spark, options, options.limit_text), options.cleansed
    )
    return vault.load_log().orderBy("load_dts", ascending=False)


@_register_command("backfill", _CLEANSED_ARG, _VAULT_ARG, _LIMIT_TEXT_ARG)
def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill an empty vault with all historical loads in one pass, then run quality checks."""
    vault = _open_vault(spark, options, options.limit_text)
    vault_loads.check_vault(vault_loads.backfill(vault, options.cleansed))


@_register_command("audit", _VAULT_ARG)
def _audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count duplicate keys, orphan rows, hash mismatches and text length violations in a vault."""
    return inspect_tables(_open_vault(spark, options, limit_text=True))


@_register_command("check", _VAULT_ARG)
def _check(spark: SparkSession, options: Namespace) -> None:
    """Run quality checks on a whole vault. Issues are logged as warnings and are not fatal."""
    vault_loads.check_vault(_open_vault(spark, options))


@_register_command(
    "sql",
    _VAULT_ARG,
    _argument("query", "a statement over the vault's table names"),
    _argument("--set", "bind :NAME", action="append", default=[], metavar="NAME=VALUE"),
)
def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run SQL over a vault's tables."""
    parameters = dict(pair.split("=", 1) for pair in options.set)
    return _open_vault(spark, options).sql(options.query, parameters)


@_register_command("import", *_DATABASE_ARGS, _TABLES_ARG)
def _import(spark: SparkSession, options: Namespace) -> None:
    """Import staged or cleansed tables from a database, overwriting the existing ones."""
    transfers.import_feeds(spark, Database(options.url), options.schema, options.tables)


@_register_command(
    "export",
    _VAULT_ARG,
    *_DATABASE_ARGS,
    _argument("--only", "these tables", nargs="+")
)
def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the vault's tables to a database, overwriting the existing copies."""
    vault = _open_vault(spark, options)
    transfers.export_vault(vault, Database(options.url), options.schema, options.only)


@_register_command(
    "publish",
    _INBOX_ARG,
    _TOPIC_ARG,
    _argument("--separator", "between fields", default=staging.SEPARATOR),
    _flag(
        "--full-names", "spell out short header names, as the readers of messages need"
    ),
)
def _publish(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish every record of a delivery's CSV files to a topic."""
    feeds = FEEDS if options.full_names else ()
    return publish_files(
        spark, options.inbox, open_topic(options.topic), options.separator, feeds
    )


@_register_command("land", _TOPIC_ARG, _LANDING_ARG, _STRICT_ARG, *_CONSUMER_ARGS)
def _land(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest a topic into the landing zone as Parquet, with one directory per source."""
    job = LandingJob(spark, options.landing, options.progress, strict=options.strict)
    return _run_streaming_job(job, options).orderBy("flush", ascending=False)


@_register_command("compact", _LANDING_ARG)
def _compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compact the landing zone's files per source and day."""
    return compact(LandingZone(spark, options.landing))


@_register_command(
    "stage-landed",
    _LANDING_ARG,
    _STAGING_ARG,
    _LOAD_TIME_ARG,
    _STRICT_ARG,
    _argument("--first-flush", "leave out earlier flushes", type=int, default=0),
)
def _stage_landed(spark: SparkSession, options: Namespace) -> DataFrame:
    """Overwrite the staging tables with the landed messages that match their feed's schema."""
    zone = LandingZone(spark, options.landing)
    flushes = range(options.first_flush, zone.next_flush())
    return stage_landed(
        zone, options.staging, options.at, flushes=flushes, strict=options.strict
    )


@_register_command(
    "live",
    _argument("table", "to keep", choices=STREAMING_JOBS),
    _TOPIC_ARG,
    _ROOT_ARG,
    *_CONSUMER_ARGS
)
def _live(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the streaming job that updates the selected live table from a topic."""
    return _run_streaming_job(
        STREAMING_JOBS[options.table](spark, options.root, options.progress), options
    )


@_register_command("live-prices", _TOPIC_ARG, _ROOT_ARG, _TABLES_ARG, *_CONSUMER_ARGS)
def _live_prices(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update hourly delivery and price metrics from a topic, using staged campaign budgets."""
    campaigns = Facts(spark, options.tables).campaigns
    job = CampaignMetricsJob(spark, options.root, options.progress, campaigns=campaigns)
    return _run_streaming_job(job, options)


@_register_command(
    "report",
    _TABLES_ARG,
    _argument("name", "%(choices)s", choices=REPORTS, metavar="name"),
    _argument(
        "--store",
        "keep the mart, model or sketches that the report builds in this folder",
    ),
)
def _report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a quality report, mart, analysis or model on tables that retain their load history."""
    report = REPORTS[options.name]
    if "store" in inspect.signature(report).parameters:
        return report(spark, options.tables, options.store)
    result = report(spark, options.tables)
    return (
        replace_table(result, options.store, options.name) if options.store else result
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = argparse.ArgumentParser(
        prog="hubloom", description="A Data Vault warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name, kwargs in arguments:
            subparser.add_argument(arg_name, **kwargs)
        subparser.add_argument(
            "--output", help="write the result, if any, to this new folder"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 if the input was rejected."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hubloom").setLevel(logging.INFO)
    try:
        result = options.run(spark or build_session(), options)
    except _HANDLED_ERRORS as error:
        logger.error("refused: %s", error)
        return 1
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0
