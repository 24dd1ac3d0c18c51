"""Load the advertising vault from the cleansed layer."""

from collections.abc import Iterable
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubloom.advertising.facts import Facts
from hubloom.advertising.feeds import FEEDS
from hubloom.advertising.model import ORPHAN_CHECKS, build_advertising_model
from hubloom.functions.times import to_naive_utc, instant
from hubloom.operators.rows import aggregate_per_table, union_all
from hubloom.runtime import background_jobs, materialize
from hubloom.schema import Feed
from hubloom.sources.loads import (
    LoadCoverage,
    filter_by_coverage,
    get_latest_loads,
    build_load_calendar,
)
from hubloom.vault import Vault, VaultModel, VirtualVault, checks
from hubloom.vault.reader import VaultReader
from hubloom.vault.stored import VaultSnapshot


class NothingToLoadError(ValueError):
    """Raised when no cleansed table has a load at or before the run timestamp."""


def _get_model_feeds(model: VaultModel) -> list[Feed]:
    return [feed for feed in FEEDS if feed.table in model.sources]


def _get_orphan_checks(model: VaultModel) -> list[checks.TablePair]:
    return [pair for pair in ORPHAN_CHECKS if set(pair) <= set(model.names)]


def read_cleansed_sources(
    spark: SparkSession, layer_dir: str, model: VaultModel
) -> dict[str, DataFrame]:
    """Read a model's source feeds. Cleansing is cheap to reapply, so staging also works as input."""
    return {
        feed.table: Facts(spark, layer_dir).cleansed(feed)
        for feed in _get_model_feeds(model)
    }


def discover_loads(
    spark: SparkSession, layer_dir: str, model: VaultModel
) -> dict[datetime, LoadCoverage]:
    """Return the loads of a model's source feeds, including loads that are empty after cleansing."""
    staged_dfs = {
        feed.table: Facts(spark, layer_dir).staged(feed)
        for feed in _get_model_feeds(model)
    }
    return build_load_calendar(staged_dfs, model.event_times)


def _register_loads(vault: Vault, cleansed_dir: str) -> dict[datetime, LoadCoverage]:
    """Discover a layer's loads and register them with the vault so it can size its buckets."""
    calendar = discover_loads(vault.spark, cleansed_dir, vault.model)
    vault.expect(calendar)
    return calendar


def build_quality_report(vault: VaultReader) -> DataFrame:
    """Report row counts, orphans and open versions for the whole vault, with an overall status."""
    return checks.build_check_report(vault, _get_orphan_checks(vault.model))


def check_vault(vault: VaultReader) -> str:
    """Log the results of :func:`build_quality_report` and return the overall status."""
    return checks.log_report(build_quality_report(vault))


def check_newest_run(vault: VaultSnapshot) -> str:
    """Like :func:`check_vault`, but limit the orphan checks to the latest run."""
    return checks.log_checks(
        checks.check_latest_run(vault, _get_orphan_checks(vault.model))
    )


def load_run(
    vault: Vault, cleansed_dir: str, run_ts: datetime, *, resume: bool = True
) -> str:
    """Load the cleansed layer as of ``run_ts`` in one run and return the quality check status.

    The run uses each table's latest load up to ``run_ts``, even if an earlier run already processed
    it. If no table has one, :class:`NothingToLoadError` is raised and nothing is written.
    """
    coverage = get_latest_loads(
        _register_loads(vault, cleansed_dir), to_naive_utc(run_ts)
    )
    _load_covered_rows(
        vault,
        read_cleansed_sources(vault.spark, cleansed_dir, vault.model),
        coverage,
        run_ts,
        resume,
    )
    return check_newest_run(vault)


def _load_covered_rows(
    vault: Vault,
    sources: dict[str, DataFrame],
    coverage: LoadCoverage,
    run_ts: datetime,
    resume: bool = True,
) -> None:
    if not coverage:
        raise NothingToLoadError(f"no rows were staged at or before {run_ts}")
    vault.load(
        filter_by_coverage(sources, coverage), run_ts, resume=resume, coverage=coverage
    )


def run_schedule(
    vault: Vault, cleansed_dir: str, run_timestamps: Iterable[datetime]
) -> DataFrame:
    """Create the vault tables, then load and check the whole vault at each run timestamp.

    Each run selects its loads as in :func:`load_run`.

    Returns:
        The :func:`build_quality_report` rows per ``run_dts``, with each table's ``newest_load_dts``.
    """
    vault.create_tables()
    calendar = _register_loads(vault, cleansed_dir)
    sources = read_cleansed_sources(vault.spark, cleansed_dir, vault.model)

    def run_checks(run_ts: datetime) -> DataFrame:
        report_df = materialize(_build_run_report(vault, run_ts), "checks")
        checks.log_report(report_df)
        return report_df

    with background_jobs(vault.spark, threads=1) as submit:
        futures = []
        for run_ts in run_timestamps:
            _load_covered_rows(
                vault, sources, get_latest_loads(calendar, to_naive_utc(run_ts)), run_ts
            )
            futures.append(submit(run_checks, run_ts))
    if not futures:
        return _build_run_report(vault, datetime.max).limit(0)
    return union_all(future.result() for future in futures)


def _build_run_report(vault: Vault, run_ts: datetime) -> DataFrame:
    snapshot = vault.as_of(run_ts)
    load_time_dfs = {
        name: snapshot.stored_rows(name).select("load_dts")
        for name in vault.model.reported_names
    }
    latest_df = aggregate_per_table(
        load_time_dfs, "check_name", F.max("load_dts").alias("newest_load_dts")
    )
    latest_df = latest_df.withColumn("check_kind", F.lit("row_count"))
    report_df = build_quality_report(snapshot).join(
        latest_df, ["check_kind", "check_name"], "left"
    )
    return report_df.select(instant(run_ts).alias("run_dts"), "*")


def catch_up(
    vault: Vault,
    cleansed_dir: str,
    *,
    before: datetime = datetime.max,
    check: bool = True,
) -> Vault:
    """Apply each unprocessed load in the cleansed layer, oldest first.

    A load counts as processed if it is the latest one at or before a stored run's timestamp.

    Args:
        before: skip loads at or after this timestamp.
        check: log the quality checks after each run. They read a snapshot as of that run and only
            warn, so they do not block the next run.
    """
    calendar = _register_loads(vault, cleansed_dir)
    run_timestamps = vault.runs()
    sources = read_cleansed_sources(vault.spark, cleansed_dir, vault.model)
    with background_jobs(vault.spark, threads=1) as submit:
        for load_ts, next_load_ts in pairwise([*calendar, datetime.max]):
            if load_ts < before and not any(
                load_ts <= run_ts < next_load_ts for run_ts in run_timestamps
            ):
                _load_covered_rows(vault, sources, calendar[load_ts], load_ts)
                if check:
                    submit(check_newest_run, vault.as_of(load_ts))
    return vault


def backfill(vault: Vault, cleansed_dir: str) -> Vault:
    """Backfill an empty vault with all cleansed loads. Faster than :func:`catch_up`."""
    sources = read_cleansed_sources(vault.spark, cleansed_dir, vault.model)
    vault.backfill(sources, discover_loads(vault.spark, cleansed_dir, vault.model))
    return vault


def build_virtual_vault(
    spark: SparkSession, layer_dir: str, *tables: str
) -> VirtualVault:
    """Build the given hubs, links and satellites as views over a layer that retains all loads."""
    model = build_advertising_model(extended=True).only(*tables)
    return VirtualVault(spark, read_cleansed_sources(spark, layer_dir, model), model)
