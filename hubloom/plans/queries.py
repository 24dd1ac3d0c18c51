"""Entry points that run the layer jobs on a directory of input tables, writing to scratch storage.

Each function takes a Spark session and that directory, and returns the job's output or report.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubloom.advertising.feeds import (
    ACTIONS,
    BANNERS,
    CAMPAIGNS,
    FEEDS,
    INSTALLS,
    SHOWS,
    USERS,
)
from hubloom.advertising.model import HUBS, LINKS, build_advertising_model
from hubloom.marts.campaign_days import daily_metrics_from_vault
from hubloom.operators.rows import union_all
from hubloom.plans import cleansing, staging, vault_loads
from hubloom.plans.orders_model import ORDERS_MODEL
from hubloom.plans.recovery import simulate_vault_restart
from hubloom.plans.warehouse import Warehouse
from hubloom.runtime import new_scratch_path
from hubloom.schema import Feed
from hubloom.sources.archives import (
    DELIVERY_TIME,
    read_archived_lines,
    unpack_lines,
    with_archived_line_numbers,
)
from hubloom.sources.deliveries import Delivery
from hubloom.sources.tables import read_table, replace_table
from hubloom.vault import Vault
from hubloom.vault.checks import fingerprints

_FOLDER_ID = "bigint(folder) AS folder_id"


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all six feeds from CSV files and report status and row counts per folder and feed."""
    inbox = unpack_lines(read_archived_lines(spark, data_dir))
    report_df = staging.load_staging(
        spark, inbox, new_scratch_path(spark, "staging"), DELIVERY_TIME
    )
    return report_df.selectExpr(_FOLDER_ID, "feed", "status", "records", "staged_rows")


def _stage_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lines_df = read_archived_lines(spark, data_dir).filter(
        F.col("file_name") == feed.file_name
    )
    staging_path = new_scratch_path(spark, "staging")
    staging.load_staging(
        spark, unpack_lines(lines_df), staging_path, DELIVERY_TIME, feeds=[feed]
    )
    staged_df = with_archived_line_numbers(
        read_table(spark, staging_path, feed.table), lines_df
    )
    return staged_df.selectExpr(_FOLDER_ID, "line_no", *feed.columns)


def stage_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage impressions from all valid files and return the typed rows."""
    return _stage_feed(spark, data_dir, SHOWS)


def stage_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage user actions from all valid files and return the typed rows."""
    return _stage_feed(spark, data_dir, ACTIONS)


def stage_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage installs from all valid files and return the typed rows."""
    return _stage_feed(spark, data_dir, INSTALLS)


def stage_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage users from all valid files and return the typed rows."""
    return _stage_feed(spark, data_dir, USERS)


def stage_banner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage banners from all valid files and return the typed rows."""
    return _stage_feed(spark, data_dir, BANNERS)


def stage_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage campaigns from all valid files and return the typed rows."""
    return _stage_feed(spark, data_dir, CAMPAIGNS)


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return every archived line that causes staging to reject its file."""
    delivery = Delivery.from_lines(read_archived_lines(spark, data_dir))
    invalid_df = staging.find_invalid_lines(
        union_all(staging.validate_delivery_lines(delivery, feed) for feed in FEEDS)
    )
    quarantined_df = replace_table(
        invalid_df, new_scratch_path(spark, "quarantine"), staging.REJECTS_TABLE
    )
    return quarantined_df.selectExpr(_FOLDER_ID, "* EXCEPT (folder)")


def load_cleansed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse all six feeds, and count the rows kept and dropped per load."""
    return cleansing.load_cleansed(spark, data_dir, new_scratch_path(spark, "cleansed"))


def _cleanse_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    cleansed_path = new_scratch_path(spark, "cleansed")
    cleansing.load_cleansed(spark, data_dir, cleansed_path, [feed])
    return read_table(spark, cleansed_path, feed.table, feed.schema)


def cleanse_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return impressions with a non-null banner, campaign, user, timestamp, geo and OS."""
    return _cleanse_feed(spark, data_dir, SHOWS)


def cleanse_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actions with a non-null user and session."""
    return _cleanse_feed(spark, data_dir, ACTIONS)


def cleanse_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return installs with a non-null user, timestamp and source."""
    return _cleanse_feed(spark, data_dir, INSTALLS)


def cleanse_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user rows with a non-null id."""
    return _cleanse_feed(spark, data_dir, USERS)


def cleanse_banner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return banner rows with a non-null id."""
    return _cleanse_feed(spark, data_dir, BANNERS)


def cleanse_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign rows with a non-null id, budget, start date and end date."""
    return _cleanse_feed(spark, data_dir, CAMPAIGNS)


def cleansing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the staged rows that cleansing drops and report each row's missing columns."""
    return cleansing.quarantine_incomplete(
        spark, data_dir, new_scratch_path(spark, "quarantine")
    )


def load_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vault incrementally and report the rows inserted and end-dated by each run."""
    vault = Vault(spark, new_scratch_path(spark, "vault"), build_advertising_model())
    return vault_loads.catch_up(vault, data_dir).load_log().drop("unchanged")


def scheduled_vault_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return check results for runs one hour after each load, plus a final run one day later."""
    vault = Vault(spark, new_scratch_path(spark, "vault"), build_advertising_model())
    loads = vault_loads.discover_loads(spark, data_dir, vault.model)
    run_times = [load_ts + timedelta(hours=1) for load_ts in loads]
    run_times += [last_run_ts + timedelta(days=1) for last_run_ts in run_times[-1:]]
    return vault_loads.run_schedule(vault, data_dir, run_times)


def backfill_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all past runs into a new vault in one pass, reporting as :func:`load_vault` does."""
    vault = Vault(spark, new_scratch_path(spark, "vault"), build_advertising_model())
    return vault_loads.backfill(vault, data_dir).load_log().drop("unchanged")


def load_vault_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table fingerprints after interrupting and retrying the latest vault run.

    The run is interrupted after writing its hubs, links and one satellite.
    """
    vault = simulate_vault_restart(
        spark,
        data_dir,
        new_scratch_path(spark, "vault"),
        build_advertising_model(),
        stop_after=[*(table.name for table in HUBS + LINKS), "sat_user"],
    )
    return fingerprints(vault)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files through every layer and return daily campaign cost metrics from the vault."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.load(unpack_lines(read_archived_lines(spark, data_dir)), DELIVERY_TIME)
    return daily_metrics_from_vault(warehouse.vault)


def declared_model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders model into an empty vault and return each table's hash keys and hashdiffs."""
    vault = Vault(spark, new_scratch_path(spark, "vault"), ORDERS_MODEL)
    source_dfs = {
        name: read_table(spark, data_dir, name) for name in ORDERS_MODEL.sources
    }
    vault.load(source_dfs, DELIVERY_TIME)
    table_dfs = (
        vault.table(table.name).withColumns(
            {"table_name": F.lit(table.name), "hash_key": F.col(table.hash_column)}
        )
        for table in ORDERS_MODEL.tables
    )
    return union_all(table_dfs).select("table_name", "hash_key", "hash_diff")
