"""End-to-end batch pipeline from CSV files or landed messages to a validated vault."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hubloom.advertising.feeds import FEEDS
from hubloom.advertising.model import build_advertising_model
from hubloom.plans.cleansing import load_cleansed
from hubloom.plans.staging import REPORT_TABLE, load_staging
from hubloom.plans.vault_loads import NothingToLoadError, load_run
from hubloom.runtime import run_in_parallel
from hubloom.sources import files
from hubloom.sources.tables import create_table, read_table
from hubloom.streaming.to_staging import stage_landed
from hubloom.streaming.zone import LandingZone
from hubloom.vault import Vault

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """The staging, cleansed and vault layers under one root directory."""

    spark: SparkSession
    root: str

    @property
    def staging(self) -> str:
        """The directory of the staging tables."""
        return f"{self.root}/staging"

    @property
    def cleansed(self) -> str:
        """The directory of the cleansed tables."""
        return f"{self.root}/cleansed"

    @property
    def vault(self) -> Vault:
        """The advertising vault."""
        return Vault(self.spark, f"{self.root}/vault", build_advertising_model())

    def create_tables(self) -> None:
        """Create any missing tables in all three layers as empty tables with their schemas."""
        table_specs = [
            (layer_dir, feed)
            for layer_dir in (self.staging, self.cleansed)
            for feed in FEEDS
        ]
        run_in_parallel(
            self.spark,
            lambda spec: create_table(
                self.spark, spec[0], spec[1].table, spec[1].schema
            ),
            table_specs,
        )
        self.vault.create_tables()

    def tables(self) -> dict[str, DataFrame]:
        """Return the stored tables, keyed by ``layer.name``."""
        vault = self.vault
        layer_dirs = {"staging": self.staging, "cleansed": self.cleansed}
        vault_tables = set(files.list_names(self.spark, vault.root)) & set(
            vault.model.reported_names
        )
        return {
            f"{name}.{feed.table}": read_table(
                self.spark, layer_dir, feed.table, feed.schema
            )
            for name, layer_dir in layer_dirs.items()
            for feed in FEEDS
        } | {f"vault.{name}": vault.table(name) for name in sorted(vault_tables)}

    def load(
        self,
        inbox_dir: str,
        load_ts: datetime,
        *,
        strict: bool = False,
        multiline: bool = False,
    ) -> DataFrame:
        """Load one delivery through all layers and return its file report.

        Rerunning the latest load is a no-op, and an older load is rejected before any layer is
        modified. With ``strict``, so is a delivery with a missing or invalid file.
        """
        if self.vault.is_due(load_ts):
            load_staging(
                self.spark,
                inbox_dir,
                self.staging,
                load_ts,
                strict=strict,
                multiline=multiline,
            )
            self._load_staged(load_ts)
        return read_table(self.spark, self.staging, REPORT_TABLE)

    def load_landed(
        self, zone: LandingZone, load_ts: datetime, *, strict: bool = False
    ) -> None:
        """Like :meth:`load`, but use the landing zone's unprocessed flushes as the delivery.

        The flush offset is checkpointed after the run is committed. A failure between the two makes
        the next load replay those flushes, which the vault handles like any other duplicate rows.
        """
        if self.vault.is_due(load_ts):
            checkpoint_dir = f"{self.root}/_flushes_loaded"
            start_flush = max(
                map(int, files.list_names(self.spark, checkpoint_dir)), default=0
            )
            flushes = range(start_flush, zone.next_flush())
            stage_landed(zone, self.staging, load_ts, flushes=flushes, strict=strict)
            self._load_staged(load_ts)
            if flushes:
                files.write_text_atomically(
                    self.spark, f"{checkpoint_dir}/{flushes.stop}", f"{load_ts}\n"
                )

    def _load_staged(self, load_ts: datetime) -> None:
        """Cleanse and load, discarding any interrupted run's output since the input was restaged."""
        load_cleansed(self.spark, self.staging, self.cleansed)
        try:
            load_run(self.vault, self.cleansed, load_ts, resume=False)
        except NothingToLoadError:
            logger.warning(
                "the delivery at %s has no usable row, so the vault has no run", load_ts
            )
