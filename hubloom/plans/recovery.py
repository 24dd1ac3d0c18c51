"""Failure simulation on real data and storage, verifying that a partial vault run is retryable."""

import logging
from collections.abc import Iterable

from pyspark.sql import SparkSession

from hubloom.functions.times import ONE_MICROSECOND
from hubloom.plans.vault_loads import (
    catch_up,
    check_newest_run,
    read_cleansed_sources,
    discover_loads,
)
from hubloom.sources.loads import filter_by_coverage
from hubloom.vault import RunOrderError, Vault, VaultModel

logger = logging.getLogger(__name__)


def simulate_vault_restart(
    spark: SparkSession,
    cleansed_path: str,
    vault_path: str,
    model: VaultModel,
    stop_after: Iterable[str],
) -> Vault:
    """Load all runs into a new vault, interrupting the latest after the ``stop_after`` tables.

    That run is then resubmitted three times, each using only persisted state. The first retry
    completes it, the second is a no-op, and the third is backdated and must be rejected.
    """
    loads = discover_loads(spark, cleansed_path, model)

    def open_vault() -> Vault:
        vault = Vault(spark, vault_path, model)
        vault.expect(loads)
        return vault

    if loads:
        latest_load_ts = max(loads)
        source_dfs = filter_by_coverage(
            read_cleansed_sources(spark, cleansed_path, model), loads[latest_load_ts]
        )
        catch_up(open_vault(), cleansed_path, before=latest_load_ts).begin(
            source_dfs, latest_load_ts
        ).write(stop_after)
        open_vault().load(source_dfs, latest_load_ts)
        open_vault().load(source_dfs, latest_load_ts)
        try:
            open_vault().load(source_dfs, latest_load_ts - ONE_MICROSECOND)
        except RunOrderError as exc:
            logger.info("refused, as it should be: %s", exc)
        else:
            raise RuntimeError("the vault accepted a run older than its newest")
        check_newest_run(open_vault())
    return open_vault()
