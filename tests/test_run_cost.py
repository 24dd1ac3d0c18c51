"""Check that shuffle volume scales with load size, even when late rows span the whole history."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from hubloom.advertising.model import build_advertising_model
from hubloom.plans.vault_loads import (
    check_newest_run,
    read_cleansed_sources,
    discover_loads,
)
from hubloom.sources import increments
from hubloom.sources.loads import filter_by_coverage
from hubloom.vault import Vault
from tests.awkward_tables import write_tables
from tests.metering import metered

LOAD_TIMESTAMPS = [
    datetime(2025, 3, 1, 3) + timedelta(days=offset) for offset in range(20)
]
ROWS_PER_LOAD = 2_000


def generate_nightly_impressions() -> list[tuple]:
    """Generate daily loads of prior-day impressions: 3% are late, about half of them duplicates."""
    rng, rows = random.Random(0), []
    for load_idx, load_ts in enumerate(LOAD_TIMESTAMPS):
        for row_idx in range(ROWS_PER_LOAD):
            base_ts = (
                LOAD_TIMESTAMPS[rng.randrange(load_idx)]
                if load_idx and row_idx % 100 < 3
                else load_ts
            )
            show_ts = base_ts - timedelta(
                hours=20, seconds=row_idx, microseconds=row_idx % 2 * load_idx
            )
            rows.append(
                (len(rows), load_ts, 1, 1, row_idx % 50, show_ts, "", "", "", "Омск", 0)
            )
    return rows


@pytest.mark.parametrize("probe_keys", [increments.PROBE_KEYS, ROWS_PER_LOAD // 10])
def test_incremental_load_shuffle_does_not_grow_with_history(
    spark, tmp_path, monkeypatch, probe_keys
):
    monkeypatch.setattr(increments, "PROBE_KEYS", probe_keys)
    shows = generate_nightly_impressions()
    campaign = (1, LOAD_TIMESTAMPS[0], 1, Decimal(10), date.min, date.min)
    staging_dir = write_tables(tmp_path, fct_banners_show=shows, cd_campaign=[campaign])
    model = build_advertising_model().only("hub_user", "bsat_show_metrics")
    sources = read_cleansed_sources(spark, staging_dir, model)
    coverage_by_load = discover_loads(spark, staging_dir, model)

    def measure_shuffled_rows(load_ts: datetime) -> int:
        vault = Vault(spark, str(tmp_path / f"until-{load_ts:%d}"), model)
        vault.backfill(
            {name: df.filter(f"load_ts < '{load_ts}'") for name, df in sources.items()}
        )
        with metered(spark) as metrics:
            vault.load(
                filter_by_coverage(sources, coverage_by_load[load_ts]),
                load_ts,
                coverage=coverage_by_load[load_ts],
            )
            assert check_newest_run(vault) == "passed"
        distinct_events = {row[2:] for row in shows if row[1] <= load_ts}
        assert vault.table("bsat_show_metrics").count() == len(distinct_events)
        return metrics.shuffled_rows

    second_run_rows = measure_shuffled_rows(LOAD_TIMESTAMPS[1])
    last_run_rows = measure_shuffled_rows(LOAD_TIMESTAMPS[-1])
    assert ROWS_PER_LOAD < last_run_rows <= 1.1 * second_run_rows
