"""Check that per-task memory during compaction does not grow with the size of a daily partition."""

import json
from datetime import datetime

from hubloom.sources.topics import MESSAGE_SCHEMA
from hubloom.streaming import landing
from hubloom.streaming.compaction import compact
from hubloom.streaming.zone import LandingZone
from tests.frames import create_df
from tests.metering import metered


def test_compacts_each_large_partition_in_its_own_task_without_sorting(
    spark, tmp_path, monkeypatch
):
    num_days, rows_per_day = 6, 200
    rows = [
        (
            0,
            n,
            datetime(2025, 3, 1 + n % num_days),
            None,
            json.dumps({"_source": "s", "n": n}),
        )
        for n in range(num_days * rows_per_day)
    ]
    job = landing.LandingJob(spark, str(tmp_path))
    job.process(job.prepare(create_df(spark, MESSAGE_SCHEMA, rows)), batch_id=0)
    zone = LandingZone(spark, str(tmp_path))

    monkeypatch.setattr(landing, "_ROWS_PER_FILE", rows_per_day // 2)
    with metered(spark) as metrics:
        report = compact(zone)
    assert [row.row_count for row in report.collect()] == [rows_per_day] * num_days
    task_ids = {
        path.rpartition("/part-")[2][:5] for path in zone.read("s").inputFiles()
    }
    assert len(task_ids) == num_days
    assert metrics.writers_memory == 0
