"""Check every physical plan an operator executes when its inputs are too large to broadcast."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from hubloom.llm import queries
from hubloom.operators import skew
from hubloom.runtime import materialize, clone_session
from tests.comparison import assert_rows_equal, to_sorted_rows

NATIVE_QUERIES = [queries.line_dedup, queries.decontamination]
QUERIES_WITH_SIZE_CHECKS = [
    queries.decontamination,
    queries.exact_dedup,
    queries.source_mixing,
]
OTHER_QUERIES = [
    queries.simhash_dedup,
    queries.html_extraction,
    queries.lm_scoring,
    queries.token_counts,
]


@pytest.mark.parametrize(
    "query", dict.fromkeys(NATIVE_QUERIES + QUERIES_WITH_SIZE_CHECKS + OTHER_QUERIES)
)
def test_plans_avoid_cartesian_and_broadcast_joins(
    spark, data_root, monkeypatch, query
):
    data_dir = str(data_root / "sf0.001")
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, path)

    with monkeypatch.context() as patch:
        patch.setattr(skew, "BROADCAST_ROWS", 0)
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        no_broadcast_session = clone_session(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        )
        result = materialize(query(no_broadcast_session, data_dir), "result")

    assert not re.findall("Cartesian|NestedLoop|BroadcastHashJoin", "".join(plans))
    if query in NATIVE_QUERIES:
        assert not re.findall("Python|Pandas|Arrow|RDD", "".join(plans))
    if query in QUERIES_WITH_SIZE_CHECKS:
        assert_rows_equal(result, to_sorted_rows(query(spark, data_dir)))
