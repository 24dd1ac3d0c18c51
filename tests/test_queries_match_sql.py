"""Compare every query that can be expressed in SQL with its reference SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from hubloom.advertising import queries as vault
from hubloom.advertising import sql as vault_sql
from hubloom.analytics import queries as analytics
from hubloom.analytics import sql as analytics_sql
from hubloom.marts import queries as marts
from hubloom.marts import sql as marts_sql
from hubloom.plans import queries as plans
from hubloom.plans import sql as plans_sql
from hubloom.quality import queries as quality
from hubloom.quality import sql as quality_sql
from hubloom.recipes import expressions, relations, storage
from hubloom.recipes import sql as recipes_sql
from hubloom.streaming import queries as streaming
from hubloom.streaming import sql as streaming_sql
from tests.awkward_tables import write_tables
from tests.comparison import assert_matches_sql, connect

_MODULES = {
    plans: plans_sql,
    quality: quality_sql,
    streaming: streaming_sql,
    vault: vault_sql,
    marts: marts_sql,
    analytics: analytics_sql,
    storage: recipes_sql,
    relations: recipes_sql,
    expressions: recipes_sql,
}

# Reference SQL is looked up by the uppercased query name, unless it is mapped explicitly here.
REFERENCE_SQL = {
    plans.backfill_vault: plans_sql.LOAD_VAULT,
    plans.load_vault_restart: plans_sql.VAULT_FINGERPRINTS,
    vault.sql_query: vault_sql.IMPRESSIONS_BY_AUDIENCE,
    streaming.stream_landing_restart: streaming_sql.LANDED_OFFSETS,
} | {
    query: getattr(sql_module, name.upper())
    for module, sql_module in _MODULES.items()
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and hasattr(sql_module, name.upper())
}


@pytest.fixture(scope="module", params=["awkward", "empty", "sf0.001"])
def tables(request, awkward_dir, data_root, tmp_path_factory) -> str:
    if request.param == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"))
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Yield a result future for each selected query. They run concurrently, as each is small."""
    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    selected_queries = dict.fromkeys(
        item.callspec.params["query"] for item in module_tests
    )
    pool = ThreadPoolExecutor(6)
    yield {
        query: pool.submit(lambda q=query: q(spark, tables).toArrow())
        for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(query, tables, results):
    with connect(tables) as connection:
        assert_matches_sql(results[query].result(), connection, REFERENCE_SQL[query])
