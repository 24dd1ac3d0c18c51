"""Reference SQL that computes each layer job's expected output from the input tables."""

from hubloom.advertising.feeds import (
    ACTIONS,
    BANNERS,
    CAMPAIGNS,
    FEEDS,
    INSTALLS,
    SHOWS,
    USERS,
)
from hubloom.advertising.model import HISTORY_SATELLITES, ORPHAN_CHECKS
from hubloom.advertising.sql import VAULT, VAULT_TABLES, hash_diff_sql, key_hash
from hubloom.advertising.sql_parts import (
    CSV_RECORDS_CTE,
    PRICE_COLUMNS_SQL,
    FEED_STEMS_SQL,
    all_not_null,
    cleansed,
    quote_literals,
    parse_csv_records_sql,
    union_all_sql,
)
from hubloom.schema import Feed


def header_to_column_sql(feed: Feed, name: str) -> str:
    """Build a CASE expression that maps a CSV header to its column name, or null if unknown."""
    when_clauses = (
        f"WHEN {name} IN ({quote_literals([field.header, field.plain_header])}) THEN '{field.name}'"
        for field in feed.fields
    )
    return f"CASE {' '.join(when_clauses)} END"


def _faults_sql(feed: Feed) -> str:
    return f"""
        WITH bad_headers AS (
            FROM headers WHERE file_name = '{feed.file_name}'
            AND list_unique(list_transform(cells, lambda n: {header_to_column_sql(feed, "n")})) < len(cells)
        )
        SELECT folder_id, file_name, line_no, 'bad_header' AS fault, NULL AS column_name, line_text
        FROM bad_headers
        UNION ALL
        SELECT folder_id, file_name, line_no, why[1], why[2], line_text
        FROM (
            SELECT *, if(len(cells) > len(names), ['surplus_fields'], fault) AS why
            FROM {parse_csv_records_sql(feed)} ANTI JOIN bad_headers USING (folder_id))
        WHERE why IS NOT NULL"""


def valid_files_sql(feed: Feed) -> str:
    """Build a subquery for the ``folder_id`` of each of the feed's files that passes validation."""
    return f"""(
        SELECT folder_id FROM headers WHERE file_name = '{feed.file_name}'
        EXCEPT SELECT folder_id FROM ({_faults_sql(feed)}))"""


def _staged_rows_sql(feed: Feed) -> str:
    return f"""
        WITH {CSV_RECORDS_CTE}
        SELECT folder_id, line_no, {", ".join(feed.columns)}
        FROM {parse_csv_records_sql(feed)} JOIN {valid_files_sql(feed)} USING (folder_id)"""


STAGE_SHOWS = _staged_rows_sql(SHOWS)
STAGE_ACTIONS = _staged_rows_sql(ACTIONS)
STAGE_INSTALLS = _staged_rows_sql(INSTALLS)
STAGE_USER = _staged_rows_sql(USERS)
STAGE_BANNER = _staged_rows_sql(BANNERS)
STAGE_CAMPAIGN = _staged_rows_sql(CAMPAIGNS)

STAGING_REJECTS = (
    f"WITH {CSV_RECORDS_CTE} {union_all_sql([_faults_sql(feed) for feed in FEEDS])}"
)

LOAD_STAGING = f"""
WITH {CSV_RECORDS_CTE}, expected AS (
    SELECT folder_id, feed, feed || '.csv' AS file_name
    FROM (SELECT folder_id, unnest([{FEED_STEMS_SQL}]) AS feed FROM (SELECT DISTINCT folder_id FROM headers))
), sizes AS (
    SELECT folder_id, file_name, count(*) FILTER (NOT is_header AND line_text <> '') AS n
    FROM split_lines GROUP BY ALL
), refused AS (
    SELECT DISTINCT folder_id, file_name, true AS is_refused FROM ({STAGING_REJECTS})
)
SELECT folder_id, feed,
       CASE WHEN n IS NULL THEN 'missing' WHEN is_refused THEN 'rejected' ELSE 'loaded' END
           AS status,
       coalesce(n, 0) AS records, if(status = 'loaded', n, 0) AS staged_rows
FROM expected
LEFT JOIN sizes USING (folder_id, file_name)
LEFT JOIN refused USING (folder_id, file_name)"""

CLEANSE_SHOWS = f"SELECT * FROM {cleansed(SHOWS)}"
CLEANSE_ACTIONS = f"SELECT * FROM {cleansed(ACTIONS)}"
CLEANSE_INSTALLS = f"SELECT * FROM {cleansed(INSTALLS)}"
CLEANSE_USER = f"SELECT * FROM {cleansed(USERS)}"
CLEANSE_BANNER = f"SELECT * FROM {cleansed(BANNERS)}"
CLEANSE_CAMPAIGN = f"SELECT * FROM {cleansed(CAMPAIGNS)}"


def _cleansing_counts_sql(feed: Feed) -> str:
    return f"""
        SELECT '{feed.table}' AS table_name, load_ts, count(*) AS staged_rows,
               count(*) FILTER ({all_not_null(feed.essential)}) AS cleansed_rows,
               staged_rows - cleansed_rows AS dropped_rows
        FROM {feed.table} GROUP BY load_ts"""


def _dropped_rows_sql(feed: Feed) -> str:
    missing_names_sql = ", ".join(
        f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in feed.essential
    )
    return f"""
        SELECT '{feed.table}' AS table_name, load_id, load_ts,
               concat_ws(',', {missing_names_sql}) AS missing_columns
        FROM {feed.table} WHERE missing_columns <> ''"""


LOAD_CLEANSED = union_all_sql([_cleansing_counts_sql(feed) for feed in FEEDS])
CLEANSING_REJECTS = union_all_sql([_dropped_rows_sql(feed) for feed in FEEDS])


def _run_counts_sql(table: str) -> str:
    end_ts_sql = (
        "load_end_dts::TIMESTAMP" if "load_end_dts" in VAULT_TABLES[table] else "NULL"
    )
    return f"""
        SELECT load_ts AS load_dts, '{table}' AS table_name,
               count(*) FILTER (t.load_dts = load_ts) AS inserted,
               count(*) FILTER ({end_ts_sql} = date_trunc('second', load_ts)) AS closed,
               count(t.load_dts) AS total_rows
        FROM all_runs LEFT JOIN {table} t ON t.load_dts <= load_ts GROUP BY load_ts"""


def _fingerprint_sql(table: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT k) AS distinct_keys,
               coalesce(sum(('0x' || k[:6])::BIGINT), 0)::BIGINT AS key_sum
        FROM {table} AS t(k)"""


LOAD_VAULT = f"""
WITH {VAULT},
all_runs AS ({" UNION ".join(f"SELECT load_ts FROM {feed.table}" for feed in FEEDS)})
{union_all_sql([_run_counts_sql(table) for table in VAULT_TABLES])}"""

VAULT_FINGERPRINTS = (
    f"WITH {VAULT} {union_all_sql([_fingerprint_sql(table) for table in VAULT_TABLES])}"
)

LOAD_WAREHOUSE = f"""
WITH shown AS (
    FROM ({STAGE_SHOWS}) WHERE {all_not_null(SHOWS.essential)}
    QUALIFY row_number() OVER (
        PARTITION BY banner_id, campaign_id, user_id, geo, show_ts ORDER BY folder_id, line_no) = 1
), budgets AS (
    FROM ({STAGE_CAMPAIGN})
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY folder_id, line_no) = 1
), days AS (
    SELECT campaign_id, show_ts::DATE AS event_date, count(*) AS impressions,
           count(*) FILTER (is_clicked = 1) AS clicks
    FROM shown GROUP BY ALL
)
SELECT days.*, {PRICE_COLUMNS_SQL} FROM days JOIN budgets USING (campaign_id)"""


def _order_keys_sql(table: str, source: str, *key: str, diff: str = "NULL") -> str:
    return f"""
        SELECT '{table}' AS table_name, {key_hash(*key)} AS hash_key, {diff} AS hash_diff
        FROM {source} WHERE hash_key IS NOT NULL"""


DECLARED_MODEL_LOAD = " UNION ".join(
    [
        _order_keys_sql("hub_customer", "customer", "c_custkey"),
        _order_keys_sql("hub_customer", "orders", "o_custkey"),
        _order_keys_sql("hub_order", "orders", "o_orderkey"),
        _order_keys_sql("hub_order", "lineitem", "l_orderkey"),
        _order_keys_sql("hub_part", "lineitem", "l_partkey"),
        _order_keys_sql("lnk_order_customer", "orders", "o_orderkey", "o_custkey"),
        _order_keys_sql(
            "lnk_order_line", "lineitem", "l_orderkey", "l_partkey", "l_linenumber"
        ),
        _order_keys_sql(
            "sat_customer",
            "customer",
            "c_custkey",
            diff=hash_diff_sql("c_name", "c_mktsegment"),
        ),
    ]
)


def _feed_as_of_run_cte(feed: Feed) -> str:
    return f"""{feed.table} AS (
        SELECT t.* REPLACE (run_dts AS load_ts) FROM clocks, main.{feed.table} t
        WHERE t.load_ts = (SELECT max(load_ts) FROM main.{feed.table} WHERE load_ts <= run_dts))"""


def _check_per_run_sql(kind: str, name: str, rows: str, count: str) -> str:
    return f"""
        SELECT run_dts, '{kind}' AS check_kind, '{name}' AS check_name, {count} AS observed,
               max(load_dts) FILTER ('{kind}' = 'row_count') AS newest_load_dts
        FROM clocks LEFT JOIN {rows} ON load_dts <= run_dts GROUP BY run_dts"""


def _orphans_per_run_sql(child: str, parent: str) -> str:
    child_rows_sql = f"""(SELECT c.load_dts, coalesce(p.load_dts, 'infinity') AS adopted
                FROM {child} c LEFT JOIN {parent} p USING ({parent}_hk))"""
    orphan_count_sql = "count(*) FILTER (adopted > run_dts)"
    return _check_per_run_sql(
        "orphans", f"{child}->{parent}", child_rows_sql, orphan_count_sql
    )


_CHECKS_PER_RUN = [
    *(
        _check_per_run_sql("row_count", table, table, "count(load_dts)")
        for table in VAULT_TABLES
    ),
    *(_orphans_per_run_sql(*pair) for pair in ORPHAN_CHECKS),
    *(
        _check_per_run_sql(
            "current", table.name, table.name, f"count(DISTINCT {table.hash_column})"
        )
        for table in HISTORY_SATELLITES
    ),
]

SCHEDULED_VAULT_RUNS = f"""
WITH staged AS ({union_all_sql([f"SELECT load_ts FROM main.{feed.table}" for feed in FEEDS])}),
clocks AS (
    SELECT load_ts + INTERVAL 1 HOUR AS run_dts FROM staged
    UNION SELECT max(load_ts) + INTERVAL 25 HOUR FROM staged HAVING count(*) > 0
), {", ".join(map(_feed_as_of_run_cte, FEEDS))}, {VAULT}, judged AS (
    SELECT *, if(observed = 0, check_kind = 'row_count', check_kind = 'orphans') AS is_issue
    FROM ({union_all_sql(_CHECKS_PER_RUN)})
)
SELECT * EXCLUDE (newest_load_dts),
       if(bool_or(is_issue) OVER (PARTITION BY run_dts), 'with warnings', 'passed') AS verdict,
       newest_load_dts
FROM judged"""
