"""Reference SQL for the recipes, defined over the input tables."""

from hubloom.advertising import sql as vault
from hubloom.advertising.feeds import ACTIONS, BANNERS, CAMPAIGNS, FEEDS, SHOWS, USERS
from hubloom.advertising.sql_parts import (
    DELIVERY_COUNTS_SQL,
    CSV_RECORDS_CTE,
    IMPRESSIONS_CTE,
    JSON_OBJECTS_CTE,
    cleansed,
    latest_records_sql,
    deduplicate_per_load_sql,
    rounded_ratio,
    campaign_status_sql,
    parse_json_messages_sql,
    parse_csv_records_sql,
    union_all_sql,
)
from hubloom.plans.sql import header_to_column_sql, valid_files_sql

_FOLDER = "folder_id::VARCHAR AS folder"
_IS_OPEN = "load_end_dts = '9999-12-31 00:00:00'"

CSV_SCAN = f"""
WITH {CSV_RECORDS_CTE}
SELECT {_FOLDER}, line_no, {", ".join(f"raw_{name} AS {name}" for name in SHOWS.columns)}
FROM {parse_csv_records_sql(SHOWS)}"""

CSV_DIR_SCAN = f"""
WITH {CSV_RECORDS_CTE}, named AS (
    SELECT *, list_filter(names, lambda n, i: list_position(names, n) = i AND n <> '_source')
              AS unique_names
    FROM csv_records WHERE file_name LIKE '%.csv'
)
SELECT {_FOLDER}, file_name[:-5] AS source, line_no,
       to_json(map(unique_names, list_transform(unique_names,
           lambda n: cells[len(names) + 1 - list_position(list_reverse(names), n)]
       )))::VARCHAR AS record
FROM named"""

RENAME_COLUMNS = f"WITH {CSV_RECORDS_CTE} " + union_all_sql(
    [f"""SELECT *, {header_to_column_sql(feed, "header_name")} AS column_name
            FROM (SELECT {_FOLDER}, file_name, unnest(cells) AS header_name FROM headers)
            WHERE file_name = '{feed.file_name}'""" for feed in FEEDS]
)

AUDIT_COLUMNS = f"""
WITH {CSV_RECORDS_CTE}, steps AS (
    SELECT *, line_no - lag(line_no) OVER (PARTITION BY folder_id ORDER BY line_no) AS step
    FROM split_lines JOIN {valid_files_sql(SHOWS)} USING (folder_id)
    WHERE file_name = '{SHOWS.file_name}'
)
SELECT (sum(step) OVER (ORDER BY folder_id, line_no))::BIGINT AS load_id,
       TIMESTAMP '2025-10-03 03:00:00' AS load_ts, {_FOLDER}, line_no
FROM steps QUALIFY NOT is_header AND line_text <> ''"""

TABLE_SCAN = "SELECT load_id, show_ts, user_id, banner_id, campaign_id, geo FROM fct_banners_show"

OVERWRITE_SINK = (
    "SELECT * FROM cd_user WHERE load_ts = (SELECT max(load_ts) FROM cd_user)"
)

APPEND_SINK = """
SELECT load_ts, count(*) AS stored_rows, count(*) AS reported_rows FROM fct_actions GROUP BY ALL"""

CREATE_TABLES = union_all_sql(
    [
        *(
            f"SELECT 'staging.{feed.table}' AS table_name, count(*) AS row_count FROM {feed.table}"
            for feed in FEEDS
        ),
        *(f"SELECT 'cleansed.{feed.table}', 0" for feed in FEEDS),
        *(f"SELECT 'vault.{table}', 0" for table in vault.VAULT_TABLES),
    ]
)

HASH_KEY = f"""
SELECT load_id, {vault.SHOW_KEY} AS show_key, {vault.GEO_KEY} AS geo_key FROM fct_banners_show"""

_USER_DIFF = vault.hash_diff_sql("segment", "tariff", "date_create", "date_end")

HASH_DIFF = f"SELECT load_id, {_USER_DIFF} AS hash_diff FROM cd_user"

CANONICAL_TEXT = """
SELECT load_id, user_id::VARCHAR AS user_id, session_start || '+00' AS session_start, actions
FROM fct_actions"""

PARSE_DOTTED_DATE = f"""
WITH {JSON_OBJECTS_CTE}
SELECT partition_id, msg_offset, body ->> 'start_date' AS sent_text, start_date
FROM {parse_json_messages_sql(CAMPAIGNS)}"""

PARSE_ISO = f"""
WITH {JSON_OBJECTS_CTE}
SELECT partition_id, msg_offset, body ->> 'timestamp' AS sent_text, show_ts
FROM {parse_json_messages_sql(SHOWS)}"""

EVENT_DATE = f"""
WITH {IMPRESSIONS_CTE}
SELECT event_date, load_ts::DATE AS load_date, {DELIVERY_COUNTS_SQL} FROM impression_rows GROUP BY ALL"""

TOTAL_BUDGET = f"SELECT load_id, campaign_id, {vault.TOTAL_BUDGET} AS total_budget FROM cd_campaign"

CAMPAIGN_STATUS = f"""
SELECT load_id, campaign_id, {campaign_status_sql("load_ts::DATE")} AS status FROM cd_campaign"""

DERIVED_FLAGS = """
SELECT load_id, (is_clicked = 1) IS TRUE AS is_click, (show_ts > load_ts) IS TRUE AS is_future
FROM fct_banners_show"""

AD_RATIOS = f"""
WITH {IMPRESSIONS_CTE}, totals AS (
    SELECT campaign_id, {DELIVERY_COUNTS_SQL}, min(daily_budget) * count(DISTINCT event_date) AS spend
    FROM impression_rows JOIN {latest_records_sql(CAMPAIGNS)} USING (campaign_id) GROUP BY ALL
)
SELECT campaign_id, {rounded_ratio("1000 * spend", "impressions")} AS cpm,
       {rounded_ratio("spend", "clicks")} AS cpc,
       {rounded_ratio("clicks", "impressions", "DECIMAL(10,6)")} AS ctr
FROM totals"""

DROP_NULL_KEYS = """
SELECT load_id, banner_id, campaign_id FROM fct_banners_show
WHERE banner_id IS NOT NULL AND campaign_id IS NOT NULL"""

LOAD_METADATA = f"""
SELECT hub_banner_hk, load_dts, load_end_dts, record_source FROM ({vault.SAT_BANNER})"""

CURRENT_ROWS = (
    f"SELECT * EXCLUDE (load_end_dts) FROM ({vault.SAT_USER}) WHERE {_IS_OPEN}"
)

JOIN_INNER = f"""
SELECT lnk_install_hk, hub_user_hk, install_timestamp, user_id
FROM ({vault.LNK_INSTALL}) JOIN ({vault.HUB_USER}) USING (hub_user_hk)"""

JOIN_LEFT_CURRENT = f"""
SELECT lnk_banner_campaign_hk, hub_campaign_hk, daily_budget, status
FROM ({vault.LNK_BANNER_CAMPAIGN})
LEFT JOIN (FROM ({vault.SAT_CAMPAIGN}) WHERE {_IS_OPEN}) USING (hub_campaign_hk)"""

JOIN_AGGREGATE_BACK = f"""
WITH {IMPRESSIONS_CTE}
SELECT load_id, campaign_id, event_date, count(*) OVER same_day AS impressions,
       count(*) FILTER (clicked) OVER same_day AS clicks
FROM impression_rows WINDOW same_day AS (PARTITION BY campaign_id, event_date)"""

JOIN_SEMI_CHANGED = f"""
SELECT user_id, hash_diff FROM {vault.versions(USERS)}
QUALIFY lead(load_ts) OVER (PARTITION BY user_id ORDER BY load_ts)
        = (SELECT max(load_ts) FROM {cleansed(USERS)})"""

JOIN_ANTI_NEW = f"""
SELECT banner_id FROM {cleansed(BANNERS)} GROUP BY banner_id
HAVING min(load_ts) = (SELECT max(load_ts) FROM {cleansed(BANNERS)})"""

JOIN_ANTI_ORPHANS = (
    f"SELECT * FROM ({vault.HUB_USER}) ANTI JOIN cd_user USING (user_id)"
)

INSERT_IF_ABSENT = f"""
SELECT * FROM {deduplicate_per_load_sql(SHOWS)}
QUALIFY min(load_ts) OVER (PARTITION BY banner_id, campaign_id, user_id, geo, show_ts)
        = max(load_ts) OVER ()"""

DISTINCT_KEYS = f"SELECT DISTINCT user_id, session_start FROM {cleansed(ACTIONS)}"

UNION_DISTINCT = f"SELECT user_id FROM ({vault.HUB_USER})"

COUNT_ROWS = union_all_sql(
    [
        f"SELECT '{f.table}' AS table_name, count(*) AS row_count FROM {f.table}"
        for f in FEEDS
    ]
)
