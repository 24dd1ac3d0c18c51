"""Reference SQL for the exact data quality reports, defined over the input tables."""

from hubloom.advertising.feeds import (
    ACTIONS,
    CAMPAIGNS,
    DIMENSION_FEEDS,
    FACT_FEEDS,
    FEEDS,
    INSTALLS,
    SHOWS,
)
from hubloom.advertising.model import ORPHAN_CHECKS
from hubloom.advertising.sql import VAULT, VAULT_TABLES, hash_diff_sql, versions
from hubloom.advertising.sql_parts import (
    DELIVERY_COUNTS_SQL,
    IMPRESSIONS_CTE,
    JSON_OBJECTS_CTE,
    all_not_null,
    cleansed,
    latest_records_sql,
    deduplicate_per_load_sql,
    campaign_status_sql,
    parse_json_messages_sql,
    union_all_sql,
)
from hubloom.marts.sql import CAMPAIGN_DAILY_METRICS
from hubloom.schema import Feed, FeedField

_ROW_COUNTS = union_all_sql(
    [f"""SELECT '{table}' AS check_name, count(*) AS observed, observed = 0 AS is_issue
            FROM {table}""" for table in VAULT_TABLES]
)
_ORPHAN_COUNTS = union_all_sql(
    [
        f"""SELECT '{child}->{parent}', count(*), count(*) > 0
            FROM {child} ANTI JOIN {parent} USING ({parent}_hk)"""
        for child, parent in ORPHAN_CHECKS
    ]
)
_CURRENT_COUNTS = union_all_sql(
    [
        f"""SELECT '{table}' AS check_name, count(*) AS observed, false AS is_issue
            FROM {table} WHERE load_end_dts = '9999-12-31 00:00:00'"""
        for table in ("sat_user", "sat_banner", "sat_campaign")
    ]
)

QC_ROW_COUNTS = f"WITH {VAULT} {_ROW_COUNTS}"
QC_CURRENT_COUNTS = f"WITH {VAULT} {_CURRENT_COUNTS}"

QC_REPORT = f"""
WITH {VAULT}, checks AS (
    SELECT 'row_count' AS check_kind, * FROM ({_ROW_COUNTS})
    UNION ALL SELECT 'orphans', * FROM ({_ORPHAN_COUNTS})
    UNION ALL SELECT 'current', * FROM ({_CURRENT_COUNTS})
)
SELECT *, if(bool_or(is_issue) OVER (), 'with warnings', 'passed') AS verdict FROM checks"""


def _null_counts_sql(feed: Feed, column: str) -> str:
    return f"""
        SELECT '{feed.table}' AS table_name, load_ts, '{column}' AS column_name,
               count(*) AS row_count, count(*) - count({column}) AS null_rows,
               null_rows = 0 AS passed
        FROM {feed.table} GROUP BY load_ts"""


CHECK_NOT_NULL = union_all_sql(
    [_null_counts_sql(feed, name) for feed in FEEDS for name in feed.essential]
    + [_null_counts_sql(SHOWS, "is_clicked")]
)


def _repeats(feed: Feed) -> str:
    return f"""
        SELECT '{feed.table}' AS table_name, load_ts, count(copies) AS distinct_keys,
               count(*) FILTER (copies > 1) AS repeated_keys,
               coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows,
               count(*) FILTER (variants > 1) AS conflicting_keys, repeated_keys = 0 AS passed
        FROM (SELECT DISTINCT load_ts FROM {feed.table}) LEFT JOIN (
            SELECT load_ts, count(*) AS copies,
                   count(DISTINCT row({", ".join(feed.columns)})) AS variants
            FROM {feed.table} WHERE {all_not_null(feed.business_key)}
            GROUP BY load_ts, {", ".join(feed.business_key)}
        ) USING (load_ts) GROUP BY load_ts"""


CHECK_UNIQUE = union_all_sql([_repeats(feed) for feed in FEEDS])


def _missing_ids_sql(child: str, entity: str) -> str:
    return f"""
        SELECT '{child}' AS child_table, '{entity}_id' AS key_column, {entity}_id AS missing_id,
               count(*) AS child_rows, min(load_ts) AS first_load_ts, resolved_load_ts
        FROM {child} LEFT JOIN (
            SELECT {entity}_id, min(load_ts) AS resolved_load_ts FROM cd_{entity} GROUP BY ALL
        ) USING ({entity}_id)
        WHERE {entity}_id IS NOT NULL AND (resolved_load_ts <= load_ts) IS NOT TRUE GROUP BY ALL"""


CHECK_FOREIGN_KEYS = union_all_sql(
    [
        _missing_ids_sql("fct_banners_show", "user"),
        _missing_ids_sql("fct_actions", "user"),
        _missing_ids_sql("installs", "user"),
        _missing_ids_sql("fct_banners_show", "banner"),
        _missing_ids_sql("fct_banners_show", "campaign"),
    ]
)


def _type_counts_sql(feed: Feed, field: FeedField) -> str:
    raw_column = f"raw_{field.name}"
    length_check = (
        f"length({raw_column}) <= {field.max_length}" if field.max_length else "true"
    )
    return f"""
        SELECT source AS feed, '{field.name}' AS column_name, count(*) AS messages,
               count(*) - count({raw_column}) AS missing, count({raw_column}) - count({field.name}) AS unreadable,
               count(*) FILTER (NOT {length_check}) AS too_long,
               count({field.name}) FILTER ({length_check}) AS valid,
               max(length({raw_column}))::INT AS max_length
        FROM typed_{feed.table} GROUP BY source"""


CHECK_TYPES = f"""
WITH {JSON_OBJECTS_CTE}, {", ".join(f"typed_{f.table} AS {parse_json_messages_sql(f)}" for f in FEEDS)}
{union_all_sql([_type_counts_sql(feed, field) for feed in FEEDS for field in feed.fields])}"""


def _late_arrivals_sql(feed: Feed, time: str) -> str:
    return f"""
        WITH first_arrivals AS (
            SELECT {time}, min(load_ts) AS arrival
            FROM {cleansed(feed)} GROUP BY {", ".join(feed.business_key)}
        ), judged AS (
            SELECT *, (SELECT count(*) FROM (SELECT DISTINCT load_ts FROM {feed.table})
                       WHERE load_ts < arrival AND load_ts::DATE > {time}::DATE
                      )::INT AS loads_missed
            FROM first_arrivals
        )
        SELECT '{feed.table}' AS table_name, arrival AS load_ts, loads_missed, count(*) AS events,
               count(*) FILTER ({time} > arrival) AS future_events, min({time}) AS oldest_event_ts
        FROM judged GROUP BY ALL"""


LATE_ARRIVAL_PROFILE = union_all_sql(
    [
        _late_arrivals_sql(SHOWS, "show_ts"),
        _late_arrivals_sql(ACTIONS, "session_start"),
        _late_arrivals_sql(INSTALLS, "install_timestamp"),
    ]
)

STALE_CAMPAIGN_STATUS = f"""
SELECT campaign_id, load_ts AS version_dts, {campaign_status_sql("load_ts::DATE")} AS stored_status,
       {campaign_status_sql("today")} AS current_status, stored_status <> current_status AS is_stale
FROM (SELECT *, (SELECT max(load_ts)::DATE FROM cd_campaign) AS today FROM {versions(CAMPAIGNS)})
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY load_ts DESC) = 1"""

SHOWS_OUTSIDE_FLIGHT = f"""
WITH {IMPRESSIONS_CTE}
SELECT campaign_id,
       CASE WHEN start_date IS NULL THEN 'unknown_campaign'
            WHEN event_date BETWEEN start_date AND end_date THEN 'in_flight'
            WHEN event_date > end_date THEN 'after_end' ELSE 'before_start' END AS timing,
       {DELIVERY_COUNTS_SQL}, count(DISTINCT event_date) AS active_days,
       min(show_ts) AS first_show_ts, max(show_ts) AS last_show_ts
FROM impression_rows LEFT JOIN {latest_records_sql(CAMPAIGNS)} USING (campaign_id) GROUP BY ALL"""


def _distinct_shows_sql(rows: str) -> str:
    return f"""(
        SELECT banner_id, campaign_id, user_id, geo, show_ts,
               coalesce(bool_or(is_clicked = 1), false) AS clicked
        FROM {rows} WHERE {all_not_null(SHOWS.essential)} GROUP BY ALL)"""


STREAM_BATCH_RECONCILE = f"""
WITH {JSON_OBJECTS_CTE}
SELECT show_ts::DATE AS event_date,
       count(*) FILTER (s.clicked IS NOT NULL AND t.clicked IS NOT NULL) AS in_both,
       count(*) FILTER (t.clicked IS NULL) AS staged_only,
       count(*) FILTER (s.clicked IS NULL) AS topic_only,
       count(*) FILTER (s.clicked <> t.clicked) AS click_mismatches
FROM {_distinct_shows_sql(SHOWS.table)} s
FULL JOIN {_distinct_shows_sql(parse_json_messages_sql(SHOWS))} t
    USING (banner_id, campaign_id, user_id, geo, show_ts)
GROUP BY ALL"""


def _load_accounting_sql(feed: Feed) -> str:
    key = ", ".join(feed.business_key)
    return f"""
        WITH fates AS (
            SELECT load_ts, CASE
                WHEN NOT complete THEN 'dropped'
                WHEN row_number() OVER (PARTITION BY {key}, complete, load_ts) > 1 THEN 'repeated'
                WHEN load_ts > min(load_ts) OVER (PARTITION BY {key}, complete) THEN 'redelivered'
                ELSE 'new' END AS fate
            FROM (SELECT *, {all_not_null(feed.essential)} AS complete FROM {feed.table})
        )
        SELECT '{feed.table}' AS table_name, load_ts, count(*) AS staged_rows,
               count(*) FILTER (fate = 'dropped') AS dropped_rows,
               count(*) FILTER (fate = 'repeated') AS repeated_rows,
               count(*) FILTER (fate = 'redelivered') AS redelivered_events,
               count(*) FILTER (fate = 'new') AS new_events,
               new_events AS stored_events, true AS is_balanced
        FROM fates GROUP BY load_ts"""


LOAD_ACCOUNTING = union_all_sql([_load_accounting_sql(feed) for feed in FACT_FEEDS])

METRIC_DRIFT = f"""
WITH {VAULT}
SELECT m.campaign_id, event_date, impressions, cpm, min(cpm_calculated) AS lowest_stored_cpm,
       max(cpm_calculated) AS highest_stored_cpm,
       count(*) FILTER (cpm_calculated IS DISTINCT FROM cpm) AS outdated_impressions
FROM bsat_show_metrics
JOIN lnk_show USING (lnk_show_hk)
JOIN hub_campaign h USING (hub_campaign_hk)
JOIN ({CAMPAIGN_DAILY_METRICS}) m
  ON m.campaign_id = h.campaign_id AND event_date = event_timestamp::DATE
GROUP BY ALL"""


def _changes(feed: Feed, column: str) -> str:
    key, *attributes = feed.columns
    return f"""
        SELECT '{feed.table}' AS table_name, load_ts, '{column}' AS column_name,
               count(*) AS compared_keys, count(*) FILTER (changed) AS changed_keys,
               count(*) FILTER (changed AND same_hash) AS unnoticed_keys
        FROM (
            SELECT load_ts, {column} IS DISTINCT FROM lag({column}) OVER loads AS changed,
                   hash_diff = lag(hash_diff) OVER loads AS same_hash
            FROM (SELECT *, {hash_diff_sql(*attributes)} AS hash_diff FROM {deduplicate_per_load_sql(feed)})
            WINDOW loads AS (PARTITION BY {key} ORDER BY load_ts))
        WHERE same_hash IS NOT NULL GROUP BY load_ts"""


ATTRIBUTE_CHANGES = union_all_sql(
    [_changes(feed, column) for feed in DIMENSION_FEEDS for column in feed.columns[1:]]
)

BILLING_RECONCILE = f"""
WITH {IMPRESSIONS_CTE}, logged AS (
    SELECT campaign_id, banner_id, event_date, {DELIVERY_COUNTS_SQL} FROM impression_rows GROUP BY ALL
), billed AS (
    SELECT campaign_id, banner_id, spend_date AS event_date, sum(billed_impressions) AS shows,
           sum(billed_clicks) AS taps, sum(amount) AS total
    FROM (SELECT DISTINCT ON (charge_id) * FROM ad_charges)
    WHERE {all_not_null(["campaign_id", "banner_id", "spend_date"])} GROUP BY ALL
), sides AS (
    SELECT campaign_id, banner_id, event_date, coalesce(impressions, 0) AS impressions,
           coalesce(clicks, 0) AS clicks, coalesce(shows, 0)::BIGINT AS billed_impressions,
           coalesce(taps, 0)::BIGINT AS billed_clicks, coalesce(total, 0)::DECIMAL(24,2) AS amount
    FROM logged FULL JOIN billed USING (campaign_id, banner_id, event_date)
)
SELECT *, if(billed_impressions > impressions AND amount > 0, round(
    ((amount * 1000)::HUGEINT * (billed_impressions - impressions) // billed_impressions)::BIGINT
    * 0.001, 2), 0)::DECIMAL(24,2) AS overcharge
FROM sides WHERE billed_impressions <> impressions OR billed_clicks <> clicks"""
