"""Reference SQL over the archived topic that defines each streaming job's expected final output."""

from hubloom.advertising.feeds import CAMPAIGNS, FEEDS, INSTALLS, SHOWS, USERS
from hubloom.advertising.sql_parts import (
    DELIVERY_COUNTS_SQL,
    CSV_RECORDS_CTE,
    JSON_OBJECTS_CTE,
    PRICE_COLUMNS_SQL,
    FEED_STEMS_SQL,
    all_not_null,
    latest_records_sql,
    rounded_ratio,
    parse_json_messages_sql,
    union_all_sql,
)

_FIELDS = f"""{JSON_OBJECTS_CTE}, all_fields AS (
    SELECT partition_id, msg_offset, sent_ts, source, unnest(json_keys(body)) AS field_name,
           unnest(body ->> '$.*') AS field_value, generate_subscripts(json_keys(body), 1) AS place
    FROM objects
), fields AS (
    FROM all_fields WHERE field_name <> '_source'
    QUALIFY place = max(place) OVER (PARTITION BY partition_id, msg_offset, field_name)
)"""

_IMPRESSIONS = f"""{JSON_OBJECTS_CTE}, impression_rows AS (
    SELECT banner_id, campaign_id, user_id, geo, show_ts, bool_or(is_clicked = 1) AS clicked
    FROM {parse_json_messages_sql(SHOWS)} WHERE {all_not_null(SHOWS.essential)} GROUP BY ALL
)"""

STREAM_PUBLISH = f"""
WITH {CSV_RECORDS_CTE}, tagged AS (
    SELECT folder_id, file_name[:-5] AS msg_key, line_no, names || ['_source'] AS all_names,
           list_resize(cells, len(names)) || [msg_key] AS all_values
    FROM csv_records WHERE file_name LIKE '%.csv'
), cells AS (
    SELECT folder_id, msg_key, line_no, unnest(all_names) AS field_name,
           unnest(all_values) AS field_value, generate_subscripts(all_names, 1) AS place
    FROM tagged
)
SELECT * EXCLUDE (place) FROM cells
QUALIFY place = max(place) OVER (PARTITION BY folder_id, msg_key, line_no, field_name)"""

STREAM_SOURCE = (
    "SELECT partition_id, msg_offset, sent_ts, msg_key, msg_value FROM topic_messages"
)

STREAM_DECODE = f"""
WITH {_FIELDS}
SELECT partition_id, msg_offset, objects.source, field_name, field_value
FROM topic_messages
LEFT JOIN objects USING (partition_id, msg_offset)
LEFT JOIN fields USING (partition_id, msg_offset)"""

STREAM_PARQUET_SINK = f"""
WITH {JSON_OBJECTS_CTE} SELECT source, partition_id, msg_offset, sent_ts FROM objects"""

STREAM_COUNTS = f"WITH {JSON_OBJECTS_CTE} SELECT source, count(*) AS messages FROM objects GROUP BY ALL"

STREAM_LANDING = f"""
WITH {_FIELDS}
SELECT partition_id, msg_offset, field_name, source, field_value
FROM fields WHERE field_value IS NOT NULL"""

LANDED_OFFSETS = f"""
WITH {JSON_OBJECTS_CTE}
SELECT source, partition_id, count(*) AS landed_rows,
       count(DISTINCT msg_offset) AS distinct_offsets,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM objects GROUP BY ALL"""

LANDED_DAYS = f"""
WITH {_FIELDS}
SELECT o.source, o.sent_ts::DATE AS sent_date,
       count(DISTINCT (partition_id, msg_offset)) AS row_count, count(field_value) AS value_count
FROM objects o LEFT JOIN fields USING (partition_id, msg_offset) GROUP BY ALL"""

LANDING_TO_STAGING = f"WITH {JSON_OBJECTS_CTE} " + union_all_sql(
    [f"""SELECT source AS feed, sent_ts::DATE AS sent_date, count(*) AS landed_rows,
                   count(*) - count(fault) AS staged_rows, count(fault) AS rejected_rows,
                   count(*) FILTER (fault IS NULL AND {all_not_null(feed.columns)}) AS complete_rows
            FROM {parse_json_messages_sql(feed)} GROUP BY ALL""" for feed in FEEDS]
)

STREAM_ROUTE = f"""
WITH {_FIELDS}, sources AS (SELECT source, count(*) AS source_messages FROM objects GROUP BY ALL)
SELECT source, field_name, count(*) AS messages, count(*) - count(field_value) AS null_values,
       count(*) FILTER (field_value = '') AS empty_values,
       min(sent_ts) AS first_sent_ts, max(sent_ts) AS last_sent_ts, source_messages
FROM fields JOIN sources USING (source) GROUP BY ALL"""

STREAM_DEAD_LETTERS = f"""
SELECT partition_id, msg_offset, sent_ts, msg_key, msg_value,
       CASE WHEN coalesce(trim(msg_value, ' '), '') = '' THEN 'empty'
            WHEN body IS NULL THEN 'malformed'
            WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
            WHEN coalesce(body ->> '_source', '') = '' THEN 'no_source'
            WHEN (body ->> '_source') NOT IN ({FEED_STEMS_SQL}) THEN 'foreign_source' END AS reason
FROM (SELECT *, TRY_CAST(msg_value AS JSON) AS body FROM topic_messages)
WHERE reason IS NOT NULL"""

STREAM_LNK_SHOW = f"""
WITH {_IMPRESSIONS}
SELECT md5(concat_ws('||', banner_id, campaign_id, user_id, geo, show_ts) || '+00') AS lnk_show_hk,
       md5(banner_id::VARCHAR) AS hub_banner_hk, md5(campaign_id::VARCHAR) AS hub_campaign_hk,
       md5(user_id::VARCHAR) AS hub_user_hk, md5(concat_ws('||', 'Россия', geo, geo)) AS hub_geo_hk,
       show_ts AS event_timestamp
FROM impression_rows"""

STREAM_SAT_USER = f"""
WITH {JSON_OBJECTS_CTE}, starts AS (
    SELECT *, row(segment, tariff, date_create, date_end) AS content
    FROM {parse_json_messages_sql(USERS)} WHERE user_id IS NOT NULL
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY user_id ORDER BY sent_ts, partition_id, msg_offset)
)
SELECT user_id, (row_number() OVER history)::INT AS version_no, sent_ts AS valid_from,
       lead(sent_ts) OVER history AS valid_to, segment, tariff, date_create, date_end
FROM starts WINDOW history AS (PARTITION BY user_id ORDER BY sent_ts, partition_id, msg_offset)"""

STREAM_CAMPAIGN_METRICS = f"""
WITH {_IMPRESSIONS}, hourly AS (
    SELECT campaign_id, date_trunc('hour', show_ts) AS hour_start, {DELIVERY_COUNTS_SQL}
    FROM impression_rows GROUP BY ALL
), running AS (
    SELECT *, sum(impressions) OVER so_far AS shown, sum(clicks) OVER so_far AS clicked
    FROM hourly WINDOW so_far AS (PARTITION BY campaign_id, hour_start::DATE ORDER BY hour_start)
)
SELECT campaign_id, hour_start, impressions, clicks,
       {rounded_ratio("1000 * daily_budget", "shown")} AS day_cpm,
       {rounded_ratio("daily_budget", "clicked")} AS day_cpc
FROM running LEFT JOIN {latest_records_sql(CAMPAIGNS)} USING (campaign_id)"""

STREAM_CLICK_INSTALLS = f"""
WITH {_IMPRESSIONS}, setups AS (
    SELECT DISTINCT user_id, install_timestamp FROM {parse_json_messages_sql(INSTALLS)}
    WHERE {all_not_null(INSTALLS.business_key)}
)
SELECT i.user_id, install_timestamp, count(show_ts) OVER one_install AS clicks, show_ts AS click_ts,
       campaign_id, banner_id
FROM setups i LEFT JOIN (FROM impression_rows WHERE clicked) c ON c.user_id = i.user_id
     AND show_ts BETWEEN install_timestamp - INTERVAL 24 HOUR AND install_timestamp
WINDOW one_install AS (PARTITION BY i.user_id, install_timestamp)
QUALIFY row_number() OVER (one_install ORDER BY show_ts DESC, campaign_id, banner_id) = 1"""

STREAM_VISITS = f"""
WITH {_IMPRESSIONS}, gaps AS (
    SELECT *, show_ts > lag(show_ts) OVER (PARTITION BY user_id ORDER BY show_ts)
                        + INTERVAL 30 MINUTE AS after_gap
    FROM impression_rows
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY show_ts) AS visit
    FROM gaps
)
SELECT user_id, min(show_ts) AS visit_start, max(show_ts) AS visit_end, {DELIVERY_COUNTS_SQL},
       count(DISTINCT campaign_id) AS campaigns
FROM numbered GROUP BY user_id, visit"""

STREAM_FREQUENCY_CAP = f"""
WITH {_IMPRESSIONS}
SELECT user_id, campaign_id, show_ts::DATE AS event_date, count(*) AS impressions,
       list(show_ts ORDER BY show_ts)[4] AS exceeded_ts
FROM impression_rows GROUP BY ALL HAVING impressions > 3"""

LANDING_TO_WAREHOUSE = f"""
WITH {JSON_OBJECTS_CTE}, shown AS (
    SELECT *, is_clicked = 1 AS clicked
    FROM {parse_json_messages_sql(SHOWS)} WHERE fault IS NULL AND {all_not_null(SHOWS.essential)}
    QUALIFY row_number() OVER (
        PARTITION BY banner_id, campaign_id, user_id, geo, show_ts
        ORDER BY partition_id, msg_offset) = 1
), budgets AS (
    FROM {parse_json_messages_sql(CAMPAIGNS)} WHERE fault IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id ORDER BY sent_ts DESC, partition_id DESC, msg_offset DESC) = 1
), days AS (
    SELECT campaign_id, show_ts::DATE AS event_date, {DELIVERY_COUNTS_SQL} FROM shown GROUP BY ALL
)
SELECT days.*, {PRICE_COLUMNS_SQL} FROM days JOIN budgets USING (campaign_id)"""
