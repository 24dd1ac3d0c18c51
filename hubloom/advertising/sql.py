"""Reference SQL over the staged feeds for the expected state of each vault table after all runs."""

from hubloom.advertising.feeds import (
    ACTIONS,
    BANNERS,
    CAMPAIGNS,
    INSTALLS,
    SHOWS,
    USERS,
)
from hubloom.advertising.sql_parts import (
    DELIVERY_COUNTS_SQL,
    IMPRESSIONS_CTE,
    cleansed,
    deduplicate_per_load_sql,
    rounded_ratio,
    campaign_status_sql,
    union_all_sql,
)
from hubloom.schema import Feed


def key_hash(*expressions: str) -> str:
    """Return SQL for the hash key of the expressions, which is null if any of them is null."""
    return (
        "md5(" + " || '||' || ".join(f"({expr})::VARCHAR" for expr in expressions) + ")"
    )


def hash_diff_sql(*columns: str) -> str:
    """Return SQL for the hash diff of the columns, treating nulls as empty strings."""
    return key_hash(*(f"coalesce({name}::VARCHAR, '')" for name in columns))


def _load_end_dts_sql(key: str) -> str:
    next_load_ts = f"lead(load_ts) OVER (PARTITION BY {key} ORDER BY load_ts)"
    formatted_ts = f"strftime({next_load_ts}, '%Y-%m-%d %H:%M:%S')"
    return f"coalesce({formatted_ts}, '9999-12-31 00:00:00') AS load_end_dts"


def versions(feed: Feed) -> str:
    """Return a subquery of the feed's new or changed rows, with their ``hash_diff``."""
    hash_diff = hash_diff_sql(
        *(name for name in feed.columns if name not in feed.business_key)
    )
    window = f"PARTITION BY {', '.join(feed.business_key)} ORDER BY load_ts"
    return f"""(
        FROM (SELECT *, {hash_diff} AS hash_diff FROM {deduplicate_per_load_sql(feed)})
        QUALIFY hash_diff IS DISTINCT FROM lag(hash_diff) OVER ({window}))"""


def _id_hub_sql(entity: str, *feeds: Feed) -> str:
    source_keys = union_all_sql(
        [f"SELECT {entity}_id, load_ts FROM {cleansed(feed)}" for feed in feeds]
    )
    return f"""
        SELECT {key_hash(f"{entity}_id")} AS hub_{entity}_hk, {entity}_id, {_FIRST_LOAD}
        FROM ({source_keys}) GROUP BY ALL"""


_ORIGIN = "'cdl_ceh' AS record_source"
_FIRST_LOAD = f"min(load_ts) AS load_dts, {_ORIGIN}"
_USER = f"{key_hash('user_id')} AS hub_user_hk"
_BANNER = f"{key_hash('banner_id')} AS hub_banner_hk"
_CAMPAIGN = f"{key_hash('campaign_id')} AS hub_campaign_hk"
_PAIR = f"{key_hash('banner_id', 'campaign_id')} AS lnk_banner_campaign_hk"
_INSTALL = f"""{key_hash("user_id", "install_timestamp || '+00'")} AS lnk_install_hk"""
_SESSION_KEY = key_hash("user_id", "session_start || '+00'")
GEO_KEY = key_hash("'Россия'", "geo", "geo")
SHOW_KEY = key_hash("banner_id", "campaign_id", "user_id", "geo", "show_ts || '+00'")
TOTAL_BUDGET = """
TRY_CAST(daily_budget::DECIMAL(38,2) * (end_date - start_date + 1) AS DECIMAL(15,2))"""

HUB_USER = _id_hub_sql("user", USERS, SHOWS, ACTIONS, INSTALLS)
HUB_BANNER = _id_hub_sql("banner", BANNERS, SHOWS)
HUB_CAMPAIGN = _id_hub_sql("campaign", CAMPAIGNS, SHOWS)

HUB_GEO = f"""
SELECT {GEO_KEY} AS hub_geo_hk, 'Россия' AS country, geo AS region, geo AS city, {_FIRST_LOAD}
FROM {cleansed(SHOWS)} GROUP BY ALL"""

HUB_SESSION = f"""
SELECT {_SESSION_KEY} AS hub_session_hk, user_id, session_start, {_FIRST_LOAD}
FROM {cleansed(ACTIONS)} GROUP BY ALL"""

LNK_SHOW = f"""
SELECT {SHOW_KEY} AS lnk_show_hk, {_BANNER}, {_CAMPAIGN}, {_USER}, {GEO_KEY} AS hub_geo_hk,
       show_ts AS event_timestamp, {_FIRST_LOAD}
FROM {cleansed(SHOWS)} GROUP BY ALL"""

LNK_INSTALL = f"""
SELECT {_INSTALL}, {_USER}, NULL::VARCHAR AS hub_banner_hk, install_timestamp, {_FIRST_LOAD}
FROM installs GROUP BY ALL"""

LNK_ACTION = f"""
SELECT {_SESSION_KEY} AS lnk_action_hk, {_USER}, {_SESSION_KEY} AS hub_session_hk, {_FIRST_LOAD}
FROM {cleansed(ACTIONS)} GROUP BY ALL"""

LNK_BANNER_CAMPAIGN = f"""
SELECT {_PAIR}, {_BANNER}, {_CAMPAIGN}, {_FIRST_LOAD} FROM {cleansed(SHOWS)} GROUP BY ALL"""

SAT_USER = f"""
SELECT {_USER}, load_ts AS load_dts, {_load_end_dts_sql("user_id")}, segment, tariff, date_create, date_end,
       date_end IS NULL AS is_active, hash_diff, {_ORIGIN}
FROM {versions(USERS)}"""

SAT_BANNER = f"""
SELECT {_BANNER}, load_ts AS load_dts, {_load_end_dts_sql("banner_id")}, creative_type, message,
       banner_size AS size, target_audience_segment, hash_diff, {_ORIGIN}
FROM {versions(BANNERS)}"""

SAT_CAMPAIGN = f"""
SELECT {_CAMPAIGN}, load_ts AS load_dts, {_load_end_dts_sql("campaign_id")},
       daily_budget::DECIMAL(15,2) AS daily_budget, {TOTAL_BUDGET} AS total_budget,
       start_date, end_date, {campaign_status_sql("load_ts::DATE")} AS status, hash_diff, {_ORIGIN}
FROM {versions(CAMPAIGNS)}"""

SAT_SHOW_DETAIL = f"""
SELECT {SHOW_KEY} AS lnk_show_hk, load_ts AS load_dts, placement, device_type, os,
       coalesce(s.is_clicked = 1, false) AS is_clicked,
       {hash_diff_sql("placement", "device_type", "os", "s.is_clicked")} AS hash_diff, {_ORIGIN}
FROM {deduplicate_per_load_sql(SHOWS)} s"""

SAT_INSTALL_DETAIL = f"""
SELECT {_INSTALL}, load_ts AS load_dts, install_source AS source,
       {hash_diff_sql("install_source")} AS hash_diff, {_ORIGIN}
FROM {deduplicate_per_load_sql(INSTALLS)}"""

SAT_ACTION_DETAIL = f"""
SELECT {_SESSION_KEY} AS lnk_action_hk, load_ts AS load_dts, actions AS action_type,
       NULL::VARCHAR AS action_detail, {hash_diff_sql("actions")} AS hash_diff, {_ORIGIN}
FROM {deduplicate_per_load_sql(ACTIONS)}"""

SAT_EFF_BANNER_CAMPAIGN = f"""
WITH pairs AS (
    SELECT banner_id, campaign_id, min(load_ts) AS since FROM {cleansed(SHOWS)} GROUP BY ALL
), runs AS (
    SELECT load_ts FROM fct_banners_show UNION SELECT load_ts FROM cd_campaign
), flights AS (
    SELECT campaign_id, load_ts AS version_ts, start_date, end_date FROM {versions(CAMPAIGNS)}
), judged AS (
    SELECT banner_id, p.campaign_id, load_ts,
           coalesce(version_ts::DATE BETWEEN start_date AND end_date
                    AND load_ts::DATE BETWEEN start_date AND end_date, false) AS is_effective
    FROM (FROM pairs JOIN runs ON since <= load_ts) p
    ASOF LEFT JOIN flights f ON f.campaign_id = p.campaign_id AND load_ts >= version_ts
)
SELECT {_PAIR}, load_ts AS load_dts, {_load_end_dts_sql("banner_id, campaign_id")}, is_effective,
       'calculated.effectivity' AS record_source
FROM judged"""

BSAT_SHOW_METRICS = f"""
WITH deliveries AS (
    SELECT *, {SHOW_KEY} AS lnk_show_hk, show_ts::DATE AS event_date FROM {deduplicate_per_load_sql(SHOWS)}
), listed AS (
    SELECT campaign_id, min(load_ts) AS since FROM cd_campaign GROUP BY ALL
), scored AS (
    SELECT lnk_show_hk, campaign_id, event_date, greatest(min(load_ts), min(since)) AS load_dts
    FROM deliveries JOIN listed USING (campaign_id) GROUP BY ALL
), totals AS (
    SELECT campaign_id, event_date, load_dts, count(*) AS n, count(*) FILTER (is_clicked = 1) AS c
    FROM (SELECT DISTINCT campaign_id, event_date, load_dts FROM scored)
    JOIN deliveries USING (campaign_id, event_date)
    WHERE load_ts <= load_dts GROUP BY ALL
), priced AS (
    SELECT t.*, daily_budget
    FROM totals t ASOF JOIN {deduplicate_per_load_sql(CAMPAIGNS)} b
      ON b.campaign_id = t.campaign_id AND t.load_dts >= b.load_ts
)
SELECT lnk_show_hk, load_dts,
       {rounded_ratio("1000 * daily_budget", "n")} AS cpm_calculated,
       {rounded_ratio("daily_budget", "c")} AS cpc_calculated,
       {rounded_ratio("c", "n", "DECIMAL(10,6)")} AS ctr,
       'calculated.bsat_show_metrics' AS record_source
FROM scored JOIN priced USING (campaign_id, event_date, load_dts)"""

SAT_SHOW_DETAIL_CHANGES = f"""
SELECT {SHOW_KEY} AS lnk_show_hk, load_ts AS load_dts,
       (row_number() OVER (PARTITION BY {SHOW_KEY} ORDER BY load_ts))::INT AS version_no,
       coalesce(is_clicked = 1, false) AS is_clicked, hash_diff
FROM {versions(SHOWS)}"""

SAT_USER_PRESENCE = f"""
WITH listings AS (
    SELECT DISTINCT user_id, load_ts, true AS listed FROM {cleansed(USERS)}
), since_first AS (
    SELECT user_id, load_ts, since
    FROM (SELECT user_id, min(load_ts) AS since FROM listings GROUP BY ALL)
    JOIN (SELECT DISTINCT load_ts FROM cd_user) ON load_ts >= since
), changes AS (
    FROM since_first LEFT JOIN listings USING (user_id, load_ts)
    QUALIFY listed IS DISTINCT FROM lag(listed) OVER (PARTITION BY user_id ORDER BY load_ts)
)
SELECT user_id, load_ts AS load_dts, {_load_end_dts_sql("user_id")},
       CASE WHEN load_ts = since THEN 'created' WHEN listed THEN 'restored' ELSE 'deleted' END
           AS change_type
FROM changes"""

SAT_SESSION_ACTIONS = f"""
WITH delivered AS (
    SELECT user_id, session_start, load_ts, list(actions ORDER BY first_id) AS actions
    FROM (
        SELECT user_id, session_start, load_ts, actions, min(load_id) AS first_id
        FROM {cleansed(ACTIONS)} GROUP BY ALL)
    GROUP BY ALL
), changed AS (
    FROM delivered
    QUALIFY list_sort(actions) IS DISTINCT FROM
        lag(list_sort(actions)) OVER (PARTITION BY user_id, session_start ORDER BY load_ts)
), flagged AS (
    SELECT *, load_ts = max(load_ts) OVER (PARTITION BY user_id, session_start) AS is_current
    FROM changed
)
SELECT user_id, session_start, load_ts AS load_dts,
       generate_subscripts(actions, 1)::INT AS action_no, unnest(actions) AS action_type, is_current
FROM flagged"""


def _merge_counts_sql(feed: Feed) -> str:
    [key] = feed.business_key
    return f"""
        WITH history AS {versions(feed)}, runs AS (
            SELECT load_ts, count(DISTINCT {key}) AS delivered FROM {feed.table} GROUP BY ALL
        ), counted AS (
            SELECT r.load_ts, delivered,
                   count(DISTINCT {key}) FILTER (h.load_ts < r.load_ts) AS known,
                   count(DISTINCT {key}) AS open_versions,
                   count({key}) FILTER (h.load_ts = r.load_ts) AS inserted,
                   count({key}) AS total_versions
            FROM runs r LEFT JOIN history h ON h.load_ts <= r.load_ts GROUP BY ALL
        )
        SELECT '{feed.table}' AS table_name, load_ts, open_versions - known AS new_keys,
               inserted - new_keys AS changed_keys, delivered - inserted AS unchanged_keys,
               open_versions - delivered AS absent_keys, open_versions, total_versions
        FROM counted"""


SCD2_MERGE = union_all_sql(
    [_merge_counts_sql(feed) for feed in (USERS, BANNERS, CAMPAIGNS)]
)

IMPRESSIONS_BY_AUDIENCE = f"""
WITH {IMPRESSIONS_CTE}, in_force AS (
    FROM {versions(USERS)} WHERE load_ts <= TIMESTAMP '2025-09-23 03:00:00'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY load_ts DESC) = 1
)
SELECT coalesce(u.segment, 'isn''t known') AS segment, coalesce(u.tariff, 'isn''t known') AS tariff,
       {DELIVERY_COUNTS_SQL}, count(DISTINCT user_id) AS users
FROM impression_rows LEFT JOIN in_force u USING (user_id) GROUP BY ALL"""

VAULT_TABLES = {
    "hub_user": HUB_USER,
    "hub_banner": HUB_BANNER,
    "hub_campaign": HUB_CAMPAIGN,
    "hub_geo": HUB_GEO,
    "hub_session": HUB_SESSION,
    "lnk_show": LNK_SHOW,
    "lnk_install": LNK_INSTALL,
    "lnk_action": LNK_ACTION,
    "lnk_banner_campaign": LNK_BANNER_CAMPAIGN,
    "sat_user": SAT_USER,
    "sat_banner": SAT_BANNER,
    "sat_campaign": SAT_CAMPAIGN,
    "sat_show_detail": SAT_SHOW_DETAIL,
    "sat_install_detail": SAT_INSTALL_DETAIL,
    "sat_action_detail": SAT_ACTION_DETAIL,
    "sat_eff_banner_campaign": SAT_EFF_BANNER_CAMPAIGN,
    "bsat_show_metrics": BSAT_SHOW_METRICS,
}

VAULT = ",\n".join(f"{name} AS ({query})" for name, query in VAULT_TABLES.items())
