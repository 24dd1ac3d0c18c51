"""Reference SQL definitions of the data marts over the staged feeds."""

from hubloom.advertising.feeds import BANNERS, CAMPAIGNS, SHOWS, USERS
from hubloom.advertising.sql import HUB_USER, versions
from hubloom.advertising.sql_parts import (
    DELIVERY_COUNTS_SQL,
    IMPRESSIONS_CTE,
    PRICE_COLUMNS_SQL,
    cleansed,
    latest_records_sql,
    deduplicate_per_load_sql,
)

CAMPAIGN_DAILY_COUNTS = f"""
WITH {IMPRESSIONS_CTE} SELECT campaign_id, event_date, {DELIVERY_COUNTS_SQL} FROM impression_rows GROUP BY ALL"""

CAMPAIGN_DAILY_METRICS = f"""
SELECT days.*, {PRICE_COLUMNS_SQL}
FROM ({CAMPAIGN_DAILY_COUNTS}) days JOIN {latest_records_sql(CAMPAIGNS)} USING (campaign_id)"""

CAMPAIGN_ROLLING_METRICS = f"""
WITH {IMPRESSIONS_CTE}, calendar AS (
    SELECT campaign_id,
           unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS today
    FROM impression_rows GROUP BY campaign_id
)
SELECT campaign_id, today AS event_date,
       count(*) FILTER (i.event_date = today) AS impressions,
       count(*) FILTER (i.event_date = today AND clicked) AS clicks,
       count(*) FILTER (i.event_date > today - 7) AS impressions_7d,
       count(*) FILTER (i.event_date > today - 7 AND clicked) AS clicks_7d,
       if(impressions_7d = 0, 0, clicks_7d / impressions_7d) AS ctr_7d,
       count(DISTINCT user_id) AS cumulative_reach
FROM calendar JOIN impression_rows i USING (campaign_id)
WHERE i.event_date <= today GROUP BY campaign_id, today"""

GEO_SPEND_ALLOCATION = f"""
WITH {IMPRESSIONS_CTE}, costed AS (
    SELECT campaign_id, geo, clicked,
           daily_budget::DOUBLE / count(*) OVER (PARTITION BY campaign_id, event_date) AS price
    FROM impression_rows LEFT JOIN {latest_records_sql(CAMPAIGNS)} USING (campaign_id)
)
SELECT campaign_id, geo, {DELIVERY_COUNTS_SQL}, clicks / impressions AS ctr, sum(price) AS spend,
       if(clicks = 0, spend * 0, spend / clicks) AS cpc
FROM costed GROUP BY campaign_id, geo"""

CAMPAIGN_METRICS_RESTATED = f"""
WITH states AS (
    FROM (SELECT DISTINCT load_ts AS load_dts FROM fct_banners_show)
    JOIN {cleansed(SHOWS)} ON load_ts <= load_dts
    QUALIFY row_number() OVER (
        PARTITION BY load_dts, banner_id, campaign_id, user_id, geo, show_ts
        ORDER BY load_ts DESC, load_id) = 1
), totals AS (
    SELECT load_dts, campaign_id, show_ts::DATE AS event_date, count(*) AS impressions,
           count(*) FILTER (is_clicked = 1) AS clicks
    FROM states GROUP BY ALL
)
SELECT *, impressions - lag(impressions, 1, 0) OVER runs AS impressions_delta,
       clicks - lag(clicks, 1, 0) OVER runs AS clicks_delta,
       row_number() OVER runs > 1 AS is_restatement
FROM totals WINDOW runs AS (PARTITION BY campaign_id, event_date ORDER BY load_dts)
QUALIFY impressions_delta <> 0 OR clicks_delta <> 0"""

CURRENT_USERS = f"""
WITH open_versions AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n, date_end IS NULL AS is_active
    FROM {versions(USERS)}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY load_ts DESC) = 1
)
SELECT user_id, load_dts AS first_seen_dts, coalesce(n, 0) AS versions, load_ts AS version_dts,
       segment, tariff, date_create, date_end, is_active
FROM ({HUB_USER}) LEFT JOIN open_versions USING (user_id)"""

PIT_BANNER_CAMPAIGN = f"""
WITH runs AS (
    SELECT load_ts AS snapshot_dts FROM fct_banners_show
    UNION SELECT load_ts FROM cd_banner UNION SELECT load_ts FROM cd_campaign
), links AS (
    SELECT DISTINCT snapshot_dts, banner_id, campaign_id
    FROM runs JOIN {cleansed(SHOWS)} ON load_ts <= snapshot_dts
)
SELECT l.*, b.load_ts AS sat_banner_dts, c.load_ts AS sat_campaign_dts
FROM links l
ASOF LEFT JOIN {versions(BANNERS)} b ON b.banner_id = l.banner_id AND snapshot_dts >= b.load_ts
ASOF LEFT JOIN {versions(CAMPAIGNS)} c
  ON c.campaign_id = l.campaign_id AND snapshot_dts >= c.load_ts"""

BRIDGE_USER_CAMPAIGN = f"""
WITH {IMPRESSIONS_CTE}, exposure AS (
    SELECT user_id, campaign_id, {DELIVERY_COUNTS_SQL}, count(DISTINCT banner_id) AS banners,
           min(show_ts) AS first_show_ts, max(show_ts) AS last_show_ts
    FROM impression_rows GROUP BY ALL
)
SELECT *,
       (SELECT count(DISTINCT install_timestamp) FROM installs i
        WHERE i.user_id = e.user_id AND install_timestamp >= first_show_ts) AS later_installs,
       (SELECT count(DISTINCT session_start) FROM fct_actions a
        WHERE a.user_id = e.user_id AND session_start >= first_show_ts) AS later_sessions
FROM exposure e"""

SHOW_MART_AS_OF = f"""
WITH {IMPRESSIONS_CTE}
SELECT i.load_id, i.banner_id, i.campaign_id, i.user_id, show_ts, clicked AS is_clicked,
       nullif(u.segment, '') AS segment, nullif(u.tariff, '') AS tariff,
       nullif(b.creative_type, '') AS creative_type, nullif(b.message, '') AS message,
       c.daily_budget::DECIMAL(15,2) AS daily_budget
FROM impression_rows i
ASOF LEFT JOIN {deduplicate_per_load_sql(USERS)} u ON u.user_id = i.user_id AND show_ts >= u.load_ts
ASOF LEFT JOIN {deduplicate_per_load_sql(BANNERS)} b ON b.banner_id = i.banner_id AND show_ts >= b.load_ts
ASOF LEFT JOIN {deduplicate_per_load_sql(CAMPAIGNS)} c ON c.campaign_id = i.campaign_id AND show_ts >= c.load_ts"""

BUDGET_PACING = f"""
WITH days AS (
    SELECT DISTINCT campaign_id, show_ts::DATE AS event_date FROM {cleansed(SHOWS)}
    WHERE event_date < (SELECT max(load_ts)::DATE FROM cd_campaign)
), costed AS (
    SELECT campaign_id, event_date,
           coalesce(arg_max(daily_budget, load_ts) FILTER (load_ts::DATE <= event_date),
                    arg_min(daily_budget, load_ts)) AS price
    FROM days JOIN {deduplicate_per_load_sql(CAMPAIGNS)} USING (campaign_id) GROUP BY ALL
), plans AS (
    SELECT *, greatest(least(end_date + 1, max(load_ts::DATE) OVER ()) - start_date, 0) AS passed
    FROM {latest_records_sql(CAMPAIGNS)}
), judged AS (
    SELECT *, event_date BETWEEN start_date AND end_date AS in_flight
    FROM plans LEFT JOIN costed USING (campaign_id)
)
SELECT campaign_id, passed::INT AS elapsed_days,
       (daily_budget * passed)::DECIMAL(20,2) AS planned_spend,
       count(*) FILTER (in_flight) AS served_days,
       coalesce(sum(price), 0)::DECIMAL(20,2) AS spend,
       coalesce(sum(price) FILTER (NOT in_flight), 0)::DECIMAL(20,2) AS spend_outside_flight,
       spend::DOUBLE / nullif(planned_spend, 0)::DOUBLE AS pace
FROM judged GROUP BY campaign_id, passed, daily_budget"""
