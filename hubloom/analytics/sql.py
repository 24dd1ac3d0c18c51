"""Reference SQL over the staged feeds that defines the results of the exact analytics queries."""

from hubloom.advertising.feeds import (
    BANNERS,
    CAMPAIGNS,
    FIRST_ORDER,
    INSTALLS,
    REGISTRATION,
    USERS,
)
from hubloom.advertising.sql_parts import (
    DELIVERY_COUNTS_SQL,
    IMPRESSIONS_CTE,
    latest_records_sql,
    deduplicate_per_load_sql,
    rounded_ratio,
)

_CTR = "clicks / impressions AS ctr"
_IN_WEEK_BEFORE = (
    "show_ts BETWEEN install_timestamp - INTERVAL 168 HOUR AND install_timestamp"
)

CTR_CUBE = f"""
WITH {IMPRESSIONS_CTE}
SELECT grouping(placement, device_type, os)::INT AS grouping_level, placement, device_type, os,
       {DELIVERY_COUNTS_SQL}, count(DISTINCT user_id) AS users, {_CTR}
FROM impression_rows GROUP BY CUBE (placement, device_type, os) HAVING impressions > 0"""

TOP_BANNERS = f"""
WITH {IMPRESSIONS_CTE}, smoothed AS (
    SELECT *, (clicks + 100 * (sum(clicks) OVER campaign / sum(impressions) OVER campaign))
              / (impressions + 100) AS smoothed_ctr
    FROM (SELECT campaign_id, banner_id, {DELIVERY_COUNTS_SQL} FROM impression_rows GROUP BY ALL)
    WINDOW campaign AS (PARTITION BY campaign_id)
)
SELECT campaign_id,
       (row_number() OVER (PARTITION BY campaign_id
           ORDER BY round(smoothed_ctr, 9) DESC, impressions DESC, banner_id))::INT AS banner_rank,
       banner_id, impressions, clicks, smoothed_ctr
FROM smoothed QUALIFY banner_rank <= 10"""

CREATIVE_TARGETING_CTR = f"""
WITH {IMPRESSIONS_CTE}
SELECT nullif(b.creative_type, '') AS creative_type, nullif(b.banner_size, '') AS banner_size,
       CASE nullif(target_audience_segment, '') = nullif(segment, '')
           WHEN true THEN 'on_target' WHEN false THEN 'off_target' ELSE 'unknown' END AS targeting,
       {DELIVERY_COUNTS_SQL}, count(DISTINCT banner_id) AS banners, {_CTR}
FROM impression_rows
LEFT JOIN {latest_records_sql(BANNERS)} b USING (banner_id)
LEFT JOIN {latest_records_sql(USERS)} USING (user_id)
GROUP BY 1, 2, 3"""

FREQUENCY_RESPONSE = f"""
WITH {IMPRESSIONS_CTE}, numbered AS (
    SELECT *, row_number() OVER seen AS n, lead(show_ts) OVER seen IS NULL AS is_last
    FROM impression_rows
    WINDOW seen AS (PARTITION BY user_id, campaign_id ORDER BY show_ts, load_id)
)
SELECT campaign_id, least(n, 10)::INT AS exposure, {DELIVERY_COUNTS_SQL}, {_CTR},
       count(DISTINCT user_id) AS users, count(*) FILTER (is_last) AS users_stopping
FROM numbered GROUP BY 1, 2"""

CTR_ANOMALIES = f"""
WITH {IMPRESSIONS_CTE}, days AS (
    SELECT campaign_id, event_date, {DELIVERY_COUNTS_SQL} FROM impression_rows GROUP BY ALL
), compared AS (
    SELECT d.*, sum(b.clicks) / sum(b.impressions) AS baseline_ctr
    FROM days d JOIN days b
      ON b.campaign_id = d.campaign_id AND d.event_date - b.event_date BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT *, (clicks - impressions * baseline_ctr)
          / sqrt(impressions * baseline_ctr * (1 - baseline_ctr)) AS z_score
FROM compared WHERE impressions >= 5 AND baseline_ctr NOT IN (0, 1) AND abs(z_score) >= 3"""

SUSPICIOUS_USERS = f"""
WITH {IMPRESSIONS_CTE}, counted AS (
    SELECT *, count(*) OVER (
        PARTITION BY user_id ORDER BY show_ts RANGE INTERVAL 60 SECOND PRECEDING) AS in_minute
    FROM impression_rows
)
SELECT user_id, {DELIVERY_COUNTS_SQL}, count(DISTINCT geo) AS places, max(in_minute) AS peak_per_minute,
       impressions >= 20 AND clicks * 10 >= impressions * 3 AS high_ctr,
       peak_per_minute >= 10 AS bursty, places >= 10 AS roaming
FROM counted GROUP BY user_id HAVING high_ctr OR bursty OR roaming"""

INSTALL_LAST_CLICK = f"""
WITH {IMPRESSIONS_CTE}
SELECT i.user_id, install_timestamp, install_source, banner_id, campaign_id, show_ts AS click_ts,
       (epoch_us(install_timestamp) - epoch_us(show_ts)) // 1000000 AS delay_seconds
FROM {latest_records_sql(INSTALLS)} i
LEFT JOIN (FROM impression_rows WHERE clicked) c ON c.user_id = i.user_id AND {_IN_WEEK_BEFORE}
QUALIFY row_number() OVER (PARTITION BY i.load_id ORDER BY show_ts DESC, c.load_id) = 1"""

INSTALL_LINEAR_ATTRIBUTION = f"""
WITH {IMPRESSIONS_CTE}, touches AS (
    SELECT i.load_id AS install, campaign_id, clicked,
           1 / count(*) OVER (PARTITION BY i.load_id) AS weight
    FROM {latest_records_sql(INSTALLS)} i
    LEFT JOIN impression_rows s ON s.user_id = i.user_id AND {_IN_WEEK_BEFORE}
)
SELECT campaign_id, sum(weight) AS credit, sum(if(clicked, weight, 0)) AS click_credit,
       count(DISTINCT install) AS assisted_installs
FROM touches GROUP BY ALL"""

CAMPAIGN_ACQUISITION_COST = f"""
WITH {IMPRESSIONS_CTE}, newcomers AS (
    FROM ({INSTALL_LAST_CLICK})
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY install_timestamp) = 1
), buying AS (
    FROM newcomers n SEMI JOIN fct_actions a
      ON a.user_id = n.user_id AND actions = '{FIRST_ORDER}' AND session_start >= install_timestamp
), totals AS (
    SELECT campaign_id,
           (daily_budget * (SELECT count(DISTINCT event_date) FROM impression_rows i
                            WHERE i.campaign_id = c.campaign_id))::DECIMAL(20,2) AS spend,
           (SELECT count(*) FROM newcomers n WHERE n.campaign_id = c.campaign_id) AS installs,
           (SELECT count(*) FROM buying b WHERE b.campaign_id = c.campaign_id) AS buyers
    FROM {latest_records_sql(CAMPAIGNS)} c
)
SELECT *, {rounded_ratio("spend", "installs", "DECIMAL(24,6)")} AS cost_per_install,
       {rounded_ratio("spend", "buyers", "DECIMAL(24,6)")} AS cost_per_buyer
FROM totals"""

CONVERSION_FUNNEL = f"""
WITH {IMPRESSIONS_CTE}, step_2 AS (
    SELECT campaign_id, user_id, min(show_ts) FILTER (clicked) AS clicked_at
    FROM impression_rows GROUP BY ALL
), step_3 AS (
    SELECT *, (SELECT min(install_timestamp) FROM installs i
               WHERE i.user_id = s.user_id AND install_timestamp >= clicked_at) AS installed_at
    FROM step_2 s
), step_4 AS (
    SELECT *, (SELECT min(session_start) FROM fct_actions a WHERE a.user_id = s.user_id
               AND actions = '{REGISTRATION}' AND session_start >= installed_at) AS registered_at
    FROM step_3 s
), step_5 AS (
    SELECT *, (SELECT min(session_start) FROM fct_actions a WHERE a.user_id = s.user_id
               AND actions = '{FIRST_ORDER}' AND session_start >= registered_at) AS ordered_at
    FROM step_4 s
)
SELECT campaign_id, count(*) AS shown, count(clicked_at) AS clicked,
       count(installed_at) AS installed, count(registered_at) AS registered,
       count(ordered_at) AS ordered
FROM step_5 GROUP BY ALL"""

INSTALL_COHORT_RETENTION = """
WITH members AS (
    SELECT *, date_trunc('week', install_timestamp)::DATE AS cohort_week FROM installs
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY install_timestamp, load_ts DESC, load_id) = 1
), activity AS (
    SELECT cohort_week, install_source, user_id,
           (epoch_us(session_start) - epoch_us(install_timestamp)) // 604800000000 AS week_no
    FROM members JOIN fct_actions USING (user_id) WHERE session_start >= install_timestamp
    UNION ALL
    SELECT cohort_week, install_source, NULL, 0 FROM members
), sizes AS (
    SELECT cohort_week, install_source, count(*) AS cohort_users FROM members GROUP BY ALL
)
SELECT cohort_week, install_source, week_no::INT AS week_no, cohort_users,
       count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM activity JOIN sizes USING (cohort_week, install_source) GROUP BY 1, 2, 3, 4"""

TARIFF_MIGRATIONS = f"""
WITH pairs AS (
    SELECT load_ts, lag(tariff) OVER history AS from_tariff, tariff AS to_tariff,
           lag(date_end) OVER history IS NULL AND date_end IS NOT NULL AS ended
    FROM {deduplicate_per_load_sql(USERS)} WINDOW history AS (PARTITION BY user_id ORDER BY load_ts)
    QUALIFY row_number() OVER history > 1
), moves AS (
    SELECT load_ts, from_tariff, to_tariff, count(*) AS users,
           count(*) FILTER (ended) AS ended_users
    FROM pairs GROUP BY ALL
)
SELECT *, users / sum(users) OVER (PARTITION BY load_ts, from_tariff) AS share FROM moves"""

AUDIENCE_OVERLAP = f"""
WITH {IMPRESSIONS_CTE}, members AS (
    SELECT *, count(*) OVER (PARTITION BY campaign_id) AS users
    FROM (SELECT DISTINCT campaign_id, user_id FROM shows)
)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, a.users AS users_a,
       b.users AS users_b, count(*) AS shared_users,
       shared_users / (users_a + users_b - shared_users) AS jaccard
FROM members a JOIN members b ON a.user_id = b.user_id AND a.campaign_id < b.campaign_id
GROUP BY 1, 2, 3, 4"""

CAMPAIGN_FAMILIES = f"""
WITH RECURSIVE {IMPRESSIONS_CTE}, pairs AS (
    SELECT DISTINCT banner_id, campaign_id FROM shows
), relatives AS (
    SELECT campaign_id, campaign_id AS relative FROM pairs
    UNION
    SELECT r.campaign_id, b.campaign_id
    FROM relatives r JOIN pairs a ON a.campaign_id = r.relative JOIN pairs b USING (banner_id)
)
SELECT r.campaign_id, min(relative) AS family_id, count(DISTINCT relative) AS family_campaigns,
       count(DISTINCT banner_id) AS family_banners
FROM relatives r JOIN pairs p ON p.campaign_id = r.relative GROUP BY ALL"""
