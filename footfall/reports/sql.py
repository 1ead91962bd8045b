"""The analyses stated as DuckDB SQL, for the tests to compare with."""

from __future__ import annotations

from footfall.operators.sql import (
    CLEAN_ROTATION,
    CLEAN_TRAFFIC,
    HAS_VALID_IDS,
    HAS_TRAFFIC_KEY,
    ID_COLUMNS,
    LAST_TWO_DAYS,
    MEASURE_SUMS,
    MEASURE_TOTALS,
    MEASURE_COLUMNS,
    REFERER_HOST,
    AFFECTED_TRAFFIC,
    TRAFFIC_KEY,
    TRAFFIC_TYPES,
    deduplicate_events_sql,
    to_utc,
    lowered,
    format_measures,
    ready,
    aggregate_traffic_sql,
)

_TRAFFIC_EVENTS = f"(SELECT * FROM {deduplicate_events_sql('ui_events')} WHERE event IN {TRAFFIC_TYPES})"

RECENT_TRAFFIC_SQL = f"""
SELECT site, app, event_date AS traffic_date, {MEASURE_SUMS}
FROM {_TRAFFIC_EVENTS} WHERE event_date {LAST_TWO_DAYS} GROUP BY ALL
"""

PLANNED_CHANGES_SQL = f"""
SELECT {TRAFFIC_KEY}, if(held IS NULL, 'insert', 'update') AS action,
    coalesce(held, 0) AS stored_rows, {MEASURE_COLUMNS}
FROM {aggregate_traffic_sql("ui_events", LAST_TWO_DAYS)}
LEFT JOIN (SELECT {TRAFFIC_KEY}, count(*) AS held FROM daily_traffic GROUP BY ALL)
USING ({TRAFFIC_KEY})
"""

AFFECTED_TRAFFIC_SQL = f"SELECT * FROM {AFFECTED_TRAFFIC}"

WEEKLY_FUNNEL_SQL = f"""
SELECT *, if(session_count > 0, donation_count / session_count, NULL) AS donation_rate,
    if(session_count > 0, registration_count / session_count, NULL) AS registration_rate,
    if(registration_count > 0, confirmed_registration_count / registration_count, NULL)
        AS confirmation_rate
FROM (
    SELECT {ID_COLUMNS}, date_trunc('week', event_date)::DATE AS week_start, {MEASURE_TOTALS}
    FROM {_TRAFFIC_EVENTS} WHERE {HAS_VALID_IDS} AND event_date IS NOT NULL GROUP BY ALL
)
"""

MONTHLY_TOTALS_SQL = f"""
SELECT CASE grouping(month, application_id, site_id)
        WHEN 0 THEN 'app_site' WHEN 1 THEN 'app' WHEN 2 THEN 'site' WHEN 3 THEN 'month' ELSE 'total'
    END AS level,
    month, application_id, site_id, {format_measures("sum({name})::BIGINT AS {name}")}
FROM (SELECT *, date_trunc('month', traffic_date)::DATE AS month FROM {CLEAN_TRAFFIC})
GROUP BY GROUPING SETS (
    (month, application_id, site_id), (month, application_id), (month, site_id), (month), ()
) HAVING count(*) > 0
"""

WEEKLY_TREND_SQL = f"""
WITH days AS (
    SELECT site_id, traffic_date, sum(session_count)::BIGINT AS sessions,
        sum(donation_count) AS donations
    FROM {CLEAN_TRAFFIC} GROUP BY ALL
)
SELECT day.site_id, day.traffic_date, day.sessions,
    sum(if(day.traffic_date - past.traffic_date < 7, past.sessions, 0))::BIGINT AS sessions_7d,
    sum(if(day.traffic_date - past.traffic_date BETWEEN 7 AND 13, past.sessions, 0))::BIGINT
        AS previous_7d,
    if(previous_7d > 0, sessions_7d / previous_7d, NULL) AS week_ratio,
    sum(if(past.traffic_date >= date_trunc('month', day.traffic_date), past.donations, 0))::BIGINT
        AS donations_month_to_date
FROM days day JOIN days past ON past.site_id = day.site_id AND past.traffic_date <= day.traffic_date
GROUP BY 1, 2, 3
"""

TOP_SITES_SQL = f"""
SELECT application_id, traffic_date,
    (row_number() OVER (day ORDER BY donation_count DESC, site_id))::INT AS position,
    site_id, donation_count, donation_count / sum(donation_count) OVER day AS donation_share
FROM {CLEAN_TRAFFIC} WHERE donation_count > 0
WINDOW day AS (PARTITION BY application_id, traffic_date) QUALIFY position <= 10
"""

ANOMALOUS_DAYS_SQL = f"""
WITH days AS {CLEAN_TRAFFIC}, judged AS (
    SELECT application_id, site_id, day.traffic_date, day.session_count,
        median(past.session_count) AS baseline
    FROM days day JOIN days past USING (application_id, site_id)
    WHERE day.traffic_date - past.traffic_date IN (7, 14, 21, 28)
    GROUP BY ALL HAVING count(*) >= 3 AND baseline >= 10
)
SELECT *, if(session_count > baseline, 'spike', 'drop') AS direction FROM judged
WHERE session_count > 3 * baseline OR 3 * session_count < baseline
"""

CAMPAIGN_TOTALS_SQL = f"""
SELECT *, if(session_count > 0, donation_count / session_count, NULL) AS donation_rate FROM (
    SELECT nullif({lowered("trim(code, ' ')")}, '') AS campaign, count(DISTINCT site) AS site_count,
        min(event_date) AS first_date, max(event_date) AS last_date, {MEASURE_TOTALS}
    FROM {_TRAFFIC_EVENTS} GROUP BY ALL
)
"""

SOURCE_MIX_SQL = f"""
SELECT *,
    count_sum / nullif(greatest(sum(count_sum) OVER (PARTITION BY site, event), 0), 0) AS share
FROM (
    SELECT site, event, nullif({lowered("source")}, '') AS channel,
        coalesce(sum(event_count), 0)::BIGINT AS count_sum
    FROM {_TRAFFIC_EVENTS} WHERE event <> 'MainEntry' GROUP BY ALL
)
"""

DONATION_REFERRERS_SQL = f"""
WITH hosts AS (
    SELECT site, {REFERER_HOST} AS referer_host,
        coalesce(sum(event_count), 0)::BIGINT AS donation_count
    FROM {_TRAFFIC_EVENTS}
    WHERE event = 'ValidateClickToGive' AND site IS NOT NULL AND referer_host <> ''
        AND referer_host IS DISTINCT FROM {lowered("host")}
    GROUP BY ALL
)
SELECT site, (row_number() OVER best)::INT AS position, referer_host, donation_count FROM hosts
WINDOW best AS (PARTITION BY site ORDER BY donation_count DESC, referer_host) QUALIFY position <= 5
"""

ENTRY_PAGES_SQL = """
WITH paths AS (
    SELECT site, regexp_extract(path, '^[^?#]*') AS entry_path,
        coalesce(sum(event_count), 0)::BIGINT AS session_count,
        count(DISTINCT event_date) AS active_days
    FROM ui_events WHERE event = 'MainEntry' AND site IS NOT NULL AND entry_path <> '' GROUP BY ALL
)
SELECT site, (row_number() OVER best)::INT AS position, entry_path, session_count, active_days
FROM paths
WINDOW best AS (PARTITION BY site ORDER BY session_count DESC, entry_path) QUALIFY position <= 10
"""

ROTATION_SHARES_SQL = f"""
SELECT site_id, placement_id, ad_id, sum(impression_count)::BIGINT AS impressions,
    impressions / sum(impressions) OVER (PARTITION BY site_id, placement_id) AS impression_share,
    sum(click_count)::BIGINT AS click_total,
    click_total / sum(impression_count) FILTER (click_count IS NOT NULL) AS click_rate
FROM {CLEAN_ROTATION} WHERE impression_count > 0 GROUP BY 1, 2, 3
"""


def _daily_sums_sql(table: str, dimension: str, **measures: str) -> str:
    greatest = ", ".join(
        f"max({measure}) AS {name}" for name, measure in measures.items()
    )
    return f"""(
        SELECT {TRAFFIC_KEY}, {", ".join(f"sum({name})::BIGINT AS {name}" for name in measures)}
        FROM (SELECT {TRAFFIC_KEY}, {dimension}, {greatest} FROM {table} GROUP BY ALL) GROUP BY ALL
    )"""


_TRAFFIC_PER_DAY = _daily_sums_sql(
    "daily_traffic",
    "NULL",
    session_count="session_count",
    donation_count="donation_count",
)
_ADS_PER_DAY = _daily_sums_sql(
    "daily_ad_traffic",
    "content_ad_placement_id",
    ad_impressions="impression_count",
    ad_clicks="click_count",
)

DAILY_OVERVIEW_SQL = f"""
SELECT * REPLACE (coalesce(ads_rotated, 0) AS ads_rotated) FROM {_TRAFFIC_PER_DAY}
FULL JOIN {_ADS_PER_DAY} USING ({TRAFFIC_KEY})
FULL JOIN (
    SELECT {TRAFFIC_KEY}, count(DISTINCT ad_id) AS ads_rotated FROM daily_ad_rotation GROUP BY ALL
) USING ({TRAFFIC_KEY})
FULL JOIN {_daily_sums_sql("daily_links_followed", "origin_code", link_clicks="click_count")}
    USING ({TRAFFIC_KEY})
FULL JOIN
    {_daily_sums_sql("daily_third_party_clicks", "origin_code", third_party_clicks="click_count")}
    USING ({TRAFFIC_KEY})
WHERE {HAS_TRAFFIC_KEY}
"""

_DELIVERIES = f"""(
    SELECT *, {to_utc("created_at")}::DATE AS order_date
    FROM {ready("orders_landed", "orders")} WHERE order_id IS NOT NULL
)"""
_ORDERS = f"""(
    FROM {_DELIVERIES} QUALIFY row_number() OVER (
        PARTITION BY site, order_date, order_id ORDER BY landed_at DESC, amount DESC, code DESC
    ) = 1
)"""
_SESSIONS = "(FROM ui_events WHERE event = 'MainEntry')"
_ORDER_MEASURES = """coalesce(sessions, 0)::BIGINT AS session_count,
    coalesce(orders, 0) AS order_count, coalesce(amount, 0)::DECIMAL(22, 2) AS revenue,
    if(session_count > 0, order_count / session_count, NULL) AS order_rate"""

DAILY_SESSIONS_AND_ORDERS_SQL = f"""
WITH sold AS (
    SELECT site, order_date AS traffic_date, count(*) AS orders, sum(amount) AS amount
    FROM {_ORDERS} GROUP BY ALL
), visited AS (
    SELECT site, event_date AS traffic_date, sum(event_count) AS sessions
    FROM {_SESSIONS} GROUP BY ALL
)
SELECT site, traffic_date, {_ORDER_MEASURES} FROM visited FULL JOIN sold USING (site, traffic_date)
WHERE site IS NOT NULL AND traffic_date IS NOT NULL
"""

_NORMALISED_CAMPAIGN_CODE = f"""coalesce({lowered("trim(code, ' ')")}, '') AS named"""

ORDERS_BY_CAMPAIGN_SQL = f"""
WITH sold AS (
    SELECT {_NORMALISED_CAMPAIGN_CODE}, count(*) AS orders, sum(amount) AS amount FROM {_ORDERS} GROUP BY ALL
), visited AS (SELECT {_NORMALISED_CAMPAIGN_CODE}, sum(event_count) AS sessions FROM {_SESSIONS} GROUP BY ALL)
SELECT nullif(named, '') AS campaign, {_ORDER_MEASURES},
    if(session_count > 0, revenue::DOUBLE / session_count, NULL) AS revenue_per_session
FROM visited FULL JOIN sold USING (named)
"""

CORRECTED_ORDERS_SQL = f"""
WITH folders AS (
    SELECT site, order_date, order_id, landed_at, list(amount ORDER BY amount NULLS FIRST) AS sent,
        count(DISTINCT [amount]) > 1 AS mixed
    FROM {_DELIVERIES} GROUP BY ALL
), orders AS (
    SELECT site, order_date, order_id, flatten(list(sent ORDER BY landed_at)) AS sent,
        max(landed_at) AS landed_at, arg_min(mixed, landed_at) OR arg_max(mixed, landed_at) AS tied
    FROM folders GROUP BY ALL
)
SELECT site, order_date, order_id, len(sent) AS deliveries,
    list_unique([[amount] FOR amount IN sent])::BIGINT AS amounts, sent[1] AS first_amount,
    sent[-1] AS last_amount, {to_utc("landed_at")} AS corrected_at, tied
FROM orders WHERE amounts > 1
"""
