"""DuckDB SQL reference implementations of the audits, used to verify results in tests."""

from __future__ import annotations

from footfall.operators.sql import (
    CLEAN_ROTATION,
    DECLARED_TYPES,
    EVENT_COLUMNS,
    HAS_VALID_IDS,
    HAS_TRAFFIC_KEY,
    ID_COLUMNS,
    LIVE_EVENTS,
    LIVE_TOPIC_FILTER,
    MEASURE_COLUMNS,
    PARSED_MESSAGES,
    THIS_MONTH,
    TRAFFIC_KEY,
    TRAFFIC_TYPES,
    deduplicate_events_sql,
    to_utc,
    format_measures,
    aggregate_traffic_sql,
)

_COLUMNS = [name.strip() for name in EVENT_COLUMNS.split(",")]

PARTITION_COVERAGE_SQL = f"""
WITH requested AS (
    SELECT event, DATE '2023-12-30' + unnest(range(32))::INT AS event_date
    FROM (SELECT unnest({list(DECLARED_TYPES)}) AS event)
)
SELECT event, event_date, count(one) > 0 AS present, count(one) AS row_count,
    count(DISTINCT site) AS site_count
FROM requested LEFT JOIN (SELECT *, 1 AS one FROM ui_events) USING (event, event_date) GROUP BY 1, 2
"""

REPORTABILITY_SQL = f"""
SELECT event_date,
    CASE WHEN coalesce(event, '') = '' THEN 'no_type'
        WHEN event_date IS NULL THEN 'no_date'
        WHEN event NOT IN {DECLARED_TYPES} THEN 'unknown_type'
        WHEN NOT regexp_full_match(coalesce(site, ''), '[0-9]{{1,9}}') THEN 'bad_site'
        WHEN NOT regexp_full_match(coalesce(app, ''), '[0-9]{{1,9}}') THEN 'bad_app'
        WHEN event_date > DATE '2024-01-30' THEN 'future'
        ELSE 'reportable'
    END AS status,
    count(*) AS row_count, sum(event_count)::BIGINT AS count_sum
FROM ui_events GROUP BY ALL
"""

FIELD_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT event, '{name}' AS field, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(*) FILTER ({name}::VARCHAR = '') AS empty_count,
        count(DISTINCT {name}) AS distinct_count
    FROM ui_events GROUP BY event
    """ for name in _COLUMNS if name != "event")

DUPLICATE_INFLATION_SQL = f"""
SELECT event, event_date, count(*) AS row_count, count(*) FILTER (copy = 1) AS distinct_rows,
    sum(event_count)::BIGINT AS count_sum,
    (sum(event_count) FILTER (copy = 1))::BIGINT AS distinct_count_sum,
    count_sum / nullif(distinct_count_sum, 0) AS inflation
FROM (SELECT *, row_number() OVER (PARTITION BY {EVENT_COLUMNS}) AS copy FROM ui_events)
GROUP BY 1, 2
"""

_CONFLICTING_COLUMN_EXPRS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in sorted(_COLUMNS)
)

CONFLICTING_UUIDS_SQL = f"""
SELECT uuid, count(*) AS row_count, count(DISTINCT ({EVENT_COLUMNS})) AS variant_count,
    concat_ws(',', {_CONFLICTING_COLUMN_EXPRS}) AS differing_columns
FROM ui_events WHERE uuid <> '' GROUP BY uuid HAVING variant_count > 1
"""

_EVENT_JOIN_CONDITION = " AND ".join(
    f"held.{name} IS NOT DISTINCT FROM landed.{name}" for name in _COLUMNS
)

STORED_BATCHES_SQL = f"""
SELECT batch_id, count(*) AS row_count, count(*) FILTER (is_stored) AS stored_rows,
    CASE stored_rows WHEN row_count THEN 'all' WHEN 0 THEN 'none' ELSE 'some' END AS status
FROM (
    SELECT batch_id, EXISTS (SELECT 1 FROM ui_events held WHERE {_EVENT_JOIN_CONDITION}) AS is_stored
    FROM ui_landed landed
) GROUP BY batch_id
"""

ARRIVAL_LAGS_SQL = f"""
SELECT event, event_date, count(*) FILTER (lag < 0) AS early_events,
    count(*) FILTER (lag = 0) AS same_day_events, count(*) FILTER (lag = 1) AS next_day_events,
    count(*) FILTER (lag > 1) AS missed_events,
    coalesce(sum(event_count) FILTER (lag > 1), 0)::BIGINT AS missed_count,
    max(lag)::INT AS max_lag_days
FROM (
    SELECT *, received_at::DATE - event_date AS lag FROM {LIVE_EVENTS} WHERE event_date IS NOT NULL
    QUALIFY event = 'MainEntry'
        OR row_number() OVER (PARTITION BY {EVENT_COLUMNS} ORDER BY received_at) = 1
) GROUP BY ALL
"""

PAYLOAD_FIELD_PROFILE_SQL = f"""
WITH members AS (
    SELECT message_id, topic, received_at, unnest(json_keys(document)) AS field,
        unnest(json_type(document, '$.*')) AS kind,
        generate_subscripts(json_keys(document), 1) AS place
    FROM {PARSED_MESSAGES}
), last_members AS (
    SELECT * FROM members QUALIFY place = max(place) OVER (PARTITION BY message_id, field)
)
SELECT topic, field,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind)
    END AS json_type,
    field IN (
        'event', 'namespace', 'host', 'path', 'method', 'site', 'app', 'code', 'referer', 'origin',
        'page', 'adId', 'placementId', 'count', 'timestamp', 'source', 'uuid'
    ) AS declared,
    count(*) AS message_count, min(received_at)::DATE AS first_seen,
    max(received_at)::DATE AS last_seen
FROM last_members GROUP BY ALL
"""

REPORT_DIFFERENCES_SQL = f"""
WITH stored AS (
    SELECT {TRAFFIC_KEY}, {format_measures("sum({name})::BIGINT AS {name}")} FROM daily_traffic
    WHERE {HAS_TRAFFIC_KEY} AND traffic_date {THIS_MONTH} GROUP BY ALL
), computed AS {aggregate_traffic_sql("ui_events", THIS_MONTH)}
SELECT {TRAFFIC_KEY}, measure, coalesce(was, 0) AS stored_value,
    coalesce(should_be, 0) AS computed_value, computed_value - stored_value AS difference
FROM (UNPIVOT stored ON {MEASURE_COLUMNS} INTO NAME measure VALUE was)
FULL JOIN (UNPIVOT computed ON {MEASURE_COLUMNS} INTO NAME measure VALUE should_be)
USING ({TRAFFIC_KEY}, measure) WHERE difference <> 0
"""

SESSIONS_AND_DONATIONS_SQL = f"""
SELECT site, app, event_date AS traffic_date,
    (sum(event_count) FILTER (event = 'MainEntry'))::BIGINT AS session_count,
    (sum(event_count) FILTER (event <> 'MainEntry'))::BIGINT AS donation_count,
    CASE WHEN count(DISTINCT event) = 2 THEN 'both'
        WHEN min(event) = 'MainEntry' THEN 'sessions_only' ELSE 'donations_only'
    END AS presence
FROM {deduplicate_events_sql("ui_events")} WHERE event IN ('MainEntry', 'ValidateClickToGive') GROUP BY 1, 2, 3
"""

MESSAGE_OUTCOMES_SQL = f"""
WITH judged AS (
    SELECT *, CASE WHEN reason IS NOT NULL THEN 'invalid'
            WHEN coalesce(event, '') NOT IN {TRAFFIC_TYPES} THEN 'other_type'
            WHEN event_date IS NULL THEN 'undated'
            WHEN ({HAS_VALID_IDS}) IS NOT TRUE THEN 'no_key'
            WHEN received_at::DATE > event_date + 1 THEN 'late'
            WHEN event = 'MainEntry' OR 1 = row_number() OVER copies THEN 'counted'
            ELSE 'replay'
        END AS fate
    FROM {PARSED_MESSAGES} WHERE {LIVE_TOPIC_FILTER}
    WINDOW copies AS (PARTITION BY reason, {EVENT_COLUMNS} ORDER BY received_at)
)
SELECT if(reason IS NULL, event_date, NULL) AS event_date, fate, count(*) AS message_count,
    (sum(event_count) FILTER (reason IS NULL))::BIGINT AS count_sum
FROM judged GROUP BY 1, 2
"""

REDELIVERIES_SQL = f"""
WITH replayed AS (
    SELECT event, count(*) - 1 AS replays,
        (epoch_us(max(received_at)) - epoch_us(min(received_at))) // 1000000 AS span
    FROM {LIVE_EVENTS} GROUP BY {EVENT_COLUMNS} HAVING replays > 0
)
SELECT event, count(*) AS replayed_events, sum(replays)::BIGINT AS replay_count,
    count(*) FILTER (span <= 60) AS within_minute, count(*) FILTER (span <= 3600) AS within_hour,
    count(*) FILTER (span <= 86400) AS within_day, max(span) AS longest_seconds
FROM replayed GROUP BY ALL
"""

ARRIVAL_GAPS_SQL = """
WITH arrivals AS (
    SELECT topic, epoch_us(received_at) AS this,
        coalesce(lag(this) OVER (whole ORDER BY this), min(this) OVER ()) AS previous,
        count(*) OVER whole / nullif(max(this) OVER whole - min(this) OVER whole, 0) AS mean_rate
    FROM ui_messages WINDOW whole AS (PARTITION BY topic)
), gaps AS (
    SELECT *, false AS still_open FROM arrivals
    UNION ALL
    SELECT topic, max(max(this)) OVER (), max(this), max(mean_rate), true
    FROM arrivals GROUP BY topic
)
SELECT topic, make_timestamp(previous) AS gap_start, make_timestamp(this) AS gap_end, still_open,
    (this - previous) // 1000000 AS gap_seconds, mean_rate * (this - previous) AS expected_messages
FROM gaps WHERE this - previous > 1800000000
"""

FOLDER_STATES_SQL = f"""
WITH landed AS (
    SELECT 'ui' AS feed, batch_id, event_date AS dated, 1 AS one FROM ui_landed
    UNION ALL SELECT 'orders', batch_id, {to_utc("created_at")}::DATE, 1 FROM orders_landed
), judged AS (
    SELECT feed, batch_id, {to_utc("landed_at")} AS landed_at,
        CASE WHEN has_marker THEN 'ready'
            WHEN EXISTS (
                FROM landing_folders later
                WHERE later.feed = this.feed AND later.has_marker
                    AND later.landed_at > this.landed_at
            ) THEN 'abandoned'
            ELSE 'writing'
        END AS state
    FROM landing_folders this
)
SELECT feed, batch_id, landed_at, state, count(one) AS row_count,
    count(*) FILTER (landed_at::DATE - dated > 1) AS late_rows
FROM judged LEFT JOIN landed USING (feed, batch_id) GROUP BY 1, 2, 3, 4
"""

MISSING_DATE_RANGES_SQL = f"""
WITH reported AS (SELECT DISTINCT {TRAFFIC_KEY} FROM daily_traffic WHERE {HAS_TRAFFIC_KEY}),
stored AS (
    SELECT {ID_COLUMNS}, event_date AS traffic_date, count(*) AS events
    FROM ui_events WHERE event IN {TRAFFIC_TYPES} AND {HAS_VALID_IDS} GROUP BY ALL
), period AS (
    SELECT unnest(generate_series(
        coalesce(min(traffic_date), DATE '2024-01-30'), DATE '2024-01-30', INTERVAL 1 DAY
    ))::DATE AS traffic_date FROM daily_traffic
), pairs AS (
    SELECT DISTINCT application_id, site_id
    FROM (FROM reported UNION ALL BY NAME FROM stored) JOIN period USING (traffic_date)
), missing AS (
    SELECT *, traffic_date - row_number() OVER (
        PARTITION BY application_id, site_id ORDER BY traffic_date
    )::INT AS run
    FROM (FROM pairs, period EXCEPT FROM reported) LEFT JOIN stored USING ({TRAFFIC_KEY})
)
SELECT application_id, site_id, min(traffic_date) AS first_missing,
    max(traffic_date) AS last_missing, count(*)::INT AS missing_days,
    coalesce(sum(events), 0)::BIGINT AS stored_events
FROM missing GROUP BY application_id, site_id, run
"""

AD_REPORT_DIFFERENCES_SQL = f"""
WITH placements AS (
    SELECT {TRAFFIC_KEY}, content_ad_placement_id AS placement_id,
        max(impression_count) AS impressions, max(click_count) AS clicks
    FROM daily_ad_traffic WHERE {HAS_TRAFFIC_KEY} AND placement_id IS NOT NULL GROUP BY ALL
), ads AS (
    SELECT {TRAFFIC_KEY}, placement_id,
        sum(impression_count) AS impressions, sum(click_count) AS clicks
    FROM {CLEAN_ROTATION} GROUP BY ALL
), spans AS (
    SELECT min(traffic_date) AS first_date, max(traffic_date) AS last_date FROM daily_ad_traffic
    UNION ALL SELECT min(traffic_date), max(traffic_date) FROM daily_ad_rotation
)
SELECT traffic_date, application_id, site_id, placement_id,
    coalesce(placements.impressions, 0)::BIGINT AS placement_impressions,
    coalesce(ads.impressions, 0)::BIGINT AS ad_impressions,
    coalesce(placements.clicks, 0)::BIGINT AS placement_clicks,
    coalesce(ads.clicks, 0)::BIGINT AS ad_clicks
FROM placements FULL JOIN ads USING ({TRAFFIC_KEY}, placement_id)
WHERE (placement_impressions <> ad_impressions OR placement_clicks <> ad_clicks)
    AND traffic_date >= ALL (SELECT first_date FROM spans)
    AND traffic_date <= ALL (SELECT last_date FROM spans)
"""
