"""DuckDB reference queries that tests use to verify the output of the streaming jobs."""

from __future__ import annotations

from footfall.operators.sql import (
    EVENT_COLUMNS,
    HAS_VALID_IDS,
    LIVE_EVENTS,
    LIVE_TOPIC_FILTER,
    PARSED_MESSAGES,
    EVENTS_WITH_VALID_TIME,
    ON_TIME_EVENTS,
    TRAFFIC_KEY,
    TRAFFIC_TYPES,
    deduplicate_events_sql,
    to_utc,
    aggregate_traffic_sql,
)

LANDED_EVENTS_SQL = f"SELECT message_id, {EVENT_COLUMNS} FROM {LIVE_EVENTS}"

DEDUPLICATED_STREAM_SQL = f"SELECT * FROM {deduplicate_events_sql(ON_TIME_EVENTS)}"

LIVE_TRAFFIC_SQL = (
    f"SELECT *, 1 AS record_type_id FROM {aggregate_traffic_sql(ON_TIME_EVENTS)}"
)

FINAL_DAILY_TRAFFIC_SQL = f"""
WITH events AS (SELECT * FROM {ON_TIME_EVENTS} WHERE event IN {TRAFFIC_TYPES} AND {HAS_VALID_IDS})
SELECT * FROM {aggregate_traffic_sql("events")}
WHERE traffic_date + 2 <= (SELECT max(event_date) FROM events)
    AND traffic_date + 2 <= (
        SELECT max({to_utc("received_at")}) FROM ui_messages WHERE {LIVE_TOPIC_FILTER}
    )
"""

SESSIONS_AND_BASELINE_SQL = f"""
WITH stored AS (
    SELECT {TRAFFIC_KEY}, max(session_count) AS sessions FROM daily_traffic GROUP BY ALL
),
sessions AS (SELECT * FROM {ON_TIME_EVENTS} WHERE event = 'MainEntry'),
compared AS (
    SELECT {TRAFFIC_KEY}, coalesce(session_count, 0) AS session_count, (
        SELECT avg(sessions) FROM stored
        WHERE stored.application_id = live.application_id AND stored.site_id = live.site_id
            AND live.traffic_date - stored.traffic_date BETWEEN 1 AND 28
    ) AS baseline
    FROM {aggregate_traffic_sql("sessions")} live
)
SELECT *, if(baseline > 0, session_count / baseline, NULL) AS baseline_ratio FROM compared
"""

FIVE_MINUTE_TRAFFIC_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, site, event,
    count(*) AS message_count, sum(event_count)::BIGINT AS count_sum
FROM {EVENTS_WITH_VALID_TIME} GROUP BY ALL
"""

SLIDING_DONATIONS_SQL = f"""
WITH donations AS (
    SELECT DISTINCT {EVENT_COLUMNS}, event_time FROM {EVENTS_WITH_VALID_TIME}
    WHERE event = 'ValidateClickToGive' AND site IS NOT NULL
)
SELECT site, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(back) AS window_start,
    count(*) AS donation_events, sum(event_count)::BIGINT AS donation_count
FROM (SELECT *, unnest(range(0, 60, 5)) AS back FROM donations) GROUP BY ALL
"""

ACTIVITY_PERIODS_SQL = f"""
WITH marked AS (
    SELECT site, event_time,
        event_time - lag(event_time) OVER (PARTITION BY site ORDER BY event_time) AS silence
    FROM {EVENTS_WITH_VALID_TIME} WHERE site IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (silence > INTERVAL 30 MINUTE)
        OVER (PARTITION BY site ORDER BY event_time) AS spell
    FROM marked
)
SELECT site, min(event_time) AS spell_start, max(event_time) AS spell_end, count(*) AS message_count
FROM numbered GROUP BY site, spell
"""

INGEST_HEALTH_SQL = f"""
SELECT topic, time_bucket(INTERVAL 5 MINUTE, received_at) AS batch_start, count(*) AS message_count,
    count(reason) AS invalid_count, count(reason) / count(*) AS invalid_share,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM {PARSED_MESSAGES} GROUP BY ALL
"""

BATCH_SAMPLES_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, {to_utc("received_at")}) AS batch_start,
    (row_number() OVER (PARTITION BY batch_start ORDER BY received_at, message_id))::INT
        AS position,
    message_id, payload
FROM ui_messages WHERE {LIVE_TOPIC_FILTER} QUALIFY position <= 10
"""

MATCHED_CONFIRMATIONS_SQL = f"""
WITH events AS MATERIALIZED {EVENTS_WITH_VALID_TIME}
SELECT later.message_id, later.site, later.event_time AS confirmed_at,
    max(earlier.event_time) AS registered_at,
    (epoch_us(confirmed_at) - epoch_us(registered_at)) // 1000000 AS wait_seconds
FROM events later LEFT JOIN (SELECT * FROM events WHERE event = 'Registration') earlier
    ON earlier.site = later.site AND earlier.app = later.app AND earlier.code = later.code
    AND earlier.event_time BETWEEN later.event_time - INTERVAL 24 HOUR AND later.event_time
WHERE later.event = 'RegistrationConfirmed' GROUP BY 1, 2, 3
"""

UNCOUNTED_MESSAGES_SQL = f"""
SELECT message_id FROM {PARSED_MESSAGES} WHERE reason IS NOT NULL AND {LIVE_TOPIC_FILTER}
UNION ALL
SELECT message_id FROM {ON_TIME_EVENTS} WHERE event IN {TRAFFIC_TYPES} AND ({HAS_VALID_IDS}) IS NOT TRUE
"""

UNCHECKED_EVENTS_SQL = f"""
SELECT message_id FROM {LIVE_EVENTS} EXCEPT SELECT message_id FROM {ON_TIME_EVENTS}
"""
