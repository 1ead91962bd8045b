"""DuckDB reference queries that define the expected output of the batch jobs in tests."""

from __future__ import annotations

from footfall.operators.sql import (
    DECLARED_TYPES,
    EVENT_COLUMNS,
    HAS_VALID_IDS,
    HAS_TRAFFIC_KEY,
    ID_COLUMNS,
    INTEGER_FIELDS,
    LAST_TWO_DAYS,
    LIVE_EVENTS,
    PARSED_MESSAGES,
    STORED_AND_READY_EVENTS,
    THIS_MONTH,
    AFFECTED_TRAFFIC,
    TRAFFIC_KEY,
    TRAFFIC_MEASURES,
    TRAFFIC_TYPES,
    TYPED_FIELDS,
    deduplicate_events_sql,
    to_utc,
    format_measures,
    ready,
    aggregate_traffic_sql,
)


def _upsert_sql(
    table: str,
    computed: str,
    dimensions: list[str],
    measures: list[str],
    kept: str = "",
) -> str:
    keys = ["application_id", "site_id", *dimensions, "traffic_date"]
    columns = [f"coalesce(old.{key}, new.{key}) AS {key}" for key in keys]
    columns += [
        f"if(new.hit, new.{name}, old.{name})::BIGINT AS {name}" for name in measures
    ]
    columns += [f"old.{kept}::BIGINT AS {kept}"] if kept else []
    return f"""
    SELECT {", ".join(columns)}, if(new.hit, 1, old.record_type_id) AS record_type_id
    FROM {table} old FULL JOIN (SELECT *, true AS hit FROM {computed}) new
    ON {" AND ".join(f"old.{key} IS NOT DISTINCT FROM new.{key}" for key in keys)}
    """


def _recent_sums_sql(dimensions: str, measure: str, condition: str) -> str:
    return f"""(
        SELECT {ID_COLUMNS}, {dimensions}, event_date AS traffic_date, sum(event_count) AS {measure}
        FROM {deduplicate_events_sql("ui_events")}
        WHERE {condition} AND {HAS_VALID_IDS} AND event_date {LAST_TWO_DAYS} GROUP BY ALL
    )"""


REGROUPED_EVENTS_SQL = f"""
SELECT event, event_date, count(*) AS row_count, count(*) FILTER (added) AS added_rows,
    sum(event_count)::BIGINT AS count_sum
FROM {STORED_AND_READY_EVENTS} GROUP BY ALL
"""

REGROUPED_ORDERS_SQL = f"""
SELECT {to_utc("created_at")}::DATE AS order_date, count(*) AS row_count,
    count(DISTINCT order_id) AS order_count, sum(amount)::DECIMAL(22, 2) AS amount_sum
FROM {ready("orders_landed", "orders")} GROUP BY ALL
"""

FOLDER_INVENTORY_SQL = """
WITH landed AS (
    SELECT batch_id, 'ui' AS feed, 1 AS one FROM ui_landed
    UNION ALL SELECT batch_id, 'orders', 1 FROM orders_landed
)
SELECT batch_id, feed, if(has_marker, 'archive', 'landing') AS location, count(one) AS row_count,
    count(one) FILTER (has_marker) AS stored_rows
FROM landing_folders LEFT JOIN landed USING (batch_id, feed)
WHERE feed IN ('ui', 'orders') GROUP BY ALL
"""

SUMMARISED_TRAFFIC_SQL = _upsert_sql(
    "daily_traffic",
    aggregate_traffic_sql("ui_events", LAST_TWO_DAYS),
    [],
    list(TRAFFIC_MEASURES),
)

REFRESHED_TRAFFIC_SQL = _upsert_sql(
    "daily_traffic", AFFECTED_TRAFFIC, [], list(TRAFFIC_MEASURES)
)

UNREPORTABLE_EVENTS_SQL = f"""
SELECT {EVENT_COLUMNS},
    if(regexp_full_match(site, '[0-9]{{1,9}}'), 'bad_app', 'bad_site') AS reason,
    sum(event_count)::BIGINT AS missed_count
FROM {deduplicate_events_sql("ui_events")}
WHERE event IN {TRAFFIC_TYPES} AND event_date {LAST_TWO_DAYS} AND ({HAS_VALID_IDS}) IS NOT TRUE
GROUP BY ALL
"""

DATABASE_TRAFFIC_SQL = f"""
SELECT *, 1 AS record_type_id FROM {aggregate_traffic_sql(STORED_AND_READY_EVENTS, LAST_TWO_DAYS)}
"""

TRAFFIC_FROM_MESSAGES_SQL = f"""
SELECT *, 1 AS record_type_id FROM {aggregate_traffic_sql(LIVE_EVENTS, LAST_TWO_DAYS)}
"""

SUMMARISED_AD_TRAFFIC_SQL = _upsert_sql(
    "daily_ad_traffic",
    _recent_sums_sql(
        "placement_id AS content_ad_placement_id",
        "impression_count",
        "event = 'AdImpression' AND placement_id IS NOT NULL",
    ),
    ["content_ad_placement_id"],
    ["impression_count"],
    kept="click_count",
)

SUMMARISED_AD_ROTATION_SQL = _upsert_sql(
    "daily_ad_rotation",
    _recent_sums_sql(
        "placement_id, ad_id",
        "impression_count",
        "event = 'AdImpression' AND placement_id IS NOT NULL AND ad_id IS NOT NULL",
    ),
    ["placement_id", "ad_id"],
    ["impression_count"],
    kept="click_count",
)

SUMMARISED_LINKS_FOLLOWED_SQL = _upsert_sql(
    "daily_links_followed",
    _recent_sums_sql("code AS origin_code", "click_count", "event = 'LinkFollowed'"),
    ["origin_code"],
    ["click_count"],
)

SUMMARISED_THIRD_PARTY_CLICKS_SQL = _upsert_sql(
    "daily_third_party_clicks",
    _recent_sums_sql("code AS origin_code", "click_count", "event = 'ThirdPartyClick'"),
    ["origin_code"],
    ["click_count"],
)

BACKFILLED_TRAFFIC_SQL = f"""
SELECT *, 1 AS record_type_id FROM {aggregate_traffic_sql("ui_events", THIS_MONTH)}
UNION ALL BY NAME
SELECT * FROM daily_traffic WHERE traffic_date IS NULL OR traffic_date NOT {THIS_MONTH}
"""

REPAIRED_TRAFFIC_SQL = f"""
SELECT {TRAFFIC_KEY}, {format_measures("max({name})::BIGINT AS {name}")},
    min(record_type_id) AS record_type_id, count(*) AS merged_rows
FROM daily_traffic WHERE {HAS_TRAFFIC_KEY} GROUP BY ALL
"""

QUARANTINED_MESSAGES_SQL = f"""
SELECT message_id, topic, reason, bad_field, payload FROM {PARSED_MESSAGES} WHERE reason IS NOT NULL
"""

_REPAIRED_INTEGER_COLUMNS = ", ".join(
    f"coalesce({column}, try_cast(regexp_extract(raw_{field}::JSON ->> '$', '^[0-9]{{1,9}}$') "
    f"AS INT)) AS {column}"
    for field, column in INTEGER_FIELDS.items()
)
_TYPED_FIELDS_VALID = " AND ".join(
    f"(raw_{field} IS NULL OR {column} IS NOT NULL)"
    for field, column in TYPED_FIELDS.items()
)

RECOVERED_MESSAGES_SQL = f"""
WITH faulty AS (
    SELECT *, try_cast(regexp_extract(raw_timestamp, '^[0-9]+$') AS BIGINT) AS millis
    FROM {PARSED_MESSAGES} WHERE reason IN ('bad_integer', 'bad_timestamp')
), repaired AS (
    SELECT * REPLACE (
        {_REPAIRED_INTEGER_COLUMNS},
        coalesce(event_date, epoch_ms(if(millis <= 253402300799999, millis, NULL))::DATE)
            AS event_date
    ) FROM faulty
)
SELECT message_id, {EVENT_COLUMNS} FROM repaired WHERE {_TYPED_FIELDS_VALID}
"""

DEDUPLICATED_EVENTS_SQL = f"""
SELECT {EVENT_COLUMNS}, count(*) AS copies FROM ui_events
WHERE event IS DISTINCT FROM 'MainEntry' GROUP BY ALL
UNION ALL SELECT {EVENT_COLUMNS}, 1 FROM ui_events WHERE event = 'MainEntry'
"""

TYPED_EVENTS_SQL = f"""
SELECT uuid, event, namespace, site, app,
    if(event <> 'AdImpression', code, NULL) AS code,
    if(event = 'ValidateClickToGive', referer, NULL) AS referer,
    if(event = 'AdImpression', ad_id, NULL) AS ad_id,
    if(event = 'AdImpression', placement_id, NULL) AS placement_id,
    event_count, event_date,
    if(event <> 'MainEntry', source, NULL) AS source
FROM ui_events WHERE event IN {DECLARED_TYPES}
"""

_MEASURES_FIT_INT32 = " AND ".join(
    f"coalesce({name}, 0) BETWEEN -2147483648 AND 2147483647"
    for name in TRAFFIC_MEASURES
)
_RECENT_TRAFFIC = aggregate_traffic_sql("ui_events", LAST_TWO_DAYS)
_INT32_TRAFFIC = f"(FROM {_RECENT_TRAFFIC} WHERE {_MEASURES_FIT_INT32})"

NARROW_TABLE_TRAFFIC_SQL = f"""
{_upsert_sql("daily_traffic", _INT32_TRAFFIC, [], list(TRAFFIC_MEASURES))}
UNION ALL BY NAME SELECT *, 'out_of_range' AS reason FROM {_RECENT_TRAFFIC} WHERE NOT ({_MEASURES_FIT_INT32})
"""

LATEST_ORDERS_SQL = f"""
SELECT order_id, batch_id, site, app, code, amount, {to_utc("created_at")} AS created_at,
    1 AS record_type_id
FROM {ready("orders_landed", "orders")} deliveries WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY landed_at DESC, amount DESC, deliveries.created_at DESC,
        batch_id DESC, site DESC, app DESC, code DESC
) = 1
"""

RESTORED_STORE_SQL = f"""
WITH lacking AS (
    SELECT {EVENT_COLUMNS} FROM {ready("ui_landed", "ui")}
    EXCEPT ALL SELECT {EVENT_COLUMNS} FROM ui_events
)
SELECT event, event_date, count(*) AS row_count, count(restored) AS restored_rows,
    sum(event_count)::BIGINT AS count_sum
FROM (FROM ui_events UNION ALL BY NAME SELECT *, true AS restored FROM lacking) GROUP BY ALL
"""

_RETRACTED_TRAFFIC = aggregate_traffic_sql("(FROM ui_events WHERE namespace = 'beta')")
_REMAINING_TRAFFIC = aggregate_traffic_sql(
    "(FROM ui_events WHERE namespace IS DISTINCT FROM 'beta')"
)

RESTATED_TRAFFIC_SQL = f"""
WITH recomputed AS (FROM {_REMAINING_TRAFFIC} SEMI JOIN {_RETRACTED_TRAFFIC} USING ({TRAFFIC_KEY})),
gone AS (FROM {_RETRACTED_TRAFFIC} ANTI JOIN recomputed USING ({TRAFFIC_KEY})),
staying AS (FROM daily_traffic ANTI JOIN gone USING ({TRAFFIC_KEY}))
{_upsert_sql("staying", "recomputed", [], list(TRAFFIC_MEASURES))}
"""
