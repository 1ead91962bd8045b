"""DuckDB SQL equivalents of the shared operators, used as reference implementations in tests.

Each package has a similar `sql` module that defines its expected query results. No job runs it.
"""

from __future__ import annotations

EVENT_COLUMNS = """uuid, event, namespace, host, path, method, site, app, code, referer, origin,
    page, ad_id, placement_id, event_count, event_date, source"""

TRAFFIC_MEASURES = {
    "session_count": "MainEntry",
    "donation_count": "ValidateClickToGive",
    "tab_session_count": "SiteEntry",
    "registration_count": "Registration",
    "confirmed_registration_count": "RegistrationConfirmed",
}
TRAFFIC_TYPES = tuple(TRAFFIC_MEASURES.values())
DECLARED_TYPES = (*TRAFFIC_TYPES, "AdImpression", "LinkFollowed", "ThirdPartyClick")

LIVE_TOPIC_FILTER = "topic IN ('ui.web', 'ui.mobile')"
HAS_VALID_IDS = (
    "regexp_full_match(site, '[0-9]{1,9}') AND regexp_full_match(app, '[0-9]{1,9}')"
)
ID_COLUMNS = "try_cast(app AS INT) AS application_id, try_cast(site AS INT) AS site_id"
TRAFFIC_KEY = "application_id, site_id, traffic_date"
HAS_TRAFFIC_KEY = (
    "application_id IS NOT NULL AND site_id IS NOT NULL AND traffic_date IS NOT NULL"
)
LAST_TWO_DAYS = "BETWEEN DATE '2024-01-29' AND DATE '2024-01-30'"
THIS_MONTH = "BETWEEN DATE '2024-01-01' AND DATE '2024-01-30'"


def format_measures(template: str) -> str:
    """Format `template` with each traffic measure's `name` and `event`, and join with commas."""
    exprs = (
        template.format(name=name, event=event)
        for name, event in TRAFFIC_MEASURES.items()
    )
    return ", ".join(exprs)


MEASURE_COLUMNS = format_measures("{name}")
MEASURE_SUMS = format_measures(
    "(sum(event_count) FILTER (event = '{event}'))::BIGINT AS {name}"
)
MEASURE_TOTALS = format_measures(
    "coalesce(sum(event_count) FILTER (event = '{event}'), 0)::BIGINT AS {name}"
)


def lowered(expr: str) -> str:
    """Return SQL that lowercases only the ASCII letters in `expr`."""
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


REFERER_HOST = lowered("regexp_extract(referer, '://([^/?#:]*)', 1)")


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timezone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def deduplicate_events_sql(events: str) -> str:
    """Return a subquery that deduplicates all events except sessions."""
    return f"""(
        SELECT {EVENT_COLUMNS} FROM {events}
        QUALIFY event = 'MainEntry' OR row_number() OVER (PARTITION BY {EVENT_COLUMNS}) = 1
    )"""


def aggregate_traffic_sql(events: str, date_filter: str = "IS NOT NULL") -> str:
    """Return a subquery that computes the keys and measures of the daily traffic report."""
    return f"""(
        SELECT {ID_COLUMNS}, event_date AS traffic_date, {MEASURE_SUMS} FROM {deduplicate_events_sql(events)}
        WHERE event IN {TRAFFIC_TYPES} AND {HAS_VALID_IDS} AND event_date {date_filter} GROUP BY ALL
    )"""


def ready(table: str, feed: str) -> str:
    """Return a subquery for the rows in landing folders that have a completion marker."""
    return f"""(
        SELECT * FROM {table} JOIN landing_folders USING (batch_id)
        WHERE feed = '{feed}' AND has_marker
    )"""


STORED_AND_READY_EVENTS = f"""(
    SELECT {EVENT_COLUMNS}, false AS added FROM ui_events
    UNION ALL SELECT {EVENT_COLUMNS}, true FROM {ready("ui_landed", "ui")}
)"""

AFFECTED_TRAFFIC = f"""(
    SELECT * FROM {aggregate_traffic_sql(STORED_AND_READY_EVENTS)}
    SEMI JOIN {aggregate_traffic_sql(ready("ui_landed", "ui"))} USING ({TRAFFIC_KEY})
)"""

CLEAN_TRAFFIC = f"""(
    SELECT {TRAFFIC_KEY}, {format_measures("coalesce(max({name}), 0)::BIGINT AS {name}")}
    FROM daily_traffic WHERE {HAS_TRAFFIC_KEY} GROUP BY ALL
)"""

CLEAN_ROTATION = f"""(
    SELECT {TRAFFIC_KEY}, placement_id, ad_id,
        max(impression_count) AS impression_count, max(click_count) AS click_count
    FROM daily_ad_rotation
    WHERE {HAS_TRAFFIC_KEY} AND placement_id IS NOT NULL AND ad_id IS NOT NULL GROUP BY ALL
)"""

INTEGER_FIELDS = {
    "page": "page",
    "adId": "ad_id",
    "placementId": "placement_id",
    "count": "event_count",
}
TYPED_FIELDS = INTEGER_FIELDS | {"timestamp": "event_date"}
_TEXT_FIELDS = (
    "uuid event namespace host path method site app code referer origin source".split()
)


def _last_field_value_sql(field: str) -> str:
    return f"nullif(values_backwards[list_position(names_backwards, '{field}')]::VARCHAR, 'null')"


def parsed_messages(messages: str = "ui_messages") -> str:
    """Return a subquery that parses messages into event columns, `event_time` and a `reason`.

    The reject `reason` is null for valid messages. The raw JSON text of each typed field is kept
    in a column prefixed with `raw_`.
    """
    text_columns = ", ".join(
        f"({_last_field_value_sql(name)}::JSON ->> '$') AS {name}"
        for name in _TEXT_FIELDS
    )
    raw_columns = ", ".join(
        f"{_last_field_value_sql(name)} AS raw_{name}" for name in TYPED_FIELDS
    )
    integer_columns = ", ".join(
        f"try_cast(regexp_extract(raw_{field}, '^-?[0-9]+$') AS INT) AS {column}"
        for field, column in INTEGER_FIELDS.items()
    )
    bad_field_cases = " ".join(
        f"WHEN raw_{field} IS NOT NULL AND {column} IS NULL THEN '{field}'"
        for field, column in TYPED_FIELDS.items()
    )
    return rf"""(
        WITH judged AS (
            -- DuckDB accepts trailing commas, NaN and Infinity, which standard JSON doesn't.
            SELECT message_id, topic, {to_utc("received_at")} AS received_at, payload,
                CASE WHEN json_valid(payload) AND NOT regexp_matches(
                    regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}}]|nan|inf'
                ) THEN payload END::JSON AS document
            FROM {messages}
        ), opened AS (
            SELECT *, list_reverse(json_keys(document)) AS names_backwards,
                list_reverse(json_extract(document, '$.*')) AS values_backwards
            FROM judged
        ), picked AS MATERIALIZED (
            SELECT message_id, topic, received_at, payload, document, {text_columns}, {raw_columns},
                ({_last_field_value_sql("timestamp")}::JSON ->> '$') AS written
            FROM opened
        ), typed AS (
            SELECT *, {integer_columns},
                CASE WHEN written NOT LIKE '0000%' THEN
                    try_cast(regexp_extract(written, '^(\d{{4}}-\d\d-\d\d)([T ]|$)', 1) AS DATE)
                END AS event_date,
                CASE WHEN regexp_full_match(
                    written, '.{{10}}T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
                ) THEN {to_utc("try_cast(written AS TIMESTAMPTZ)")} END AS event_time
            FROM picked
        )
        SELECT *, CASE {bad_field_cases} END AS bad_field,
            CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
                WHEN document IS NULL THEN 'not_json'
                WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
                WHEN bad_field = 'timestamp' THEN 'bad_timestamp'
                WHEN bad_field IS NOT NULL THEN 'bad_integer'
            END AS reason
        FROM typed
    )"""


PARSED_MESSAGES = parsed_messages()
LIVE_EVENTS = (
    f"(SELECT * FROM {PARSED_MESSAGES} WHERE reason IS NULL AND {LIVE_TOPIC_FILTER})"
)
ON_TIME_EVENTS = (
    f"(SELECT * FROM {LIVE_EVENTS} WHERE received_at::DATE <= event_date + 1)"
)
EVENTS_WITH_VALID_TIME = f"""(
    SELECT * FROM {LIVE_EVENTS}
    WHERE event_time BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 24 HOUR
)"""
