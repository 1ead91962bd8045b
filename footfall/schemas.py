"""Schemas for messages, events, orders and the daily reports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by `columns` as nullable fields."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


# Event type names, as emitted by the producers.
SESSION = "MainEntry"
DONATION = "ValidateClickToGive"
TAB_SESSION = "SiteEntry"
REGISTRATION = "Registration"
CONFIRMATION = "RegistrationConfirmed"
AD_IMPRESSION = "AdImpression"
LINK_FOLLOWED = "LinkFollowed"
THIRD_PARTY_CLICK = "ThirdPartyClick"

EVENT_SCHEMA = build_schema(
    uuid=STRING,
    event=STRING,
    namespace=STRING,
    host=STRING,
    path=STRING,
    method=STRING,
    site=STRING,
    app=STRING,
    code=STRING,
    referer=STRING,
    origin=STRING,
    page=INT,
    ad_id=INT,
    placement_id=INT,
    event_count=INT,
    event_date=DATE,
    source=STRING,
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)

# Maps each event column to its source field in the JSON payload.
PAYLOAD_FIELDS = {column: column for column in EVENT_COLUMNS} | {
    "ad_id": "adId",
    "placement_id": "placementId",
    "event_count": "count",
    "event_date": "timestamp",
}


def _build_typed_schema(*extra_columns: str) -> StructType:
    common = ("uuid", "event", "namespace", "site", "app", "event_count", "event_date")
    return StructType(
        [field for field in EVENT_SCHEMA if field.name in common + extra_columns]
    )


# The columns that each declared event type is expected to populate.
TYPED_SCHEMAS = {
    SESSION: _build_typed_schema("code"),
    DONATION: _build_typed_schema("code", "referer", "source"),
    TAB_SESSION: _build_typed_schema("code", "source"),
    REGISTRATION: _build_typed_schema("code", "source"),
    CONFIRMATION: _build_typed_schema("code", "source"),
    AD_IMPRESSION: _build_typed_schema("ad_id", "placement_id", "source"),
    LINK_FOLLOWED: _build_typed_schema("code", "source"),
    THIRD_PARTY_CLICK: _build_typed_schema("code", "source"),
}
EVENT_TYPES = tuple(TYPED_SCHEMAS)

MESSAGE_SCHEMA = build_schema(
    message_id=LONG, topic=STRING, received_at=TIMESTAMP, payload=STRING
)
REJECT_SCHEMA = build_schema(
    message_id=LONG, topic=STRING, reason=STRING, bad_field=STRING, payload=STRING
)
LANDED_EVENT_SCHEMA = build_schema(build_schema(message_id=LONG), EVENT_SCHEMA)
FOLDER_SCHEMA = build_schema(
    batch_id=LONG, feed=STRING, landed_at=TIMESTAMP, has_marker=BOOLEAN
)
ORDER_SCHEMA = build_schema(
    order_id=LONG,
    batch_id=LONG,
    site=STRING,
    app=STRING,
    code=STRING,
    amount=DecimalType(12, 2),
    created_at=TIMESTAMP,
)

# Topics that carry production traffic, as opposed to staging.
LIVE_TOPICS = ("ui.web", "ui.mobile")

UI_FEED = "ui"
ORDERS_FEED = "orders"
FEEDS = (ORDERS_FEED, UI_FEED)

# The record_type_id of report rows written by a summary run.
SUMMARY_RECORD_TYPE = 1


@dataclass(frozen=True)
class Dimension:
    """A report key column in addition to application, site and date."""

    name: str
    event_column: str
    nullable: bool = False


@dataclass(frozen=True)
class Report:
    """Definition of a daily report table and its source events.

    `measures` maps each computed column to the event type whose counts it sums.
    `external_measures` are populated by other systems, so a summary run doesn't overwrite them.
    """

    name: str
    measures: Mapping[str, str]
    dimensions: tuple[Dimension, ...] = ()
    external_measures: tuple[str, ...] = ()

    @property
    def event_types(self) -> list[str]:
        return list(self.measures.values())

    @property
    def keys(self) -> list[str]:
        dimension_keys = [dimension.name for dimension in self.dimensions]
        return ["application_id", "site_id", *dimension_keys, "traffic_date"]

    @property
    def required_keys(self) -> list[str]:
        nullable_keys = {
            dimension.name for dimension in self.dimensions if dimension.nullable
        }
        return [key for key in self.keys if key not in nullable_keys]

    @property
    def all_measures(self) -> list[str]:
        return [*self.measures, *self.external_measures]

    @property
    def schema(self) -> StructType:
        return build_schema(
            application_id=INT,
            site_id=INT,
            **{
                dim.name: EVENT_SCHEMA[dim.event_column].dataType
                for dim in self.dimensions
            },
            traffic_date=DATE,
            **dict.fromkeys(self.all_measures, LONG),
            record_type_id=INT,
        )


DAILY_TRAFFIC = Report(
    "daily_traffic",
    measures={
        "session_count": SESSION,
        "donation_count": DONATION,
        "tab_session_count": TAB_SESSION,
        "registration_count": REGISTRATION,
        "confirmed_registration_count": CONFIRMATION,
    },
)
DAILY_AD_TRAFFIC = Report(
    "daily_ad_traffic",
    measures={"impression_count": AD_IMPRESSION},
    dimensions=(Dimension("content_ad_placement_id", "placement_id"),),
    external_measures=("click_count",),
)
DAILY_AD_ROTATION = Report(
    "daily_ad_rotation",
    measures={"impression_count": AD_IMPRESSION},
    dimensions=(Dimension("placement_id", "placement_id"), Dimension("ad_id", "ad_id")),
    external_measures=("click_count",),
)
DAILY_LINKS_FOLLOWED = Report(
    "daily_links_followed",
    measures={"click_count": LINK_FOLLOWED},
    dimensions=(Dimension("origin_code", "code", nullable=True),),
)
DAILY_THIRD_PARTY_CLICKS = Report(
    "daily_third_party_clicks",
    measures={"click_count": THIRD_PARTY_CLICK},
    dimensions=(Dimension("origin_code", "code", nullable=True),),
)
REPORTS = {
    report.name: report
    for report in (
        DAILY_TRAFFIC,
        DAILY_AD_TRAFFIC,
        DAILY_AD_ROTATION,
        DAILY_LINKS_FOLLOWED,
        DAILY_THIRD_PARTY_CLICKS,
    )
}
