"""Definitions of the six advertising feeds. A "show" is one banner impression.

File stems, field names and length limits follow the data contract with the upstream producers.
"""

from functools import partial

from pyspark.sql.types import DecimalType

from hubloom.functions.parsing import (
    parse_decimal,
    parse_dotted_date,
    parse_integer,
    parse_iso_date,
    parse_iso_timestamp,
)
from hubloom.schema import BIGINT, DATE, SMALLINT, TEXT, TIMESTAMP, Feed, FeedField

# Action feed values for registration and first-order events.
REGISTRATION = "регистрация"
FIRST_ORDER = "первый заказ"

_id_field = partial(FeedField, type=BIGINT, parse=parse_integer)
_text = partial(FeedField, type=TEXT)
_timestamp_field = partial(FeedField, type=TIMESTAMP, parse=parse_iso_timestamp)

SHOWS = Feed(
    stem="Fct_banners_show",
    table="fct_banners_show",
    fields=(
        _id_field("banner_id"),
        _id_field("campaign_id"),
        _id_field("user_id"),
        _timestamp_field("show_ts", sent_as="timestamp"),
        _text(
            "placement", max_length=20, sent_as="placement (сайт/приложение/соцсеть)"
        ),
        _text("device_type", max_length=20),
        _text("os", max_length=10),
        _text("geo", max_length=100),
        FeedField(
            "is_clicked",
            SMALLINT,
            parse=partial(parse_integer, type_name="smallint"),
            sent_as="is_clicked (0/1)",
        ),
    ),
    business_key=("show_ts", "user_id", "banner_id", "campaign_id", "geo"),
    essential=("banner_id", "campaign_id", "user_id", "show_ts", "geo", "os"),
)

ACTIONS = Feed(
    stem="Fct_actions",
    table="fct_actions",
    fields=(
        _id_field("user_id"),
        _timestamp_field("session_start"),
        _text(
            "actions",
            max_length=50,
            sent_as="actions (регистрация, первый заказ и т.д.)",
        ),
    ),
    business_key=("session_start", "user_id"),
    essential=("user_id", "session_start"),
)

INSTALLS = Feed(
    stem="Installs",
    table="installs",
    fields=(
        _id_field("user_id", required=True),
        _timestamp_field("install_timestamp", required=True),
        _text(
            "install_source",
            required=True,
            max_length=20,
            sent_as="source (баннер / органика / другое)",
        ),
    ),
    business_key=("install_timestamp", "user_id"),
    essential=("user_id", "install_timestamp", "install_source"),
)

USERS = Feed(
    stem="CD_user",
    table="cd_user",
    fields=(
        _id_field("user_id", sent_as="User_id"),
        _text("segment", max_length=20),
        _text("tariff", max_length=20),
        FeedField("date_create", DATE, parse=parse_iso_date),
        FeedField("date_end", DATE, parse=parse_iso_date, lenient=True),
    ),
    business_key=("user_id",),
    essential=("user_id",),
)

BANNERS = Feed(
    stem="CD_banner",
    table="cd_banner",
    fields=(
        _id_field("banner_id"),
        _text(
            "creative_type",
            max_length=20,
            sent_as="creative_type (статика/видео/анимация)",
        ),
        _text("message", max_length=50, sent_as="message (сообщение на баннере)"),
        _text("banner_size", max_length=20, sent_as="size"),
        _text("target_audience_segment", max_length=20),
    ),
    business_key=("banner_id",),
    essential=("banner_id",),
)

CAMPAIGNS = Feed(
    stem="CD_campaign",
    table="cd_campaign",
    fields=(
        _id_field("campaign_id", required=True),
        FeedField(
            "daily_budget", DecimalType(12, 2), required=True, parse=parse_decimal
        ),
        FeedField("start_date", DATE, required=True, parse=parse_dotted_date),
        FeedField("end_date", DATE, required=True, parse=parse_dotted_date),
    ),
    business_key=("campaign_id",),
    essential=("campaign_id", "daily_budget", "start_date", "end_date"),
)

# Fact feeds are loaded incrementally; each dimension load is a full snapshot.
FACT_FEEDS = (SHOWS, ACTIONS, INSTALLS)
DIMENSION_FEEDS = (USERS, BANNERS, CAMPAIGNS)
FEEDS = FACT_FEEDS + DIMENSION_FEEDS

# Dimensions that each fact feed references by foreign key.
DIMENSIONS_BY_FACT = {SHOWS: DIMENSION_FEEDS, ACTIONS: (USERS,), INSTALLS: (USERS,)}

# Event-time column of each fact table.
EVENT_TIME_COLUMNS = {
    SHOWS.table: "show_ts",
    ACTIONS.table: "session_start",
    INSTALLS.table: "install_timestamp",
}
