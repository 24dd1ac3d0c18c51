"""Data Vault model for the advertising warehouse."""

from dataclasses import replace
from functools import partial

from pyspark.sql import functions as F

from hubloom.advertising import business
from hubloom.advertising.feeds import (
    ACTIONS,
    BANNERS,
    CAMPAIGNS,
    EVENT_TIME_COLUMNS,
    INSTALLS,
    SHOWS,
    USERS,
)
from hubloom.functions.campaigns import (
    MONEY_TYPE,
    PRICE_TYPE,
    RATE_TYPE,
    campaign_status,
    is_click,
    total_budget,
)
from hubloom.schema import BIGINT, BOOLEAN, DATE, INT, TEXT, TIMESTAMP, Field
from hubloom.vault import (
    Attribute,
    ComputedSatellite,
    Constant,
    Hub,
    Link,
    Satellite,
    VaultModel,
    Versioning,
)

# Record source values for the cleansed layer and the two business rules.
CLEANSED_SOURCE = "cdl_ceh"
EFFECTIVITY_SOURCE = "calculated.effectivity"
METRICS_SOURCE = "calculated.bsat_show_metrics"

# The feed provides only a town name, used as both region and city. The country is fixed.
COUNTRY = Constant("Россия")

USER_KEY = ("user_id",)
BANNER_KEY = ("banner_id",)
CAMPAIGN_KEY = ("campaign_id",)
GEO_KEY = (COUNTRY, "geo", "geo")
SESSION_KEY = ("user_id", "session_start")
INSTALL_KEY = ("user_id", "install_timestamp")
SHOW_KEY = ("banner_id", "campaign_id", "user_id", "geo", "show_ts")

# Link table that stores each fact feed's events.
EVENT_LINKS = {SHOWS: "lnk_show", ACTIONS: "lnk_action", INSTALLS: "lnk_install"}

# (child, parent) table pairs checked for orphan records after every run.
ORPHAN_CHECKS = (
    ("lnk_show", "hub_user"),
    ("lnk_show", "hub_banner"),
    ("sat_user", "hub_user"),
    ("sat_show_detail", "lnk_show"),
)

# Maximum length, in characters, that downstream consumers accept for each text column.
TEXT_LIMITS = {
    **dict.fromkeys(("message", "action_detail"), 500),
    **dict.fromkeys(("country", "region", "city"), 255),
    **dict.fromkeys(
        ("segment", "tariff", "target_audience_segment", "action_type"), 100
    ),
    **dict.fromkeys(("creative_type", "placement", "device_type", "os", "source"), 50),
    **dict.fromkeys(("size", "status"), 20),
}

HUBS = (
    Hub(
        "hub_user",
        business_key=(Field("user_id", BIGINT),),
        sources={feed.table: USER_KEY for feed in (USERS, SHOWS, ACTIONS, INSTALLS)},
    ),
    Hub(
        "hub_banner",
        business_key=(Field("banner_id", BIGINT),),
        sources={BANNERS.table: BANNER_KEY, SHOWS.table: BANNER_KEY},
    ),
    Hub(
        "hub_campaign",
        business_key=(Field("campaign_id", BIGINT),),
        sources={CAMPAIGNS.table: CAMPAIGN_KEY, SHOWS.table: CAMPAIGN_KEY},
    ),
    Hub(
        "hub_geo",
        business_key=(
            Field("country", TEXT),
            Field("region", TEXT),
            Field("city", TEXT),
        ),
        sources={SHOWS.table: GEO_KEY},
    ),
    Hub(
        "hub_session",
        business_key=(Field("user_id", BIGINT), Field("session_start", TIMESTAMP)),
        sources={ACTIONS.table: SESSION_KEY},
    ),
)

LINKS = (
    Link(
        "lnk_show",
        source=SHOWS.table,
        key=SHOW_KEY,
        hubs={
            "hub_banner": BANNER_KEY,
            "hub_campaign": CAMPAIGN_KEY,
            "hub_user": USER_KEY,
            "hub_geo": GEO_KEY,
        },
        attributes=(
            Attribute("event_timestamp", TIMESTAMP, required=True, copy_of="show_ts"),
        ),
    ),
    Link(
        "lnk_install",
        source=INSTALLS.table,
        key=INSTALL_KEY,
        hubs={"hub_user": USER_KEY, "hub_banner": None},
        attributes=(Attribute("install_timestamp", TIMESTAMP, required=True),),
    ),
    Link(
        "lnk_action",
        source=ACTIONS.table,
        key=SESSION_KEY,
        hubs={"hub_user": USER_KEY, "hub_session": SESSION_KEY},
    ),
    Link(
        "lnk_banner_campaign",
        source=SHOWS.table,
        key=BANNER_KEY + CAMPAIGN_KEY,
        hubs={"hub_banner": BANNER_KEY, "hub_campaign": CAMPAIGN_KEY},
    ),
)

HISTORY_SATELLITES = (
    Satellite(
        "sat_user",
        parent="hub_user",
        source=USERS.table,
        key=USER_KEY,
        attributes=(
            Attribute("segment", TEXT),
            Attribute("tariff", TEXT),
            Attribute("date_create", DATE),
            Attribute("date_end", DATE),
            Attribute(
                "is_active", BOOLEAN, required=True, derive=lambda: F.isnull("date_end")
            ),
        ),
    ),
    Satellite(
        "sat_banner",
        parent="hub_banner",
        source=BANNERS.table,
        key=BANNER_KEY,
        attributes=(
            Attribute("creative_type", TEXT),
            Attribute("message", TEXT),
            Attribute("size", TEXT, copy_of="banner_size"),
            Attribute("target_audience_segment", TEXT),
        ),
    ),
    Satellite(
        "sat_campaign",
        parent="hub_campaign",
        source=CAMPAIGNS.table,
        key=CAMPAIGN_KEY,
        attributes=(
            Attribute("daily_budget", MONEY_TYPE),
            Attribute(
                "total_budget",
                MONEY_TYPE,
                derive=lambda: total_budget(
                    F.col("daily_budget"), F.col("start_date"), F.col("end_date")
                ),
            ),
            Attribute("start_date", DATE),
            Attribute("end_date", DATE),
            Attribute(
                "status",
                TEXT,
                derive=lambda: campaign_status(
                    F.to_date("load_dts"), F.col("start_date"), F.col("end_date")
                ),
            ),
        ),
    ),
)

_CLICK_ATTRIBUTE = Attribute(
    "is_clicked", BOOLEAN, required=True, derive=lambda: is_click(F.col("is_clicked"))
)

SHOW_DETAIL_SATELLITE = Satellite(
    "sat_show_detail",
    parent="lnk_show",
    source=SHOWS.table,
    key=SHOW_KEY,
    attributes=(
        Attribute("placement", TEXT),
        Attribute("device_type", TEXT),
        Attribute("os", TEXT),
        _CLICK_ATTRIBUTE,
        # Denormalized so that the metrics can count deliveries without joining to the link.
        Attribute("campaign_id", BIGINT, hidden=True),
    ),
    versioning=Versioning.DELIVERIES,
    compared=("placement", "device_type", "os", "is_clicked"),
)

DETAIL_SATELLITES = (
    SHOW_DETAIL_SATELLITE,
    Satellite(
        "sat_install_detail",
        parent="lnk_install",
        source=INSTALLS.table,
        key=INSTALL_KEY,
        attributes=(Attribute("source", TEXT, copy_of="install_source"),),
        versioning=Versioning.DELIVERIES,
    ),
    Satellite(
        "sat_action_detail",
        parent="lnk_action",
        source=ACTIONS.table,
        key=SESSION_KEY,
        attributes=(
            Attribute("action_type", TEXT, copy_of="actions"),
            Attribute("action_detail", TEXT, derive=lambda: F.lit(None)),
        ),
        versioning=Versioning.DELIVERIES,
    ),
)

EFFECTIVITY_SATELLITE = ComputedSatellite(
    "sat_eff_banner_campaign",
    parent="lnk_banner_campaign",
    attributes=(Field("is_effective", BOOLEAN, required=True),),
    compute=business.effectivity,
    inputs=("lnk_banner_campaign", "sat_campaign"),
    record_source=EFFECTIVITY_SOURCE,
    closes_previous=True,
)

CAMPAIGN_TOTALS_SATELLITE = ComputedSatellite(
    "bsat_campaign_tally",
    parent="hub_campaign",
    attributes=(
        Field("event_date", DATE, required=True),
        Field("impressions", BIGINT, required=True),
        Field("clicks", BIGINT, required=True),
    ),
    compute=business.delivery_tally,
    inputs=("lnk_show", "sat_show_detail"),
    sub_key=("event_date",),
    record_source=METRICS_SOURCE,
    dated=True,
    auxiliary=True,
)

METRICS_SATELLITE = ComputedSatellite(
    "bsat_show_metrics",
    parent="lnk_show",
    attributes=(
        Field("cpm_calculated", PRICE_TYPE),
        Field("cpc_calculated", PRICE_TYPE),
        Field("ctr", RATE_TYPE),
    ),
    compute=business.show_metrics,
    inputs=("lnk_show", "sat_campaign", CAMPAIGN_TOTALS_SATELLITE.name),
    record_source=METRICS_SOURCE,
    dated=True,
)

# Optional satellites for changes the core model does not track. Each can be a standalone vault.
EXTENSION_SATELLITES = (
    replace(
        SHOW_DETAIL_SATELLITE,
        name="sat_show_detail_changes",
        attributes=(
            Attribute("version_no", INT, derive=lambda: F.col("version_no")),
            _CLICK_ATTRIBUTE,
        ),
        versioning=Versioning.CHANGES,
    ),
    ComputedSatellite(
        "sat_user_presence",
        parent="hub_user",
        attributes=(
            Field("user_id", BIGINT, required=True),
            Field("change_type", TEXT, required=True),
        ),
        compute=business.user_presence,
        sources=(USERS.table,),
        closes_previous=True,
    ),
    ComputedSatellite(
        "sat_session_actions",
        parent="hub_session",
        attributes=(
            Field("user_id", BIGINT, required=True),
            Field("session_start", TIMESTAMP, required=True),
            Field("action_no", INT, required=True),
            Field("action_type", TEXT),
            Field("set_hash", BIGINT, required=True),
        ),
        compute=business.session_actions,
        sources=(ACTIONS.table,),
        sub_key=("action_no",),
        dated=True,
    ),
)


def build_advertising_model(
    *,
    skip_unchanged: bool = False,
    latest_detail: bool = False,
    extended: bool = False,
    limit_text: bool = False,
) -> VaultModel:
    """Build the model with five hubs, four links, six satellites and two business satellites.

    Args:
        skip_unchanged: store an event's details only when they are new or changed, instead of in
            every run that delivers the event.
        latest_detail: count each impression once in the metrics, using its latest details, instead
            of once per stored detail row.
        extended: include :data:`EXTENSION_SATELLITES`.
        limit_text: fail a run if any text exceeds :data:`TEXT_LIMITS`. Staging has stricter limits,
            so this only affects rows that bypass it, such as those read from a database.
    """
    details = DETAIL_SATELLITES
    if skip_unchanged:
        details = tuple(
            replace(detail, versioning=Versioning.CHANGES)
            for detail in DETAIL_SATELLITES
        )
    totals = replace(
        CAMPAIGN_TOTALS_SATELLITE,
        compute=partial(business.delivery_tally, latest_detail=latest_detail),
    )
    tables = (
        *HUBS,
        *LINKS,
        *HISTORY_SATELLITES,
        *details,
        EFFECTIVITY_SATELLITE,
        totals,
        METRICS_SATELLITE,
    )
    model = VaultModel(
        tables + EXTENSION_SATELLITES if extended else tables,
        CLEANSED_SOURCE,
        EVENT_TIME_COLUMNS,
    )
    return model.with_text_limits(TEXT_LIMITS) if limit_text else model
