"""Web-session export schema and default job settings."""

from __future__ import annotations

from datetime import date

from sessioncast.sources.json_cells import JsonField

VISITOR_ID = "full_visitor_id"
REVENUE = "transaction_revenue"
ROW_KEY = ("split", "row_id")

# CSV export columns in file order, mapped to their name and type in the raw table.
EXPORT_COLUMNS = {
    "channelGrouping": ("channel_grouping", "string"),
    "date": ("visit_date", "int"),
    "device": ("device", "string"),
    "fullVisitorId": ("full_visitor_id", "string"),
    "geoNetwork": ("geo_network", "string"),
    "sessionId": ("session_id", "string"),
    "totals": ("totals", "string"),
    "trafficSource": ("traffic_source", "string"),
    "visitId": ("visit_id", "bigint"),
    "visitNumber": ("visit_number", "bigint"),
    "visitStartTime": ("visit_start_time", "bigint"),
}
SESSION_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in EXPORT_COLUMNS.values()
)

SCALAR_COLUMNS = (
    "session_id",
    "full_visitor_id",
    "visit_id",
    "visit_number",
    "visit_start_time",
    "visit_date",
    "channel_grouping",
)
JSON_COLUMNS = ("device", "geo_network", "totals", "traffic_source")

# JSON fields used by downstream stages, keyed by output column name.
JSON_FIELDS = {
    "browser": JsonField.at("device.browser"),
    "operating_system": JsonField.at("device.operatingSystem"),
    "device_category": JsonField.at("device.deviceCategory"),
    "is_mobile": JsonField.at("device.isMobile", is_flag=True),
    "continent": JsonField.at("geo_network.continent"),
    "sub_continent": JsonField.at("geo_network.subContinent"),
    "country": JsonField.at("geo_network.country"),
    "region": JsonField.at("geo_network.region"),
    "metro": JsonField.at("geo_network.metro"),
    "city": JsonField.at("geo_network.city"),
    "network_domain": JsonField.at("geo_network.networkDomain"),
    "hits": JsonField.at("totals.hits"),
    "pageviews": JsonField.at("totals.pageviews"),
    "bounces": JsonField.at("totals.bounces"),
    "new_visits": JsonField.at("totals.newVisits"),
    "transaction_revenue": JsonField.at("totals.transactionRevenue"),
    "campaign": JsonField.at("traffic_source.campaign"),
    "source": JsonField.at("traffic_source.source"),
    "medium": JsonField.at("traffic_source.medium"),
    "keyword": JsonField.at("traffic_source.keyword"),
    "referral_path": JsonField.at("traffic_source.referralPath"),
    "ad_content": JsonField.at("traffic_source.adContent"),
    "is_true_direct": JsonField.at("traffic_source.isTrueDirect", is_flag=True),
    "page": JsonField.at("traffic_source.adwordsClickInfo.page"),
    "slot": JsonField.at("traffic_source.adwordsClickInfo.slot"),
    "ad_network_type": JsonField.at("traffic_source.adwordsClickInfo.adNetworkType"),
    "gcl_id": JsonField.at("traffic_source.adwordsClickInfo.gclId"),
    "is_video_ad": JsonField.at(
        "traffic_source.adwordsClickInfo.isVideoAd", is_flag=True
    ),
}

# Integer fields that are exported as quoted strings.
COUNT_FIELDS = ("hits", "pageviews", "transaction_revenue")

# Sessions missing any of these values are rejected.
REQUIRED_VALUES = ("visit_id", "visit_number", "visit_start_time", "hits")

# Default values for fields omitted from the export.
DEFAULTS = {
    "pageviews": 0,
    "bounces": "0",
    "new_visits": "0",
    "transaction_revenue": 0,
    "is_true_direct": False,
    "is_video_ad": True,
}

# Placeholder the export uses for redacted fields.
PLACEHOLDER = "not available in demo dataset"

# Search keyword groups and their matching substrings. The first match wins.
KEYWORD_RULES = (
    ("not_provided", ("provided",)),
    ("youtube", ("yo", "tub")),
    ("google", ("goo", "gle")),
)

# Feature crosses, each combining two categorical columns.
FEATURE_CROSSES = {
    "browser_category": ("browser", "device_category"),
    "browser_os": ("browser", "operating_system"),
    "source_country": ("source", "country"),
}

# Low-cardinality categorical columns to one-hot encode. Indicator columns are numbered in this order.
ONE_HOT_COLUMNS = (
    "campaign",
    "channel_grouping",
    "page",
    "medium",
    "continent",
    "keyword_group",
    "device_category",
    "bounces",
    "new_visits",
    "slot",
    "ad_network_type",
)

# High-cardinality categorical columns to label encode.
LABEL_COLUMNS = (
    "network_domain",
    "gcl_id",
    "keyword",
    "source_country",
    "referral_path",
    "city",
    "source",
    "region",
    "country",
    "browser_os",
    "metro",
    "browser_category",
    "browser",
    "ad_content",
    "sub_continent",
    "operating_system",
)

# Fill value for sessions without a search keyword.
MISSING_KEYWORD = {"keyword": "nan"}

# Grouping keys for out-of-fold target encoding of revenue.
TARGET_KEY_SETS = {
    "domain": ("network_domain",),
    "source_country": ("source", "country"),
    "browser_os": ("browser", "operating_system"),
}

NUM_FOLDS = 10
FOLD_SEED = 2601
TRAINING_END_DATE = date(2017, 5, 31)
VALIDATION_DAYS = 21
TARGET_ENCODING_NOISE = 0.01
BASE_FORECAST_WEIGHT = 0.8


def export_key(column: str) -> str:
    """Return the export's leaf key for a JSON-derived column, or the name unchanged for any other column."""
    return JSON_FIELDS[column].last_key if column in JSON_FIELDS else column
