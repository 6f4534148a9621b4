"""Column layouts, types and configured defaults of the listing warehouse.

Every table in the warehouse is described here once, so that readers, writers
and transformations agree on names, positions and types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Snapshot columns in table order, with their Spark types.
SNAPSHOT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("restaurant_id", T.IntegerType()),
    ("restaurant_name", T.StringType()),
    ("country_code", T.IntegerType()),
    ("city", T.StringType()),
    ("address", T.StringType()),
    ("locality", T.StringType()),
    ("locality_verbose", T.StringType()),
    ("longitude", T.FloatType()),
    ("latitude", T.FloatType()),
    ("cuisines", T.StringType()),
    ("average_cost_for_two", T.FloatType()),
    ("currency", T.StringType()),
    ("has_table_booking", T.IntegerType()),
    ("has_online_delivery", T.IntegerType()),
    ("is_delivering_now", T.IntegerType()),
    ("switch_to_order_menu", T.IntegerType()),
    ("price_range", T.IntegerType()),
    ("aggregate_rating", T.FloatType()),
    ("rating_text", T.StringType()),
    ("votes", T.IntegerType()),
]
FIELDS: list[str] = [name for name, _ in SNAPSHOT_COLUMNS]
FIELD_TYPES: dict[str, T.DataType] = dict(SNAPSHOT_COLUMNS)
BATCH_COLUMN = "file_date"
SIGHTING_COLUMNS: list[str] = FIELDS + [BATCH_COLUMN]

SNAPSHOT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in SNAPSHOT_COLUMNS])
SIGHTING_SCHEMA = T.StructType(
    SNAPSHOT_SCHEMA.fields + [T.StructField(BATCH_COLUMN, T.StringType())]
)
TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in FIELDS])

# Display names written as the header of staged tab-separated files, in column order.
DISPLAY_HEADERS: list[str] = [
    "Restaurant ID",
    "Restaurant Name",
    "Country Code",
    "City",
    "Address",
    "Locality",
    "Locality Verbose",
    "Longitude",
    "Latitude",
    "Cuisines",
    "Average Cost for two",
    "Currency",
    "Has Table booking",
    "Has Online delivery",
    "Is delivering now",
    "Switch to order menu",
    "Price range",
    "Aggregate rating",
    "Rating text",
    "Votes",
]

# Where each flat column sits inside a feed element `restaurants[i]`.
FEED_PATHS: dict[str, str] = {
    "restaurant_id": "restaurant.id",
    "restaurant_name": "restaurant.name",
    "country_code": "restaurant.location.country_id",
    "city": "restaurant.location.city",
    "address": "restaurant.location.address",
    "locality": "restaurant.location.locality",
    "locality_verbose": "restaurant.location.locality_verbose",
    "longitude": "restaurant.location.longitude",
    "latitude": "restaurant.location.latitude",
    "cuisines": "restaurant.cuisines",
    "average_cost_for_two": "restaurant.average_cost_for_two",
    "currency": "restaurant.currency",
    "has_table_booking": "restaurant.has_table_booking",
    "has_online_delivery": "restaurant.has_online_delivery",
    "is_delivering_now": "restaurant.is_delivering_now",
    "switch_to_order_menu": "restaurant.switch_to_order_menu",
    "price_range": "restaurant.price_range",
    "aggregate_rating": "restaurant.user_rating.aggregate_rating",
    "rating_text": "restaurant.user_rating.rating_text",
    "votes": "restaurant.user_rating.votes",
}


def _text_struct(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


# The feed document, every leaf read as text so that quoted and bare numbers agree.
RESTAURANT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField(
            "location",
            _text_struct(
                [
                    "country_id",
                    "city",
                    "address",
                    "locality",
                    "locality_verbose",
                    "longitude",
                    "latitude",
                ]
            ),
        ),
        T.StructField("cuisines", T.StringType()),
        T.StructField("average_cost_for_two", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("has_table_booking", T.StringType()),
        T.StructField("has_online_delivery", T.StringType()),
        T.StructField("is_delivering_now", T.StringType()),
        T.StructField("switch_to_order_menu", T.StringType()),
        T.StructField("price_range", T.StringType()),
        T.StructField(
            "user_rating", _text_struct(["aggregate_rating", "rating_text", "votes"])
        ),
    ]
)
ENTRY_SCHEMA = T.StructType([T.StructField("restaurant", RESTAURANT_SCHEMA)])
DOCUMENT_SCHEMA = T.StructType(
    [T.StructField("restaurants", T.ArrayType(ENTRY_SCHEMA))]
)

COUNTRY_SCHEMA = T.StructType(
    [
        T.StructField("country_code", T.IntegerType()),
        T.StructField("country", T.StringType()),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("job_step", T.StringType()),
        T.StructField("spark_submit_command", T.StringType()),
        T.StructField("job_start_time", T.TimestampType()),
        T.StructField("job_end_time", T.TimestampType()),
        T.StructField("job_status", T.StringType()),
    ]
)

SUMMARY_EXTRA: list[tuple[str, T.DataType]] = [
    ("m_rating_colour", T.StringType()),
    ("m_cuisines", T.StringType()),
    ("create_datetime", T.StringType()),
    ("user_id", T.IntegerType()),
]
SUMMARY_PARTITIONS = ["p_filedate", "p_country_name"]
SUMMARY_COLUMNS: list[str] = FIELDS + [n for n, _ in SUMMARY_EXTRA] + SUMMARY_PARTITIONS
SUMMARY_SCHEMA = T.StructType(
    SNAPSHOT_SCHEMA.fields
    + [T.StructField(n, t) for n, t in SUMMARY_EXTRA]
    + [T.StructField(n, T.StringType()) for n in SUMMARY_PARTITIONS]
)

# Batch stamp layout of file_date values and file names.
STAMP_FORMAT = "yyyyMMdd_HHmmss"

# Closed rating bands and their colours; anything outside them is NA.
RATING_BANDS: list[tuple[float, float, str]] = [
    (1.9, 2.4, "Red"),
    (2.5, 3.4, "Amber"),
    (3.5, 3.9, "Light Green"),
    (4.0, 4.4, "Green"),
    (4.5, 5.0, "Gold"),
]

# Configured keywords that mark a cuisines list as Indian (matched as lower-case substrings).
INDIAN_KEYWORDS: list[str] = [
    "North Indian",
    "South Indian",
    "Mithai",
    "Kerala",
    "Hyderabadi",
    "Oriya",
    "Gujarati",
    "Rajasthani",
    "Kashmiri",
    "Bengali",
    "Maharashtrian",
]

# Configured audit constants stamped on every summary row.
DEFAULT_CREATE_DATETIME = "01-04-2023"
DEFAULT_USER_ID = 1

# Text that stands for a missing value in the summary.
MISSING_TEXT = "NA"

# Names of the warehouse tables.
SNAPSHOT_TABLE = "restaurant_snapshot"
COUNTRY_TABLE = "dim_country"
SUMMARY_TABLE = "restaurant_summary"
RUN_LOG_TABLE = "run_log"
