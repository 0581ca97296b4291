"""Declared schemas of the star-schema tables and of the delivered booking extract."""

from __future__ import annotations

from pyspark.sql import types as T

BOOKINGS = "fact_bookings"
INVENTORY = "fact_aggregated_bookings"
HOTELS = "dim_hotels"
CALENDAR = "dim_date"
ROOMS = "dim_rooms"
EXTRACT = "booking_extract"

STAR_TABLES = (BOOKINGS, INVENTORY, HOTELS, CALENDAR, ROOMS)

# An inventory cell: one hotel, one night, one room type. Both facts meet on it.
CELL = ["property_id", "check_in_date", "room_category"]

BOOKINGS_SCHEMA = T.StructType([
    T.StructField("booking_id", T.StringType()),
    T.StructField("property_id", T.LongType()),
    T.StructField("booking_date", T.DateType()),
    T.StructField("check_in_date", T.DateType()),
    T.StructField("checkout_date", T.DateType()),
    T.StructField("no_guests", T.IntegerType()),
    T.StructField("room_category", T.StringType()),
    T.StructField("booking_platform", T.StringType()),
    T.StructField("ratings_given", T.DecimalType(10, 2)),
    T.StructField("booking_status", T.StringType()),
    T.StructField("revenue_generated", T.IntegerType()),
    T.StructField("revenue_realized", T.IntegerType()),
    T.StructField("user_id", T.LongType()),
])

INVENTORY_SCHEMA = T.StructType([
    T.StructField("property_id", T.LongType()),
    T.StructField("check_in_date", T.DateType()),
    T.StructField("room_category", T.StringType()),
    T.StructField("successful_bookings", T.IntegerType()),
    T.StructField("capacity", T.IntegerType()),
])

HOTELS_SCHEMA = T.StructType([
    T.StructField("property_id", T.LongType()),
    T.StructField("property_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("city", T.StringType()),
])

CALENDAR_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("mmm_yy", T.StringType()),
    T.StructField("week_no", T.StringType()),
    T.StructField("day_type", T.StringType()),
])

ROOMS_SCHEMA = T.StructType([
    T.StructField("room_id", T.StringType()),
    T.StructField("room_class", T.StringType()),
])

SCHEMAS = {
    BOOKINGS: BOOKINGS_SCHEMA,
    INVENTORY: INVENTORY_SCHEMA,
    HOTELS: HOTELS_SCHEMA,
    CALENDAR: CALENDAR_SCHEMA,
    ROOMS: ROOMS_SCHEMA,
}

# Implied keys of each table (only the booking key is declared).
KEYS = {
    BOOKINGS: ["booking_id"],
    INVENTORY: CELL,
    HOTELS: ["property_id"],
    CALENDAR: ["date"],
    ROOMS: ["room_id"],
}

# Delivered booking files: three line columns, then every booking column as raw text.
EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + [T.StructField(f.name, T.StringType()) for f in BOOKINGS_SCHEMA.fields]
)

BOOKING_COLUMNS = [f.name for f in BOOKINGS_SCHEMA.fields]
