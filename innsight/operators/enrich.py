"""Facts with their dimension attributes attached (wide tables for ad-hoc analysis)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from innsight.operators.joins import attach_calendar, attach_hotels, attach_rooms
from innsight.sources.model import StarSchema
from innsight.sources.schema import BOOKING_COLUMNS

INVENTORY_COLUMNS = ["property_id", "check_in_date", "room_category", "successful_bookings", "capacity"]


def bookings_enriched(m: StarSchema) -> DataFrame:
    """Every booking row with hotel, room class and calendar attributes (left joins)."""
    b = attach_hotels(m.bookings.select(*BOOKING_COLUMNS), m.hotels, "left")
    b = attach_rooms(b, m.rooms, "left")
    b = attach_calendar(b, m.calendar, "left")
    return b.select(*BOOKING_COLUMNS, "property_name", "category", "city", "room_class",
                    "mmm_yy", "week_no", "day_type")


def inventory_enriched_left(m: StarSchema) -> DataFrame:
    """Every inventory row with hotel, calendar and room class attributes (left joins)."""
    i = attach_hotels(m.inventory.select(*INVENTORY_COLUMNS), m.hotels, "left")
    i = attach_calendar(i, m.calendar, "left")
    i = attach_rooms(i, m.rooms, "left")
    return i.select(*INVENTORY_COLUMNS, "property_name", "category", "city", "mmm_yy",
                    "week_no", "day_type", "room_class")


def inventory_enriched(m: StarSchema) -> DataFrame:
    """Inventory rows inner-joined to the calendar and the room list; both keys are kept."""
    i = attach_calendar(m.inventory.select(*INVENTORY_COLUMNS), m.calendar, "inner", keep_date=True)
    i = attach_rooms(i, m.rooms, "inner", keep_id=True)
    return i.select(*INVENTORY_COLUMNS, "date", "mmm_yy", "week_no", "day_type", "room_id", "room_class")
