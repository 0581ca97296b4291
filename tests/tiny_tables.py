"""A small star schema with deliberately odd rows, written as Parquet for a test.

All rows are made up for the tests: padded and lower-case codes, every spelling of a
cancellation, NULLs in every nullable column, repeated and conflicting booking rows, a hotel
listed twice, a hotel missing from the dimension, closed and overbooked cells, negative and
missing lead times, and delivered lines with every date layout, junk numbers and re-sent copies.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

D = dt.date

BOOKINGS_TYPE = pa.schema([
    ("booking_id", pa.string()), ("property_id", pa.int64()), ("booking_date", pa.date32()),
    ("check_in_date", pa.date32()), ("checkout_date", pa.date32()), ("no_guests", pa.int32()),
    ("room_category", pa.string()), ("booking_platform", pa.string()), ("ratings_given", pa.decimal128(10, 2)),
    ("booking_status", pa.string()), ("revenue_generated", pa.int32()), ("revenue_realized", pa.int32()),
    ("user_id", pa.int64()),
])


def _r(v):
    return None if v is None else Decimal(v)


BOOKINGS = [
    ("B1", 1, D(2025, 3, 1), D(2025, 3, 3), D(2025, 3, 5), 2, "RT1", "nestfinder", _r("4.00"), "Checked Out", 1000, 1000, 7),
    ("B1", 1, D(2025, 3, 1), D(2025, 3, 3), D(2025, 3, 5), 2, "RT1", "nestfinder", _r("4.00"), "Checked Out", 1000, 1000, 7),
    ("B1", 1, D(2025, 3, 1), D(2025, 3, 3), D(2025, 3, 5), 2, "RT1", "nestfinder", None, "Cancelled", 1000, 400, 7),
    ("B2", 1, D(2025, 3, 2), D(2025, 3, 3), D(2025, 3, 4), 1, "RT1  ", "direct web", _r("2.00"), "Cancelled  ", 2000, 800, 7),
    ("B3", 1, D(2025, 3, 5), D(2025, 3, 3), D(2025, 3, 4), 1, "rt1", "Nestfinder", None, "CANCELLED", 1500, 600, 8),
    ("B4", 2, D(2025, 2, 1), D(2025, 3, 7), D(2025, 3, 9), 3, "RT2", "direct desk", _r("5.00"), "No Show", 3000, 3000, 8),
    ("B5", 2, None, D(2025, 3, 8), D(2025, 3, 7), 0, "RT2", "others", _r("0.00"), "Canceled", 3000, 1200, None),
    ("B6", 2, D(2025, 3, 6), D(2025, 3, 8), D(2025, 3, 10), None, "RT4", None, _r("5.50"), "cancel pending", None, 500, 9),
    ("B7", 3, D(2025, 3, 1), D(2025, 3, 9), None, 2, "RT4", "staywise", _r("3.50"), None, 0, 0, 9),
    (None, 3, D(2025, 3, 1), D(2025, 3, 9), D(2025, 3, 11), 2, None, "staywise ", _r("1.50"), "Checked Out", 2500, 2600, 10),
    (None, 9, D(2025, 1, 20), D(2025, 3, 10), D(2025, 3, 12), 2, "RT3", "staywise", None, "Checked Out", 4000, 4000, 10),
    ("B8", 1, D(2025, 2, 20), D(2025, 4, 5), D(2025, 4, 6), 2, "RT40", "nestfinder", _r("4.50"), "Checked Out", 5000, 5000, 11),
    ("B9", 1, D(2025, 4, 1), D(2025, 4, 5), D(2025, 4, 7), 2, "RT1", "nestfinder", _r("2.01"), "Cancelled", 6000, None, 11),
    ("B10", 2, D(2025, 3, 29), D(2025, 4, 5), D(2025, 4, 8), 2, "RT2", "direct web", None, "Checked Out", 7000, 7000, 12),
    ("B11", 3, D(2025, 3, 1), D(2025, 7, 15), D(2025, 7, 16), 1, "RT1", "others", None, "Checked Out", 100, 100, 12),
]

INVENTORY = [
    (1, D(2025, 3, 3), "RT1", 3, 10),
    (1, D(2025, 3, 3), "RT1", 3, 10),
    (1, D(2025, 3, 3), "rt1", 1, 5),
    (2, D(2025, 3, 7), "RT2", 12, 10),
    (2, D(2025, 3, 8), "RT2", None, 10),
    (2, D(2025, 3, 8), "RT4", 2, 0),
    (3, D(2025, 3, 9), "RT4", 1, None),
    (1, D(2025, 4, 5), "RT1", 4, 8),
    (1, D(2025, 4, 5), "RT40", 1, 2),
    (2, D(2025, 4, 5), "RT2", 5, 5),
    (9, D(2025, 3, 10), "RT3", 2, 4),
    (1, D(2025, 3, 10), "RT1", 0, 10),
    (1, D(2025, 3, 17), "RT1", 8, 10),
]

HOTELS = [
    (1, "Grand  ", "Luxury", "Delhi"),
    (2, "Grand", "Business ", "Mumbai  "),
    (3, None, None, None),
    (3, "Palace", "Luxury", "delhi"),
]

ROOMS = [("RT1", "Classic"), ("RT2", "Deluxe"), ("RT3", "Executive"), ("RT4", "Presidential"), ("RT5", "Garden Villa")]


def calendar_rows():
    out = []
    day = D(2025, 3, 3)
    while day <= D(2025, 6, 30):
        out.append((day, day.strftime("%b %y"), f"W {day.isocalendar()[1]}",
                    "Weekend" if day.weekday() in (4, 5) else "Weekday"))
        day += dt.timedelta(days=1)
    return out


T = dt.datetime
EXTRACT_TEXT = ["booking_id", "property_id", "booking_date", "check_in_date", "checkout_date", "no_guests",
                "room_category", "booking_platform", "ratings_given", "booking_status", "revenue_generated",
                "revenue_realized", "user_id"]
EXTRACT = [
    ("f1.csv", 2, T(2025, 7, 1, 10, 5), " b1 ", "1", "2025-03-01", "03-Mar-25", "05/03/2025", "2", "RT1", "nestfinder",
     "", " Cancelled", "1000", "400", "7"),
    ("f1.csv", 3, T(2025, 7, 1, 9, 55), "B1", "1", "2025-03-01", "2025-03-03", "2025-03-05", "2", "RT1", "nestfinder",
     "4", "Checked Out", "1000", "1000", "7"),
    ("f1.csv", 4, T(2025, 7, 1, 11, 0), "B20", " 2 ", "01-MAR-25", "07-mar-25", "NaT", "NA", "RT2", "roamly",
     "n/a", "cancelled", " 3000 ", "1200", "-"),
    ("f1.csv", 4, T(2025, 7, 1, 11, 0), "B20", " 2 ", "01-MAR-25", "07-mar-25", "NaT", "NA", "RT2", "roamly",
     "n/a", "cancelled", " 3000 ", "1200", "-"),
    ("f1.csv", 5, T(2025, 7, 1, 12, 30), "B21", "2", "bad", "2025-03-08", "", "1", "RT2", "roamly",
     "", "Checked Out", "12O0", "1200", "8"),
    ("f2.csv", 2, T(2025, 6, 29, 8, 0), "B21", "2", "2025-03-01", "2025-03-08", "2025-03-09", "1", "RT2", "roamly",
     "3.5", "Checked Out", "1200", "1200", "8"),
    ("f2.csv", 3, T(2025, 7, 1, 12, 30), "B2", "1", "00-00-0000", "2025-03-03", "2025-03-04", "1", "RT1", "direct web",
     "", "Checked Out", "2000", "2000", "7"),
    ("f2.csv", 4, T(2025, 7, 1, 12, 30), "b2", "1", "2025-03-02", "2025-03-03", "2025-03-04", "1", "RT1", "direct web",
     "", "No Show", "2000", "2000", "7"),
    ("f2.csv", 5, T(2025, 7, 2, 0, 0), None, "1", "2025-03-02", "2025-03-03", "2025-03-04", "1", "RT1", "direct web",
     "", "Cancelled", "2000", "800", "7"),
    ("f2.csv", 6, T(2025, 7, 2, 0, 0), "B22", "", "2025-03-02", "2025-03-03", "2025-03-04", "1", "RT1", None,
     "", None, "NaN", "800", "7"),
    ("f3.csv", 2, T(2025, 6, 28, 23, 59), "B23", "3", "2025-03-02", "2025-03-09", "2025-03-10", "+2", "RT4", "staywise",
     "5", "Checked Out", "-5", "0", "9"),
]


def write_tables(folder: str) -> str:
    """Write the seven tables under ``folder`` as ``<name>.parquet`` and return the folder."""
    def put(name, rows, schema):
        pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema),
                       f"{folder}/{name}.parquet")

    put("fact_bookings", BOOKINGS, BOOKINGS_TYPE)
    put("fact_aggregated_bookings", INVENTORY, pa.schema([
        ("property_id", pa.int64()), ("check_in_date", pa.date32()), ("room_category", pa.string()),
        ("successful_bookings", pa.int32()), ("capacity", pa.int32())]))
    put("dim_hotels", HOTELS, pa.schema([
        ("property_id", pa.int64()), ("property_name", pa.string()), ("category", pa.string()), ("city", pa.string())]))
    put("dim_date", calendar_rows(), pa.schema([
        ("date", pa.date32()), ("mmm_yy", pa.string()), ("week_no", pa.string()), ("day_type", pa.string())]))
    put("dim_rooms", ROOMS, pa.schema([("room_id", pa.string()), ("room_class", pa.string())]))
    put("booking_extract", EXTRACT, pa.schema(
        [("source_file", pa.string()), ("line_no", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC"))]
        + [(c, pa.string()) for c in EXTRACT_TEXT]))
    return folder
