"""Hand-worked rows and laws of the jobs on deliveries, corrections, nights and channels.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from innsight.functions.numeric import format_amount, format_percent
from innsight.operators.corrections import changed_hotels, corrected_hotels, replace_hotel_attributes
from innsight.plans.guests import guest_channel_switching
from innsight.plans.history import booking_version_history, revenue_restatement
from innsight.sources.csv_tables import column_report, read_csv_table, read_csv_text, write_csv_table
from innsight.sources.model import read_table
from innsight.sources.schema import BOOKINGS_SCHEMA

D = dt.date


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def booking(**values):
    return tuple(values.get(f.name) for f in BOOKINGS_SCHEMA.fields)


def test_csv_keeps_quotes_commas_backslashes_and_line_breaks(spark, scratch):
    names = ['say "hi"', 'a,b\\', '\\"x\\"', "two\nlines", "windows\r\nline", "  lead", '"', "é\t;", "trail  ", "NA", "", None]
    table = spark.createDataFrame([(i, name, "Luxury", "Delhi") for i, name in enumerate(names)], "property_id long, property_name string, category string, city string")
    write_csv_table(table, f"{scratch}/round", "dim_hotels")
    back = {r.property_id: r.property_name for r in read_csv_table(spark, f"{scratch}/round", "dim_hotels").collect()}
    assert back == dict(enumerate([*names[:8], "trail", None, None, None]))


def test_csv_numbers_dates_and_columns(spark, scratch):
    folder = f"{scratch}/fields"
    for name in ("fact_aggregated_bookings", "dim_hotels", "dim_date", "dim_rooms"):
        write_csv_table(spark.createDataFrame([("1",)], "property_id string"), folder, name)
    text = spark.createDataFrame([("B1", "7.0", "2025-03-03", "2.5", "4.256", "x"), ("B2", "99999999999999999999", "2025-02-30", "1e1", "many", None)],
                                 "booking_id string, property_id string, check_in_date string, no_guests string, ratings_given string, note string")
    write_csv_table(text, folder, "fact_bookings")
    found = rows(read_csv_table(spark, folder, "fact_bookings").select("booking_id", "property_id", "check_in_date", "no_guests", F.col("ratings_given").cast("string"), "revenue_realized"))
    assert found == [("B1", 7, D(2025, 3, 3), None, "4.26", None), ("B2", None, None, 10, None, None)]
    assert read_csv_text(spark, folder, "fact_bookings").dtypes == text.dtypes
    report = {(r.table_name, r.column_name): (r.position, r.finding) for r in column_report(spark, folder).collect()}
    assert report["fact_bookings", "note"] == (6, "unexpected") and report["fact_bookings", "user_id"] == (None, "missing")
    assert report["fact_bookings", "booking_id"] == (1, "expected") and report["dim_rooms", "property_id"] == (1, "unexpected")


def test_hotel_list_is_corrected_by_majority(spark):
    hotels = spark.createDataFrame([
        (1, " Grand ", "Luxury", "delhi"), (1, "Grand", "business", "Pune"), (1, "Zen", None, "Pune "), (2, "", "Business", "Delhi"), (3, None, "Business", "Delhi"),
        (4, "B", "LUXURY", "pune"), (4, "A", None, None)], "property_id long, property_name string, category string, city string")
    corrected = corrected_hotels(hotels).checkpoint()
    # Categories: Business twice, business once; Luxury and LUXURY once each, so the first in order. Cities: Delhi twice, Pune twice.
    assert rows(corrected) == [(1, "Grand", "Business", "Pune"), (2, None, "Business", "Delhi"), (3, None, "Business", "Delhi"), (4, "A", "LUXURY", "Pune")]
    enriched = spark.createDataFrame([("x", 1, "Old", "Luxury", "delhi"), ("y", 9, "Gone", None, None), ("z", 2, None, "Business", "Delhi")],
                                     "booking_id string, property_id long, property_name string, category string, city string")
    assert {r.property_id for r in changed_hotels(enriched, corrected).collect()} == {1, 9}
    once = replace_hotel_attributes(enriched, corrected)
    assert once.columns == enriched.columns
    assert rows(once) == [("x", 1, "Grand", "Business", "Pune"), ("y", 9, None, None, None), ("z", 2, None, "Business", "Delhi")]
    assert changed_hotels(once, corrected).isEmpty()


def test_text_of_figures_rounds_ties_to_even(spark):
    cases = spark.createDataFrame([(1, 16, "6.25%"), (1, 800, "0.12%"), (3, 800, "0.38%"), (2, 3, "66.67%"), (1, 1, "100.00%"), (0, 7, "0.00%"), (1, 0, None)],
                                  "num long, den long, want string")
    assert cases.where(~format_percent("num", "den").eqNullSafe(F.col("want"))).count() == 0
    money = spark.createDataFrame([(5, 2, "₹2"), (7, 2, "₹4"), (1234567, 1, "₹1,234,567"), (-5, 2, "₹-2"), (1, 0, None), (None, 1, None)], "num long, den long, want string")
    assert money.where(~format_amount("num", "den").eqNullSafe(F.col("want"))).count() == 0


def test_moves_between_channels(spark):
    made = [(7, 1, "A", "Web"), (7, 1, "A", "web "), (7, 2, "B", "desk"), (7, 2, "C", "web"), (8, 5, "D", "web"), (8, 6, "E", "web"), (None, 1, "F", "web"), (9, 1, "G", None)]
    made += [(1, i % 28 + 1, f"{i:05}", "desk" if i % 2 else "web") for i in range(3000)]  # a corporate account
    b = spark.createDataFrame([(u, D(2025, 3, d), i, p) for u, d, i, p in made], "user_id long, booking_date date, booking_id string, booking_platform string")
    found = {(r.from_platform, r.to_platform): (r.moves, r.guests) for r in guest_channel_switching(b).collect()}
    order = [p for _, _, p in sorted((d, i, p) for u, d, i, p in made if u == 1)]
    pairs = list(zip(order[:-1], order[1:])) + [("web", "desk"), ("desk", "web"), ("web", "web")]
    assert {k: v[0] for k, v in found.items()} == {k: pairs.count(k) for k in set(pairs)}
    assert found["web", "desk"][1] == 2 and sum(v[0] for v in found.values()) == 3000 + 3 + 2 - 3
