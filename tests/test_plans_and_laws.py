"""Physical plans stay JVM-side and pruned; stated laws of the reports hold."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F
from conftest import data_folder
from innsight import jobs
from innsight.plans import occupancy
from innsight.sources.model import load_star_schema_model, read_table

REPORTS = sorted(set(jobs.report_jobs()) - {"cancellation_city_platform_rates"})
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_without_python_evaluation(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_folder("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name,columns", [
    ("cancellation_by_platform", {"booking_platform", "booking_status"}),
    ("leakage_by_lead_bucket", {"booking_date", "check_in_date", "revenue_generated", "revenue_realized"}),
    ("bookings_per_month", {"booking_id", "booking_date"}),
])
def test_booking_scans_read_only_needed_columns(spark, name, columns):
    plan = _plan(getattr(jobs, name)(spark, data_folder("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    read = {part.split(":")[0] for part in schemas[0].split(",")}
    assert read == columns


def test_calendar_and_rooms_are_broadcast(spark):
    plan = _plan(jobs.vacancy_by_day_type_room_class(spark, data_folder("sf0.001")))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_city_filter_is_applied_to_the_hotels_before_the_join(spark):
    plan = _plan(jobs.city_cancellation_by_platform(spark, data_folder("sf0.001")))
    hotel_side = plan[plan.index("BroadcastExchange"):]
    assert re.search(r"Filter .*rtrim\(city", hotel_side)
    assert "SortMergeJoin" not in plan


def test_enriched_bookings_keep_every_row_once_per_hotel_listing(spark):
    d = data_folder("odd")
    enriched = jobs.bookings_enriched(spark, d).count()
    listings = read_table(spark, d, "dim_hotels").groupBy("property_id").count()
    expected = read_table(spark, d, "fact_bookings").join(listings, "property_id", "left").select(
        F.coalesce("count", F.lit(1)).alias("n")).agg(F.sum("n")).first()[0]
    assert enriched == expected


def test_broadcast_only_below_the_size_limit(spark):
    from innsight.operators import joins
    small = spark.range(10)
    assert joins.estimated_size_bytes(small) > 0
    hinted = joins.broadcast_if_small(small)
    assert "BroadcastExchange" in _plan(spark.range(1000).join(hinted, "id"))
    big = joins.broadcast_if_small(small, limit_bytes=1)
    assert big is small


def test_seasonality_indexes_average_to_100_per_city(spark):
    rows = occupancy.city_seasonality_index(load_star_schema_model(spark, data_folder("sf0.01"))).collect()
    assert rows
    by_city = {}
    for r in rows:
        by_city.setdefault(r.city, []).append(r)
    for city, months in by_city.items():
        cap = sum(r.capacity for r in months)
        sold = sum(r.rooms_sold for r in months)
        assert math.isclose(sum(r.capacity * r.occupancy_index for r in months) / cap, 100.0, rel_tol=1e-9)
        assert math.isclose(sum(r.rooms_sold * r.adr_index for r in months) / sold, 100.0, rel_tol=1e-9)


def test_lead_curve_reaches_every_booking_and_cancellation_of_a_city(spark):
    rows = jobs.cancellation_lead_curve(spark, data_folder("odd")).collect()
    assert rows
    by_city = {}
    for r in rows:
        by_city.setdefault(r.city, []).append(r)
    for city, leads in by_city.items():
        earliest = min(leads, key=lambda r: r.lead_days)
        assert earliest.bookings_at_or_beyond == sum(r.bookings for r in leads)
        assert earliest.cancellations_at_or_beyond == sum(r.cancellations for r in leads)
        if earliest.cancellations_at_or_beyond:
            assert math.isclose(earliest.cancel_share_at_or_beyond, 100.0, rel_tol=1e-12)
