"""Queries without an exact SQL statement: approximate counts and quantiles, the dynamic
pivot, the occupancy forecast and the cancellation model, checked against brute force,
exact counts or held-out accuracy."""

from __future__ import annotations

import datetime
import math
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from compare import duckdb_rows
from conftest import data_folder
from innsight import jobs
from innsight.plans import pricing, risk
from innsight.sources.model import load_star_schema_model


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approx_distinct_guests_within_allowed_error(spark, folder):
    d = data_folder(folder)
    got = {(r.city, r.checkin_month): r.guests for r in jobs.approx_distinct_guests(spark, d).collect()}
    _, rows = duckdb_rows(d, """
        SELECT rtrim(h.city), CAST(date_trunc('month', b.check_in_date) AS DATE), count(DISTINCT b.user_id)
        FROM fact_bookings b JOIN dim_hotels h ON h.property_id = b.property_id GROUP BY ALL""")
    exact = {(c, m): n for c, m, n in rows}
    assert set(got) == set(exact)
    for key, n in exact.items():
        allowed = 0.05 * n if n >= 1000 else 5
        assert abs(got[key] - n) <= allowed, (key, got[key], n)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approx_lead_quantiles_rank_within_one_percent(spark, folder):
    d = data_folder(folder)
    got = {r.booking_platform: (r.lead_p50, r.lead_p90) for r in jobs.approx_lead_time_quantiles(spark, d).collect()}
    _, rows = duckdb_rows(d, """
        SELECT rtrim(booking_platform), CAST(check_in_date - booking_date AS INTEGER) FROM fact_bookings
        WHERE booking_platform IS NOT NULL AND booking_date IS NOT NULL""")
    leads = defaultdict(list)
    for p, lead in rows:
        leads[p].append(lead)
    assert set(got) == set(leads)
    for p, values in leads.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9), got[p]):
            # ranks (1-based) that the returned value occupies in the sorted leads
            lo = next(i for i, x in enumerate(values) if x == v) + 1
            hi = n - next(i for i, x in enumerate(reversed(values)) if x == v)
            target = q * n
            slack = 0.01 * n + 1
            assert lo - slack <= target <= hi + slack, (p, q, v, lo, hi, target)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_cancellation_pivot_matches_brute_force(spark, tiny_dir, folder):
    d = tiny_dir if folder == "tiny" else data_folder(folder)
    pivot = jobs.cancellation_city_platform_pivot(spark, d)
    _, rows = duckdb_rows(d, """
        SELECT rtrim(h.city), rtrim(b.booking_platform), coalesce(rtrim(b.booking_status) = 'Cancelled', false)
        FROM fact_bookings b LEFT JOIN dim_hotels h ON h.property_id = b.property_id
        WHERE h.city IS NOT NULL AND b.booking_platform IS NOT NULL""")
    counts = defaultdict(lambda: [0, 0])
    for city, platform, cancelled in rows:
        counts[(city, platform)][0] += 1
        counts[(city, platform)][1] += int(cancelled)
    platforms = sorted({p for _, p in counts})
    cities = sorted({c for c, _ in counts})
    assert pivot.columns == ["city", *platforms]
    got = {r[0]: list(r[1:]) for r in pivot.collect()}
    assert sorted(got) == cities
    for city in cities:
        for platform, value in zip(platforms, got[city]):
            n, k = counts.get((city, platform), (0, 0))
            assert math.isclose(value, 100.0 * k / n if n else 0.0, abs_tol=1e-9)


def test_cancellation_model_ranks_and_calibrates_held_out_rows(spark):
    d = data_folder("sf0.01")
    _, rows = duckdb_rows(d, """
        SELECT count(*) FROM fact_bookings WHERE booking_status IS NOT NULL AND check_in_date >= DATE '2025-06-01'""")
    scores = jobs.cancellation_risk_model(spark, d)
    assert scores.count() == rows[0][0]
    assert scores.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0

    train, held = risk.split_by_cutoff(risk.risk_features(load_star_schema_model(spark, d)))
    scored = risk.risk_pipeline().fit(train).transform(held).select(
        "booking_platform", "label", vector_to_array("probability")[1].alias("p")).toPandas()
    # area under the ROC curve by the rank-sum formula, ties sharing their mean rank
    ranks = scored["p"].rank()
    pos = scored["label"] == 1.0
    n_pos, n_neg = int(pos.sum()), int((~pos).sum())
    auc = (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
    assert auc >= 0.55
    for _, group in scored.groupby("booking_platform"):
        if len(group) >= 1000:
            assert abs(group["p"].mean() - group["label"].mean()) <= 0.05


def test_expected_prices_are_near_held_out_ones(spark):
    d = data_folder("sf0.01")
    columns, rows = duckdb_rows(d, """
        WITH b AS (SELECT *, coalesce(upper(trim(room_category)), '') AS room FROM fact_bookings WHERE revenue_generated > 0),
        m AS (SELECT room, avg(revenue_generated) AS mean FROM b WHERE check_in_date < DATE '2025-06-01' GROUP BY room)
        SELECT count(*), avg(abs(revenue_generated - mean)), avg(revenue_generated) FROM b JOIN m USING (room) WHERE check_in_date >= DATE '2025-06-01'""")
    scores = jobs.booking_price_model(spark, d)
    assert scores.columns == ["booking_id", "revenue_generated", "expected_revenue"]
    n, error, mean, least = scores.agg(F.count("*"), F.avg(F.abs(F.col("expected_revenue") - F.col("revenue_generated"))),
                                       F.avg("expected_revenue"), F.min("expected_revenue")).first()
    assert n == rows[0][0] and least > 0
    assert error <= 0.6 * rows[0][1] and abs(mean / rows[0][2] - 1) <= 0.05, (error, mean, rows)


def test_a_hotels_mean_leaves_out_the_bookings_own_fold(spark, scratch):
    rows = [(1, 0, "RT1", 300), (1, 0, "RT1", 100), (1, 1, "RT1", 50), (2, 1, "RT1", 350)]
    priced = spark.createDataFrame(rows, "property_id long, fold int, room string, revenue_generated int")
    found = {(r["property_id"], r["fold"]): (r["hotel_level"], r["hotel_bookings"]) for r in pricing.hotel_levels(priced, pricing.room_means(priced)).collect()}
    # The mean price is 200, so the multiples are 1.5, 0.5, 0.25 and 1.75; ten usual bookings are added to each hotel.
    assert found == {(1, 0): (10.25 / 11, 1), (1, 1): (1, 2), (1, -1): (12.25 / 13, 3), (2, 1): (1, 0), (2, -1): (11.75 / 11, 1)}


def test_alike_bookings_are_learned_from_as_one_weighted_row(spark):
    """Two hotels of nearly the same level, whose bookings differ in price alone; all rows are made up for the test."""
    day = datetime.date(2025, 5, 1)
    made = [(i % 2, i % 5, "RT1", 90 + i % 21, day, "pune", "luxury", "web", 2.0, 3.0, 4.0, 1.0) for i in range(840)]
    priced = spark.createDataFrame(made, "property_id long, fold int, room string, revenue_generated int, check_in_date date, city string, category string, "
                                         "booking_platform string, nights double, weekday double, lead_days double, guests double")
    rooms = pricing.room_means(priced)
    rows = pricing.described(priced, rooms, pricing.hotel_levels(priced, rooms))
    found = pricing.alike_bookings(rows).collect()
    assert len(found) <= 3 and sum(r["bookings"] for r in found) == 840
    assert sum(r["bookings"] * r["multiple"] for r in found) == pytest.approx(840)


def test_prices_of_unknown_hotels_rooms_and_missing_values(spark, scratch):
    bookings = "booking_id string, property_id long, booking_date date, check_in_date date, checkout_date date, no_guests int, room_category string, booking_platform string, revenue_generated int"
    day = datetime.date(2025, 5, 1)
    known = spark.createDataFrame([(f"b{i}", i % 3, day, day, day + datetime.timedelta(days=1 + i % 2), 2, "RT1 ", "web", 1000 * (1 + i % 2)) for i in range(60)], bookings)
    hotels = spark.createDataFrame([(0, "Pune", "Luxury"), (0, "Pune", "Luxury"), (1, None, None)], "property_id long, city string, category string")
    trained = pricing.train_price_model(pricing.priced_bookings(known, hotels), f"{scratch}/price-model", trees=5)
    odd = spark.createDataFrame([("new", 99, day, day, day, 1, "RT9", "web", 5), (None, None, None, None, None, None, None, None, 7),
                                 ("free", 0, day, day, day, 1, "RT1", "web", 0), ("b1", 0, day, day, day, 1, "rt1", None, 9), ("b1", 0, day, day, day, 1, "rt1", None, 9)], bookings)
    found = trained.expected_revenue(pricing.priced_bookings(odd, hotels)).collect()
    assert sorted((r["booking_id"] or "", r["revenue_generated"]) for r in found) == [("", 7), ("b1", 9), ("b1", 9), ("new", 5)]
    assert all(0 < r["expected_revenue"] < 4000 for r in found)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_booking_weighted_means_equal_exact_fractions(spark, folder):
    _, cells = duckdb_rows(data_folder(folder), """
        WITH b AS (SELECT property_id, check_in_date, rtrim(room_category) AS room, rtrim(booking_platform) AS platform,
                          revenue_realized AS rev FROM fact_bookings),
        r AS (SELECT property_id, check_in_date, room, sum(rev) AS rev FROM b GROUP BY ALL)
        SELECT rtrim(h.city), b.platform, d.day_type, i.successful_bookings, i.capacity, coalesce(r.rev, 0)::BIGINT, count(*)
        FROM b JOIN r USING (property_id, check_in_date, room)
        JOIN fact_aggregated_bookings i ON i.property_id = b.property_id AND i.check_in_date = b.check_in_date
                                       AND rtrim(i.room_category) = b.room
        JOIN dim_hotels h ON h.property_id = b.property_id JOIN dim_date d ON d.date = b.check_in_date
        GROUP BY ALL""")
    sums = defaultdict(lambda: [[Fraction(0), 0] for _ in range(3)])
    # One addition per distinct denominator keeps the fractions small.
    parts = defaultdict(int)
    for city, platform, day_type, sold, capacity, revenue, n in cells:
        for k, (top, bottom) in enumerate(((100 * (sold or 0), capacity if sold is not None else None), (revenue, sold), (revenue, capacity))):
            if bottom and bottom > 0:
                parts[(city, platform, day_type), k, bottom] += top * n
                sums[city, platform, day_type][k][1] += n
    for (key, k, bottom), top in parts.items():
        sums[key][k][0] += Fraction(top, bottom)
    want = {key: tuple(math.floor(total / n * 100 + Fraction(1, 2)) / 100 if n else None for total, n in values)
            for key, values in sums.items()}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.kpis_by_city_platform_day_type(spark, data_folder(folder)).collect()}
    assert {k: (found.get(k), v) for k, v in want.items() if found.get(k) != v} == {}
