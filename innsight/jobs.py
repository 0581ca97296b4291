"""Runnable jobs: one function per report or pipeline, each taking (spark, data_dir).

``data_dir`` is the folder that holds the raw tables (``<table>.parquet`` files or
folders). Report jobs return lazy DataFrames; pipeline jobs (loading, ingest, upsert,
streams, model training, refresh) write their tables under the session's shared
checkpoint folder (see ``innsight.sources.storage``) and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.operators.audit import key_violations
from innsight.operators.cells import cell_kpis as compute_cell_kpis
from innsight.operators.enrich import bookings_enriched as enrich_bookings
from innsight.operators.enrich import inventory_enriched as enrich_inventory
from innsight.operators.enrich import inventory_enriched_left as enrich_inventory_left
from innsight.operators.corrections import changed_hotels, corrected_hotels, enriched_once, replace_hotel_attributes
from innsight.plans import (cancellations, demand, forecast, guests, history, hotels, ledger, occupancy, pricing, quality, revenue,
                            risk, scenarios, summary)
from innsight.sources.csv_tables import column_report, read_csv_table
from innsight.sources.deliveries import merge_deliveries, update_cells
from innsight.sources.extract import ingest_extract
from innsight.sources.model import StarSchema, conform, load_star_schema_model, read_table, table_path
from innsight.sources.schema import BOOKING_COLUMNS, BOOKINGS, EXTRACT, HOTELS, INVENTORY, KEYS, STAR_TABLES
from innsight.sources.storage import MonthlyTable, new_version_path, output_root, read_latest, source_signature, write_version
from innsight.streaming import extract_stream


def model(spark: SparkSession, data_dir: str) -> StarSchema:
    return load_star_schema_model(spark, data_dir)


# ---- occupancy -------------------------------------------------------------------------

def inventory_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_inventory(model(spark, data_dir))


def inventory_enriched_left(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_inventory_left(model(spark, data_dir))


def bookings_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_bookings(model(spark, data_dir))


def vacancy_by_day_type_room_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.vacancy_by_day_type_room_class(model(spark, data_dir))


def kpis_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.kpis_by_day_type(model(spark, data_dir))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.monthly_kpis(model(spark, data_dir))


def city_seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.city_seasonality_index(model(spark, data_dir))


def kpis_by_city_platform_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.kpis_by_city_platform_day_type(model(spark, data_dir))


def occupancy_month_day_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.occupancy_month_day_type_pivot(model(spark, data_dir))


def occupancy_by_room_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.occupancy_by_room_class(model(spark, data_dir))


def weekly_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.weekly_kpi_trend(model(spark, data_dir))


def hotel_category_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.hotel_category_comparison(model(spark, data_dir))


def dashboard_kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.dashboard_kpi_table(model(spark, data_dir))


def weekday_weekend_adr_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.weekday_weekend_adr_gap(model(spark, data_dir))


def rolling_occupancy_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.rolling_occupancy_7d(model(spark, data_dir))


def hotel_occupancy_rank_in_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.hotel_occupancy_rank_in_city(model(spark, data_dir))


def unusual_occupancy_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.unusual_occupancy_nights(model(spark, data_dir))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_change_drivers(model(spark, data_dir))


def occupancy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.occupancy_forecast(model(spark, data_dir))


# ---- cancellations ---------------------------------------------------------------------

def city_cancellation_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellations.city_cancellation_by_platform(model(spark, data_dir))


def city_cancellation_by_platform_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellations.city_cancellation_by_platform_lead(model(spark, data_dir))


def cancellation_by_segment_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellations.cancellation_by_segment_lead(model(spark, data_dir))


def room_cancellation_by_segment_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellations.room_cancellation_by_segment_lead(model(spark, data_dir))


def room_cancellation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellations.room_cancellation_rollup(model(spark, data_dir))


def last_minute_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellations.last_minute_cancellation(model(spark, data_dir))


def cancellation_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellations.cancellation_by_platform(model(spark, data_dir))


def cancellation_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellations.cancellation_by_city(model(spark, data_dir))


def _telling_case_apart(spark: SparkSession) -> SparkSession:
    """A session of its own, with the same settings, that tells column names apart by case."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def cancellation_city_platform_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result has a column for every spelling of a platform, which only such a session can write."""
    return cancellations.cancellation_city_platform_pivot(model(_telling_case_apart(spark), data_dir))


def platform_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellations.platform_month_trend(model(spark, data_dir))


def lead_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellations.lead_time_histogram(model(spark, data_dir))


def cancellation_lead_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellations.cancellation_lead_curve(model(spark, data_dir))


def overbooking_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellations.overbooking_headroom(model(spark, data_dir))


# ---- revenue ---------------------------------------------------------------------------

def revenue_realization_by_room(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_realization_by_room(model(spark, data_dir))


def leakage_by_lead_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.leakage_by_lead_bucket(model(spark, data_dir))


def leakage_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.leakage_by_platform(model(spark, data_dir))


def revenue_by_room_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_room_class(model(spark, data_dir))


def revenue_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_rating(model(spark, data_dir))


def leakage_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.leakage_by_rating(model(spark, data_dir))


def top_leaking_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.top_leaking_properties(model(spark, data_dir))


def city_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.city_revenue_share(model(spark, data_dir))


def guest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.guest_history(model(spark, data_dir))


def guest_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.guest_value_segments(model(spark, data_dir))


def stay_length_by_room_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.stay_length_by_room_class(model(spark, data_dir))


def length_of_stay_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.length_of_stay_revenue(model(spark, data_dir))


# ---- demand and guests -----------------------------------------------------------------

def channel_mix_by_room(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.channel_mix_by_room(model(spark, data_dir))


def bookings_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.bookings_per_month(model(spark, data_dir))


def platform_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.platform_scorecard(model(spark, data_dir))


def repeat_guest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.repeat_guest_rate(model(spark, data_dir))


def repeat_booking_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.repeat_booking_histogram(model(spark, data_dir))


def booking_pace_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.booking_pace_curve(model(spark, data_dir))


def approx_distinct_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.approx_distinct_guests(model(spark, data_dir))


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.approx_lead_time_quantiles(model(spark, data_dir))


def platform_lead_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.platform_lead_mix(model(spark, data_dir))


# ---- scenarios and hotels --------------------------------------------------------------

def demand_uplift_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenarios.demand_uplift_projection(model(spark, data_dir))


def city_revenue_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenarios.city_revenue_projection(model(spark, data_dir))


def cancellation_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenarios.cancellation_savings(model(spark, data_dir))


def hotel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotels.hotel_scorecard(model(spark, data_dir))


def hotel_performance_quadrant(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotels.hotel_performance_quadrant(model(spark, data_dir))


def property_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotels.property_rating_trend(model(spark, data_dir))


# ---- data quality ----------------------------------------------------------------------

def booking_derivations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.booking_derivations(model(spark, data_dir))


def distinct_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_bookings(read_table(spark, data_dir, BOOKINGS))


def booking_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.booking_key_audit(read_table(spark, data_dir, BOOKINGS))


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dimension_key_audit(model(spark, data_dir))


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_key_report(model(spark, data_dir))


def room_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.room_key_audit(model(spark, data_dir))


def raw_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_value_counts(read_table(spark, data_dir, BOOKINGS))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_profile({t: read_table(spark, data_dir, t) for t in (*STAR_TABLES, EXTRACT)})


def sold_vs_booked_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sold_vs_booked_reconciliation(model(spark, data_dir))


def headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.headline_figures(model(spark, data_dir))


def guest_channel_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    return guests.guest_channel_switching(read_table(spark, data_dir, BOOKINGS))


# ---- pipelines that write tables -------------------------------------------------------

CELL_COLUMNS = ["property_id", "check_in_date", "room_category", "successful_bookings", "capacity",
                "realized_rev", "occupancy", "adr", "revpar"]


def _write_by_month(df: DataFrame, day: str, table_dir: str) -> DataFrame:
    """Write a new version partitioned by the month of ``day``, in files of even size, and read it back without the month."""
    table = df.withColumn("month", F.date_format(day, "yyyy-MM")).hint("rebalance", "month")
    return df.sparkSession.read.parquet(write_version(table, table_dir, ["month"])).select(*df.columns)


def write_cell_table(m: StarSchema, path: str) -> str:
    """Write the per-cell KPI table at ``path``, partitioned by check-in month, in files of even size."""
    cells = compute_cell_kpis(m.inventory, m.bookings).withColumn(
        "checkin_month", F.date_format(F.trunc("check_in_date", "month"), "yyyy-MM"))
    cells.hint("rebalance", "checkin_month").write.mode("errorifexists").partitionBy("checkin_month").parquet(path)
    return path


def read_cell_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*CELL_COLUMNS)


def cell_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cell table, write it partitioned by check-in month, and return it."""
    path = new_version_path(f"{output_root(spark, data_dir)}/cell_kpis")
    return read_cell_table(spark, write_cell_table(model(spark, data_dir), path))


def _write_star_schema(spark: SparkSession, version: str, raw: dict[str, DataFrame], typed: dict[str, DataFrame]) -> DataFrame:
    """Write the typed tables and ``load_report`` under ``version``; returns the written bookings."""
    report = []
    for name in STAR_TABLES:
        typed[name].write.mode("errorifexists").parquet(f"{version}/{name}")
        written = spark.read.parquet(f"{version}/{name}")
        violations = key_violations(written.select(*KEYS[name]), KEYS[name]).count()
        report.append((name, raw[name].count(), written.count(), violations))
    spark.createDataFrame(report, "table_name string, input_rows long, written_rows long, key_violations long"
                          ).coalesce(1).write.parquet(f"{version}/load_report")
    return spark.read.parquet(f"{version}/{BOOKINGS}")


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the five raw tables, write them as one typed version, and return the bookings.

    Alongside the tables it writes ``load_report``: per table the input and written row
    counts and the number of key values that are NULL or repeated.
    """
    raw = {name: read_table(spark, data_dir, name) for name in STAR_TABLES}
    return _write_star_schema(spark, new_version_path(f"{output_root(spark, data_dir)}/star_schema"), raw,
                              {name: conform(df, name) for name, df in raw.items()})


def load_csv_exports(spark: SparkSession, csv_dir: str, date_formats: list[str] | None = None) -> DataFrame:
    """Load the five tables from CSV exports (``<table>.csv``), write them typed, and return the bookings.

    Beside ``load_report``, ``column_report`` lists each file's columns and those missing or unexpected.
    """
    version = new_version_path(f"{output_root(spark, csv_dir)}/star_schema")
    column_report(spark, csv_dir).coalesce(1).write.parquet(f"{version}/column_report")
    typed = {name: read_csv_table(spark, csv_dir, name, date_formats) for name in STAR_TABLES}
    return _write_star_schema(spark, version, typed, typed)


def hotel_correction_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corrected hotel list, and replace the hotel attributes of the stored enriched bookings where they differ.

    The enriched bookings are stored anew first if there are none, or if the bookings have changed since. ``hotel_changes`` lists
    the hotels whose attributes a run changed. A run that finds no difference writes no new bookings.
    """
    root, bookings = output_root(spark, data_dir), read_table(spark, data_dir, BOOKINGS).select(*BOOKING_COLUMNS)
    hotels_now = spark.read.parquet(write_version(corrected_hotels(read_table(spark, data_dir, HOTELS)), f"{root}/dim_hotels_corrected"))
    digest = [F.count("*"), F.sum(F.xxhash64(*BOOKING_COLUMNS).cast("decimal(38,0)"))]  # the same for the same rows in any order
    enriched = read_latest(spark, f"{root}/bookings_enriched")
    if enriched is None or enriched.agg(*digest).first() != bookings.agg(*digest).first():
        enriched = spark.read.parquet(write_version(enriched_once(bookings, model(spark, data_dir)), f"{root}/bookings_enriched"))
    changes = spark.read.parquet(write_version(changed_hotels(enriched, hotels_now), f"{root}/hotel_changes"))
    if changes.isEmpty():
        return enriched
    return spark.read.parquet(write_version(replace_hotel_attributes(enriched, hotels_now), f"{root}/bookings_enriched"))


def nightly_house_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread stays over their nights, and write the ledger by month of night."""
    nights = ledger.nightly_house_ledger(model(spark, data_dir))
    return _write_by_month(nights, "night", f"{output_root(spark, data_dir)}/nightly_house_ledger")


def clean_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bookings without issues as the clean table, the others to quarantine, and the number of rows for each issue."""
    root = f"{output_root(spark, data_dir)}/clean_bookings"
    judged = spark.read.parquet(write_version(quality.clean_bookings(read_table(spark, data_dir, BOOKINGS)), f"{root}/judged"))
    write_version(judged.where("issues = ''").drop("issues"), f"{root}/clean")
    write_version(judged.where("issues != ''"), f"{root}/quarantine")
    write_version(quality.issue_counts(judged), f"{root}/issue_counts")
    return judged


def report_jobs() -> dict:
    """Every report of a model, by name, for scheduled refreshes."""
    return {
        "vacancy_by_day_type_room_class": occupancy.vacancy_by_day_type_room_class,
        "kpis_by_day_type": occupancy.kpis_by_day_type,
        "monthly_kpis": occupancy.monthly_kpis,
        "city_seasonality_index": occupancy.city_seasonality_index,
        "kpis_by_city_platform_day_type": occupancy.kpis_by_city_platform_day_type,
        "occupancy_month_day_type_pivot": occupancy.occupancy_month_day_type_pivot,
        "occupancy_by_room_class": occupancy.occupancy_by_room_class,
        "weekly_kpi_trend": occupancy.weekly_kpi_trend,
        "hotel_category_comparison": occupancy.hotel_category_comparison,
        "dashboard_kpi_table": occupancy.dashboard_kpi_table,
        "weekday_weekend_adr_gap": occupancy.weekday_weekend_adr_gap,
        "rolling_occupancy_7d": occupancy.rolling_occupancy_7d,
        "hotel_occupancy_rank_in_city": occupancy.hotel_occupancy_rank_in_city,
        "city_cancellation_by_platform": cancellations.city_cancellation_by_platform,
        "city_cancellation_by_platform_lead": cancellations.city_cancellation_by_platform_lead,
        "cancellation_by_segment_lead": cancellations.cancellation_by_segment_lead,
        "room_cancellation_by_segment_lead": cancellations.room_cancellation_by_segment_lead,
        "room_cancellation_rollup": cancellations.room_cancellation_rollup,
        "last_minute_cancellation": cancellations.last_minute_cancellation,
        "cancellation_by_platform": cancellations.cancellation_by_platform,
        "cancellation_by_city": cancellations.cancellation_by_city,
        "cancellation_city_platform_rates": cancellations.cancellation_city_platform_rates,
        "platform_month_trend": cancellations.platform_month_trend,
        "lead_time_histogram": cancellations.lead_time_histogram,
        "overbooking_headroom": cancellations.overbooking_headroom,
        "cancellation_lead_curve": cancellations.cancellation_lead_curve,
        "revenue_realization_by_room": revenue.revenue_realization_by_room,
        "leakage_by_lead_bucket": revenue.leakage_by_lead_bucket,
        "leakage_by_platform": revenue.leakage_by_platform,
        "revenue_by_room_class": revenue.revenue_by_room_class,
        "revenue_by_rating": revenue.revenue_by_rating,
        "leakage_by_rating": revenue.leakage_by_rating,
        "top_leaking_properties": revenue.top_leaking_properties,
        "city_revenue_share": revenue.city_revenue_share,
        "guest_history": revenue.guest_history,
        "guest_value_segments": revenue.guest_value_segments,
        "stay_length_by_room_class": revenue.stay_length_by_room_class,
        "length_of_stay_revenue": revenue.length_of_stay_revenue,
        "channel_mix_by_room": demand.channel_mix_by_room,
        "bookings_per_month": demand.bookings_per_month,
        "platform_scorecard": demand.platform_scorecard,
        "repeat_guest_rate": demand.repeat_guest_rate,
        "repeat_booking_histogram": demand.repeat_booking_histogram,
        "booking_pace_curve": demand.booking_pace_curve,
        "approx_distinct_guests": demand.approx_distinct_guests,
        "approx_lead_time_quantiles": demand.approx_lead_time_quantiles,
        "platform_lead_mix": demand.platform_lead_mix,
        "demand_uplift_projection": scenarios.demand_uplift_projection,
        "city_revenue_projection": scenarios.city_revenue_projection,
        "cancellation_savings": scenarios.cancellation_savings,
        "unusual_occupancy_nights": occupancy.unusual_occupancy_nights,
        "revenue_change_drivers": revenue.revenue_change_drivers,
        "headline_figures": summary.headline_figures,
        "nightly_house_ledger": ledger.nightly_house_ledger,
        "booking_key_audit": lambda m: quality.booking_key_audit(m.bookings),
        "dimension_key_audit": quality.dimension_key_audit,
        "orphan_key_report": quality.orphan_key_report,
        "room_key_audit": quality.room_key_audit,
        "sold_vs_booked_reconciliation": quality.sold_vs_booked_reconciliation,
        "hotel_scorecard": hotels.hotel_scorecard,
        "hotel_performance_quadrant": hotels.hotel_performance_quadrant,
        "property_rating_trend": hotels.property_rating_trend,
        "occupancy_forecast": forecast.occupancy_forecast,
    }


REPORTS_AT_ONCE = 4  # most reports end in short stages that leave cores idle, which the others use


def _write_reports(m: StarSchema, pivot: DataFrame, version: str, written: list[tuple[str, str, int]]) -> DataFrame:
    """Write every report of ``m``, and ``pivot``, under ``version``; returns a row for each: its name, folder and row count.

    ``written`` has the rows of what is there already.
    """
    def write(name: str, report: Callable[[StarSchema], DataFrame]) -> tuple[str, str, int]:
        df, path = report(m), f"{version}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return name, path, df.sparkSession.read.parquet(path).count()

    spark, reports = m.bookings.sparkSession, report_jobs() | {"cancellation_city_platform_pivot": lambda _: pivot}
    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        written = [*written, *pool.map(write, reports, reports.values())]
    spark.createDataFrame(written, "report string, path string, rows long").coalesce(1).write.parquet(f"{version}/_refresh_summary")
    return spark.read.parquet(f"{version}/_refresh_summary")


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the cell table and every report from the current tables, one folder each.

    The cell table is written once and read back by all cell-based reports. Returns one
    row per written report: its name, folder and row count.
    """
    m = model(spark, data_dir)
    version = new_version_path(f"{output_root(spark, data_dir)}/reports")
    path = write_cell_table(m, f"{version}/cell_kpis")
    cells = read_cell_table(spark, path)
    return _write_reports(replace(m, cell_table=cells), cancellation_city_platform_pivot(spark, data_dir), version, [("cell_kpis", path, cells.count())])


def _extract_paths(spark: SparkSession, data_dir: str) -> dict:
    root = output_root(spark, data_dir)
    return {
        "staging": f"{root}/booking_staging",
        "quarantine": f"{root}/booking_quarantine",
        "bookings": f"{root}/fact_bookings_merged",
        "streams": f"{root}/streams",
    }


def ingest_booking_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered lines; append new valid lines to staging and bad ones to quarantine."""
    p = _extract_paths(spark, data_dir)
    return ingest_extract(spark, read_table(spark, data_dir, EXTRACT), p["staging"], p["quarantine"])


def _merge(spark: SparkSession, data_dir: str) -> MonthlyTable:
    """The bookings table with all lines delivered so far."""
    source = source_signature(spark, table_path(data_dir, BOOKINGS))
    return merge_deliveries(spark, read_table(spark, data_dir, BOOKINGS), source, _delivered_lines(spark, data_dir), _extract_paths(spark, data_dir)["bookings"])


def upsert_booking_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered lines into the bookings table, rewriting only the check-in months that they touch.

    Staging keeps the lines of earlier deliveries, so each merge builds on them even when their
    files are gone. A delivery that was merged before changes no file.
    """
    return _merge(spark, data_dir).read(spark, read_table(spark, data_dir, BOOKINGS).select(*BOOKING_COLUMNS).schema)


def delivery_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered lines, update the stored cell table where they touch it, and write the reports anew from both.

    Returns the cell table. Without new lines nothing is written.
    """
    root, merged, m = output_root(spark, data_dir), _merge(spark, data_dir), model(spark, data_dir)
    raw = read_table(spark, data_dir, BOOKINGS)
    table, changed = update_cells(spark, m.inventory, source_signature(spark, table_path(data_dir, INVENTORY)), raw, merged, f"{root}/delivered_cells")
    cells = table.read(spark, compute_cell_kpis(m.inventory, m.bookings).schema)
    if changed:
        def with_deliveries(session: SparkSession) -> StarSchema:
            return replace(model(session, data_dir), bookings=conform(merged.read(session, raw.select(*BOOKING_COLUMNS).schema), BOOKINGS))

        pivot = cancellations.cancellation_city_platform_pivot(with_deliveries(_telling_case_apart(spark)))
        _write_reports(replace(with_deliveries(spark), cell_table=cells), pivot, new_version_path(f"{root}/reports"), [])
    return cells


def _delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines of all deliveries so far, after taking in those that are new."""
    p = _extract_paths(spark, data_dir)
    parsed = ingest_extract(spark, read_table(spark, data_dir, EXTRACT), p["staging"], p["quarantine"])
    return spark.read.schema(parsed.schema).parquet(p["staging"])


def booking_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every state that each booking has had; ``history.bookings_as_of`` answers for a moment."""
    states = history.booking_version_history(read_table(spark, data_dir, BOOKINGS), _delivered_lines(spark, data_dir))
    return spark.read.parquet(write_version(states, f"{output_root(spark, data_dir)}/booking_versions"))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose bookings or revenue the delivered lines change."""
    return history.revenue_restatement(read_table(spark, data_dir, BOOKINGS), _delivered_lines(spark, data_dir))


def stream_extract_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delivered lines as a stream, then publish the merged bookings table."""
    s = f"{_extract_paths(spark, data_dir)['streams']}/upsert"
    merged = extract_stream.stream_upsert(
        spark, read_table(spark, data_dir, BOOKINGS), table_path(data_dir, EXTRACT),
        changes_path=f"{s}/changes", quarantine_path=f"{s}/quarantine", checkpoint_path=f"{s}/checkpoint")
    path = write_version(merged, f"{s}/fact_bookings")
    return spark.read.parquet(path)


def stream_extract_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    s = f"{_extract_paths(spark, data_dir)['streams']}/kpis"
    return extract_stream.extract_kpis(spark, table_path(data_dir, EXTRACT), f"{s}/sink", f"{s}/checkpoint")


def stream_hourly_platform_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = f"{_extract_paths(spark, data_dir)['streams']}/hourly"
    return extract_stream.hourly_platform_counts(spark, table_path(data_dir, EXTRACT), f"{s}/sink",
                                                 f"{s}/checkpoint")


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the cancellation model, save it, and write and return the scores."""
    m = model(spark, data_dir)
    root = output_root(spark, data_dir)
    train, score = risk.split_by_cutoff(risk.risk_features(m))
    fitted = risk.risk_pipeline().fit(train)
    fitted.write().save(new_version_path(f"{root}/cancellation_model"))
    path = write_version(risk.score_bookings(fitted, score).select("booking_id", "probability"),
                         f"{root}/cancellation_scores")
    return spark.read.parquet(path)


def booking_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the price model on check-ins before June, save it, and write and return what later bookings should cost."""
    root = output_root(spark, data_dir)
    priced = pricing.priced_bookings(read_table(spark, data_dir, BOOKINGS), model(spark, data_dir).hotels)
    before, after = risk.split_by_cutoff(priced)
    trained = pricing.train_price_model(before, new_version_path(f"{root}/price_model"))
    return spark.read.parquet(write_version(trained.expected_revenue(after), f"{root}/expected_prices"))
