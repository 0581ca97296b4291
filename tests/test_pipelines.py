"""Jobs that write tables: layout, row-count laws, idempotent reruns and atomic versions."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import threading

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import mismatches
from conftest import data_folder
from innsight import jobs
from innsight.sources.model import read_table
from innsight.sources.schema import STAR_TABLES
from innsight.sources.storage import output_root


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_cell_table_is_partitioned_by_check_in_month(spark):
    cells = jobs.cell_kpis(spark, data_folder("odd"))
    assert all("/checkin_month=" in f for f in cells.inputFiles())
    assert cells.columns == jobs.CELL_COLUMNS


def test_load_star_schema_keeps_every_row_and_reports_counts(spark):
    d = data_folder("odd")
    bookings = jobs.load_star_schema(spark, d)
    version = os.path.dirname(bookings.inputFiles()[0].removeprefix("file:").rstrip("/"))
    while not os.path.isdir(os.path.join(version, "load_report")):
        version = os.path.dirname(version)
    report = {r.table_name: r for r in spark.read.parquet(os.path.join(version, "load_report")).collect()}
    assert set(report) == set(STAR_TABLES)
    for name, r in report.items():
        assert r.input_rows == r.written_rows == read_table(spark, d, name).count()
        typed = spark.read.parquet(os.path.join(version, name))
        for field in typed.schema.fields:
            if field.dataType.simpleString() == "string":
                assert typed.where(F.col(field.name) != F.rtrim(field.name)).count() == 0
    assert report["dim_date"].key_violations == 0


def test_a_delivery_that_was_merged_before_changes_no_file(spark):
    d = data_folder("odd")
    a = jobs.upsert_booking_extract(spark, d)
    b = jobs.upsert_booking_extract(spark, d)
    assert sorted(a.inputFiles()) == sorted(b.inputFiles())
    assert mismatches(_rows(a), _rows(b)) == []


def test_a_small_delivery_reaches_the_reports_and_leaves_other_months_alone(spark, scratch, tiny_dir):
    """The delivered line is made up for the test: booking B10, of April, is cancelled late."""
    folder = f"{scratch}/late"
    shutil.copytree(tiny_dir, folder)
    late = {c: None for c in pq.read_schema(f"{tiny_dir}/booking_extract.parquet").names} | dict(
        source_file="late.csv", line_no=2, received_at=dt.datetime(2025, 7, 9, tzinfo=dt.UTC), booking_id="b10", property_id="2", check_in_date="2025-04-05",
        booking_date="2025-03-29", room_category="RT2", booking_platform="direct web", booking_status="Cancelled", revenue_generated="7000", revenue_realized="2800")
    before = jobs.delivery_to_reports(spark, folder)
    old_files, old_bookings = set(before.inputFiles()), set(jobs.upsert_booking_extract(spark, folder).inputFiles())
    schema = pq.read_schema(f"{tiny_dir}/booking_extract.parquet")
    pq.write_table(pa.Table.from_pylist([late], schema=schema), f"{folder}/booking_extract.parquet")
    after = jobs.delivery_to_reports(spark, folder)
    cell = "property_id = 2 and check_in_date = '2025-04-05'"
    assert [r.realized_rev for r in before.where(cell).collect()] == [7000] and [r.realized_rev for r in after.where(cell).collect()] == [2800]
    for old, new in ((old_files, set(after.inputFiles())), (old_bookings, set(jobs.upsert_booking_extract(spark, folder).inputFiles()))):
        assert all("month=2025-04" in f for f in old - new) and old - new and any("month=2025-03" in f for f in old & new)
    reports = sorted(glob.glob(f"{output_root(spark, folder)}/reports/v=*"))
    rate = lambda version: {r.booking_platform: r for r in spark.read.parquet(f"{version}/cancellation_by_platform").collect()}["direct web"]
    assert len(reports) == 2 and rate(reports[0]) != rate(reports[1])
    assert set(jobs.delivery_to_reports(spark, folder).inputFiles()) == set(after.inputFiles()) and len(glob.glob(f"{output_root(spark, folder)}/reports/v=*")) == 2


def test_reports_are_written_side_by_side(spark, tiny_dir, monkeypatch):
    """Each of the two reports, made up for the test, waits for the other one to begin."""
    both = threading.Barrier(2, timeout=60)
    monkeypatch.setattr(jobs, "report_jobs", lambda: dict.fromkeys(("one", "two"), lambda m: both.wait() >= 0 and m.rooms))
    summary = {r.report: r.rows for r in jobs.report_refresh(spark, tiny_dir).collect()}
    assert set(summary) == {"cell_kpis", "cancellation_city_platform_pivot", "one", "two"} and summary["one"] == summary["two"] > 0
