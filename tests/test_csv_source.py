"""Star-schema tables read from CSV exports give the same reports as the Parquet tables."""

from __future__ import annotations

import os

import pyarrow.csv as pcsv
import pyarrow.parquet as pq
import pytest

from compare import mismatches
from innsight import jobs
from innsight.sources.csv_tables import load_star_schema_csv, read_csv_table
from innsight.sources.model import load_star_schema_model

TABLES = ("fact_bookings", "fact_aggregated_bookings", "dim_hotels", "dim_date", "dim_rooms")


@pytest.fixture(scope="module")
def csv_dir(scratch, tiny_dir):
    folder = os.path.join(scratch, "tiny_csv")
    os.makedirs(folder)
    for t in TABLES:
        table = pq.read_table(f"{tiny_dir}/{t}.parquet")
        # columns in reverse order: the reader must take them by header name
        table = table.select(list(reversed(table.column_names)))
        pcsv.write_csv(table, f"{folder}/{t}.csv")
    return folder


def test_csv_tables_have_parquet_types(spark, csv_dir, tiny_dir):
    for t in TABLES:
        from_csv = read_csv_table(spark, csv_dir, t)
        from_parquet = load_star_schema_model(spark, tiny_dir).table(t)
        assert from_csv.schema == from_parquet.schema
        assert mismatches([tuple(r) for r in from_csv.collect()], [tuple(r) for r in from_parquet.collect()]) == []


@pytest.mark.parametrize("report", ["kpis_by_day_type", "cancellation_by_segment_lead", "hotel_scorecard",
                                    "top_leaking_properties", "dashboard_kpi_table"])
def test_reports_agree_across_sources(spark, csv_dir, tiny_dir, report):
    fn = jobs.report_jobs()[report]
    a = [tuple(r) for r in fn(load_star_schema_csv(spark, csv_dir)).collect()]
    b = [tuple(r) for r in fn(load_star_schema_model(spark, tiny_dir)).collect()]
    assert mismatches(a, b) == []


def test_missing_marks_in_text_are_null_and_other_text_stays(spark, scratch):
    folder = f"{scratch}/marks"
    os.makedirs(folder)
    with open(f"{folder}/dim_hotels.csv", "w") as f:
        f.write("property_id,property_name,category,city\n1,NA,None ,Delhi  \n2,Nan,  Luxury,null\n")
    rows = read_csv_table(spark, folder, "dim_hotels").orderBy("property_id").select("property_name", "category", "city").collect()
    assert [tuple(r) for r in rows] == [(None, None, "Delhi"), ("Nan", "  Luxury", None)]
