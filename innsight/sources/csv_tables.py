"""The star-schema tables as CSV exports: writing them, and loading them typed.

Fields are quoted, with quotes inside doubled, so that commas, quotes, backslashes and line breaks survive. Files are
read with their header and every column as text (no schema inference, which would cost an extra pass over the data),
and columns are taken by header name. Every declared column is then parsed leniently to its declared type: text loses
trailing blanks, marks for missing values and what the type can't hold become NULL, and no row is dropped.

A quoted line break keeps a file from being split between tasks. So a first pass over the lines tells which files have any;
only these are read whole. Exports are written in files of bounded length, which can be read whole.
"""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from innsight.functions.parse import clean_token, parse_date_token, parse_number_lenient
from innsight.operators.audit import list_columns
from innsight.sources.model import StarSchema, conform
from innsight.sources.schema import BOOKINGS, CALENDAR, HOTELS, INVENTORY, ROOMS, SCHEMAS, STAR_TABLES

# Marks that exports write for a missing value; case matters.
MISSING_MARKS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
                 "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

FILE_ROWS = 500_000  # most rows in one exported file

QUOTING = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def csv_path(folder: str, name: str) -> str:
    """Location of one exported table: ``<folder>/<name>.csv`` (a file or a folder of parts)."""
    return f"{folder.rstrip('/')}/{name}.csv"


def write_csv_table(df: DataFrame, folder: str, name: str) -> None:
    """Export a table: dates as yyyy-MM-dd; NULL is NA in text, NaN in numbers and nothing in dates."""
    marks = {"string": "NA", "date": ""}
    df.select(*[F.coalesce(F.col(c).cast("string"), F.lit(marks.get(kind, "NaN"))).alias(c) for c, kind in df.dtypes]
              ).write.mode("errorifexists").options(quoteAll=True, maxRecordsPerFile=FILE_ROWS, **QUOTING).csv(csv_path(folder, name))


def _reader(spark: SparkSession, whole_files: bool) -> DataFrameReader:
    return spark.read.options(multiLine=whole_files, mode="PERMISSIVE", **QUOTING)


def _place(file: str) -> str:
    """A file's path alone: file:/x and file:///x are the same file."""
    return urlparse(file).path


def files_with_quoted_breaks(spark: SparkSession, path: str) -> set[str]:
    """Those files of an export in which a line has an odd number of quotes, so that its record goes on in the next line."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    found = spark.read.text(path).where(quotes % 2 == 1).select("_metadata.file_path").distinct()
    return {_place(r["file_path"]) for r in found.collect()}


def read_csv_text(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One exported table as it stands: every column as text, in the file's order; empty fields are NULL."""
    path = csv_path(folder, name)
    table = _reader(spark, True).csv(path)
    whole = files_with_quoted_breaks(spark, path)
    split = [f for f in table.inputFiles() if _place(f) not in whole]
    if not split:
        return table
    lines = _reader(spark, False).schema(table.schema).csv([unquote(f) for f in split])
    if not whole:
        return lines
    return lines.unionByName(_reader(spark, True).schema(table.schema).csv([unquote(f) for f in table.inputFiles() if _place(f) in whole]))


def _typed(name: str, type_name: str, date_formats: list[str] | None) -> Column:
    if type_name == "date":
        return parse_date_token(clean_token(F.col(name)), date_formats)
    if type_name != "string":
        return parse_number_lenient(name, type_name)
    text = F.rtrim(F.col(name))
    return F.when(~text.isin(*MISSING_MARKS), text)


def read_csv_table(spark: SparkSession, folder: str, name: str, date_formats: list[str] | None = None) -> DataFrame:
    """One exported table, typed and conformed like its Parquet counterpart.

    ``date_formats`` lists the date layouts of the export (Spark datetime patterns, first
    match wins); by default the layouts of delivered booking files are accepted.
    """
    raw = read_csv_text(spark, folder, name)
    declared = {f.name: f.dataType.simpleString() for f in SCHEMAS[name].fields}
    typed = [_typed(c, kind, date_formats).cast(kind).alias(c) for c, kind in declared.items() if c in raw.columns]
    return conform(raw.select(*typed, *[c for c in raw.columns if c not in declared]), name)


def column_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's columns in order, with ``finding``: expected, unexpected, or missing (declared, but not in the file)."""
    reports = []
    for name in STAR_TABLES:
        declared = SCHEMAS[name].fieldNames()
        found = list_columns(spark, _reader(spark, True).csv(csv_path(folder, name)))
        missing = spark.createDataFrame([(None, c) for c in declared], "position int, column_name string").join(found, "column_name", "left_anti")
        finding = F.when(F.col("position").isNull(), "missing").when(F.col("column_name").isin(declared), "expected").otherwise("unexpected")
        reports.append(found.unionByName(missing).select(F.lit(name).alias("table_name"), "position", "column_name", finding.alias("finding")))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out


def load_star_schema_csv(spark: SparkSession, folder: str, date_formats: list[str] | None = None) -> StarSchema:
    """The five tables from ``<table>.csv`` exports under ``folder``, conformed."""
    t = {n: read_csv_table(spark, folder, n, date_formats) for n in (BOOKINGS, INVENTORY, HOTELS, CALENDAR, ROOMS)}
    return StarSchema(bookings=t[BOOKINGS], inventory=t[INVENTORY], hotels=t[HOTELS], calendar=t[CALENDAR],
                      rooms=t[ROOMS])
