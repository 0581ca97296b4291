"""Reading the star schema and conforming it to the declared types.

Conforming is one projection per table: declared columns cast to their declared types
and text right-trimmed (exports pad CHAR columns), case kept. Catalyst fuses it with the
Parquet scan, so column pruning and filter pushdown still reach the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.sources.schema import (
    BOOKINGS,
    CALENDAR,
    HOTELS,
    INVENTORY,
    ROOMS,
    SCHEMAS,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of one table under a data folder (a Parquet file or folder of files)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Raw table exactly as delivered."""
    return spark.read.parquet(table_path(data_dir, name))


def conform(df: DataFrame, table: str) -> DataFrame:
    """Declared columns with declared types, text right-trimmed; extra columns kept as they are.

    A declared column that is missing becomes a typed NULL column, so later plans resolve.
    """
    schema: T.StructType = SCHEMAS[table]
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            if isinstance(field.dataType, T.StringType):
                c = F.rtrim(c.cast("string"))
            elif df.schema[field.name].dataType != field.dataType:
                c = c.try_cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    declared = {f.name for f in schema.fields}
    extra = [F.col(n) for n in df.columns if n not in declared]
    return df.select(*cols, *extra)


@dataclass(frozen=True)
class StarSchema:
    """The five conformed tables every report reads.

    ``cell_table`` optionally holds an already materialised per-cell KPI table; reports
    that start from the cells then read it instead of recomputing it.
    """

    bookings: DataFrame
    inventory: DataFrame
    hotels: DataFrame
    calendar: DataFrame
    rooms: DataFrame
    cell_table: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return {
            BOOKINGS: self.bookings,
            INVENTORY: self.inventory,
            HOTELS: self.hotels,
            CALENDAR: self.calendar,
            ROOMS: self.rooms,
        }[name]


def star_schema_from_frames(bookings: DataFrame, inventory: DataFrame, hotels: DataFrame,
                            calendar: DataFrame, rooms: DataFrame) -> StarSchema:
    """Conform five raw DataFrames into a model."""
    return StarSchema(
        bookings=conform(bookings, BOOKINGS),
        inventory=conform(inventory, INVENTORY),
        hotels=conform(hotels, HOTELS),
        calendar=conform(calendar, CALENDAR),
        rooms=conform(rooms, ROOMS),
    )


def load_star_schema_model(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the five raw tables under ``data_dir`` and conform them."""
    return star_schema_from_frames(*(read_table(spark, data_dir, t)
                                     for t in (BOOKINGS, INVENTORY, HOTELS, CALENDAR, ROOMS)))
