"""Correcting the hotel list, and replacing what it once gave to the bookings.

Hotels may be listed twice with different attributes, and one city or category may be spelled in several ways. The
corrected list has one row per hotel, decided by majority; all steps are small combinable aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.operators.joins import attach_calendar, attach_rooms, broadcast_if_small, rejoin_dimension
from innsight.sources.model import StarSchema
from innsight.sources.schema import BOOKING_COLUMNS

HOTEL_ATTRIBUTES = ["property_name", "category", "city"]


def _most_frequent(value: str) -> Column:
    """Of counted values, the one with the greatest ``n``; ties go to the first in code-point order."""
    return F.min(F.when(F.col(value).isNotNull(), F.struct(-F.col("n"), F.col(value).alias("v"))))["v"]


def one_spelling(df: DataFrame, name: str) -> DataFrame:
    """``df`` with values of ``name`` that differ in case alone spelled as most rows spell them."""
    spellings = df.groupBy(F.lower(name).alias("_lower"), name).agg(F.count("*").alias("n"))
    chosen = spellings.groupBy("_lower").agg(_most_frequent(name).alias("_chosen"))
    return (df.withColumn("_lower", F.lower(name)).join(broadcast_if_small(chosen), "_lower", "left")
            .withColumn(name, F.col("_chosen")).drop("_lower", "_chosen"))


def corrected_hotels(hotels: DataFrame) -> DataFrame:
    """One row per ``property_id`` of the hotel list.

    Text loses surrounding blanks, and empty text is NULL. Each attribute takes the hotel's most frequent value that isn't NULL.
    """
    trimmed = {c: F.when(F.trim(c) != "", F.trim(c)) for c in HOTEL_ATTRIBUTES}
    listed = hotels.select("property_id", *[v.alias(c) for c, v in trimmed.items()])
    listed = one_spelling(one_spelling(listed, "city"), "category")
    values = (listed.select("property_id", F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in HOTEL_ATTRIBUTES])).alias("a"))
              .groupBy("property_id", "a.attribute", "a.value").agg(F.count("*").alias("n")))
    votes = values.groupBy("property_id", "attribute").agg(_most_frequent("value").alias("value"))
    return votes.groupBy("property_id").agg(*[F.max(F.when(F.col("attribute") == c, F.col("value"))).alias(c) for c in HOTEL_ATTRIBUTES])


def enriched_once(bookings: DataFrame, m: StarSchema) -> DataFrame:
    """Every row of ``bookings`` once, its columns untouched, with attributes of its hotel as listed, room class and calendar."""
    listed = m.hotels.groupBy("property_id").agg(F.min(F.struct(*HOTEL_ATTRIBUTES)).alias("h")).select("property_id", "h.*")
    b = bookings.select(*BOOKING_COLUMNS).withColumn("_room", F.rtrim("room_category")).join(broadcast_if_small(listed), "property_id", "left")
    b = attach_calendar(attach_rooms(b, m.rooms, "left", on="_room"), m.calendar, "left")
    return b.select(*BOOKING_COLUMNS, *HOTEL_ATTRIBUTES, "room_class", "mmm_yy", "week_no", "day_type")


def replace_hotel_attributes(enriched: DataFrame, hotels: DataFrame) -> DataFrame:
    """``enriched`` with the attributes of ``hotels`` (one row each) in place of its own; NULL for hotels not listed."""
    return rejoin_dimension(enriched, broadcast_if_small(hotels), "property_id").select(*enriched.columns)


def changed_hotels(enriched: DataFrame, hotels: DataFrame) -> DataFrame:
    """Hotels in ``enriched`` whose attributes differ from those in ``hotels``, with both."""
    before = enriched.select("property_id", F.struct(*HOTEL_ATTRIBUTES).alias("before")).distinct()
    nothing = F.struct(*[F.lit(None).cast("string").alias(c) for c in HOTEL_ATTRIBUTES])
    after = hotels.select("property_id", F.struct(*HOTEL_ATTRIBUTES).alias("after"))
    return (before.join(broadcast_if_small(after), "property_id", "left").withColumn("after", F.coalesce("after", nothing))
            .where("not (before <=> after)"))
