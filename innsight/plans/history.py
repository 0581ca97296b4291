"""What deliveries of booking files change: the states of each booking over time, and restated revenue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.sources.extract import winning_lines

STATE = ["check_in_date", "checkout_date", "booking_status", "revenue_realized"]


def booking_version_history(bookings: DataFrame, lines: DataFrame) -> DataFrame:
    """Every state that a booking has had, in order, with the time from and until which it held.

    The first state is the one in ``bookings``, with no beginning; if its rows there contradict each other, none of them counts.
    The others are delivered ``lines`` (parsed and valid) by time of receipt, file and line, wherever in that order they arrive.
    A state like the one before (case of the status ignored) is no new version. Rows without a booking id are left out.
    """
    b = bookings.select(F.upper(F.trim("booking_id")).alias("booking_id"), *[F.trim(c).alias(c) if c == "booking_status" else c for c in STATE])
    state = F.struct(*STATE)
    first = (b.where("booking_id != ''").groupBy("booking_id").agg(F.min(state).alias("s"), F.max(state).alias("other")).where("s <=> other")
             .select("booking_id", "s.*", F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("long").alias("line_no")))
    later = lines.select("booking_id", *STATE, F.col("received_at").alias("valid_from"), "source_file", "line_no").distinct()
    in_order = Window.partitionBy("booking_id").orderBy(*[F.asc_nulls_first(c) for c in ("valid_from", "source_file", "line_no", *STATE)])
    seen = F.struct(*[F.lower(c).alias(c) if c == "booking_status" else F.col(c) for c in STATE])
    changes = first.unionByName(later).withColumn("_before", F.lag(seen).over(in_order)).where(~seen.eqNullSafe(F.col("_before")))
    return changes.select("booking_id", F.row_number().over(in_order).alias("version"), *STATE, "valid_from",
                          F.lead("valid_from").over(in_order).alias("valid_to"), F.lead(F.lit(True)).over(in_order).isNull().alias("is_current"))


def bookings_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """The state of each booking at a moment; bookings that weren't known then have no row."""
    at = F.lit(moment)
    return history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def revenue_restatement(bookings: DataFrame, lines: DataFrame) -> DataFrame:
    """Inventory cells whose bookings or realized revenue the delivered ``lines`` change, before and after.

    Each booking row is looked up once among the delivered ids; then all cells come from one combinable aggregation.
    """
    winners = winning_lines(lines)
    replaced = winners.select(F.col("booking_id").alias("_id"), F.lit(True).alias("_replaced"))
    old = bookings.join(replaced, F.upper(F.trim("booking_id")) == F.col("_id"), "left")
    cell = ["property_id", "check_in_date", F.upper(F.trim("room_category")).alias("room_category"), "revenue_realized"]
    rows = old.select(*cell, F.lit(True).alias("_before"), F.col("_replaced").isNull().alias("_after")).unionByName(
        winners.select(*cell, F.lit(False).alias("_before"), F.lit(True).alias("_after")))
    revenue = {w: F.coalesce(F.sum(F.when(F.col(f"_{w}"), F.col("revenue_realized"))), F.lit(0)) for w in ("before", "after")}
    cells = rows.groupBy("property_id", "check_in_date", "room_category").agg(
        *[F.count_if(f"_{w}").alias(f"bookings_{w}") for w in revenue], *[r.alias(f"revenue_{w}") for w, r in revenue.items()])
    return (cells.withColumn("revenue_change", F.col("revenue_after") - F.col("revenue_before"))
            .where("bookings_before != bookings_after or revenue_change != 0"))
