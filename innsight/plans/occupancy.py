"""Occupancy, ADR and RevPAR reports.

Two families of definitions are kept apart on purpose:

* *mean of ratios* (kpis_by_day_type, monthly_kpis, occupancy_by_room_class, ...) averages
  the per-cell ratio, so every cell weighs the same;
* *ratio of sums* (vacancy, dashboard_kpi_table, weekday_weekend_adr_gap, ...) divides
  totals, so big cells weigh more.

All of them start from ``cell_kpis``; the calendar and room list are broadcast, and the
bookings are aggregated to cells before any fact-to-fact join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.booking import cancel_flag, derived_day_type, month_label, occupancy, week_start
from innsight.functions.numeric import half_away_quotient, hundredths_to_double, nonzero_ratio, safe_ratio
from innsight.operators.cells import cell_kpis, cell_kpis_from_revenue, with_cell_ratios
from innsight.operators.joins import attach_calendar, attach_hotels, attach_rooms
from innsight.sources.model import StarSchema
from innsight.sources.schema import CELL


def cells(m: StarSchema) -> DataFrame:
    """Per-inventory-row KPIs of a model (see ``innsight.operators.cells.cell_kpis``)."""
    if m.cell_table is not None:
        return m.cell_table
    return cell_kpis(m.inventory, m.bookings)


def vacancy_by_day_type_room_class(m: StarSchema) -> DataFrame:
    """Rooms sold, capacity and vacancy % per calendar day type and room class (ratio of sums)."""
    inv = attach_rooms(attach_calendar(m.inventory, m.calendar), m.rooms)
    out = inv.groupBy("day_type", "room_class").agg(
        F.sum("successful_bookings").alias("total_bookings"),
        F.sum("capacity").alias("total_capacity"),
    )
    out = out.withColumn(
        "vacancy", F.lit(100.0) - F.lit(100.0) * nonzero_ratio("total_bookings", "total_capacity")
    )
    return out.orderBy(F.asc_nulls_last("room_class"), F.asc_nulls_last("day_type"))


def _mean_ratios(suffix: str = "") -> list:
    return [
        F.avg("occupancy").alias(f"avg_occupancy{suffix}"),
        F.avg("adr").alias(f"avg_adr{suffix}"),
        F.avg("revpar").alias(f"avg_revpar{suffix}"),
    ]


def kpis_by_day_type(m: StarSchema) -> DataFrame:
    """Unweighted mean of per-cell occupancy (a fraction), ADR and RevPAR per calendar day type."""
    c = attach_calendar(cells(m), m.calendar)
    return c.groupBy("day_type").agg(*_mean_ratios()).orderBy(F.asc_nulls_last("day_type"))


def monthly_kpis(m: StarSchema) -> DataFrame:
    """Rooms sold and mean cell ADR, RevPAR and occupancy per calendar month label.

    Rows come in the order of each month's earliest night (the label itself sorts badly).
    """
    c = attach_calendar(cells(m), m.calendar)
    out = c.groupBy(F.col("mmm_yy").alias("month_label")).agg(
        F.sum("successful_bookings").alias("rooms_sold"),
        F.avg("adr").alias("avg_adr"),
        F.avg("revpar").alias("avg_revpar"),
        F.avg("occupancy").alias("avg_occupancy"),
        F.min("check_in_date").alias("first_night"),
    )
    return out.orderBy(F.asc_nulls_last("first_night")).drop("first_night")


def city_seasonality_index(m: StarSchema) -> DataFrame:
    """Each month's occupancy and ADR per city, indexed against the city's whole period.

    Occupancy is rooms sold over capacity and ADR cell revenue over rooms sold, both ratios
    of sums. The index is 100 times the month's ratio over the city's ratio for all its
    nights, so 100 is an average month, 120 a month 20% above it: the basis for seasonal
    price bands per city. Cells of hotels without a city are left out; a hotel listed twice
    under the same city counts once.

    The cells are summed to one row per city and month before the per-city totals are taken,
    so the window holds cities x months rows, never cells or bookings.
    """
    city_of = m.hotels.select("property_id", "city").where(F.col("city").isNotNull()).distinct()
    c = attach_calendar(attach_hotels(cells(m), city_of, columns=("city",)), m.calendar)
    monthly = c.groupBy("city", F.col("mmm_yy").alias("month_label")).agg(
        F.sum("successful_bookings").alias("rooms_sold"),
        F.sum("capacity").alias("capacity"),
        F.sum("realized_rev").alias("revenue"),
        F.min("check_in_date").alias("first_night"),
    )
    city = Window.partitionBy("city")
    monthly = monthly.withColumns({
        "city_sold": F.sum("rooms_sold").over(city),
        "city_capacity": F.sum("capacity").over(city),
        "city_revenue": F.sum("revenue").over(city),
    })
    month_occ = safe_ratio("rooms_sold", "capacity")
    month_adr = safe_ratio("revenue", "rooms_sold")
    city_occ = safe_ratio("city_sold", "city_capacity")
    city_adr = safe_ratio("city_revenue", "city_sold")
    out = monthly.select(
        "city", "month_label", "rooms_sold", "capacity", "revenue",
        month_occ.alias("occupancy"), month_adr.alias("adr"),
        city_occ.alias("city_occupancy"), city_adr.alias("city_adr"),
        (F.lit(100.0) * nonzero_ratio(month_occ, city_occ)).alias("occupancy_index"),
        (F.lit(100.0) * nonzero_ratio(month_adr, city_adr)).alias("adr_index"),
        "first_night",
    )
    return out.orderBy("city", F.asc_nulls_last("first_night")).drop("first_night")


def kpis_by_city_platform_day_type(m: StarSchema) -> DataFrame:
    """Booking-weighted mean cell occupancy %, ADR and RevPAR per city, platform and day type.

    Each booking row counts its cell once, so a cell with n bookings on a platform weighs n.
    Instead of fanning cells out to bookings, bookings are first counted per cell and
    platform; the mean is then sum(x * n) / sum(n where x is not NULL). The same pass sums
    realized revenue per cell and platform, from which the cell revenue is derived, so the
    bookings are scanned and shuffled once.

    The means are independent of summation order: each cell ratio is taken to 12 places,
    weighted and summed in decimal. The mean is taken to 9 places, which removes what the
    ratios' last places leave of a half-way point, and then to 2, halves away from zero.
    """
    per_platform = m.bookings.groupBy(*CELL, "booking_platform").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue_realized").alias("rev"))
    if m.cell_table is not None:
        base = m.cell_table
    else:
        # one pass over the bookings serves both the platform weights and the cell revenue
        revenue = per_platform.groupBy(*CELL).agg(F.sum("rev").alias("booking_revenue"))
        base = cell_kpis_from_revenue(m.inventory, revenue)
    c = base.select(
        *CELL,
        half_away_quotient(F.col("successful_bookings").cast("long") * 100, "capacity", 12).alias("occ_pct"),
        half_away_quotient("realized_rev", "successful_bookings", 12).alias("adr"),
        half_away_quotient("realized_rev", "capacity", 12).alias("revpar"),
    )
    j = per_platform.join(c, CELL, "inner")
    j = attach_calendar(attach_hotels(j, m.hotels, columns=("city",)), m.calendar)

    def weighted(x: str):
        total = F.sum(F.col(x) * F.col("n"))
        weight = F.sum(F.when(F.col(x).isNotNull(), F.col("n")))
        billionths = half_away_quotient(total, weight * F.lit(10 ** 3), 0)
        return hundredths_to_double(half_away_quotient(billionths, F.lit(10 ** 7), 0))

    out = j.groupBy("city", "booking_platform", "day_type").agg(
        weighted("occ_pct").alias("avg_occupancy_percent"),
        weighted("adr").alias("avg_adr"),
        weighted("revpar").alias("avg_revpar"),
    )
    return out.orderBy(*(F.asc_nulls_last(k) for k in ("city", "booking_platform", "day_type")))


def occupancy_month_day_type_pivot(m: StarSchema) -> DataFrame:
    """Mean cell occupancy by month ('Mar 2025') and weekday/weekend derived from the date.

    Saturday and Sunday are the weekend here, whatever the calendar table says.
    Empty matrix cells are 0. The two pivot values are fixed, so no discovery job runs.
    """
    inv = m.inventory.where(F.col("check_in_date").isNotNull()).select(
        month_label("check_in_date").alias("month"),
        derived_day_type("check_in_date").alias("derived_day_type"),
        occupancy().alias("occupancy"),
    )
    out = inv.groupBy("month").pivot("derived_day_type", ["Weekday", "Weekend"]).agg(F.avg("occupancy"))
    return out.fillna(0.0, subset=["Weekday", "Weekend"]).orderBy("month")


def occupancy_by_room_class(m: StarSchema) -> DataFrame:
    """Mean cell occupancy per room class as a fraction (inventory left-joined to rooms)."""
    inv = attach_rooms(m.inventory, m.rooms, "left").where(F.col("room_class").isNotNull())
    out = inv.groupBy("room_class").agg(F.avg(occupancy()).alias("avg_occupancy_rate"))
    return out.orderBy(F.asc_nulls_last("avg_occupancy_rate"), "room_class")


def weekly_kpi_trend(m: StarSchema) -> DataFrame:
    """Weekly revenue and mean cell KPIs with the change in revenue on the previous week.

    The window runs over one row per week. After a missing week the change is NULL rather than
    a comparison with an older one.
    """
    weekly = cells(m).groupBy(week_start("check_in_date").alias("week_start")).agg(
        F.sum("realized_rev").alias("revenue"),
        F.avg("occupancy").alias("avg_occupancy"),
        F.avg("adr").alias("avg_adr"),
        F.avg("revpar").alias("avg_revpar"),
    )
    by_week = Window.orderBy("week_start")
    follows = F.lag("week_start").over(by_week) == F.date_sub("week_start", 7)
    out = weekly.withColumn("prev_revenue", F.when(follows, F.lag("revenue").over(by_week))).withColumn(
        "revenue_change_pct",
        F.lit(100.0) * nonzero_ratio(F.col("revenue") - F.col("prev_revenue"), "prev_revenue"),
    )
    return out.drop("prev_revenue").orderBy("week_start")


def hotel_category_comparison(m: StarSchema) -> DataFrame:
    """Revenue, cancellation % and mean cell KPIs per hotel category (luxury against business)."""
    hotels = m.hotels.where(F.col("category").isNotNull()).select("property_id", "category")
    b = m.bookings.join(hotels, "property_id", "inner").groupBy("category").agg(
        F.sum("revenue_realized").alias("realized_revenue"),
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(cancel_flag("booking_status")).alias("cancelled"),
    )
    c = cells(m).join(hotels, "property_id", "inner").groupBy("category").agg(
        F.avg("occupancy").alias("avg_occupancy"),
        F.avg("adr").alias("avg_adr"),
        F.avg("revpar").alias("avg_revpar"),
    )
    out = b.join(c, "category", "full_outer").select(
        "category",
        "realized_revenue",
        F.coalesce("bookings", F.lit(0)).alias("bookings"),
        F.when(F.col("bookings") > 0, F.lit(100.0) * F.col("cancelled") / F.col("bookings")).alias("cancel_rate_pct"),
        "avg_occupancy", "avg_adr", "avg_revpar",
    )
    return out.orderBy("category")


DASHBOARD_DIMENSIONS = ("city", "room_class", "mmm_yy", "day_type")


def dashboard_kpi_table(m: StarSchema) -> DataFrame:
    """Revenue, sold, capacity and ratio-of-sums KPIs for every subset of the four dimensions.

    The cells are first summed at the finest grain, so the cube's 16-way expansion runs over
    a table the size of cities x classes x months x day types, not over the inventory.
    ``level`` is a bitmask: 1 city, 2 room_class, 4 mmm_yy, 8 day_type rolled up.
    """
    c = attach_calendar(attach_rooms(attach_hotels(cells(m), m.hotels, columns=("city",)), m.rooms), m.calendar)
    fine = c.groupBy(*DASHBOARD_DIMENSIONS).agg(
        F.sum("realized_rev").alias("revenue"),
        F.sum("successful_bookings").alias("sold"),
        F.sum("capacity").alias("capacity"),
    )
    level = sum(F.grouping(d) * (1 << i) for i, d in enumerate(DASHBOARD_DIMENSIONS))
    out = fine.cube(*DASHBOARD_DIMENSIONS).agg(
        level.cast("int").alias("level"),
        F.sum("revenue").alias("revenue"),
        F.sum("sold").alias("sold"),
        F.sum("capacity").alias("capacity"),
    )
    return with_cell_ratios(out, sold="sold", capacity="capacity", revenue="revenue").orderBy(
        "level", *(F.asc_nulls_last(d) for d in DASHBOARD_DIMENSIONS)
    )


def weekday_weekend_adr_gap(m: StarSchema) -> DataFrame:
    """Ratio-of-sums ADR on weekday and weekend nights per city and room class, and the premium."""
    c = attach_calendar(attach_rooms(attach_hotels(cells(m), m.hotels, columns=("city",)), m.rooms), m.calendar)

    def part(day_type: str, col: str):
        return F.sum(F.when(F.col("day_type") == day_type, F.col(col)))

    out = c.groupBy("city", "room_class").agg(
        part("Weekday", "realized_rev").alias("wd_rev"),
        part("Weekday", "successful_bookings").alias("wd_sold"),
        part("Weekend", "realized_rev").alias("we_rev"),
        part("Weekend", "successful_bookings").alias("we_sold"),
    )
    out = out.select(
        "city", "room_class",
        safe_ratio("wd_rev", "wd_sold").alias("weekday_adr"),
        safe_ratio("we_rev", "we_sold").alias("weekend_adr"),
    ).withColumn(
        "weekend_premium_pct",
        F.lit(100.0) * nonzero_ratio(F.col("weekend_adr") - F.col("weekday_adr"), "weekday_adr"),
    )
    return out.orderBy(F.asc_nulls_last("city"), F.asc_nulls_last("room_class"))


def rolling_occupancy_7d(m: StarSchema) -> DataFrame:
    """Per hotel and night, occupancy over the trailing seven nights as a ratio of sums.

    Room types are summed first (one row per hotel-night), then a range window of six days
    back runs per hotel, so missing nights contribute nothing.
    """
    nightly = m.inventory.groupBy("property_id", "check_in_date").agg(
        F.sum("successful_bookings").alias("sold"),
        F.sum("capacity").alias("cap"),
    ).withColumn("day_no", F.unix_date("check_in_date"))
    w = Window.partitionBy("property_id").orderBy("day_no").rangeBetween(-6, 0)
    out = nightly.select(
        "property_id", "check_in_date",
        F.sum("sold").over(w).alias("sold_7d"),
        F.sum("cap").over(w).alias("capacity_7d"),
    ).withColumn("occupancy_7d", safe_ratio("sold_7d", "capacity_7d"))
    return out


def hotel_occupancy_rank_in_city(m: StarSchema) -> DataFrame:
    """Rank hotels within their city by ratio-of-sums occupancy; ties share a rank."""
    per_hotel = m.inventory.groupBy("property_id").agg(
        F.sum("successful_bookings").alias("sold"), F.sum("capacity").alias("cap")
    )
    pairs = m.hotels.where(F.col("city").isNotNull()).select("property_id", "city").distinct()
    j = per_hotel.join(pairs, "property_id", "inner").withColumn("occupancy", safe_ratio("sold", "cap"))
    j = j.where(F.col("occupancy").isNotNull())
    w = Window.partitionBy("city").orderBy(F.desc("occupancy"))
    return j.select("city", "property_id", "occupancy", F.rank().over(w).cast("int").alias("city_rank")).orderBy(
        "city", "city_rank", "property_id"
    )


def unusual_occupancy_nights(m: StarSchema, spreads: float = 4.5) -> DataFrame:
    """Every hotel night's occupancy against the hotel's median for that weekday.

    A night is unusual if it is further from the median than ``spreads`` times the median distance.
    Medians resist the very events looked for. Windows hold one row per night of a hotel and weekday.
    """
    nights = (m.inventory.where("successful_bookings IS NOT NULL AND capacity IS NOT NULL")
              .groupBy("property_id", "check_in_date")
              .agg(F.sum("successful_bookings").alias("sold"), F.sum("capacity").alias("cap")).where("cap > 0")
              .select("property_id", "check_in_date", F.weekday("check_in_date").alias("weekday"),
                      (F.col("sold") / F.col("cap")).alias("occupancy")))
    same_weekday = Window.partitionBy("property_id", "weekday")
    distance = F.abs(F.col("occupancy") - F.col("expected"))
    out = nights.withColumn("expected", F.median("occupancy").over(same_weekday))
    out = out.withColumn("spread", F.median(distance).over(same_weekday))
    # The margin keeps distances of exactly the limit from counting as larger through rounding.
    return out.withColumn("unusual", distance > F.lit(spreads) * F.col("spread") + F.lit(1e-12))
