"""Reports on the order in which guests book."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def guest_channel_switching(bookings: DataFrame) -> DataFrame:
    """Through which platform guests book after which: ``moves``, the ``guests`` who made one, and the ``share`` of all moves from there.

    Bookings are sorted over all tasks by guest and date, so that a corporate account with very many bookings lies in several
    parts. Each part looks at its own neighbours, and a small table holds every part's last booking for the next one.
    """
    b = bookings.select("user_id", "booking_date", "booking_id", F.lower(F.trim("booking_platform")).alias("platform")).dropna().distinct()
    order = ["booking_date", "booking_id", "platform"]
    # Written once: the parts must not be dealt anew when a later step reads them.
    dealt = b.repartitionByRange("user_id", *order).withColumn("part", F.spark_partition_id()).checkpoint(eager=True)
    lasts = dealt.groupBy("user_id", "part").agg(F.max(F.struct(*order)).alias("last"))
    earlier = lasts.select("user_id", "part", F.lag("last.platform").over(Window.partitionBy("user_id").orderBy("part")).alias("_earlier"))
    here = F.lag("platform").over(Window.partitionBy("user_id", "part").orderBy(*order))
    moves = (dealt.withColumn("_here", here).join(earlier.where("_earlier is not null"), ["user_id", "part"], "left")
             .select("user_id", F.coalesce("_here", "_earlier").alias("from_platform"), F.col("platform").alias("to_platform"))
             .where("from_platform is not null"))
    per_guest = moves.groupBy("from_platform", "to_platform", "user_id").agg(F.count("*").alias("n"))
    out = per_guest.groupBy("from_platform", "to_platform").agg(F.sum("n").alias("moves"), F.count("*").alias("guests"))
    return out.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_platform")))
