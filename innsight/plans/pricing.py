"""What a booking should cost, from what is known when it is made: underpriced rooms have room for a higher price.

Boosted regression trees learn the price as a multiple of the room type's mean. A hotel is described by its own mean
multiple. For a row that is learned from, that mean leaves out the fold of bookings it belongs to, so the trees never see
the row's own price in it and learn how far the mean of a small hotel can be trusted.

Trees cut every feature into few ranges, so bookings that are described alike are learned from as one row with their mean
price and their number as its weight. For squared errors a cut gains the same from such rows as from single bookings, and
there are fewer of them: days, guests, rooms and platforms take few values, and a hotel's level is told in hundredths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.functions.booking import lead_time
from innsight.operators.joins import broadcast_if_small

NAMES = ["city", "category", "booking_platform"]
NUMBERS = ["room_mean", "hotel_level", "hotel_bookings", "nights", "weekday", "lead_days", "guests"]
FOLDS = 5
PRIOR_BOOKINGS = 10  # a hotel's mean starts from so many bookings at the usual price
LEAST_MULTIPLE = 0.05


def priced_bookings(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Bookings with a positive price: id and price as stored, and what is known when a booking is made.

    A hotel listed twice has its first city and category. Missing text is ``unknown``, a missing number -1.
    """
    listed = hotels.groupBy("property_id").agg(*[F.min(F.lower(F.trim(c))).alias(c) for c in ("city", "category")])
    known = lambda c: F.coalesce(c.cast("double"), F.lit(-1.0))
    return (bookings.where("revenue_generated > 0").join(broadcast_if_small(listed), "property_id", "left").select(
        "booking_id", "revenue_generated", "check_in_date", "property_id", F.coalesce(F.upper(F.trim("room_category")), F.lit("unknown")).alias("room"),
        F.pmod(F.xxhash64("booking_id", "property_id", "check_in_date"), F.lit(FOLDS)).cast("int").alias("fold"),
        *[F.coalesce(F.lower(F.trim(c)), F.lit("unknown")).alias(c) for c in NAMES],
        known(F.datediff("checkout_date", "check_in_date")).alias("nights"), known(F.weekday("check_in_date")).alias("weekday"),
        known(lead_time()).alias("lead_days"), known(F.col("no_guests")).alias("guests")))


@dataclass
class PriceModel:
    """``rooms``: the mean price per room type, and under a null ``room`` that of all. ``hotels``: each hotel's mean multiple, without
    each ``fold`` and, under fold -1, of all its bookings."""

    trees: PipelineModel
    rooms: DataFrame
    hotels: DataFrame

    def expected_revenue(self, priced: DataFrame) -> DataFrame:
        """``booking_id``, ``revenue_generated`` and ``expected_revenue``; hotels and rooms never seen count as usual ones."""
        rows = self.trees.transform(described(priced.withColumn("fold", F.lit(-1)), self.rooms, self.hotels))
        expected = F.col("room_mean") * F.greatest("prediction", F.lit(LEAST_MULTIPLE))
        return rows.select("booking_id", "revenue_generated", expected.alias("expected_revenue"))


def room_means(priced: DataFrame) -> DataFrame:
    sums = priced.groupBy("room").agg(F.sum("revenue_generated").alias("total"), F.count("*").alias("n"))  # a few rows, so only they are added up twice
    return sums.rollup("room").agg((F.sum("total") / F.sum("n")).alias("room_mean"))


def with_room_mean(priced: DataFrame, rooms: DataFrame) -> DataFrame:
    overall = rooms.where("room is null").select("room_mean").scalar()
    return (priced.join(broadcast_if_small(rooms.where("room is not null")), "room", "left")
            .withColumn("room_mean", F.coalesce("room_mean", overall)))


def _multiple() -> Column:
    return F.col("revenue_generated") / F.col("room_mean")


def hotel_levels(priced: DataFrame, rooms: DataFrame) -> DataFrame:
    """``hotel_level`` and ``hotel_bookings`` per hotel and fold. Bookings are reduced to a row for each before anything else."""
    sums = with_room_mean(priced, rooms).groupBy("property_id", "fold").agg(F.sum(_multiple()).alias("total"), F.count("*").alias("n"))
    hotel = Window.partitionBy("property_id")
    left_out = sums.select("property_id", "fold", (F.sum("total").over(hotel) - F.col("total")).alias("total"), (F.sum("n").over(hotel) - F.col("n")).alias("n"))
    whole = sums.groupBy("property_id").agg(F.lit(-1).alias("fold"), F.sum("total").alias("total"), F.sum("n").alias("n"))
    return left_out.unionByName(whole).select("property_id", "fold", ((F.col("total") + PRIOR_BOOKINGS) / (F.col("n") + PRIOR_BOOKINGS)).alias("hotel_level"),
                                              F.col("n").cast("double").alias("hotel_bookings"))


def alike_bookings(described_rows: DataFrame) -> DataFrame:
    """Rows with equal features as one: their mean ``multiple``, and how many ``bookings`` they are."""
    return described_rows.groupBy(*NUMBERS, *NAMES).agg(F.avg(_multiple()).alias("multiple"), F.count("*").cast("double").alias("bookings"))


def described(priced: DataFrame, rooms: DataFrame, hotels: DataFrame) -> DataFrame:
    """Rows with all features. A hotel's level is given in hundredths, and its size as the power of two below it."""
    size = F.when(F.col("hotel_bookings") >= 1, F.pow(F.lit(2.0), F.floor(F.log2("hotel_bookings")))).otherwise(0.0)
    hotels = hotels.select("property_id", "fold", F.round("hotel_level", 2).alias("hotel_level"), size.alias("hotel_bookings"))
    return (with_room_mean(priced, rooms).join(broadcast_if_small(hotels), ["property_id", "fold"], "left")
            .fillna({"hotel_level": 1.0, "hotel_bookings": 0.0}))


def train_price_model(priced: DataFrame, path: str, trees: int = 40, depth: int = 5, seed: int = 7) -> PriceModel:
    """Learn from all rows of ``priced`` and save the model in the new folder ``path``, from which ``load_price_model`` takes it."""
    spark = priced.sparkSession
    room_means(priced).write.parquet(f"{path}/rooms")
    rooms = spark.read.parquet(f"{path}/rooms")
    hotel_levels(priced, rooms).write.parquet(f"{path}/hotels")
    indexer = StringIndexer(inputCols=NAMES, outputCols=[f"{c}_index" for c in NAMES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMBERS + [f"{c}_index" for c in NAMES], outputCol="features")
    boosted = GBTRegressor(labelCol="multiple", weightCol="bookings", maxIter=trees, maxDepth=depth, stepSize=0.2, maxBins=64, seed=seed)
    rows = alike_bookings(described(priced, rooms, spark.read.parquet(f"{path}/hotels"))).checkpoint()
    Pipeline(stages=[indexer, assembler, boosted]).fit(rows).write().save(f"{path}/trees")
    return load_price_model(spark, path)


def load_price_model(spark: SparkSession, path: str) -> PriceModel:
    return PriceModel(PipelineModel.load(f"{path}/trees"), spark.read.parquet(f"{path}/rooms"), spark.read.parquet(f"{path}/hotels"))
