"""Cancellation risk: a per-booking probability of cancellation, for overbooking decisions.

A Spark ML pipeline (indexers, one-hot encoders, a vector assembler and a logistic
regression) trained on bookings that checked in before a cutoff date and scoring every
labelled booking from the cutoff on. Training is distributed (tree aggregation of the
gradients); scoring is a map-only projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions.booking import cancel_flag, lead_time
from innsight.operators.joins import attach_hotels
from innsight.sources.model import StarSchema

CATEGORICAL = ["booking_platform", "room_category", "property_key", "city", "checkin_weekday"]
NUMERIC = ["lead_days", "lead_missing", "log_price", "price_missing"]
DEFAULT_CUTOFF = "2025-06-01"


def risk_features(m: StarSchema) -> DataFrame:
    """Labelled bookings with model features; rows with a NULL status are left out.

    The hotel list is reduced to one city per hotel before the join, so a hotel listed
    twice does not duplicate its bookings.
    """
    city = m.hotels.groupBy("property_id").agg(F.min("city").alias("city"))
    b = attach_hotels(m.bookings.where(F.col("booking_status").isNotNull()), city, "left", columns=("city",))
    lead = lead_time()
    price = F.col("revenue_generated").cast("double")
    return b.select(
        "booking_id",
        "check_in_date",
        cancel_flag("booking_status").cast("double").alias("label"),
        F.coalesce(F.col("booking_platform"), F.lit("unknown")).alias("booking_platform"),
        F.coalesce(F.col("room_category"), F.lit("unknown")).alias("room_category"),
        F.col("property_id").cast("string").alias("property_key"),
        F.coalesce(F.col("city"), F.lit("unknown")).alias("city"),
        F.coalesce(F.dayofweek("check_in_date").cast("string"), F.lit("unknown")).alias("checkin_weekday"),
        F.coalesce(lead.cast("double"), F.lit(0.0)).alias("lead_days"),
        F.when(lead.isNull(), 1.0).otherwise(0.0).alias("lead_missing"),
        F.coalesce(F.log1p(F.greatest(price, F.lit(0.0))), F.lit(0.0)).alias("log_price"),
        F.when(price.isNull(), 1.0).otherwise(0.0).alias("price_missing"),
    )


def risk_pipeline(reg_param: float = 0.001, max_iter: int = 100) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def split_by_cutoff(features: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Training rows check in before ``cutoff``; scored rows on or after it."""
    day = F.lit(dt.date.fromisoformat(cutoff))
    return features.where(F.col("check_in_date") < day), features.where(F.col("check_in_date") >= day)


def train_risk_model(m: StarSchema, cutoff: str = DEFAULT_CUTOFF) -> PipelineModel:
    train, _ = split_by_cutoff(risk_features(m), cutoff)
    return risk_pipeline().fit(train)


def score_bookings(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """booking_id and the predicted probability of cancellation (the label is kept for checks)."""
    scored = model.transform(rows)
    return scored.select("booking_id", vector_to_array("probability")[1].alias("probability"), "label")
