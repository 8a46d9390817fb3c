"""A learned fare model that scores every ride's fare for anomaly.

The fixed rule (short, expensive, light traffic) only catches one shape of bad fare. This
model learns what a normal fare is from the ride's own features and flags fares far from it:

* Features follow the tariff's shape without its rates: surged distance and ride minutes per
  vehicle type, the vehicle type, the hour of day and the pickup distance.
* A trimmed least-squares fit (Spark MLlib, normal equations): a first fit, then a second one
  without the rides whose residual is far outside their vehicle type's robust spread. Each fit
  is a single distributed pass that sums a small Gram matrix, so the cost is a few scans of
  the rides whatever their number, and inflated fares in the data do not pull the final fit.
* Each ride's residual is scaled by the robust spread of its vehicle type (1.4826 times the
  median absolute residual, from ``percentile_approx``); a fare whose scaled residual exceeds
  ``threshold`` is an anomaly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.core import measure
from ridepulse.operators.rides import with_event_time
from ridepulse.session import work_dir

DEFAULT_THRESHOLD = 6.0
TRIM_AT = 4.0  # residuals beyond this many robust spreads leave the second fit
MAD_TO_SIGMA = 1.4826
MIN_RIDES = 30  # of a vehicle type, for its fares to be scored
INPUTS = ["vehicle_type", "hour_f", "surged_km", "ride_min", "pickup_km", "fare"]


def fare_features(rides: DataFrame) -> DataFrame:
    """Every ride with the model's raw inputs."""
    t = with_event_time(rides)
    return t.select(
        "request_id",
        "vehicle_type",
        F.col("hour").cast("double").alias("hour_f"),
        (measure("distance_km") * measure("surge_multiplier")).alias("surged_km"),
        measure("estimated_ride_time_min").alias("ride_min"),
        measure("pickup_distance_km").alias("pickup_km"),
        measure("fare_euros").alias("fare"),
    )


def feature_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="vehicle_type", outputCol="type_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_idx", "hour_f"], outputCols=["type_vec", "hour_vec"], dropLast=False,
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["surged_km"], outputCol="surged_vec"),
        VectorAssembler(inputCols=["ride_min"], outputCol="ride_vec"),
        Interaction(inputCols=["type_vec", "surged_vec"], outputCol="surged_by_type"),
        Interaction(inputCols=["type_vec", "ride_vec"], outputCol="ride_by_type"),
        VectorAssembler(inputCols=["surged_by_type", "ride_by_type", "type_vec", "hour_vec", "pickup_km"],
                        outputCol="features"),
    ])


def _regression() -> LinearRegression:
    return LinearRegression(featuresCol="features", labelCol="fare", predictionCol="expected_fare",
                            solver="normal", regParam=1e-6)


def _robust_spread(scored: DataFrame) -> DataFrame:
    """Per vehicle type: 1.4826 x the median absolute residual (a tiny table, one row per type)."""
    return scored.groupBy("vehicle_type").agg(
        (F.lit(MAD_TO_SIGMA) * F.percentile_approx(F.abs("residual"), 0.5, 10000)).alias("spread"))


def _with_residual(model, data: DataFrame) -> DataFrame:
    return model.transform(data).withColumn("residual", F.col("fare") - F.col("expected_fare"))


def _fit(feats: DataFrame, trim_at: float) -> PipelineModel | None:
    if feats.isEmpty():
        return None
    features = feature_pipeline().fit(feats)
    data = features.transform(feats)
    first = _regression().fit(data)
    scored = _with_residual(first, data)
    kept = scored.join(_robust_spread(scored), "vehicle_type", "left").where(
        F.abs("residual") <= F.lit(trim_at) * F.greatest("spread", F.lit(0.01))
    ).drop("expected_fare", "residual", "spread")
    final = _regression().fit(kept)
    return PipelineModel(stages=features.stages + [final])


@dataclass(frozen=True)
class FareModel:
    """The fitted pipeline and the robust spread of the fares it was fitted on, per vehicle type.
    Types with too few rides to know a normal fare have no spread."""

    pipeline: PipelineModel
    spread: dict[str, float]


def _fitted(feats: DataFrame, trim_at: float) -> FareModel | None:
    complete = feats.dropna(subset=INPUTS)
    pipeline = _fit(complete, trim_at)
    if pipeline is None:
        return None
    common = complete.groupBy("vehicle_type").count().where(F.col("count") >= MIN_RIDES)
    spread = _robust_spread(_with_residual(pipeline, complete)).join(common, "vehicle_type", "left_semi")
    return FareModel(pipeline, dict(spread.collect()))


def fit_fare_model(rides: DataFrame, trim_at: float = TRIM_AT) -> FareModel | None:
    """Fit on all rides, then refit without the gross outliers of the first fit; None when no
    ride has all the model's inputs."""
    return _fitted(_stored_features(rides), trim_at)


def _stored_features(rides: DataFrame) -> DataFrame:
    """The features as a table in the work folder, so that each pass reads only the columns it
    needs and does not derive them again."""
    path = work_dir(rides.sparkSession, "fare_features")
    feats = fare_features(rides)
    feats.write.parquet(path)
    return rides.sparkSession.read.schema(feats.schema).parquet(path)


def _score(model: FareModel | None, feats: DataFrame, threshold: float) -> DataFrame:
    unknown = F.lit(None).cast("double")
    scorable = F.lit(False) if model is None else F.coalesce(
        F.col("vehicle_type").isin(list(model.spread)), F.lit(False))
    for name in INPUTS:
        scorable = scorable & F.col(name).isNotNull()
    incomplete = feats.where(~scorable)
    unscored = incomplete.select(
        "request_id", "vehicle_type", F.col("fare").alias("fare_euros"), unknown.alias("expected_fare"),
        unknown.alias("residual"), unknown.alias("score"), F.lit(None).cast("boolean").alias("is_anomaly"))
    if model is None:
        return unscored
    # one entry for each vehicle type seen in training
    spreads = feats.sparkSession.createDataFrame(list(model.spread.items()), "vehicle_type string, spread double")
    scored = _with_residual(model.pipeline, feats.where(scorable)).join(spreads, "vehicle_type")
    score = F.col("residual") / F.greatest("spread", F.lit(0.01))
    return scored.select(
        "request_id", "vehicle_type", F.col("fare").alias("fare_euros"), "expected_fare", "residual",
        score.alias("score"), (score > threshold).alias("is_anomaly")).unionByName(unscored)


def score_fares(model: FareModel | None, rides: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every ride: stored and expected fare, residual, robust score and the flag. A ride's score
    does not depend on the rides scored with it. Rides that lack an input, or whose vehicle type
    the model hardly knows, have no score."""
    return _score(model, fare_features(rides), threshold)


def fare_anomaly_model(rides: DataFrame, threshold: float = DEFAULT_THRESHOLD, trim_at: float = TRIM_AT) -> DataFrame:
    """Fit on the rides and score each of them, deriving the features once."""
    feats = _stored_features(rides)
    return _score(_fitted(feats, trim_at), feats, threshold)
