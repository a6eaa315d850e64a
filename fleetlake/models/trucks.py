"""Vehicle models: breakdown risk and fuel economy.

Trucks whose ID is divisible by five form the holdout set. They are scored but excluded from
training, so their scores show how well a model generalises to unseen trucks.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.events import event_counts, is_idle
from fleetlake.models.linear import predict, fit_linear_model
from fleetlake.models.store import ModelStore
from fleetlake.operators.selection import distinct_non_null
from fleetlake.plans.vehicles import truck_records
from fleetlake.sources.scratch import materialize
from fleetlake.sources.tables import load_table, load_tables

BREAKDOWN_MODEL = "breakdown_risk"

# Ratios based on few events are noisy, so this pseudocount is added to each denominator.
_SMOOTHING_EVENTS = 20

# Round scores to hide floating-point differences caused by nondeterministic summation order.
_SCORE_DECIMALS = 6

_MIN_MPG = 1.0


def _is_holdout() -> Column:
    return (F.col("truck_id") % 5 == 0).alias("held_out")


def _prepare_truck_records(trucks: DataFrame) -> DataFrame:
    records = truck_records(trucks).withColumn(
        "mpg", F.when(F.col("mpg") > 0, F.col("mpg"))
    )
    return records.select("*", _is_holdout())


def build_wear_features(trucks: DataFrame, events: DataFrame) -> DataFrame:
    """Combine each truck's register attributes with its smoothed violation and idle rates."""
    smoothed_count = F.col("event_count") + _SMOOTHING_EVENTS
    usage = (
        distinct_non_null(events, "truck_id")
        .groupBy("truck_id")
        .agg(*event_counts(), F.count_if(is_idle()).alias("idle_count"))
        .select(
            "truck_id",
            (F.col("violation_count") / smoothed_count).alias("violation_share"),
            (F.col("idle_count") / smoothed_count).alias("idle_share"),
            (F.col("event_count") / smoothed_count).alias("evidence"),
        )
    )
    return _prepare_truck_records(trucks).join(usage, "truck_id", "left")


def fit_breakdown_model(features: DataFrame, breakdowns: DataFrame) -> PipelineModel:
    """Fit a logistic regression of `broke_down` on the wear features, excluding holdout trucks."""
    train_df = features.where(~F.col("held_out")).join(breakdowns, "truck_id")
    numeric_cols = [
        "odometer",
        "mpg",
        "model_year",
        "violation_share",
        "idle_share",
        "evidence",
    ]
    return fit_linear_model(
        train_df, "broke_down", numeric_cols, ["product", "model"], "binomial", 20.0
    )


def load_breakdown_model(spark: SparkSession) -> PipelineModel:
    """Load the latest model saved by `breakdown_risk_model` in this or an earlier application."""
    return PipelineModel.load(ModelStore(spark, BREAKDOWN_MODEL).newest())


def score_breakdown_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predict each truck's breakdown probability, or 0.5 if there was no training data."""
    risk = F.round(F.coalesce("prediction", F.lit(0.5)), _SCORE_DECIMALS)
    return predict(model, features).select("truck_id", "held_out", risk.alias("risk"))


def predict_mpg(trucks: DataFrame) -> DataFrame:
    """Return each truck's recorded mpg and a prediction from its mileage, fuel, model and year."""
    records = materialize(_prepare_truck_records(trucks), "register")
    train_df = records.where(~F.col("held_out") & F.isnotnull("mpg"))
    model = fit_linear_model(
        train_df,
        "mpg",
        ["odometer", "model_year"],
        ["product", "model"],
        "gaussian",
        1.0,
    )
    predicted_mpg = F.round(F.greatest("prediction", F.lit(_MIN_MPG)), _SCORE_DECIMALS)
    return predict(model, records).select(
        "truck_id", "mpg", "held_out", predicted_mpg.alias("predicted_mpg")
    )


def breakdown_risk_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save the breakdown risk model, then score every truck.

    The model is saved to `model_path` if given. Otherwise it is saved to the `ModelStore`, from
    which `load_breakdown_model` loads it.
    """
    trucks, events, breakdowns = load_tables(
        spark, data_dir, "trucks", "truck_events", "truck_breakdowns"
    )
    features = materialize(build_wear_features(trucks, events), "features")
    model = fit_breakdown_model(features, breakdowns)
    if model_path:
        model.save(model_path)
    else:
        ModelStore(spark, BREAKDOWN_MODEL).save(model.save)
    return score_breakdown_risk(model, features)


def fuel_economy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict mpg to impute missing values and find trucks that use more fuel than their peers."""
    return predict_mpg(load_table(spark, data_dir, "trucks"))
