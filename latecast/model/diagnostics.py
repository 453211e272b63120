"""Diagnostics for training-serving skew: encoding mismatches, missing features and feature drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.functions.numbers import clamp
from latecast.model.features import FEATURES, ModeNumbering, with_features
from latecast.model.risk_model import LATE_THRESHOLD, RiskModel
from latecast.operators.rows import create_literal_df
from latecast.session import materialize

# Features whose missing values are imputed with 0. A missing shipping mode has its own index.
_FILLED_FEATURES = tuple(name for name in FEATURES if name != "mode_index")

_DRIFT_BUCKET_KM = 500
_DRIFT_BUCKET_RANGE = (-1, 40)


def encoding_skew(
    orders: DataFrame, model: RiskModel, numbering: ModeNumbering
) -> DataFrame:
    """Measure how risks and predictions change per shipping mode when scoring with a different mode encoding."""
    serving_scores = model.score(orders).drop("mode_index")
    serving_scores = serving_scores.withColumnsRenamed(
        {"risk": "serving_risk", "prediction": "serving_prediction"}
    )
    paired_scores = RiskModel(model.forest, numbering).score(serving_scores)
    return paired_scores.groupBy("shipping_mode").agg(
        F.count("*").alias("row_count"),
        F.avg("serving_risk").alias("serving_risk"),
        F.avg("risk").alias("fitted_risk"),
        F.expr("count_if(prediction > serving_prediction)").alias("newly_flagged"),
        F.expr("count_if(prediction < serving_prediction)").alias("newly_cleared"),
    )


def missing_feature_impact(orders: DataFrame, model: RiskModel) -> DataFrame:
    """Count each feature's nulls and measure how setting it to 0 changes the scores of orders where it is present."""
    presence_entries = ", ".join(
        f"'{name}', {name} IS NOT NULL" for name in _FILLED_FEATURES
    )
    scored = model.score(
        orders.withColumn("_known", F.expr(f"map({presence_entries})"))
    )
    ablations = scored.select(
        *FEATURES, "risk", F.explode("_known").alias("feature", "known")
    )
    ablations = ablations.withColumns(
        {
            name: F.expr(f"IF(feature = '{name}', 0, {name})")
            for name in _FILLED_FEATURES
        }
    )
    rescored = model.forest.with_risk(ablations, "risk_zeroed")
    is_flipped = f"(risk > {LATE_THRESHOLD}) != (risk_zeroed > {LATE_THRESHOLD})"
    impact = rescored.groupBy("feature").agg(
        F.expr("count_if(NOT known)").alias("missing_rows"),
        F.expr("count_if(known)").alias("known_rows"),
        F.expr(f"count_if(known AND {is_flipped})").alias("flipped_rows"),
        F.expr("avg(IF(known, risk, NULL))").alias("mean_risk"),
        F.expr("avg(IF(known, risk_zeroed, NULL))").alias("mean_risk_zeroed"),
    )
    features = create_literal_df(
        orders.sparkSession, zip(_FILLED_FEATURES), "feature string"
    )
    return features.join(impact, "feature", "left").fillna(
        0, ["missing_rows", "known_rows", "flipped_rows"]
    )


def feature_drift(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return each feature's distribution in the order history and in the live events, with their ``psi``.

    The population stability index is 0 for equal distributions; above about 0.25 the model is scoring
    traffic unlike its training data. Counts are smoothed by adding 0.5, so that no bucket is empty.
    """
    bucketed = _bucketize_features(orders, live=False).union(
        _bucketize_features(events, live=True)
    )
    counts = materialize(
        bucketed.groupBy("feature", "bucket").agg(
            F.expr("count_if(NOT live)").alias("history_count"),
            F.expr("count_if(live)").alias("live_count"),
        )
    )
    # Both broadcast tables are small: one row per feature.
    totals = counts.groupBy("feature").agg(
        F.expr("sum(history_count + 0.5D)").alias("history_total"),
        F.expr("sum(live_count + 0.5D)").alias("live_total"),
    )
    history_share = F.expr("(history_count + 0.5D) / history_total")
    live_share = F.expr("(live_count + 0.5D) / live_total")
    psi = counts.join(F.broadcast(totals), "feature").groupBy("feature")
    psi = psi.agg(
        F.sum((live_share - history_share) * F.ln(live_share / history_share)).alias(
            "psi"
        )
    )
    return counts.join(F.broadcast(psi), "feature")


def _bucketize_features(df: DataFrame, live: bool) -> DataFrame:
    distance_bucket = F.floor(
        clamp(F.col("distance") / _DRIFT_BUCKET_KM, *_DRIFT_BUCKET_RANGE)
    ).cast("int")
    buckets = with_features(df).withColumns(
        {"distance": distance_bucket, "live": F.lit(live)}
    )
    return buckets.unpivot("live", list(FEATURES), "feature", "bucket")
