"""Binary classification metrics for scored orders.

Every function takes rows with ``label``, ``risk`` and ``prediction``, and ignores those without a 0/1 label.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latecast.functions.numbers import total
from latecast.functions.shipping import is_labelled
from latecast.operators.ordering import add_preceding_aggregates
from latecast.session import materialize

# Risks are ranked at this precision, so that floating-point noise can't break a tie.
RISK_DECIMALS = 9

# A band holds at most 100,000 distinct risks.
_RISK_BANDS = 10_000

_CONFUSION_CONDITIONS = {
    "true_positives": "prediction = 1 AND label = 1",
    "false_positives": "prediction = 1 AND label = 0",
    "true_negatives": "prediction = 0 AND label = 0",
    "false_negatives": "prediction = 0 AND label = 1",
}


def classification_metrics(scored: DataFrame) -> DataFrame:
    """Compute the confusion matrix, accuracy, and support-weighted precision, recall and F1."""
    return (
        _filter_labelled(scored)
        .agg(*_confusion_counts())
        .select("*", *_metric_columns())
    )


def model_quality(
    scored: DataFrame, group_by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute the label counts, `classification_metrics` and exact ``auc`` for each group.

    The area under the ROC curve is the fraction of (late, on-time) pairs that are ranked correctly, with ties
    counting half. It is computed from running counts, first over the distinct risks within each narrow band and then
    over the bands, which avoids a pairwise join and keeps window sizes bounded. ``weight`` optionally names a
    column holding the number of orders each row represents.
    """
    risk_stats = _aggregate_by_risk(scored, group_by, weight).withColumns(
        {
            "band": F.floor(F.col("risk") * _RISK_BANDS),
            "ranked_right": F.expr("late_count * (on_time_count / 2)"),
        }
    )
    band_stats = _merge_rank_stats(risk_stats, [*group_by, "band"], "risk")
    group_stats = _merge_rank_stats(band_stats, group_by, "band").selectExpr(
        "* EXCEPT (ranked_right)",
        "late_count + on_time_count AS row_count",
        "try_divide(ranked_right, double(late_count) * on_time_count) AS auc",
    )
    return group_stats.select("*", *_metric_columns())


def compare_models(scores: Mapping[str, DataFrame]) -> DataFrame:
    """Compute `model_quality` for each ``model`` scored on the same orders, and flag the highest AUC as ``is_best``."""
    model_scores = (
        df.select(F.lit(name).alias("model"), "label", "risk", "prediction")
        for name, df in scores.items()
    )
    metrics = model_quality(reduce(DataFrame.union, model_scores), ["model"])
    return metrics.withColumn(
        "is_best", F.col("auc") == F.max("auc").over(Window.partitionBy())
    )


def roc_curve(scored: DataFrame, steps: int = 1000) -> DataFrame:
    """Return the origin and at most ``steps`` more exact points of the ROC curve, with the area under them.

    The points are evenly spaced along the curve, which keeps the area within ``2 / steps`` of the exact
    AUC. The result is empty unless both classes are present.
    """
    risk_counts = materialize(
        _aggregate_by_risk(scored).select("risk", "late_count", "on_time_count")
    )
    late_total, on_time_total = risk_counts.agg(
        total("late_count"), total("on_time_count")
    ).first()
    aggregates = {
        "late_above": (F.sum, "late_count"),
        "on_time_above": (F.sum, "on_time_count"),
    }
    curve_position = F.expr(
        f"(try_divide(late_above, {late_total}) + try_divide(on_time_above, {on_time_total})) / 2"
    )
    points = (
        add_preceding_aggregates(risk_counts, [F.desc("risk")], aggregates)
        .fillna(0)
        .groupBy(F.floor(curve_position * steps).alias("step"))
        .agg(
            F.min("risk").alias("threshold"),
            F.expr(f"try_divide(max(late_above + late_count), {late_total})").alias(
                "y"
            ),
            F.expr(
                f"try_divide(max(on_time_above + on_time_count), {on_time_total})"
            ).alias("x"),
        )
    )
    origin = scored.sparkSession.range(1, numPartitions=1).selectExpr(
        "-1", "NULL", "0D", "0D"
    )
    window = Window.orderBy("step")
    trapezoid_area = (
        (F.col("x") - F.lag("x").over(window))
        * (F.col("y") + F.lag("y").over(window))
        / 2
    )
    return (
        points.union(origin)
        .where(F.lit(late_total > 0 and on_time_total > 0))
        .withColumn("strip", trapezoid_area)
        .select(
            (F.row_number().over(window) - 1).alias("point_no"),
            "threshold",
            F.col("y").alias("true_positive_rate"),
            F.col("x").alias("false_positive_rate"),
            F.sum("strip").over(Window.partitionBy()).alias("auc"),
        )
    )


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """Count the rows and late rows whose risk exceeds each whole-percent threshold, with precision and recall."""
    # risk * 100 can round to the wrong side of an integer, so compare the risk with the nearest threshold directly.
    highest_exceeded = F.expr(
        "int(rint(risk * 100) - IF(risk > rint(risk * 100) / 100, 0, 1))"
    )
    bucketed = _filter_labelled(scored).select(
        highest_exceeded.alias("threshold_pct"), "label"
    )
    thresholds = scored.sparkSession.range(101, numPartitions=1).selectExpr(
        "int(id) AS threshold_pct"
    )
    descending_window = Window.orderBy(F.desc("threshold_pct"))
    predicted_positives = F.sum("rows").over(descending_window)
    true_positives = F.sum("late").over(descending_window)
    actual_positives = F.sum("late").over(Window.partitionBy())
    return (
        bucketed.unionByName(thresholds, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(F.count("label").alias("rows"), total("label").alias("late"))
        .select(
            "threshold_pct",
            predicted_positives.alias("flagged_count"),
            true_positives.alias("caught_count"),
            (actual_positives - true_positives).alias("missed_count"),
            F.try_divide(true_positives, predicted_positives).alias("late_precision"),
            F.try_divide(true_positives, actual_positives).alias("late_recall"),
        )
        .where("threshold_pct >= 0")
    )


def calibration(scored: DataFrame, num_bands: int = 10) -> DataFrame:
    """Compute the mean predicted risk, observed late rate and Brier score for each risk band."""
    band = F.expr(f"int(least(floor(risk * {num_bands}), {num_bands - 1}))")
    return (
        _filter_labelled(scored)
        .groupBy(band.alias("risk_band"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg("risk").alias("mean_risk"),
            F.avg("label").alias("late_rate"),
            F.expr("avg(pow(risk - label, 2))").alias("brier_score"),
        )
    )


def _filter_labelled(scored: DataFrame) -> DataFrame:
    return scored.where(is_labelled("label"))


def _confusion_counts(weight: str = "1") -> list[Column]:
    return [
        F.expr(f"coalesce(sum(IF({condition}, {weight}, 0)), 0) AS {name}")
        for name, condition in _CONFUSION_CONDITIONS.items()
    ]


def _aggregate_by_risk(
    scored: DataFrame, group_by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    grouped = _filter_labelled(scored).groupBy(
        *group_by, F.round("risk", RISK_DECIMALS).alias("risk")
    )
    return grouped.agg(*_confusion_counts(weight)).selectExpr(
        "*",
        "true_positives + false_negatives AS late_count",
        "true_negatives + false_positives AS on_time_count",
    )


def _merge_rank_stats(
    partial_stats: DataFrame, group_by: Sequence[str], order_by: str
) -> DataFrame:
    """Merge each group's partial aggregates. Late rows in each also outrank the on-time rows of all preceding ones."""
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_stats.withColumn(
            "on_time_below", F.sum("on_time_count").over(preceding_window)
        )
        .groupBy(*group_by)
        .agg(
            *(
                total(name).alias(name)
                for name in ("late_count", "on_time_count", *_CONFUSION_CONDITIONS)
            ),
            F.expr(
                "sum(ranked_right + double(late_count) * zeroifnull(on_time_below))"
            ).alias("ranked_right"),
        )
    )


def _metric_columns() -> list[Column]:
    """Build the accuracy and support-weighted metric columns from the four confusion counts."""
    tp, fp, tn, fn = map(F.col, _CONFUSION_CONDITIONS)
    late, on_time = tp + fn, tn + fp
    late_metrics = _per_class_metrics(tp, fp, fn)
    on_time_metrics = _per_class_metrics(tn, fn, fp)
    weighted_metrics = (
        F.try_divide(
            late * late_metrics[name] + on_time * on_time_metrics[name], late + on_time
        ).alias(f"weighted_{name}")
        for name in late_metrics
    )
    return [F.try_divide(tp + tn, late + on_time).alias("accuracy"), *weighted_metrics]


def _per_class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Return precision, recall and F1 for one class. A metric is 0 when its denominator is 0."""
    denominators = {"precision": tp + fp, "recall": tp + fn, "f1": tp + (fp + fn) / 2}
    return {
        name: F.zeroifnull(F.try_divide(tp, denominator))
        for name, denominator in denominators.items()
    }
