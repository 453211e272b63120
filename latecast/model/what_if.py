"""Validation and scoring of what-if order requests from planners."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latecast.functions.numbers import is_finite
from latecast.functions.shipping import SHIPPING_MODES, is_known_mode
from latecast.model.explanations import with_contributions
from latecast.model.risk_model import RiskModel

# Inclusive bounds for the numeric request fields, in validation order.
REQUEST_BOUNDS = {
    "days_scheduled": (0, 60),
    "category_id": (1, 100),
    "quantity": (1, 1000),
    "distance_km": (0, math.inf),
}


def find_rule_violations(requests_df: DataFrame) -> DataFrame:
    """Return one row for each request field that fails validation."""
    violations = _build_violation_exprs()
    checked_df = requests_df.withColumns(violations)
    return checked_df.unpivot(
        "request_id", list(violations), "field_name", "violation"
    ).dropna()


def score_requests(requests_df: DataFrame, model: RiskModel) -> DataFrame:
    """Return a verdict and confidence for each valid request, and the first invalid field for each rejected one."""
    first_invalid_field = F.coalesce(
        *(
            F.when(violation.isNotNull(), name)
            for name, violation in _build_violation_exprs().items()
        )
    )
    scored_df = _score(
        requests_df.withColumn("reject_reason", first_invalid_field), model
    )
    output_exprs = {
        "verdict": _verdict_expr(),
        "confidence_pct": F.expr("round(100 * IF(prediction = 1, risk, 1 - risk), 1)"),
        "risk": F.round("risk", 4),
        "risk_pct": F.expr("int(floor(100 * risk))"),
    }
    is_valid = F.col("reject_reason").isNull()
    return scored_df.select(
        "request_id",
        "reject_reason",
        *(F.when(is_valid, expr).alias(name) for name, expr in output_exprs.items())
    )


def compare_modes(requests_df: DataFrame, model: RiskModel) -> DataFrame:
    """Score each valid request under every shipping mode, alongside the risk for its requested mode."""
    baseline_df = _score(filter_valid_requests(requests_df), model)
    alternatives_df = (
        baseline_df.withColumnsRenamed(
            {"shipping_mode": "requested_mode", "risk": "requested_risk"}
        )
        .drop("mode_index")
        .withColumn("shipping_mode", F.explode(F.lit(list(SHIPPING_MODES))))
    )
    return model.score(alternatives_df).select(
        "request_id",
        "shipping_mode",
        "risk",
        _verdict_expr().alias("verdict"),
        F.expr("shipping_mode = requested_mode").alias("is_requested"),
        "requested_risk",
    )


def explain_requests(requests_df: DataFrame, model: RiskModel) -> DataFrame:
    """Return each feature's contribution to the risk of each valid request, relative to the base risk."""
    contributions_df = with_contributions(
        _score(filter_valid_requests(requests_df), model), model.forest
    )
    return contributions_df.select(
        "request_id", "feature", "contribution", "base_risk", "risk"
    )


def filter_valid_requests(requests_df: DataFrame) -> DataFrame:
    """Return the requests that pass all validation rules."""
    return requests_df.where(F.coalesce(*_build_violation_exprs().values()).isNull())


def _build_violation_exprs() -> dict[str, Column]:
    """Map each field, in validation order, to an expression giving its violation type, or null if it is valid."""
    violations = {}
    for name, (lower_bound, upper_bound) in REQUEST_BOUNDS.items():
        value = F.col(name).cast("double")
        violations[name] = (
            F.when(value.isNull(), "missing")
            .when(~is_finite(value), "not_finite")
            .when(value < lower_bound, "too_low")
            .when(value > upper_bound, "too_high")
        )
    mode = F.col("shipping_mode")
    violations["shipping_mode"] = F.when(mode.isNull(), "missing").when(
        ~is_known_mode(mode), "unknown"
    )
    return violations


def _score(requests_df: DataFrame, model: RiskModel) -> DataFrame:
    return model.score(requests_df.withColumnRenamed("distance_km", "distance"))


def _verdict_expr() -> Column:
    return F.expr("IF(prediction = 1, 'late', 'on_time')")
