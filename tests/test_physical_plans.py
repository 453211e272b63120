"""Test the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from latecast.operators.joins import LookupTable
from latecast.plans import geocoding, ingest, lateness, profiling, scoring
from tests.compare import get_query_plan


@pytest.mark.parametrize(
    "query",
    [
        geocoding.shipping_distance,
        ingest.order_csv_rejects,
        ingest.order_events_parse,
        scoring.score_requests,
        scoring.request_mode_comparison,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, awkward_dir, query):
    assert not re.search(
        r"\bExchange|Python|Cartesian|NestedLoop",
        get_query_plan(query(spark, awkward_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [scoring.threshold_sweep, scoring.risk_calibration, lateness.late_rate_by_mode],
)
def test_distance_expression_appears_once_in_plan(spark, awkward_dir, query):
    assert get_query_plan(query(spark, awkward_dir)).count("ASIN(") == 1


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, awkward_dir):
    plan = get_query_plan(lateness.riskiest_destinations(spark, awkward_dir))
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 5
    assert "In(late_delivery_risk, [0,1])" in plan


def test_ranking_applies_partial_window_limit_before_shuffle(spark, awkward_dir):
    assert "row_number(), 10, Partial" in get_query_plan(
        lateness.riskiest_destinations(spark, awkward_dir)
    )


def test_preview_pushes_down_id_upper_bound(spark, awkward_dir):
    assert "LessThanOrEqual(order_item_id" in get_query_plan(
        profiling.order_preview(spark, awkward_dir)
    )


def test_lookup_table_is_broadcast_only_within_size_limit(spark):
    df = spark.range(100).selectExpr("id", "repeat('x', 1000) AS text")
    assert "Broadcast" in get_query_plan(
        LookupTable(df, "id", broadcast_limit=200_000).attach_to(spark.range(9))
    )
    assert "Broadcast" not in get_query_plan(
        LookupTable(df, "id", broadcast_limit=50_000).attach_to(spark.range(9))
    )
