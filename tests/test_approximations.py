"""Check that approximate query results are within tolerance of the exact values."""

import math

import numpy as np
import pandas as pd
import pytest

from latecast.plans import ingest, profiling, scoring, training
from latecast.plans.inputs_sql import GEOCODED_ORDERS, ORDER_TIME, SCORED_ORDERS
from latecast.schemas import DISTRIBUTION_COLUMNS, ORDER_ITEMS
from tests import brute_force
from tests.compare import assert_matches_sql, collect_rows, run_sql, to_pandas


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    estimates = collect_rows(profiling.column_cardinality_approx(spark, data_dir))
    count_exprs = ", ".join(
        f"[count({name}), count(DISTINCT {name})]" for name in ORDER_ITEMS.names
    )
    exact_counts = dict(
        zip(
            ORDER_ITEMS.names,
            collect_rows(run_sql(f"SELECT {count_exprs} FROM order_items", data_dir))[
                0
            ],
        )
    )

    assert [name for name, *_ in estimates] == ORDER_ITEMS.names
    for name, value_count, estimate, is_constant in estimates:
        non_null_count, distinct_count = exact_counts[name]
        assert (value_count, is_constant) == (non_null_count, distinct_count <= 1)
        assert estimate <= non_null_count and abs(estimate - distinct_count) <= (
            0 if is_constant else 0.05 * distinct_count + 2
        )


def test_outlier_counts_are_exact_given_approximate_quartiles(spark, data_dir):
    report = to_pandas(profiling.iqr_outlier_counts(spark, data_dir)).set_index(
        "column_name"
    )
    orders = to_pandas(run_sql("FROM order_items", data_dir))
    assert len(report) == len(DISTRIBUTION_COLUMNS)
    for name in DISTRIBUTION_COLUMNS:
        row = report.loc[name]
        values = orders[name][np.isfinite(orders[name])]
        assert row.value_count == len(values)
        assert (
            row.outlier_count
            == ((values < row.lower_fence) | (values > row.upper_fence)).sum()
        )
        if len(values):
            assert brute_force.is_within_rank_error(
                row.q1, values, 0.25
            ) and brute_force.is_within_rank_error(row.q3, values, 0.75)
            margin = 1.5 * (row.q3 - row.q1)
            assert (row.lower_fence, row.upper_fence) == (
                row.q1 - margin,
                row.q3 + margin,
            )


def test_roc_curve_has_exact_points_and_auc_within_tolerance(spark, data_dir):
    curve = to_pandas(scoring.roc_curve_approx(spark, data_dir)).sort_values("point_no")
    sql = f"SELECT label, round(risk, 9) AS risk FROM ({SCORED_ORDERS}) WHERE label IN (0, 1)"
    scores = to_pandas(run_sql(sql, data_dir))
    if scores.empty:
        assert curve.empty
        return
    fpr = curve.false_positive_rate.to_numpy()
    tpr = curve.true_positive_rate.to_numpy()
    assert list(curve.point_no) == list(range(len(curve))) and len(curve) <= 1001
    assert (fpr[0], tpr[0], fpr[-1], tpr[-1]) == (0, 0, 1, 1) and (
        np.diff(curve.threshold[1:]) < 0
    ).all()
    for label, rates in ((0, fpr), (1, tpr)):
        risks = scores.risk[scores.label == label]
        assert rates[1:] == pytest.approx(
            [(risks >= threshold).mean() for threshold in curve.threshold[1:]]
        )
    assert list(curve.auc.unique()) == [
        pytest.approx(np.sum(np.diff(fpr) * (tpr[1:] + tpr[:-1]) / 2))
    ]
    assert curve.auc.iloc[0] == pytest.approx(
        brute_force.auc(scores.label, scores.risk), abs=0.002
    )


def test_split_holds_out_about_twenty_percent_of_each_group(spark, sample_dir):
    splits = to_pandas(training.train_test_split(spark, sample_dir))
    sql = "SELECT order_item_id, shipping_mode, late_delivery_risk, count(*) AS copies FROM order_items GROUP BY ALL"
    items = to_pandas(run_sql(sql, sample_dir)).merge(
        splits, how="outer", validate="1:1"
    )
    assert (items.copies == items.row_count).all()
    for group_key in (
        "shipping_mode",
        "late_delivery_risk",
        items.order_item_id > items.order_item_id.median(),
    ):
        for _, group in items.groupby(group_key, dropna=False):
            assert abs(
                (group.split == "test").sum() - 0.2 * len(group)
            ) <= 1 + 2 * math.sqrt(len(group))


def test_orders_round_trip_through_event_lines(spark, data_dir):
    expected_sql = f"""
        SELECT order_item_id, {ORDER_TIME} AS event_time, days_scheduled, category_id, quantity, shipping_mode,
               distance, market, CASE WHEN isfinite(sales) THEN sales END AS sales
        FROM ({GEOCODED_ORDERS})
    """
    assert_matches_sql(
        ingest.order_events_encode(spark, data_dir).drop("line_text"),
        expected_sql,
        data_dir,
    )
