"""Tests for historical late-delivery rates by city and state, using synthetic orders."""

import random

from pyspark.sql import functions as F

from latecast.model.destination_history import destination_features
from latecast.plans.inputs import read_orders
from latecast.plans.training_sql import DESTINATION_FEATURES
from tests.awkward import make_order_item, write_tables
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_query_plan,
    get_shuffle_row_counts,
)


def item(item_id, order_day, shipping_day, label, location=("City", "State", "Land")):
    """Build an order item that was ordered and shipped on the given days of January 2017."""
    dates = {
        "order_date": f"1/{order_day}/2017 0:00",
        "shipping_date": f"1/{shipping_day}/2017 0:00",
    }
    destination = dict(zip(("order_city", "order_state", "order_country"), location))
    return make_order_item(item_id, late_delivery_risk=label, **dates, **destination)


def compute_destination_features(spark, tmp_path, items):
    return destination_features(
        read_orders(spark, write_tables(tmp_path, order_items=items))
    )


def test_outcomes_accumulate_across_partitions_of_skewed_state(spark, tmp_path):
    rng = random.Random(3)
    cities = ["Busy"] * 100 + [None, ""] * 10 + [f"Quiet {i}" for i in range(100)]
    states = [("State", "Land")] * 9 + [
        ("State", "Other"),
        ("", ""),
        (None, "Land"),
        ("State", None),
    ]
    days = [None, *range(1, 10)]
    labels = [0, 1, 1, 2, None]
    items = [
        item(
            item_id,
            rng.choice(days),
            rng.choice(days),
            rng.choice(labels),
            (rng.choice(cities), *rng.choice(states)),
        )
        for item_id in range(1500)
    ]
    assert_matches_sql(
        compute_destination_features(spark, tmp_path, items + items[:300]),
        DESTINATION_FEATURES,
        str(tmp_path),
    )


def test_removes_duplicates_but_keeps_distinct_items_with_shared_or_null_id(
    spark, tmp_path
):
    items = [
        item(1, 1, 3, 1),
        item(1, 2, 3, 1),
        item(None, 1, 2, 0),
        item(None, 3, 3, 0),
        item(2, 4, None, 1),
    ]
    expected = [
        (1, 0, None),
        (1, 0, None),
        (None, 0, None),
        (None, 1, 0.0),
        (2, 4, 0.5),
    ]
    features_df = compute_destination_features(spark, tmp_path, items * 2)
    assert_rows_equal(
        features_df, [(item_id, True, *stats, *stats) for item_id, *stats in expected]
    )


def test_city_and_state_features_share_one_shuffle_without_join(spark, tmp_path):
    features_df = compute_destination_features(
        spark, tmp_path, [item(n, n % 20 + 1, n % 20 + 3, n % 2) for n in range(1000)]
    )
    assert "Join" not in get_query_plan(features_df)
    assert (
        sum(row_count >= 1000 for row_count in get_shuffle_row_counts(features_df)) == 1
    )


def test_skewed_city_timestamp_key_is_spread_across_partitions(spark, tmp_path):
    features_df = compute_destination_features(
        spark, tmp_path, [item(-1, 1, 1, 1), *(item(n, 2, 2, 0) for n in range(1000))]
    )
    assert_rows_equal(
        features_df,
        [
            (-1, True, 0, None, 0, None),
            *((n, True, 1, 1.0, 1, 1.0) for n in range(1000)),
        ],
    )
    partition_ids = (
        features_df.select(F.spark_partition_id().alias("task"), "*").toPandas().task
    )
    assert partition_ids.value_counts().max() < 250
