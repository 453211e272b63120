"""Test the general-purpose operators on generic tables and skewed keys."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from latecast.operators.cleaning import prune_columns
from latecast.operators.correlation import correlation_matrix
from latecast.operators.distributions import compute_density_curve
from latecast.operators.joins import LookupTable, find_frequent_values, positional_join
from latecast.operators.lateness import late_rate_by_distance, late_rate_by_mode
from latecast.operators.order_records import (
    get_accepted_records,
    parse_exports,
    parse_order_lines,
)
from latecast.operators.ordering import (
    add_row_numbers,
    preview_rows,
    add_preceding_aggregates,
)
from latecast.operators.profiling import find_identical_column_pairs, profile_columns
from latecast.operators.rows import create_literal_df, parse_json_object
from latecast.operators.statistics import compute_kpi_history
from latecast.plans.inputs import load_gazetteer, read_orders, read_table
from latecast.plans.lateness_sql import LATE_RATE_BY_DISTANCE, LATE_RATE_BY_MODE
from latecast.plans.monitoring_sql import KPI_HISTORY
from latecast.schemas import ORDER_FIELDS
from tests.awkward import csv_line, make_order_item
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_query_plan,
    collect_rows,
)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing, which would hide bugs at partition boundaries."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed_rows(spark):
    """Return a DataFrame in which a third of the rows share a hot key and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    return spark.range(12_000, numPartitions=16).selectExpr("id", key_expr)


def test_salted_join_matches_broadcast_join_and_splits_hot_keys(
    spark, skewed_rows, many_partitions
):
    lookup_df = spark.range(6000).selectExpr(
        "IF(id = 0, 'hot', string(id)) AS key", "id + 1 AS value"
    )
    salted_df = LookupTable(lookup_df, "key", broadcast_limit=0).attach_to(skewed_rows)

    assert_rows_equal(
        salted_df, collect_rows(LookupTable(lookup_df, "key").attach_to(skewed_rows))
    )
    partition_counts_df = (
        salted_df.withColumn("task", F.spark_partition_id())
        .groupBy("key", "task")
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] <= 4000 / 2
    assert "Sort" not in get_query_plan(salted_df)


def test_large_lookup_preaggregates_hot_key_before_join(spark, skewed_rows):
    lookup = LookupTable(
        create_literal_df(spark, [("hot", 7)], "key string, value int"),
        "key",
        broadcast_limit=0,
    )
    sums_df = lookup.attach_to_sums(
        skewed_rows.select("key", F.lit(1).alias("copies")), ["copies"]
    )
    assert_rows_equal(
        sums_df.where("value IS NOT NULL"),
        [("hot", skewed_rows.where("key = 'hot'").count(), 7)],
    )
    assert sums_df.agg(F.sum("copies")).first()[0] == skewed_rows.count()


@pytest.mark.parametrize(
    "report, sql",
    [
        (late_rate_by_mode, LATE_RATE_BY_MODE),
        (late_rate_by_distance, LATE_RATE_BY_DISTANCE),
    ],
    ids=["mode", "distance"],
)
def test_late_rates_match_sql_when_gazetteer_exceeds_broadcast_limit(
    spark, data_dir, report, sql
):
    gazetteer = LookupTable(
        load_gazetteer(spark, data_dir).table, "location_str", broadcast_limit=0
    )
    rates_df = report(read_orders(spark, data_dir), gazetteer)
    assert "Sort" not in get_query_plan(rates_df) and "_salt" not in get_query_plan(
        rates_df
    )
    assert_matches_sql(rates_df, sql, data_dir)


def test_find_frequent_values_includes_hot_key_and_is_bounded(skewed_rows):
    values = find_frequent_values(skewed_rows, "key", 0.01)
    assert "hot" in values and None not in values and len(values) <= 100


def test_row_numbers_are_consecutive_with_many_ties(skewed_rows, many_partitions):
    numbered_rows = sorted(
        collect_rows(
            add_row_numbers(skewed_rows.dropna(), ["key"]).select("row_no", "key")
        )
    )
    assert numbered_rows == list(
        enumerate(sorted(key for _, key in collect_rows(skewed_rows.dropna())), start=1)
    )


def test_positional_join_is_independent_of_partitioning(spark, many_partitions):
    left_df = spark.range(1000, numPartitions=4).toDF("a")
    right_df = spark.range(900).repartition(3).selectExpr("-id AS b")
    joined_df = positional_join(left_df, right_df, ["a"], [F.desc("b")])
    assert_rows_equal(joined_df, [(n + 1, n, -n) for n in range(900)])


def test_running_sums_span_range_partitions(spark, many_partitions):
    rng = random.Random(1)
    groups = {
        name: [rng.randrange(9) for _ in range(size)]
        for name, size in (("big", 900), (None, 90), ("one", 1))
    }
    expected = [
        (name, position, value, preceding_sum)
        for name, values in groups.items()
        for position, (value, preceding_sum) in enumerate(
            zip(values, [None, *accumulate(values)])
        )
    ]
    df = create_literal_df(
        spark, [row[:3] for row in expected], "name string, position int, value bigint"
    )
    assert_rows_equal(
        add_preceding_aggregates(
            df, ["position"], {"before": (F.sum, "value")}, ["name"]
        ),
        expected,
    )


def test_kpi_history_is_correct_across_block_boundaries(
    spark, awkward_dir, many_partitions
):
    history_df = compute_kpi_history(
        read_table(spark, awkward_dir, "stats_log"), block_rows=101
    )
    assert_matches_sql(history_df, KPI_HISTORY, awkward_dir)


def test_preview_sorts_nulls_first_and_truncates_ties_at_limit(skewed_rows):
    preview_df = preview_rows(skewed_rows.where("id < 12"), "key", 9).select(
        "row_no", "key"
    )
    assert_rows_equal(
        preview_df, enumerate([None] * 4 + ["1", "10", "4", "7", "hot"], start=1)
    )


def test_columns_differing_only_in_last_row_are_not_identical(spark):
    df = spark.range(5000).selectExpr(
        "id", "string(id) AS `as text`", "IF(id = 4999, 0, id) AS `almost (id)`"
    )
    assert_rows_equal(find_identical_column_pairs(df), [("id", "as text")])


def test_profile_columns_handles_special_characters_in_column_names(spark):
    df = spark.range(3).selectExpr("id AS `Days (real)`", "string(id) AS `a.b`")
    expected = [
        ("Days (real)", 1, 0, 3, 1.0, 1.0, 0.0, 2.0, None, None),
        ("a.b", 2, 0, 3, None, None, None, None, "0", "2"),
    ]
    assert_rows_equal(profile_columns(df), expected)


def test_large_values_do_not_overflow_stddev_or_correlation(spark):
    rows = [(0.0, 0.0, 1.0), (1.0, 0.0, 2.0), (2.0, 0.0, 3.0), (4e160, -4e300, None)]
    df = create_literal_df(spark, rows, "x double, y double, z double")
    assert_rows_equal(
        profile_columns(df).select("mean", "stddev"),
        [(1e160, 2e160), (-1e300, 2e300), (2.0, 1.0)],
    )
    correlations_df = correlation_matrix(df, df.columns).where("column_a < column_b")
    assert_rows_equal(
        correlations_df, [("x", "y", 4, -1.0), ("x", "z", 3, 1.0), ("y", "z", 3, None)]
    )
    assert_rows_equal(
        compute_density_curve(df, ["x"]).select("density"), [(0.0,)] * 200
    )


def test_prune_columns_ignores_unknown_columns(skewed_rows):
    assert prune_columns(
        prune_columns(skewed_rows, ["id", "other"]), ["id"]
    ).columns == ["key"]


def test_csv_parsing_preserves_special_characters(spark):
    texts = [
        "a\rb",
        "\0",
        chr(0xFFFF),
        f'"{chr(0xFFFF)},',
        chr(0xFEFF),
        "\t",
        "#",
        "\\",
        '\\"',
        "null",
        "x" * 99_999,
    ]
    records = [
        make_order_item(item_id, customer_street=text, shipping_mode=text)
        for item_id, text in enumerate(texts)
    ]
    df = create_literal_df(
        spark, [(csv_line(record),) for record in records], "line_text string"
    )
    assert_rows_equal(
        get_accepted_records(parse_order_lines(df)),
        [tuple(record.values()) for record in records],
    )


def test_csv_header_requires_each_field_exactly_once_in_any_order(spark):
    record = make_order_item(7, days_real=6, days_scheduled=2, order_city='A, "B"')
    titles = [field.title for field in ORDER_FIELDS]
    line = csv_line(record)
    reversed_line = csv_line(dict(reversed(record.items())))
    valid_files = {
        "titles": (titles, line),
        "names": (list(record), line),
        "backwards": (titles[::-1], reversed_line),
    }
    invalid_headers = {
        "short": titles[1:],
        "long": [*titles, "Extra"],
        "twice": [titles[1], *titles[1:]],
        "none": [],
    }
    files = valid_files | {
        path: (header, line) for path, header in invalid_headers.items()
    }
    rows = [
        (path, line_id, text)
        for path, (header, data_line) in files.items()
        for line_id, text in enumerate(["", ",".join(header), data_line])
    ]
    parsed_df = parse_exports(
        create_literal_df(
            spark, rows, "file_path string, line_id long, line_text string"
        )
    )
    assert_rows_equal(
        get_accepted_records(parsed_df, "file_path"),
        [(*record.values(), path) for path in valid_files],
    )
    rejected_df = parsed_df.where("reason IS NOT NULL").select(
        "file_path", "line_id", "line_text", "reason"
    )
    assert_rows_equal(
        rejected_df,
        [(*row, "bad_header") for row in rows if row[0] in invalid_headers and row[2]],
    )


def test_parse_json_object_rejects_spoofed_end_sentinel(spark):
    # The second input is crafted to mimic the end-of-text sentinel.
    df = create_literal_df(
        spark, [('{"a":1}',), ('{"a":2},{"_end_of_text":true}] junk',)], "text string"
    )
    assert_rows_equal(
        parse_json_object(df, "parsed", "text", "a int").select("parsed.a"),
        [(1,), (None,)],
    )
