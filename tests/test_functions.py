"""Test column expressions against Python's parsers and arithmetic. Malformed inputs are synthetic."""

import csv
import io
import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from latecast.functions.geo import EARTH_RADIUS_KM, haversine_km, location_key
from latecast.functions.shipping import serving_mode_index
from latecast.functions.text import csv_fields
from latecast.functions.times import (
    HOUR,
    parse_event_time,
    parse_order_date,
    period_start,
    utc_time_of_day,
    utc_date,
)
from latecast.operators.rows import create_literal_df, parse_json_object
from tests.awkward import INF, NAN
from tests.compare import collect_rows

fast_hypothesis_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)
coordinate_strategy = st.tuples(st.floats(-90, 90), st.floats(-180, 180))


def evaluate(spark, column_fn, schema, rows):
    df = create_literal_df(spark, rows, schema)
    return [
        value
        for (value,) in collect_rows(df.select(column_fn(*map(F.col, df.columns))))
    ]


def compute_distances(spark, coordinate_pairs):
    return evaluate(
        spark, haversine_km, "a double, b double, c double, d double", coordinate_pairs
    )


def to_unit_vector(lat, lon):
    lat, lon = math.radians(lat), math.radians(lon)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


@fast_hypothesis_settings
@given(
    st.lists(
        st.tuples(coordinate_strategy, coordinate_strategy), min_size=1, max_size=40
    )
)
def test_haversine_matches_chord_formula_and_is_symmetric(spark, coordinate_pairs):
    chords = [
        math.dist(to_unit_vector(*start), to_unit_vector(*end))
        for start, end in coordinate_pairs
    ]
    expected = [2 * EARTH_RADIUS_KM * math.asin(min(chord / 2, 1)) for chord in chords]
    distances = compute_distances(
        spark, [start + end for start, end in coordinate_pairs]
    )
    assert distances == pytest.approx(expected, abs=1e-3)
    assert distances == compute_distances(
        spark, [end + start for start, end in coordinate_pairs]
    )


def test_haversine_handles_identical_antipodal_and_invalid_points(spark):
    pairs = [
        (12.3, 45.6, 12.3, 45.6),
        (10, 20, -10, -160),
        (None, 0, 0, 0),
        (0, NAN, 0, 0),
        (INF, 0, -INF, 0),
    ]
    assert compute_distances(spark, pairs) == [
        0.0,
        pytest.approx(20015.09, abs=0.01),
        None,
        None,
        None,
    ]


def test_location_key_keeps_empty_parts_and_propagates_nulls(spark):
    locations = [("A", "", "C"), ("A", None, "C")]
    assert evaluate(spark, location_key, "a string, b string, c string", locations) == [
        "A, , C",
        None,
    ]


def test_serving_mode_index_defaults_to_standard_class(spark):
    modes = [
        "Standard Class",
        "First Class",
        "Second Class",
        "Same Day",
        "same day",
        None,
    ]
    assert evaluate(spark, serving_mode_index, "mode string", zip(modes)) == [
        0,
        1,
        2,
        3,
        0,
        0,
    ]


@fast_hypothesis_settings
@given(st.lists(st.datetimes(), min_size=1, max_size=40))
def test_timestamps_are_parsed_and_truncated_in_utc(spark, timestamps):
    def extract_time_fields(text):
        ts = parse_event_time(text)
        return F.array(
            F.to_json(
                F.array(ts, period_start(ts, HOUR)),
                {"timestampFormat": "HHmmssSSSSSS", "timeZone": "UTC"},
            ),
            utc_date(ts).cast("string"),
            utc_time_of_day(ts),
        )

    expected = [
        [f'["{t:%H%M%S%f}","{t:%H}0000000000"]', t.date().isoformat(), f"{t:%H:%M:%S}"]
        for t in timestamps
    ]
    assert (
        evaluate(
            spark,
            extract_time_fields,
            "text string",
            [(ts.isoformat(),) for ts in timestamps],
        )
        == expected
    )


def test_parse_order_date_returns_null_for_invalid_dates(spark):
    texts = [
        "2/29/2016 0:05",
        "3/12/2017 2:30",
        "2/29/2017 0:05",
        "1/1/2016 24:00",
        "1/1/16 1:00",
        "",
        None,
    ]
    expected = [datetime(2016, 2, 29, 0, 5), datetime(2017, 3, 12, 2, 30), *[None] * 5]
    assert evaluate(spark, parse_order_date, "text string", zip(texts)) == expected


@fast_hypothesis_settings
@given(
    st.lists(
        st.lists(st.text('a ,"\\é'), min_size=2, max_size=6), min_size=1, max_size=40
    )
)
def test_csv_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate(spark, csv_fields, "line string", zip(buffer.getvalue().splitlines()))
        == records
    )


def test_csv_fields_handles_malformed_quotes_and_long_fields(spark):
    lines = ['a,"b', 'a,"b"c', '1,"' + 'x""' * 50_000 + '"']
    assert evaluate(spark, csv_fields, "line string", zip(lines)) == [
        None,
        None,
        ["1", 'x"' * 50_000],
    ]


def test_parse_json_object_requires_single_complete_object(spark):
    texts = [
        ' {"n": 1} ',
        '{"n": 1',
        '{"n": 1} x',
        '{"n": 1},{"n": 2}',
        '[{"n": 1}]',
        "{'n': 1}",
        "1",
        "",
    ]
    parsed_df = parse_json_object(
        create_literal_df(spark, zip(texts), "text string"), "object", "text", "n int"
    )
    assert collect_rows(parsed_df.select("object.n")) == [(1,), *[(None,)] * 7]
