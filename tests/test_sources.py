"""Test that sources and sinks round-trip data and tolerate retried or interrupted writes."""

import io
from datetime import UTC, datetime
from unittest import mock
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyspark.sql import functions as F

from latecast import session
from latecast.operators.rows import create_literal_df
from latecast.schemas import BIGINT, STRING, TIMESTAMP, build_schema
from latecast.sources.csv_files import read_csv, write_csv
from latecast.sources.folders import new_scratch_folder
from latecast.sources.geocoder import fetch_geocode_responses, http_geocoder
from latecast.sources.lines import read_line_stream, read_lines, restore_files
from latecast.sources.logs import DailyPartitionedTable, KeyedTable
from latecast.sources.tables import read_parquet, read_spread
from tests.awkward import TEXTS
from tests.compare import assert_rows_equal, get_query_plan, collect_rows

ENTRY_SCHEMA = build_schema(name=STRING, amount=BIGINT)


def test_keyed_table_returns_latest_rows_across_snapshots(spark, folder):
    table = KeyedTable(folder, ENTRY_SCHEMA, ["name"], snapshot_every=2)
    batches = [
        (0, [("a", 1), (None, 1)]),
        (1, [("a", 2), ("b", 2)]),
        (1, [("a", 99)]),
        (2, [(None, 3)]),
    ]
    for batch_id, rows in batches:
        table.upsert(create_literal_df(spark, rows, ENTRY_SCHEMA), batch_id)
    assert_rows_equal(table.read(), [("a", 2), ("b", 2), (None, 3)])
    assert not any("changes=0" in path for path in table.read().inputFiles())


def test_keyed_table_cleans_up_only_files_from_current_run(spark, folder):
    for batch_ids in (range(1), range(1, 4)):
        table = KeyedTable(folder, ENTRY_SCHEMA, ["name"], snapshot_every=2)
        for batch_id in batch_ids:
            table.upsert(
                create_literal_df(spark, [(str(batch_id), 1)], ENTRY_SCHEMA), batch_id
            )
    assert folder.numbers("changes") == [0, 2, 3] and table.read().count() == 4


def test_daily_table_overwrites_only_matching_days_or_timestamps(spark, folder):
    schema = build_schema(time=TIMESTAMP, name=STRING)
    morning = datetime(2025, 3, 1, 0)
    evening = datetime(2025, 3, 1, 23)
    next_day = datetime(2025, 3, 2, 0)
    table = DailyPartitionedTable(folder, schema, "time")
    table.replace_days(
        create_literal_df(
            spark, [(ts, "old") for ts in (morning, evening, next_day, None)], schema
        )
    )

    table.replace_times(create_literal_df(spark, [(evening, "new")], schema))
    assert_rows_equal(
        table.read().drop("day"),
        [(morning, "old"), (evening, "new"), (next_day, "old"), (None, "old")],
    )

    table.replace_days(
        create_literal_df(spark, [(morning, "newer"), (None, "newer")], schema)
    )
    assert_rows_equal(
        table.read().drop("day"),
        [(morning, "newer"), (next_day, "old"), (None, "newer")],
    )


def test_interrupted_write_keeps_previous_version_current(spark, folder):
    with folder.new_version() as staging_folder:
        spark.range(1).write.parquet(staging_folder.path)
    with pytest.raises(InterruptedError), folder.new_version() as staging_folder:
        spark.range(2).write.parquet(staging_folder.path)
        raise InterruptedError
    assert (
        folder.names() == ["version=1"]
        and spark.read.parquet(folder.current().path).count() == 1
    )


def test_csv_round_trip_preserves_special_characters_and_infers_schema(spark, folder):
    rows = [(text, 2**40 + i) for i, text in enumerate([*TEXTS, "two\nlines\r\n"])]
    write_csv(create_literal_df(spark, rows, ENTRY_SCHEMA), (folder / "export").path)
    inferred_df = read_csv(spark, (folder / "export").path)
    assert inferred_df.schema == ENTRY_SCHEMA
    assert_rows_equal(inferred_df, rows)


def test_line_ids_increase_across_file_splits(spark, tmp_path):
    (tmp_path / "lines.txt").write_text(
        "".join(f"{number}\n" for number in range(2000))
    )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    lines = collect_rows(
        read_lines(small_split_session, str(tmp_path)).select("line_id", "line_text")
    )
    assert [int(text) for _, text in sorted(dict(lines).items())] == list(range(2000))


def test_restore_files_preserves_line_order_per_file(spark, folder):
    rows = [
        ("week 1.csv", 30, "second"),
        ("b.csv", 20, "only"),
        ("week 1.csv", 10, "first"),
    ]
    lines_df = create_literal_df(
        spark, rows, "file_name string, line_id long, line_text string"
    )
    restored_df = restore_files(lines_df, (folder / "exports").path).select(
        "file_name", "line_id", "line_text"
    )
    assert_rows_equal(
        restored_df,
        [("week_1.csv", 0, "first"), ("week_1.csv", 1, "second"), ("b.csv", 0, "only")],
    )


def test_socket_stream_has_line_text_column(spark):
    lines_df = read_line_stream(spark, "tcp://feed.invalid:9999")
    assert lines_df.isStreaming and lines_df.columns == ["line_text"]


@pytest.mark.parametrize(
    "row_count, files, row_group_bytes, read_by_one_task",
    [
        (200_000, 1, 2**27, True),
        (200_000, 1, 2**16, True),
        (5_000_000, 1, 2**16, False),
        (200_000, 64, 2**27, False),
    ],
)
def test_read_spread_repartitions_only_when_scan_parallelism_is_low(
    spark, folder, row_count, files, row_group_bytes, read_by_one_task
):
    if spark.sparkContext.defaultParallelism not in range(2, 17):
        pytest.skip("The sizes are chosen for 2 to 16 cores")
    df = spark.range(row_count, numPartitions=files).selectExpr("xxhash64(id) AS noise")
    table_dir = folder / "a table"
    df.write.option("parquet.block.size", row_group_bytes).parquet(table_dir.path)
    num_nonempty_partitions = (
        read_parquet(table_dir, df.schema)
        .select(F.spark_partition_id())
        .distinct()
        .count()
    )
    assert (num_nonempty_partitions == 1) == read_by_one_task
    assert (
        "Exchange" in get_query_plan(read_spread(table_dir, df.schema))
    ) == read_by_one_task


@pytest.mark.parametrize(
    "outcome, stored",
    [
        (addinfourl(io.BytesIO(b"{}"), {}, "", 200), (200, "{}")),
        (HTTPError("", 429, "", {}, io.BytesIO(b"slow down")), (429, "slow down")),
        (TimeoutError(), (None, None)),
    ],
)
def test_geocoder_handles_success_http_errors_and_timeouts(outcome, stored):
    with mock.patch("urllib.request.urlopen", side_effect=[outcome]) as urlopen:
        assert (
            http_geocoder("https://geocoder.invalid/?text={location}")("A & B, é")
            == stored
        )
    urlopen.assert_called_once_with(
        "https://geocoder.invalid/?text=A%20%26%20B%2C%20%C3%A9", timeout=15
    )


def test_geocoder_concurrency_is_limited_to_five_tasks(spark):
    requests_df = spark.range(40, numPartitions=20).selectExpr(
        "id AS response_id", "string(id) AS location_str"
    )
    started_at = datetime.now(UTC)
    responses_df = fetch_geocode_responses(
        requests_df, lambda location: (200, location)
    )
    valid_df = responses_df.where(
        (F.col("requested_at") >= started_at) & F.expr("response_body = location_str")
    )
    partition_ids = [
        partition_id
        for (partition_id,) in collect_rows(valid_df.select(F.spark_partition_id()))
    ]
    assert len(partition_ids) == 40 and len(set(partition_ids)) <= 5


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_folder(spark, "trial").path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(mock_spark)
