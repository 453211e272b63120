"""Ingest CSV order exports and upsert them into the order history."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.operators.order_history import (
    HISTORY_SCHEMA,
    LINEAGE_SCHEMA,
    build_initial_history,
    upsert_items,
    get_latest_changes,
)
from latecast.operators.order_records import (
    get_accepted_records,
    parse_exports,
    get_rejected_lines,
)
from latecast.schemas import BIGINT, ORDER_ITEMS, STRING, build_schema
from latecast.sources.folders import Folder, new_scratch_folder
from latecast.sources.lines import read_lines
from latecast.sources.tables import read_parquet, materialize_as_parquet

logger = logging.getLogger(__name__)

_QUARANTINE_SCHEMA = build_schema(
    file_name=STRING,
    line_id=BIGINT,
    line_text=STRING,
    reason=STRING,
    column_name=STRING,
)

# Once the changes exceed this fraction of the base row count, the next merge compacts them into a new base.
_MAX_CHANGED_SHARE = 0.1


def load_orders(source: Folder, encoding: str | None = None) -> DataFrame:
    """Load orders from a Parquet table, ingest or merge output, or ``.csv`` files with a header.

    CSV input is parsed once and written to shared storage, because jobs scan the orders multiple times.
    """
    if any(
        name.lower().endswith((".csv", ".csv.gz"))
        for name in (source.path, *source.names())
    ):
        scratch_dir = new_scratch_folder(source.spark, "orders")
        orders_df = ingest_files(source, scratch_dir, encoding)
        if rejected_count := read_quarantined_lines(scratch_dir).count():
            logger.warning(
                "%d lines of %s can't be loaded; see %s",
                rejected_count,
                source.path,
                scratch_dir.path,
            )
        return orders_df
    return (
        read_ingested_orders(source)
        if source.versions()
        else read_parquet(source, ORDER_ITEMS)
    )


def ingest_files(
    source: Folder, output_dir: Folder, encoding: str | None = None
) -> DataFrame:
    """Run `ingest_exports` on a CSV file or directory, using each file's header to determine its field order."""
    return ingest_exports(
        parse_exports(read_lines(source.spark, source.path, encoding=encoding)),
        output_dir,
    )


def ingest_exports(parsed_df: DataFrame, output_dir: Folder) -> DataFrame:
    """Publish valid export records to a typed ``orders`` table and rejected lines to ``quarantine``.

    Both tables are written in a single parsing pass. Each run publishes a complete new version, so rerunning on
    the same files is idempotent. Returns the published orders.
    """
    routed_df = parsed_df.selectExpr(
        *ORDER_ITEMS.names,
        *(
            f"IF(reason IS NULL, NULL, {name}) AS {name}"
            for name in _QUARANTINE_SCHEMA.names
        ),
        "IF(reason IS NULL, 'orders', 'quarantine') AS target",
    )
    with output_dir.new_version() as staging_dir:
        routed_df.write.partitionBy("target").parquet(staging_dir.path)
        for table in ("orders", "quarantine"):
            partition_dir = staging_dir / f"target={table}"
            partition_dir.create()
            partition_dir.move_to(staging_dir / table)
    return read_ingested_orders(output_dir)


def read_ingested_orders(output_dir: Folder) -> DataFrame:
    """Read the order table from the latest ingest or merge under ``output_dir``."""
    if (output_dir.current() / "changes").exists():
        return read_history(output_dir).select(ORDER_ITEMS.names)
    return read_parquet(output_dir.current() / "orders", ORDER_ITEMS)


def read_quarantined_lines(output_dir: Folder) -> DataFrame:
    """Read the lines rejected by the latest ingest or merge under ``output_dir``."""
    return read_parquet(output_dir.current() / "quarantine", _QUARANTINE_SCHEMA)


def merge_exports(
    orders_df: DataFrame, parsed_df: DataFrame, output_dir: Folder
) -> DataFrame:
    """Upsert parsed export records into the history under ``output_dir``, seeded from ``orders_df`` on the first run.

    The history consists of a base snapshot (``orders``) and the ``changes`` since that snapshot. Each merge publishes
    the cumulative changes and its own quarantine as a new version, and rewrites the base only when the changes exceed
    the compaction threshold. An interrupted merge leaves the previous version intact and is safe to retry.
    Returns the published history.
    """
    parsed_df = materialize_as_parquet(
        parsed_df.withColumn(
            "line_text", F.expr("IF(reason IS NULL, NULL, line_text)")
        ),
        "deliveries",
    )
    with output_dir.new_version() as staging_dir:
        base_df, changes_df = (
            _read_base_and_changes(output_dir)
            if output_dir.versions()
            else (None, None)
        )
        if base_df is None or changes_df.count() > _MAX_CHANGED_SHARE * base_df.count():
            snapshot_df = (
                build_initial_history(orders_df)
                if base_df is None
                else upsert_items(base_df, changes_df)
            )
            snapshot_df.write.parquet((staging_dir / "orders").path)
            base_df = read_parquet(staging_dir / "orders", HISTORY_SCHEMA)
            changes_df = get_latest_changes(
                base_df, get_accepted_records(parsed_df, *LINEAGE_SCHEMA.names)
            )
        else:
            latest_changes_df = get_latest_changes(
                upsert_items(base_df, changes_df),
                get_accepted_records(parsed_df, *LINEAGE_SCHEMA.names),
            )
            changes_df = upsert_items(
                changes_df, materialize_as_parquet(latest_changes_df, "winners")
            )
        changes_df.write.parquet((staging_dir / "changes").path)
        get_rejected_lines(parsed_df).write.parquet((staging_dir / "quarantine").path)
    return read_history(output_dir)


def read_history(output_dir: Folder) -> DataFrame:
    """Read the orders from the latest merge under ``output_dir``, including lineage columns."""
    return upsert_items(*_read_base_and_changes(output_dir))


def _read_base_and_changes(output_dir: Folder) -> tuple[DataFrame, DataFrame]:
    versions_desc = output_dir.versions()[::-1]
    base_dir = next(
        version / "orders" for version in versions_desc if (version / "orders").exists()
    )
    return read_parquet(base_dir, HISTORY_SCHEMA), read_parquet(
        versions_desc[0] / "changes", HISTORY_SCHEMA
    )
