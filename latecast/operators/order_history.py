"""Upsert new and corrected order records into the order history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latecast.functions.numbers import total
from latecast.operators.joins import BROADCAST_LIMIT_BYTES, LookupTable
from latecast.operators.ordering import get_first_per_key
from latecast.schemas import BIGINT, ORDER_ITEMS, STRING, TIMESTAMP, build_schema

# Row lineage, used to prevent a late-arriving or replayed delivery from overwriting a newer one.
LINEAGE_SCHEMA = build_schema(file_name=STRING, delivered_at=TIMESTAMP, line_id=BIGINT)
HISTORY_SCHEMA = StructType(
    [*ORDER_ITEMS, *LINEAGE_SCHEMA, *build_schema(change_kind=STRING)]
)

_KEY_COLUMN = "order_item_id"

# If more than this fraction of rows needs sorting anyway, a lookup of their IDs could cost more memory than it saves.
_MAX_DUPLICATE_FRACTION = 0.1


def build_initial_history(
    orders: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Build the initial history: one row per item, with null lineage and ``change_kind`` set to ``kept``."""
    null_lineage = {
        field.name: F.lit(None).cast(field.dataType) for field in LINEAGE_SCHEMA
    }
    return _deduplicate_items(orders, broadcast_limit).withColumns(
        {**null_lineage, "change_kind": F.lit("kept")}
    )


def get_latest_changes(history: DataFrame, records: DataFrame) -> DataFrame:
    """Return each item's latest delivered record in the history schema, if it is newer than any stored version.

    ``change_kind`` is ``updated`` for items in the initial history and ``inserted`` for all others. Merging deliveries
    is idempotent and order-independent. Only IDs, lineage and ``change_kind`` are read from the history.
    """
    version = F.struct("delivered_at", "line_id")
    latest_records = get_first_per_key(records, [_KEY_COLUMN], [version.desc()])
    stored_versions = history.select(
        _KEY_COLUMN, version.alias("stored_age"), "change_kind"
    )
    return (
        latest_records.join(stored_versions, _KEY_COLUMN, "left")
        .where(
            F.col("stored_age.delivered_at").isNull() | (version > F.col("stored_age"))
        )
        .withColumn(
            "change_kind",
            F.expr("IF(change_kind != 'inserted', 'updated', 'inserted')"),
        )
        .select(HISTORY_SCHEMA.names)
    )


def upsert_items(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into the history. The history is not shuffled if the changed IDs can be broadcast."""
    return (
        LookupTable(changes.select(_KEY_COLUMN), _KEY_COLUMN)
        .remove_from(history)
        .unionByName(changes)
    )


def _deduplicate_items(orders: DataFrame, broadcast_limit: int) -> DataFrame:
    """Deduplicate by item ID. IDs are counted first, so full rows are shuffled only for duplicated items.

    Falls back to a single full shuffle if there are many duplicates or their IDs exceed ``broadcast_limit`` bytes.
    """
    counts = orders.groupBy(_KEY_COLUMN).agg(F.count("*").alias("_copies"))
    # Group unique items under a null ID so that the same scan also yields the total row count.
    dup_id = F.when(F.col("_copies") > 1, F.col(_KEY_COLUMN)).alias(_KEY_COLUMN)
    dup_lookup = LookupTable(
        counts.groupBy(dup_id).agg(F.sum("_copies").alias("_copies")),
        _KEY_COLUMN,
        broadcast_limit,
    )
    dup_count, row_count = dup_lookup.table.agg(
        total(F.when(F.isnotnull(_KEY_COLUMN), F.col("_copies"))), total("_copies")
    ).first()
    if dup_count > _MAX_DUPLICATE_FRACTION * row_count or not dup_lookup.fits_broadcast:
        return get_first_per_key(orders, [_KEY_COLUMN], [_KEY_COLUMN])
    flagged = dup_lookup.attach_to(orders)
    # Null IDs never match in a join, but rows with a null ID still count as duplicates of each other.
    is_unique = F.isnull("_copies") & F.isnotnull(_KEY_COLUMN)
    deduplicated = get_first_per_key(
        flagged.where(~is_unique), [_KEY_COLUMN], [_KEY_COLUMN]
    )
    return flagged.where(is_unique).unionByName(deduplicated).select(orders.columns)
