"""Test deduplication of the initial order history using synthetic orders."""

import pytest

from latecast.operators.joins import BROADCAST_LIMIT_BYTES
from latecast.operators.order_history import HISTORY_SCHEMA, build_initial_history
from latecast.plans.inputs import read_orders
from tests.awkward import make_order_item, write_tables
from tests.compare import assert_rows_equal, get_query_plan, get_shuffle_row_counts

VALUES_WITH_DUPLICATES = [1, 2, 2, None, None, *[3] * 50]


@pytest.mark.parametrize("broadcast_limit", [BROADCAST_LIMIT_BYTES, 0])
@pytest.mark.parametrize(
    "ids",
    [
        [],
        [1, 2, None],
        VALUES_WITH_DUPLICATES,
        [*VALUES_WITH_DUPLICATES, *range(4, 1000)],
    ],
)
def test_initial_history_has_one_complete_row_per_id(
    spark, tmp_path, ids, broadcast_limit
):
    items_by_id = {
        item_id: make_order_item(item_id, order_city=f"City {item_id}", order_state="")
        for item_id in ids
    }
    data_dir = write_tables(
        tmp_path, order_items=[items_by_id[item_id] for item_id in ids]
    )
    history_df = build_initial_history(read_orders(spark, data_dir), broadcast_limit)
    assert history_df.columns == HISTORY_SCHEMA.names
    assert_rows_equal(
        history_df,
        [(*item.values(), None, None, None, "kept") for item in items_by_id.values()],
    )


def test_full_rows_are_shuffled_only_for_duplicate_ids(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        order_items=[
            make_order_item(item_id) for item_id in [*range(1000), 7, *[8] * 50]
        ],
    )
    assert get_shuffle_row_counts(
        build_initial_history(read_orders(spark, data_dir))
    ) == [2]


@pytest.mark.parametrize(
    ("copies", "broadcast_limit"), [(10, 100), (1000, BROADCAST_LIMIT_BYTES)]
)
def test_large_duplicate_id_set_is_not_broadcast(
    spark, tmp_path, copies, broadcast_limit
):
    data_dir = write_tables(
        tmp_path,
        order_items=[
            make_order_item(item_id) for item_id in [*range(1000), *range(copies)]
        ],
    )
    history_df = build_initial_history(read_orders(spark, data_dir), broadcast_limit)
    assert "Broadcast" not in get_query_plan(history_df)
    assert get_shuffle_row_counts(history_df) == [1000]
