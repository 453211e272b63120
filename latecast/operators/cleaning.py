"""Pruning of columns that are uninformative or must be excluded from analysis."""

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import DataFrame

from latecast.operators.profiling import find_identical_column_pairs

# Order columns excluded from analysis, grouped by reason.
EXCLUDED_ORDER_COLUMNS = {
    "unused": (
        "product_description",
        "product_status",
        "product_name",
        "product_image",
        "category_name",
        "department_name",
        "order_zipcode",
    ),
    "redundant": (
        "profit_per_order",
        "item_total",
        "product_category_id",
        "order_customer_id",
        "cardprod_id",
        "item_product_price",
        "sales_per_customer",
    ),
    "personal": (
        "customer_email",
        "customer_password",
        "customer_fname",
        "customer_lname",
        "customer_street",
    ),
    "identifier": ("customer_id", "order_id", "order_item_id", "product_card_id"),
    "known only after shipping": (
        "delivery_status",
        "days_real",
        "shipping_date",
        "order_status",
    ),
}


def prune_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop the given columns, by default `EXCLUDED_ORDER_COLUMNS`. Missing columns are ignored."""
    return df.drop(
        *(chain(*EXCLUDED_ORDER_COLUMNS.values()) if columns is None else columns)
    )


def map_to_canonical_columns(df: DataFrame) -> dict[str, str]:
    """Map each column to the first column with identical values, which is usually the column itself."""
    canonical_names = {name: name for name in df.columns}
    for earlier, later in find_identical_column_pairs(df).collect():
        canonical_names[later] = min(
            canonical_names[later], earlier, key=df.columns.index
        )
    return canonical_names
