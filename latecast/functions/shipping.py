"""Shipping modes and the late-delivery label."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported shipping modes, ordered by serving index.
SHIPPING_MODES = ("Standard Class", "First Class", "Second Class", "Same Day")

LABEL = "late_delivery_risk"


def serving_mode_index(mode: Column) -> Column:
    """The fixed number of a mode. Null and unknown spellings count as Standard Class, number 0."""
    index_cases = [
        F.when(mode == name, index) for index, name in enumerate(SHIPPING_MODES)
    ]
    return F.coalesce(*index_cases, F.lit(0))


def is_known_mode(mode: Column) -> Column:
    """Check whether the value exactly matches a supported shipping mode. Returns false for null."""
    return mode.isNotNull() & mode.isin(*SHIPPING_MODES)


def is_labelled(label_col: str = LABEL) -> Column:
    """Check whether the label is 1 (late) or 0 (on time)."""
    return F.col(label_col).isin(0, 1)
