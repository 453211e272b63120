"""The model's five features and the two shipping mode encodings: frequency-ordered and fixed."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.functions.shipping import LABEL, serving_mode_index
from latecast.operators.joins import LookupTable
from latecast.operators.ordering import add_row_numbers
from latecast.schemas import INT, STRING, build_schema
from latecast.session import materialize

# In feature vector order. An explicit allowlist keeps PII and post-shipment columns out of the model.
FEATURES = ("days_scheduled", "category_id", "quantity", "mode_index", "distance")


class ModeNumbering:
    """An encoding that indexes shipping modes from 0 by descending frequency. Null and unseen modes get the next index.

    A model must be served with the encoding that it was trained with, so the two are saved together.
    """

    SCHEMA = build_schema(shipping_mode=STRING, mode_index=INT)

    def __init__(self, table: DataFrame):
        self._lookup = LookupTable(table, "shipping_mode")

    @classmethod
    def fit(cls, orders: DataFrame) -> "ModeNumbering":
        """Fit the encoding on an orders table, breaking frequency ties in code point order."""
        return cls.from_counts(_count_by_mode(orders))

    @classmethod
    def from_counts(cls, counts: DataFrame) -> "ModeNumbering":
        """Build the same encoding as `fit` from each mode's precomputed ``row_count``."""
        ranked_modes = add_row_numbers(
            counts.dropna(), [F.desc("row_count"), "shipping_mode"]
        )
        return cls(
            ranked_modes.selectExpr("shipping_mode", "int(row_no - 1) AS mode_index")
        )

    @property
    def table(self) -> DataFrame:
        return self._lookup.table

    def index(self, df: DataFrame) -> DataFrame:
        """Add each row's ``mode_index``."""
        return self._lookup.attach_to(df).fillna(self._lookup.row_count, "mode_index")


def with_features(df: DataFrame, numbering: ModeNumbering | None = None) -> DataFrame:
    """Add ``mode_index`` from ``numbering``, or the fixed serving index by default, and fill missing features with 0."""
    if numbering is None:
        indexed = df.withColumn(
            "mode_index", serving_mode_index(F.col("shipping_mode"))
        )
    else:
        indexed = numbering.index(df)
    return indexed.fillna(0, FEATURES)


def feature_table(
    orders: DataFrame, numbering: ModeNumbering, *extra_columns: str
) -> DataFrame:
    """Return the item id, features, label and any extra columns. ``orders`` must already have ``distance``."""
    features = with_features(orders, numbering).withColumn(
        "mode_index", F.expr("double(mode_index)")
    )
    return features.select("order_item_id", *FEATURES, LABEL, *extra_columns)


def with_vector(df: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Assemble the columns, in order, into the ``features`` vector that Spark ML expects."""
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)


def compare_numberings(orders: DataFrame) -> DataFrame:
    """Compare each shipping mode's frequency-ordered index with its fixed serving index."""
    counts = materialize(_count_by_mode(orders))
    indexed = ModeNumbering.from_counts(counts).index(counts)
    serving_index = serving_mode_index(F.col("shipping_mode"))
    return indexed.select(
        "shipping_mode",
        "row_count",
        F.col("mode_index").alias("fitted_index"),
        serving_index.alias("serving_index"),
        (F.col("mode_index") == serving_index).alias("agrees"),
    )


def _count_by_mode(orders: DataFrame) -> DataFrame:
    return orders.groupBy("shipping_mode").agg(F.count("*").alias("row_count"))
