"""Feature binning, used to fit a forest and to look up its risk scores."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latecast.model.features import FEATURES

BIN_COLUMNS = tuple(f"{name}_bin" for name in FEATURES)


@dataclass(frozen=True)
class FeatureBins:
    """Ascending bin edges for each feature. Bins are right-inclusive: a value on an edge falls in the lower bin."""

    edges: tuple[tuple[float, ...], ...]

    @classmethod
    def fit(cls, train_df: DataFrame, max_bins: int) -> "FeatureBins":
        """Fit one bin per distinct value for low-cardinality features, and approximate quantile bins otherwise."""
        # Round up to integers with 11 significant bits, leaving a few thousand values per feature at any row count.
        rounding_step = F.expr("pow(2, greatest(floor(log2(abs(value))) - 10, 0))")
        values_df = train_df.select(
            F.posexplode(F.array(*FEATURES)).alias("position", "value")
        )
        counts_df = values_df.groupBy(
            "position",
            (F.ceil(F.col("value") / rounding_step) * rounding_step).alias("value"),
        ).count()
        histograms = [[] for _ in FEATURES]
        for feature_index, value, count in sorted(counts_df.collect()):
            histograms[feature_index].append((value, count))
        return cls(
            tuple(_compute_bin_edges(histogram, max_bins) for histogram in histograms)
        )

    @property
    def shape(self) -> tuple[int, ...]:
        """The number of bins for each feature."""
        return tuple(len(edges) + 1 for edges in self.edges)

    def with_numbers(self, df: DataFrame) -> DataFrame:
        """Add the `BIN_COLUMNS`, which hold the zero-based bin index of each feature."""
        # Bucketizer assigns a value equal to a split to the upper bucket and requires at least two buckets.
        splits = [
            [-math.inf, *np.nextafter(edges or [0.0], math.inf).tolist(), math.inf]
            for edges in self.edges
        ]
        bucketizer = Bucketizer(
            splitsArray=splits, inputCols=list(FEATURES), outputCols=list(BIN_COLUMNS)
        )
        # The cast also drops the column metadata that would make Spark ML treat the bins as unordered categories.
        bin_indices = {
            name: F.expr(f"int({name})" if edges else "0")
            for name, edges in zip(BIN_COLUMNS, self.edges)
        }
        return bucketizer.transform(df).withColumns(bin_indices)

    def edge(self, feature_index: Column, bin_index: Column) -> Column:
        """Return the upper edge of a feature's bin."""
        edges = F.array([F.lit(list(edges or [0.0])) for edges in self.edges])
        return F.get(F.get(edges, feature_index), bin_index)


def _compute_bin_edges(
    histogram: Sequence[tuple[float, int]], max_bins: int
) -> tuple[float, ...]:
    """Compute bin edges as midpoints between adjacent values in a sorted histogram of (value, count) pairs."""
    values, counts = np.array(histogram, dtype=float).reshape(-1, 2).T
    split_indices = np.arange(len(values) - 1)
    if len(values) > max_bins:
        quantile_ranks = counts.sum() * np.arange(1, max_bins) / max_bins
        split_indices = np.unique(
            np.minimum(counts.cumsum().searchsorted(quantile_ranks), len(values) - 2)
        )
    return tuple(((values[split_indices] + values[split_indices + 1]) / 2).tolist())
