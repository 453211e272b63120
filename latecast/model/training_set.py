"""Aggregation of labelled orders into a compact, weighted training set.

A forest splits only at the edges of a few bins per feature, so orders with the same bins and label are
interchangeable. They are aggregated once, and the many passes of fitting and tuning then run over the
aggregated rows, whose number is bounded regardless of input size. Every order is counted, with no downsampling.
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latecast.functions.numbers import total
from latecast.model.bins import BIN_COLUMNS, FeatureBins
from latecast.model.features import FEATURES, with_vector
from latecast.session import materialize

# Every task computes statistics for every active node, so small partitions slow down deep forests.
_BUNDLES_PER_TASK = 16_000

# Declaring both classes saves Spark ML a pass over the data, and lets it fit when one class is absent.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class TrainingSet:
    """Binned training data. ``cells`` has one example per label and bin combination, with its count in ``copies``."""

    bins: FeatureBins
    cells: DataFrame

    @classmethod
    def of(
        cls, examples_df: DataFrame, max_bins: int, *group_columns: str
    ) -> "TrainingSet":
        """Bin the features and count rows by bin combination, ``label`` and any extra ``group_columns``."""
        bins = FeatureBins.fit(examples_df, max_bins)
        cells = bins.with_numbers(examples_df).groupBy(
            *BIN_COLUMNS, "label", *group_columns
        )
        cells = cells.agg(
            F.count("*").alias("copies"),
            *(F.max(name).alias(name) for name in FEATURES),
        )
        return cls(bins, materialize(cells))

    def where(self, condition: Column) -> "TrainingSet":
        return replace(self, cells=self.cells.where(condition))

    def bundles(self, target_count: int) -> DataFrame:
        """Group the examples into about ``target_count`` rows (bundles) for Spark ML, with their size as ``weight``.

        The bootstrap samples whole bundles. With at most ``target_count`` examples, each is its own bundle;
        with more, a high-count cell is still split into many. Row order depends only on the examples,
        so a given seed produces the same forest regardless of input partitioning.
        """
        num_examples, num_cells = self.cells.agg(total("copies"), F.count("*")).first()
        if not num_examples:
            raise ValueError("There are no labelled orders to train on")
        bundle_size = math.ceil(num_examples / target_count)
        key_columns = [*BIN_COLUMNS, "label", "start"]
        bundles_df = (
            self.cells.groupBy(*BIN_COLUMNS, "label")
            .agg(F.sum("copies").alias("copies"))
            .withColumn(
                "start", F.explode(F.expr(f"sequence(0, copies - 1, {bundle_size})"))
            )
            .repartition(
                1
                + math.ceil(
                    max(num_cells, num_examples / bundle_size) / _BUNDLES_PER_TASK
                ),
                *key_columns,
            )
            .sortWithinPartitions(key_columns)
            .withColumn("weight", F.expr(f"least(copies - start, {bundle_size})"))
        )
        return with_vector(materialize(bundles_df), BIN_COLUMNS).withMetadata(
            "label", _BINARY_LABEL_METADATA
        )
