"""Profile an order table and publish a copy without duplicate columns."""

from pyspark.sql import DataFrame

from latecast.functions.text import quoted
from latecast.operators import correlation, distributions, profiling
from latecast.operators.cleaning import map_to_canonical_columns
from latecast.operators.rows import create_literal_df
from latecast.schemas import CORRELATION_COLUMNS, DISTRIBUTION_COLUMNS
from latecast.sources.folders import Folder
from latecast.sources.tables import publish_table, write_reports


def build_quality_reports(orders_df: DataFrame) -> dict[str, DataFrame]:
    """Build reports on duplicate columns, missing values and summary statistics, correlations, and outlier counts."""
    return {
        "identical_columns": profiling.find_identical_column_pairs(orders_df),
        "column_profile": profiling.profile_columns(orders_df),
        "correlations": correlation.correlation_matrix(orders_df, CORRELATION_COLUMNS),
        "outliers": distributions.count_outliers(orders_df, DISTRIBUTION_COLUMNS),
    }


def profile_orders(orders_df: DataFrame, output_dir: Folder) -> None:
    """Publish the reports from `build_quality_reports`, column cardinalities, and data for distribution plots."""
    reports = {
        **build_quality_reports(orders_df),
        "cardinality": profiling.estimate_column_cardinality(orders_df),
        "histograms": distributions.compute_histogram(orders_df, DISTRIBUTION_COLUMNS),
        "density_curves": distributions.compute_density_curve(
            orders_df, DISTRIBUTION_COLUMNS
        ),
        "box_plots": distributions.compute_boxplot_stats(
            orders_df, DISTRIBUTION_COLUMNS
        ),
    }
    with output_dir.new_version() as staging_dir:
        write_reports(staging_dir, reports)


def drop_duplicate_columns(df: DataFrame, output_dir: Folder) -> DataFrame:
    """Publish the table with only the first of each group of identical columns, and return a column mapping report."""
    canonical_names = map_to_canonical_columns(df)
    deduplicated_df = publish_table(
        df.select(
            [
                quoted(name)
                for name, canonical in canonical_names.items()
                if name == canonical
            ]
        ),
        output_dir,
    )
    count_exprs = ", ".join(
        f"count({quoted(name)})" for name in deduplicated_df.columns
    )
    counts_df = deduplicated_df.selectExpr(
        f"posexplode(array({count_exprs})) AS (position, value_count)"
    )
    column_mapping_df = create_literal_df(
        df.sparkSession,
        [
            (
                name,
                column_no,
                name == canonical,
                canonical,
                deduplicated_df.columns.index(canonical),
            )
            for column_no, (name, canonical) in enumerate(
                canonical_names.items(), start=1
            )
        ],
        "column_name string, column_no int, kept boolean, kept_as string, position int",
    )
    return column_mapping_df.join(counts_df, "position").drop("position")
