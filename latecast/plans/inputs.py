"""Loaders for inputs shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from latecast.model.risk_model import RiskModel, load_model
from latecast.operators.geocoding import attach_distance, build_gazetteer
from latecast.operators.joins import LookupTable
from latecast.schemas import TABLE_SCHEMAS
from latecast.sources.folders import Folder
from latecast.sources.tables import read_parquet, read_spread
from latecast.streaming.replay import Replay, replay, replay_table_in_order


def get_table_folder(spark: SparkSession, data_dir: str, table_name: str) -> Folder:
    return Folder(spark, data_dir) / f"{table_name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read an input table. Set ``spread`` to parallelize expensive per-row work; see `read_spread`."""
    read_fn = read_spread if spread else read_parquet
    return read_fn(
        get_table_folder(spark, data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def read_orders(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "order_items", spread)


def read_geocode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geocode_responses", spread=True)


def load_gazetteer(spark: SparkSession, data_dir: str) -> LookupTable:
    return build_gazetteer(read_geocode_responses(spark, data_dir))


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_csv_lines", spread=True)


def read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_event_lines", spread=True)


def load_geocoded_orders(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Load the order history enriched with each item's destination coordinates and distance."""
    return attach_distance(
        read_orders(spark, data_dir, spread), load_gazetteer(spark, data_dir)
    )


def load_saved_model(spark: SparkSession, data_dir: str) -> RiskModel:
    return load_model(spark, get_table_folder(spark, data_dir, "forest_trees").path)


def replay_table(
    data_dir: str, table_name: str, folder: Folder, in_order_of: str | None = None
) -> Replay:
    """Replay an input table as a stream of micro-batches."""
    table_folder = get_table_folder(folder.spark, data_dir, table_name)
    scratch_folder = folder / "replay"
    if in_order_of is None:
        return replay(table_folder, TABLE_SCHEMAS[table_name], scratch_folder)
    return replay_table_in_order(
        table_folder, TABLE_SCHEMAS[table_name], scratch_folder, in_order_of
    )
