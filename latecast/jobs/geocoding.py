"""Geocode new destinations and export the coordinates of every order item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.operators.geocoding import (
    attach_coordinates,
    find_unresolved_destinations,
    compute_geocode_coverage,
)
from latecast.operators.joins import LookupTable
from latecast.operators.ordering import add_row_numbers
from latecast.session import materialize, run_concurrently
from latecast.sources.csv_files import read_csv, write_csv
from latecast.sources.folders import Folder
from latecast.sources.geocoder import (
    MAX_CONCURRENT_REQUESTS,
    Geocoder,
    fetch_geocode_responses,
)
from latecast.sources.logs import Log
from latecast.sources.tables import write_reports

_EXPORT_COLUMNS = (
    "order_item_id",
    "order_city",
    "order_state",
    "order_country",
    "location_str",
    "dest_lat",
    "dest_lon",
)


def export_coordinates(
    orders_df: DataFrame, gazetteer: LookupTable, output_dir: Folder
) -> DataFrame:
    """Publish each item's destination and coordinates as CSV, along with a geocoding coverage report.

    Returns the rows read back from the published files.
    """
    geocoded_df = attach_coordinates(orders_df, gazetteer).select(*_EXPORT_COLUMNS)
    with output_dir.new_version() as staging_dir:
        run_concurrently(
            output_dir.spark,
            [
                lambda: write_csv(geocoded_df, (staging_dir / "locations").path),
                lambda: write_reports(
                    staging_dir,
                    {"coverage": compute_geocode_coverage(orders_df, gazetteer)},
                ),
            ],
        )
    return read_csv(
        output_dir.spark, (output_dir.current() / "locations").path, geocoded_df.schema
    )


def geocode_backlog(
    orders_df: DataFrame,
    responses_df: DataFrame,
    geocoder: Geocoder,
    response_log: Log,
    max_concurrent_requests: int = MAX_CONCURRENT_REQUESTS,
    batch_size: int = 10_000,
) -> None:
    """Send one request per destination not resolved in ``responses_df``, in descending order of item count.

    Responses and failures are appended to ``response_log`` in batches of ``batch_size``, so executor loss
    or a job interruption repeats at most one batch of requests.
    """
    max_response_id = responses_df.agg(F.max("response_id")).first()[0] or 0
    unresolved_df = add_row_numbers(
        find_unresolved_destinations(orders_df, responses_df),
        [F.desc("item_count"), "location_str"],
    )
    requests_df = materialize(
        unresolved_df.select(
            "row_no",
            "location_str",
            (F.col("row_no") + max_response_id).alias("response_id"),
        )
    )
    for offset in range(0, requests_df.count(), batch_size):
        batch_df = requests_df.where(
            F.col("row_no").between(offset + 1, offset + batch_size)
        )
        response_log.append(
            fetch_geocode_responses(batch_df, geocoder, max_concurrent_requests)
        )
