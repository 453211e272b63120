"""Call a geocoding web service from Spark tasks."""

from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from http.client import HTTPException
from urllib import request
from urllib.error import HTTPError
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from latecast.schemas import GEOCODE_RESPONSES

# Takes a location string and returns the HTTP status and body, or (None, None) if no response was received.
Geocoder = Callable[[str], tuple[int | None, str | None]]

MAX_CONCURRENT_REQUESTS = 5
TIMEOUT_SECONDS = 15


def http_geocoder(url_template: str, timeout: float = TIMEOUT_SECONDS) -> Geocoder:
    """Build a geocoder that fetches ``url_template`` with ``{location}`` replaced by the URL-encoded location."""
    if "{location}" not in url_template:
        raise ValueError("The geocoder's address needs a {location} placeholder")

    def geocode(location: str) -> tuple[int | None, str | None]:
        url = url_template.replace("{location}", quote(location, safe=""))
        try:
            try:
                response = request.urlopen(url, timeout=timeout)
            except HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode("utf-8", "replace")
        except (OSError, HTTPException):
            return None, None

    return geocode


def fetch_geocode_responses(
    requests_df: DataFrame,
    geocoder: Geocoder,
    max_concurrency: int = MAX_CONCURRENT_REQUESTS,
) -> DataFrame:
    """Geocode rows of ``response_id`` and ``location_str`` and return the responses, including failures.

    Each of the ``max_concurrency`` partitions sends its requests sequentially, so the limit is cluster-wide.
    Every action on the result calls the service again, so write it once and read it back.
    """
    response_schema = to_arrow_schema(GEOCODE_RESPONSES)

    def geocode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = batch.to_pylist()
            for record in records:
                record["requested_at"] = datetime.now(UTC)
                record["http_status"], record["response_body"] = geocoder(
                    record["location_str"]
                )
            yield pa.RecordBatch.from_pylist(records, response_schema)

    repartitioned_df = requests_df.select("response_id", "location_str").repartition(
        max_concurrency
    )
    return repartitioned_df.mapInArrow(geocode_partition, GEOCODE_RESPONSES)
