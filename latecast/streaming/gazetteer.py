"""A gazetteer table updated incrementally from geocoder responses, so that other jobs don't have to parse them."""

from pyspark.sql import DataFrame

from latecast.operators.geocoding import (
    build_gazetteer_from_summary,
    summarize_responses,
)
from latecast.operators.joins import LookupTable
from latecast.schemas import DOUBLE, STRING, build_schema
from latecast.sources.folders import Folder
from latecast.sources.logs import KeyedTable
from latecast.streaming.runner import StreamJob
from latecast.streaming.running import create_upsert_job

_COORDINATES_SCHEMA = build_schema(
    location_str=STRING, dest_lat=DOUBLE, dest_lon=DOUBLE
)


def create_gazetteer_job(
    responses_df: DataFrame, folder: Folder
) -> tuple[StreamJob, KeyedTable]:
    """Create a job that upserts each destination's latest coordinates into ``folder``, and return it with its table."""
    return create_upsert_job(
        summarize_responses(responses_df).drop("last_requested_at", "last_outcome"),
        ["location_str"],
        folder,
    )


def load_gazetteer(folder: Folder) -> LookupTable | None:
    """Load the gazetteer written by `create_gazetteer_job`, or return None if the folder doesn't contain one."""
    table = KeyedTable(folder / "table", _COORDINATES_SCHEMA, ["location_str"])
    return (
        build_gazetteer_from_summary(table.read())
        if table.folder.numbers("changes")
        else None
    )
