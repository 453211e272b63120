"""Read and write CSV files with a header, using options that round-trip values losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's defaults would trim values on write and escape quotes with a backslash.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files, encoding nulls as empty fields and empty strings as ``""``."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files in the dialect of `write_csv`. If no schema is given, infer it with an extra pass."""
    # Use a unique null sentinel so that quoted empty strings stay distinct from empty (null) fields.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.csv(path, schema, inferSchema=schema is None)
