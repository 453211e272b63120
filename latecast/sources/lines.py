"""Batch and streaming I/O for text lines, exposed as a ``line_text`` column."""

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33


def write_lines(df: DataFrame, path: str) -> None:
    """Write ``line_text`` as a folder of UTF-8 text files."""
    df.select("line_text").write.text(path, lineSep="\n")


def restore_files(lines_df: DataFrame, path: str) -> DataFrame:
    """Write archived lines as text files, partitioned by ``file_name`` and sorted by ``line_id``, and read them back.

    Non-portable characters in file names are replaced with underscores. Large files are split into multiple part files.
    """
    safe_name = F.regexp_replace(
        F.substring("file_name", 1, 200), r"[^\w.-]|\A\z", "_"
    ).alias("export")
    partitioned_df = lines_df.select(
        safe_name, "line_id", "line_text"
    ).repartitionByRange("export", "line_id")
    writer = (
        partitioned_df.sortWithinPartitions("export", "line_id").drop("line_id").write
    )
    writer.partitionBy("export").text(path, lineSep="\n")
    restored_df = read_lines(lines_df.sparkSession, path, line_end="\n")
    return restored_df.withColumn(
        "file_name", F.regexp_extract("file_path", r"/export=([^/]+)/[^/]+\z", 1)
    )


def read_lines(
    spark: SparkSession,
    path: str,
    line_end: str | None = None,
    encoding: str | None = None,
) -> DataFrame:
    """Read text lines with ``file_path``, ``file_name``, ``delivered_at`` and a ``line_id`` from `assign_line_ids`.

    By default, the line separator is LF, CR or CRLF, and the encoding is UTF-8.
    """
    raw_df = spark.read.text(path, lineSep=line_end, recursiveFileLookup=True)
    return assign_line_ids(
        raw_df.select(*_file_position_columns(), *_line_columns(encoding))
    )


def read_file_stream(
    spark: SparkSession, path: str, encoding: str | None = None
) -> DataFrame:
    """Streaming version of `read_lines`. Apply `assign_line_ids` to each micro-batch of complete files."""
    return spark.readStream.text(path, recursiveFileLookup=True).select(
        *_file_position_columns(), *_line_columns(encoding)
    )


def assign_line_ids(lines_df: DataFrame) -> DataFrame:
    """Assign an increasing ``line_id`` per file. For a file read by a single task, it is the zero-based line number."""
    # A file block has no more lines than bytes, so IDs that start at its byte offset never overlap the next block's.
    return lines_df.withColumn(
        "line_id", F.col("line_id") + F.monotonically_increasing_id() % _ROWS_PER_TASK
    )


def is_socket(source: str) -> bool:
    """Return whether the source has the form ``tcp://host:port``."""
    return urlsplit(source).scheme == "tcp"


def read_line_stream(
    spark: SparkSession,
    source: str,
    files_per_batch: int | None = None,
    encoding: str | None = None,
) -> DataFrame:
    """Read an unbounded stream of lines from ``tcp://host:port`` or from files arriving in a folder.

    The socket source runs on a single node and cannot replay data after a failure. Use the file source for
    high volumes or when data loss is unacceptable. It also provides ``file_name`` and ``delivered_at``.
    """
    if is_socket(source):
        address = urlsplit(source)
        lines_df = (
            spark.readStream.format("socket")
            .options(host=address.hostname, port=address.port)
            .load()
        )
        return lines_df.withColumnRenamed("value", "line_text")
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(source, recursiveFileLookup=True).select(_line_columns(encoding))


def _file_position_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start").alias("line_id"),
    ]


def _line_columns(encoding: str | None) -> list[Column]:
    text = (
        F.decode(F.col("value").cast("binary"), encoding)
        if encoding
        else F.col("value")
    )
    return [
        F.col("_metadata.file_name"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        text.alias("line_text"),
    ]
