"""Readers and writers for Parquet tables and JSON reports."""

from collections.abc import Mapping
from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from latecast.session import run_concurrently
from latecast.sources.folders import Folder, new_scratch_folder

# Spark's default JSON timestamp format truncates to milliseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

# Minimum on-disk size that justifies a separate task.
MIN_TASK_BYTES = 2**18

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20

# Parquet footers are read sequentially, so tables with more files than this are not inspected or repartitioned.
_MAX_FOOTERS = 32


def read_parquet(folder: Folder, schema: StructType | str) -> DataFrame:
    """Read Parquet with an explicit schema, which skips the inference job and treats naive timestamps as UTC."""
    return folder.spark.read.schema(schema).parquet(folder.path)


def read_spread(folder: Folder, schema: StructType | str) -> DataFrame:
    """Like `read_parquet`, but increase parallelism for work that costs much more per row than a shuffle.

    Each row group is read by a single task, so the table is repartitioned if its scan would leave at least
    half of the cores idle. Other tables, including all large ones, are not shuffled.
    """
    spark = folder.spark
    df = read_parquet(folder, schema)
    num_files, size = folder.contents()
    target_tasks = min(spark.sparkContext.defaultParallelism, size // MIN_TASK_BYTES)
    if target_tasks < 2 or num_files > min(target_tasks, _MAX_FOOTERS):
        return df
    splits = min(
        sum(_count_row_groups(spark, uri) for uri in df.inputFiles()),
        num_files + size // _MIN_SPLIT_BYTES,
    )
    return df.repartition(target_tasks) if 2 * splits <= target_tasks else df


def publish_table(df: DataFrame, output_dir: Folder) -> DataFrame:
    """Write ``df`` as the next version under ``output_dir`` and read it back."""
    with output_dir.new_version() as staging_dir:
        df.write.parquet(staging_dir.path)
    return read_parquet(output_dir.current(), df.schema)


def materialize_as_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage. For large data, this is smaller and faster than a checkpoint."""
    folder = new_scratch_folder(df.sparkSession, label)
    df.write.parquet(folder.path)
    return read_parquet(folder, df.schema)


def write_reports(folder: Folder, reports: Mapping[str, DataFrame]) -> None:
    """Write each report as JSON Lines to ``reports/<name>`` in the folder."""
    writers = {
        name: report_df.write.options(**JSON_OPTIONS)
        for name, report_df in reports.items()
    }
    run_concurrently(
        folder.spark,
        (
            partial(writer.json, (folder / "reports" / name).path)
            for name, writer in writers.items()
        ),
    )


def read_report(
    folder: Folder, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a report written to the folder by `write_reports`."""
    return folder.spark.read.options(**JSON_OPTIONS).json(
        (folder / "reports" / name).path, schema
    )


def _count_row_groups(spark: SparkSession, uri: str) -> int:
    apache = spark._jvm.org.apache
    path = apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    input_file = apache.parquet.hadoop.util.HadoopInputFile.fromPath(
        path, spark._jsc.hadoopConfiguration()
    )
    with closing(apache.parquet.hadoop.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()
