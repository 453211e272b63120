"""Distribute this package to Spark executors so that Python tasks can import it."""

import io
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from latecast.sources.folders import new_scratch_folder

_contexts_with_package: WeakSet = WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it does not need to be installed on them."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _lock:
        if sc in _contexts_with_package or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        scratch_dir = new_scratch_folder(spark, "package")
        zip_path = scratch_dir / f"{scratch_dir.name}.zip"
        zip_path.write_bytes(zip_buffer.getvalue())
        sc.addPyFile(zip_path.uri())
        _contexts_with_package.add(sc)
