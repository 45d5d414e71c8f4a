"""Make this package importable in the executors' Python workers."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from checklake.sources import files
from checklake.sources.scratch import new_scratch_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the package's source files and distribute them to the executors, once per application."""
    package_dir = Path(__file__).resolve().parent
    with _ship_lock:
        # If the package is not a directory, it was imported from an archive passed to --py-files.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        zip_path = files.qualify_path(
            spark, f"{new_scratch_folder(spark, package_dir.name)}.zip"
        )
        files.create_binary_file(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _shipped_contexts.add(spark.sparkContext)
