"""Make this package importable where Python tasks run."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

PACKAGE = Path(__file__).resolve().parent.parent
_shipped: dict[str, tempfile.TemporaryDirectory] = {}


def ship_package(spark: SparkSession) -> None:
    """Send the package to the executors, once per application, as
    ``spark-submit --py-files`` does. Executors fetch it from Spark itself."""
    application = spark.sparkContext.applicationId
    if application not in _shipped:
        folder = _shipped[application] = tempfile.TemporaryDirectory()
        archive = shutil.make_archive(f"{folder.name}/{PACKAGE.name}_package", "zip",
                                      PACKAGE.parent, PACKAGE.name)
        spark.sparkContext.addPyFile(archive)
