"""Setup required before an operator runs on the executors' Python workers."""

from __future__ import annotations

import threading
from pathlib import Path
from zipfile import ZipFile

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_PACKAGE_DIR = Path(__file__).parents[1]
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6_000_000
_ship_library_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the workers and lower the Arrow batch size unless it is already set.

    Spark's default is about ten times larger, and a task holds several off-heap copies of a batch.
    """
    _ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _ship_library(spark: SparkSession) -> None:
    """Zip the package and ship it to the executors once per application, like ``--py-files``.

    Does nothing if the package was itself imported from an archive.
    """
    archive = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{_PACKAGE_DIR.name}.zip"
    )
    with _ship_library_lock:
        if archive.exists() or not _PACKAGE_DIR.is_dir():
            return
        archive.parent.mkdir(exist_ok=True)
        with ZipFile(archive, "w") as zip_file:
            for module in _PACKAGE_DIR.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        spark.sparkContext.addPyFile(str(archive))
