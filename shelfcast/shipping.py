"""Distribute the library's source code to the executors."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from shelfcast.sources import files
from shelfcast.sources.scratch import create_scratch_folder

_shipped_to, _lock = WeakSet(), Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors, once per application.

    Does nothing if the library was imported from an archive, since ``--py-files`` has already distributed it.
    """
    package_dir = Path(__file__).parent
    with _lock:
        if spark.sparkContext in _shipped_to or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        zip_path = (
            f"{create_scratch_folder(spark, 'code')}/{package_dir.name}-modules.zip"
        )
        files.write_bytes(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))
        _shipped_to.add(spark.sparkContext)
