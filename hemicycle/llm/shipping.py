"""Make this package importable in Python workers, whether or not it is installed on the executors."""

from __future__ import annotations

from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import SparkSession

from hemicycle.sources import files
from hemicycle.sources.scratch import get_application_folder

_PACKAGE_DIR = Path(__file__).parent.parent
_shipped_app_ids: set[str] = set()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package sources and distribute them with ``addPyFile``, once per application.

    Does nothing if the package was loaded from an archive, since Spark already has that archive.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = BytesIO()
        zip_path = f"{get_application_folder(spark)}/{_PACKAGE_DIR.name}-sources.zip"
        with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        files.write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)
