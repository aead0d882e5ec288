"""Make this package importable in Python tasks, even if it is not installed on the executors."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

from lodgemart.sources import files
from lodgemart.sources.scratch import session_folder

_PACKAGE_DIR = Path(__file__).parent
_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package into scratch space and ship it to the executors, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        # If the package is not a directory, it came from an archive that Spark already distributes.
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        zip_path = f"{session_folder(spark)}/{_PACKAGE_DIR.name}-{uuid4().hex}.zip"
        files.create_file(spark, zip_path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, zip_path))
        _shipped_app_ids.add(sc.applicationId)
