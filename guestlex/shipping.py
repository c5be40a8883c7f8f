"""Distribute this package to the executors for jobs that run Python functions in their tasks."""

import io
import threading
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from guestlex import storage

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts = WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it need not be installed on them."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_path in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(source_path, source_path.relative_to(_PACKAGE_DIR.parent))
        zip_path = storage.child(
            storage.create_session_folder(spark, "code"),
            f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip",
        )
        storage.write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(storage.to_qualified_uri(spark, zip_path))
        _shipped_contexts.add(sc)
