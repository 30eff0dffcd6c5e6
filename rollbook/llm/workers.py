"""Distribute the library to executors so Python workers can import it."""

import io
import threading
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from rollbook.sources.filesystem import StoragePath
from rollbook.workspace import shared_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to all current and future executors, once per application.

    The archive is stored outside the run's intermediate results because an executor may start after they are cleaned
    up. If the library is running from an archive, it was already distributed via ``--py-files`` and this is a no-op.
    """
    sc = spark.sparkContext
    with _lock:
        if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        archive = (
            StoragePath(spark, shared_folder(spark))
            / f"rollbook-code-{uuid.uuid4().hex}.zip"
        )
        archive.create_bytes(_zip_package())
        sc.addPyFile(str(archive))
        _shipped_contexts.add(sc)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()
