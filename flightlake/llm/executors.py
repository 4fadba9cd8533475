"""Make this library importable in the executors' Python workers."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import flightlake
from flightlake.sources import files
from flightlake.sources.scratch import make_scratch_path

_ARCHIVE_NAME = f"flightlake-{flightlake.__version__}.zip"
_DISTRIBUTION_LOCK = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Ship the library source to the executors via shared scratch storage, if not already added."""
    with _DISTRIBUTION_LOCK:
        if not any(
            path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
        ):
            path = make_scratch_path(spark, _ARCHIVE_NAME)
            files.write_bytes(spark, path, _zip_library_source())
            spark.sparkContext.addPyFile(path)


def _zip_library_source() -> bytes:
    package_dir = Path(flightlake.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    return buffer.getvalue()
