"""Save and load a fitted classifier as a single file on any file system Spark can access."""

import io

import numpy as np
from pyspark.sql import SparkSession

from flightlake.sources import files


def save_arrays(spark: SparkSession, path: str, **arrays: np.ndarray | float) -> None:
    """Write named arrays to `path` as a compressed NumPy archive. Fail if `path` exists."""
    if files.exists(spark, path):
        raise FileExistsError(path)
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    files.write_bytes(spark, path, buffer.getvalue())


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by `save_arrays`."""
    return dict(np.load(io.BytesIO(files.read_bytes(spark, path))))
