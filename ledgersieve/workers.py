"""Package distribution and file system access for Python tasks on the executors."""

from __future__ import annotations

import io
import re
import zipfile
from pathlib import Path
from weakref import WeakSet

import pyarrow.fs as arrow_fs
from pyspark import SparkContext
from pyspark.sql import SparkSession

from ledgersieve.storage import Location, new_scratch_path

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so tasks can import it without installing it."""
    sc = spark.sparkContext
    package = Path(__file__).parent
    # If the package is not a directory, it came from an archive that spark-submit distributes.
    if sc in _shipped_contexts or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    zip_location = Location(spark, new_scratch_path(spark, "package") + ".zip")
    zip_location.write_bytes(buffer.getvalue())
    sc.addPyFile(zip_location.uri())
    _shipped_contexts.add(sc)


def resolve_arrow_path(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the PyArrow file system and path for a URI from :meth:`Location.uri`."""
    return arrow_fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
