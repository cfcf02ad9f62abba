"""Parquet exports that fully overwrite the previous export."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from ledgersieve.storage import Location, escape_glob, staging_folder

COMPRESSION = "snappy"


class ExportResult(NamedTuple):
    """A DataFrame over the exported files and the number of rows written."""

    rows: DataFrame
    row_count: int


def export_parquet(df: DataFrame, path: str, single_file: bool = False) -> ExportResult:
    """Write ``df``, unsorted and in parallel, as a folder of Snappy Parquet files.

    Files are staged next to ``path`` and swapped in once complete, so a failed write leaves the
    previous export intact. After the swap, the previous export is archived in ``_replaced``.
    Raises if ``path`` holds anything other than an export. ``single_file`` writes through a single
    task, so use it only for small feeds.
    """
    target = Location(df.sparkSession, path)
    # Upstream files can also be named "part-...", so require Spark's full filename pattern unless
    # there is a _SUCCESS marker.
    target.check_replaceable(
        "part-*" if (target / "_SUCCESS").exists() else "part-*-c[0-9]*"
    )
    observation = Observation()
    observed_df = (df.repartition(1) if single_file else df).observe(
        observation, count("*").alias("n")
    )
    with staging_folder(target.parent()) as staging_dir:
        observed_df.write.parquet(staging_dir.path, compression=COMPRESSION)
        if target.exists():
            target.set_aside()
        staging_dir.move_to(target)
    exported_df = df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
    return ExportResult(exported_df, observation.get["n"])
