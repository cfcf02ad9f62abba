"""Run corpus pipeline stages, checkpointing each one so that an interrupted run can resume."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.llm import corpus
from ledgersieve.storage import Location, escape_glob, staging_folder

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

LINEAGE_FILE = "_made_from.json"
INPUT_TABLES = ("documents", "labels", "benchmark")


def require_new_location(spark: SparkSession, path: str) -> Location:
    """Return the output location, failing fast if it already exists."""
    target = Location(spark, path)
    if target.exists():
        raise FileExistsError(f"{path} exists already, and is left as it is.")
    return target


def write_atomically(
    df: DataFrame, target: Location, lineage: Mapping | None = None
) -> None:
    """Write Parquet to a staging folder, then move it to ``target`` once it is complete."""
    with staging_folder(target.parent()) as staging:
        df.write.parquet(staging.path)
        if lineage:
            (staging / LINEAGE_FILE).write_text(json.dumps(lineage))
        staging.move_to(target)


def _table_sizes(folder: Location) -> dict[str, int]:
    tables = (folder / f"{name}.parquet" for name in INPUT_TABLES)
    return {table.uri(): table.size() for table in tables if table.exists()}


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], folder: str, work_dir: str
) -> DataFrame:
    """Run the stages on the documents of the corpus in ``folder`` and return the final output.

    Each output is checkpointed under ``work_dir`` and read back, and its row count is logged.
    Existing checkpoints are reused, but raise ``ValueError`` if the stage names or the input table
    paths or sizes differ. Settings are not tracked, so use a new ``work_dir`` after changing them.
    """
    docs = corpus.table(spark, folder, "documents")
    sizes = _table_sizes(Location(spark, folder))
    for stage_num, (name, stage) in enumerate(stages, 1):
        checkpoint = Location(spark, work_dir) / f"{stage_num}-{name}"
        lineage = {
            "tables": sizes,
            "stages": [stage_name for stage_name, _ in stages[:stage_num]],
        }
        if not checkpoint.exists():
            write_atomically(stage(spark, docs, folder), checkpoint, lineage)
        elif (checkpoint / LINEAGE_FILE).read_json() != lineage:
            raise ValueError(
                f"{checkpoint.path} was made from other input, and is left as it is."
            )
        docs = spark.read.parquet(escape_glob(checkpoint.path))
        if log.isEnabledFor(logging.INFO):
            log.info(
                "After %s there are %s rows, in %s.",
                name,
                docs.count(),
                checkpoint.path,
            )
    return docs
