"""Warning history across runs, so that users only need to review what has changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from ledgersieve.functions.paths import SOURCE_DATE
from ledgersieve.operators import volume
from ledgersieve.operators.duplicates import duplicates_per_date
from ledgersieve.operators.validation import count_mandatory_nulls
from ledgersieve.sinks.batch_folders import BATCH, BatchFolders
from ledgersieve.storage import Location

WARNING_SCHEMA = "finding string, subject string, value bigint"


def compute_warnings(df: DataFrame, key: str) -> DataFrame:
    """Compute the daily job's warnings for ``df``: null keys, duplicates and low-volume dates."""
    nulls_df = count_mandatory_nulls(df).filter("null_count > 0")
    duplicates_df = duplicates_per_date(df, key)
    low_volume_df = volume.flag_low_volume(volume.count_rows_per_date(df)).filter(
        "is_low"
    )
    return (
        nulls_df.select(lit("null_values"), "column_name", "null_count")
        .union(
            duplicates_df.select(
                lit("duplicates_on_date"), SOURCE_DATE, "duplicate_rows"
            )
        )
        .union(low_volume_df.select(lit("low_volume"), SOURCE_DATE, "row_count"))
        .toDF("finding", "subject", "value")
    )


class RunHistory:
    """Stored warnings for named runs, in the order the runs were recorded."""

    def __init__(self, spark: SparkSession, path: str):
        self._runs = BatchFolders(Location(spark, path))
        self._schema = StructType.fromDDL(WARNING_SCHEMA)

    def _batches(self) -> dict[str, int]:
        """Map each run name to its latest batch ID, ordered by when the run was first recorded."""
        return {
            self._runs.note(batch_id)["run"]: batch_id
            for batch_id in self._runs.numbers()
        }

    def record(self, run_name: str, warnings_df: DataFrame) -> None:
        """Store a run's warnings, replacing any previously recorded under the same name."""
        self._runs.append(warnings_df.to(self._schema), {"run": run_name})

    def changes(self, run_name: str) -> DataFrame:
        """Classify warnings as new, changed, unchanged or resolved relative to the previous run."""
        batches = self._batches()
        if run_name not in batches:
            raise ValueError(f"No run has been recorded as {run_name!r}.")
        batch_ids = list(batches.values())[: list(batches).index(run_name) + 1][-2:]
        is_current_run = col(BATCH) == batches[run_name]
        value = col("value")
        before = col("value_before")
        after = col("value_after")
        change_type = (
            when(before.isNull(), "new")
            .when(after.isNull(), "resolved")
            .when(before == after, "unchanged")
            .otherwise("changed")
        )
        return (
            self._runs.read(self._schema, batch_ids)
            .groupBy("finding", "subject")
            .agg(
                F.max(when(~is_current_run, value)).alias("value_before"),
                F.max(when(is_current_run, value)).alias("value_after"),
            )
            .withColumn("change", change_type)
        )
