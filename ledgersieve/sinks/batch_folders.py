"""An append-only Parquet table partitioned by batch number."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from ledgersieve.sinks.export import COMPRESSION
from ledgersieve.storage import Location, escape_glob, staging_folder

BATCH = "batch_no"
METADATA_NAME = "_note.json"


class BatchFolders:
    """A single-writer table of ``batch_no=N`` partitions, each with data and a metadata file.

    A batch is written to a hidden staging folder and committed atomically by renaming it.
    Existing batches are never rewritten or deleted.
    """

    def __init__(self, location: Location):
        self.location = location

    def _folder(self, number: int) -> Location:
        return self.location / f"{BATCH}={number}"

    def numbers(self) -> list[int]:
        name_parts = (name.partition("=") for name in self.location.children())
        return sorted(int(number) for name, _, number in name_parts if name == BATCH)

    def has(self, number: int) -> bool:
        return self._folder(number).exists()

    def note(self, number: int) -> dict[str, Any]:
        return (self._folder(number) / METADATA_NAME).read_json()

    def append(
        self,
        df: DataFrame,
        metadata: Mapping[str, Any],
        metrics: Mapping[str, Column] | None = None,
        rows_per_file: int | None = None,
        number: int | None = None,
    ) -> dict[str, Any]:
        """Append a batch, using the next batch number by default.

        The row count (``rows``) and ``metrics`` are added to the stored and returned metadata.
        """
        if number is None:
            self.location.check_replaceable(f"{BATCH}=*")
            number = max(self.numbers(), default=-1) + 1
        observation, metrics = Observation(), {"rows": count("*"), **(metrics or {})}
        observed_df = df.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
        with staging_folder(self.location) as staging_dir:
            writer = observed_df.write.option("maxRecordsPerFile", rows_per_file or 0)
            writer.parquet(staging_dir.path, compression=COMPRESSION)
            metadata = {**metadata, **observation.get}
            (staging_dir / METADATA_NAME).write_text(json.dumps(metadata))
            staging_dir.move_to(self._folder(number))
        return metadata

    def read(
        self, schema: StructType, numbers: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given batches, or all by default, including the ``batch_no`` column."""
        spark = self.location.spark
        schema = StructType(list(schema)).add(BATCH, "long")
        numbers = self.numbers() if numbers is None else numbers
        if not numbers:
            return spark.createDataFrame([], schema).limit(0)
        reader = spark.read.schema(schema).option("basePath", self.location.path)
        return reader.parquet(
            *(escape_glob(self._folder(number).path) for number in numbers)
        )
