"""Tests for Parquet files with a valid footer but corrupt pages. The corruption is synthetic."""

import io
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from ledgersieve.plans.daily import read_manifest, run_daily
from ledgersieve.plans.ingest import run_combine
from ledgersieve.sources.deliveries import DeliveryFolder, outliving_damage
from ledgersieve.sources.landings import LandingLog
from ledgersieve.sources.parquet_files import MAGIC, pages_are_intact, parse_footer
from ledgersieve.streaming.exports import read_appended, start_export
from tests.support import collect_tuples, write_file

GOOD = "2024-03-18/part.parquet"
DAMAGED = "2024-03-19/part.parquet"


def write_corrupt_delivery(folder: DeliveryFolder, filename: str = DAMAGED) -> None:
    write_file(Path(folder.root, GOOD), {"entry_id": [1, 2]})
    write_file(Path(folder.root, filename), {"entry_id": range(100, 200)})
    with Path(folder.root, filename).open("r+b") as file:
        file.seek(len(MAGIC))
        file.write(b"\xff" * 64)
    assert parse_footer(pa.OSFile(f"{folder.root}/{filename}")).metadata.num_rows == 100


def test_daily_job_reports_corrupt_file_and_exports_valid_files(
    spark, folder, tmp_path
):
    write_corrupt_delivery(folder)
    output = str(tmp_path / "out")
    assert collect_tuples(run_daily(folder, output).export, "entry_id") == [(1,), (2,)]
    manifest = collect_tuples(
        read_manifest(spark, output), "path", "state", "exported_rows"
    )
    assert manifest == [(GOOD, "loaded", 2), (DAMAGED, "unreadable", 0)]


def test_combine_tolerates_corruption_in_file_hidden_from_spark(folder, tmp_path):
    write_corrupt_delivery(folder, "2024-03-19/_late.parquet")
    df, findings = run_combine(folder, str(tmp_path / "out"))
    assert collect_tuples(df, "entry_id") == [(1,), (2,)]
    assert findings.of("unreadable_files") == {"": 1}


def test_stream_skips_corrupt_file_and_ingests_it_after_repair(spark, folder, tmp_path):
    output = str(tmp_path / "out")
    landing_log = LandingLog(
        folder, f"{output}/landings", StructType.fromDDL("entry_id bigint")
    )

    def run_stream_and_count_rows() -> int:
        landing_log.scan()
        start_export(landing_log.new_rows(), "entry_id", output).awaitTermination()
        return read_appended(spark, output).count()

    write_corrupt_delivery(folder)
    assert run_stream_and_count_rows() == 2
    write_file(Path(folder.root, DAMAGED), {"entry_id": [3]})
    assert run_stream_and_count_rows() == 3
    history = collect_tuples(landing_log.history(), "filename", "state", "file_version")
    assert history == [
        (GOOD, "loaded", 1),
        (DAMAGED, "loaded", 1),
        (DAMAGED, "unreadable", None),
    ]


def test_page_checksum_detects_modified_value(tmp_path):
    path = tmp_path / "part.parquet"
    options = {
        "compression": "none",
        "write_page_checksum": True,
        "write_statistics": False,
    }
    write_file(path, {"narrative": ["rent"]}, **options)
    assert pages_are_intact(pa.BufferReader(path.read_bytes()))
    assert not pages_are_intact(
        pa.BufferReader(path.read_bytes().replace(b"rent", b"tent"))
    )


def test_storage_error_is_not_treated_as_corruption(tmp_path):
    class FailingPageReader(io.BytesIO):
        def read(self, size: int) -> bytes:
            if self.tell() == len(MAGIC):
                raise OSError("connection reset")
            return super().read(size)

    path = tmp_path / "part.parquet"
    write_file(path, {"entry_id": range(50_000)}, row_group_size=20_000)
    assert pages_are_intact(pa.BufferReader(path.read_bytes()))
    with pytest.raises(RuntimeError, match="storage failed"):
        pages_are_intact(FailingPageReader(path.read_bytes()))


def test_job_is_not_retried_on_errors_unrelated_to_corruption(spark, folder):
    attempts = []

    @outliving_damage
    def run_failing_job(folder: DeliveryFolder) -> None:
        attempts.append(folder.check_pages)
        spark.sql("SELECT raise_error('out of luck')").collect()

    with pytest.raises(Exception, match="out of luck"):
        run_failing_job(folder)
    assert attempts == [False]
