"""End-to-end tests for the batch jobs."""

import json
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgersieve.plans.daily import (
    Settings,
    is_complete,
    read_findings,
    read_manifest,
    run_analysis,
    run_daily,
)
from ledgersieve.storage import Location
from tests.support import file_contents, collect_tuples, write_file

SMALL_REPORT = {
    "total_rows": 15,
    "unique_ids": 9,
    "duplicate_rows": 6,
    "duplicate_rate_pct": 40.0,
    "appearances_distribution": [
        {"appearances": 1, "number_of_ids": 6},
        {"appearances": 2, "number_of_ids": 3},
        {"appearances": 3, "number_of_ids": 1},
    ],
    "top_duplicate_ids": [
        {"entry_id": key, "appearances": count}
        for key, count in zip(
            ["B", "A", "D", None, *"CEFGHI"], [3, 2, 2, 2, 1, 1, 1, 1, 1, 1]
        )
    ],
    "duplicates_per_date": [
        {"source_date": "2024-03-18", "duplicate_rows": 4},
        {"source_date": "2024-03-25", "duplicate_rows": 2},
        {"source_date": "2024-03-19", "duplicate_rows": 1},
    ],
    "average_lag_days": 4.7,
    "lag_distribution": {"7": 2, "0": 1},
    "exact_copies": 3,
    "copies_with_changes": 1,
    "columns_that_changed": {"amount": 1},
}


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "out"


def read_report_json(output_dir: Path) -> dict:
    return json.loads((output_dir / "duplicate_analysis.json").read_text())


def read_export(output_dir: Path) -> pa.Table:
    return pq.read_table(output_dir / "combined.parquet")


def test_daily_run_writes_report_findings_and_full_export(spark, small_folder, output):
    input_snapshot = file_contents(small_folder.root)
    result = run_daily(small_folder, str(output))
    assert (result.key, result.most_affected_date) == ("entry_id", "2024-03-18")
    assert list(read_report_json(output).items()) == list(SMALL_REPORT.items())
    assert collect_tuples(read_findings(spark, str(output))) == [
        ("date_folders", "", 4, False),
        ("duplicate_rows", "", 6, False),
        ("duplicates_on_date", "2024-03-18", 4, True),
        ("duplicates_on_date", "2024-03-19", 1, True),
        ("duplicates_on_date", "2024-03-25", 2, True),
        ("exported_rows", "", 15, False),
        ("low_volume", "2024-03-20", 1, True),
        ("null_values", "entry_id", 2, True),
        ("total_rows", "", 15, False),
        ("unique_ids", "", 9, False),
    ]
    assert read_export(output).column_names == [
        "entry_id",
        "amount",
        "filename",
        "source_date",
    ]
    assert sum(read_export(output)["amount"].to_pylist()) == 545
    for part_file in (output / "combined.parquet").glob("*.parquet"):
        assert (
            pq.read_metadata(part_file).row_group(0).column(0).compression == "SNAPPY"
        )
    assert file_contents(small_folder.root) == input_snapshot
    assert [row[1:] for row in collect_tuples(read_manifest(spark, str(output)))] == [
        ("loaded", row_count, row_count, 4, "amount,entry_id")
        for row_count in (6, 4, 1, 4)
    ]


def test_deduplication_applies_to_checks_and_export_but_not_report(
    small_folder, output
):
    settings = Settings(remove_duplicates=True, single_file=True)
    findings = run_daily(small_folder, str(output), settings).findings
    assert read_report_json(output) == SMALL_REPORT
    assert (findings.of("kept_rows"), findings.of("removed_rows")) == (
        {"": 10},
        {"": 5},
    )
    assert findings.of("null_values") == {"entry_id": 1}
    amounts = {
        row["entry_id"]: row["amount"] for row in read_export(output).to_pylist()
    }
    assert (len(amounts), amounts["A"], amounts[None]) == (10, 11, 3)
    assert len(list((output / "combined.parquet").glob("*.parquet"))) == 1


def test_analysis_overwrites_report_and_skips_export(small_folder, output):
    Location(small_folder.spark, str(output / "duplicate_analysis.json")).write_text(
        "x" * 9000
    )
    assert run_analysis(small_folder, str(output)).export is None
    assert read_report_json(output) == SMALL_REPORT
    assert not (output / "combined.parquet").exists()


def test_interrupted_rerun_recovers_on_restart(spark, small_folder, output):
    def interrupt_on_export(step: str) -> None:
        if step == "export":
            raise KeyboardInterrupt

    run_daily(small_folder, str(output))
    for day, key in [("2024-03-18", "Y"), ("2024-03-26", "Z")]:
        columns = {"entry_id": [key], "amount": [Decimal("1.00")]}
        write_file(Path(small_folder.root, day, "part.parquet"), columns)
    with pytest.raises(KeyboardInterrupt):
        run_daily(small_folder, str(output), on_step=interrupt_on_export)
    assert not is_complete(Location(spark, str(output)))
    for stale_file in ["part-9.parquet", "_temporary/0/task_0_m_0/part-8.parquet"]:
        write_file(output / "combined.parquet" / stale_file, {"entry_id": ["stale"]})

    run_daily(small_folder, str(output))
    assert is_complete(Location(spark, str(output)))
    assert read_report_json(output)["total_rows"] == 11
    assert sorted(read_export(output)["entry_id"].drop_null().to_pylist()) == list(
        "ABBEFGHIYZ"
    )


def test_preserves_arbitrary_column_names_and_types(folder, output):
    columns = {
        "the.key `id`": pa.array([1]),
        "count": pa.array([Decimal("-12345678901234567890.123")]),
        "naive time": pa.array([datetime(1500, 3, 9, 2, 30, 0, 1)]),
        "instant": pa.array([datetime(2024, 1, 1, tzinfo=timezone.utc)]),
        "value": pa.array([date(1, 1, 1)]),
        "key": pa.array([[None, b"\x00\xff"]]),
        "item": pa.array([{"a.b": [1.5]}]),
        "lag": pa.array([{"b": 1, "a": None}], pa.map_(pa.string(), pa.int32())),
    }
    for day in ("2024-01-01", "2024-01-02"):
        write_file(Path(folder.root, day, "a.parquet"), columns)
    settings = Settings(
        key="the.key `id`", mandatory=["the.key `id`"], remove_duplicates=True
    )
    result = run_daily(folder, str(output), settings)
    assert result.report["exact_copies"] == 1
    assert result.report["top_duplicate_ids"] == [{"the.key `id`": 1, "appearances": 2}]
    assert result.findings.of("null_values") == {"the.key `id`": 0}
    assert (
        read_export(output).select(list(columns)).to_pylist()
        == pa.table(columns).to_pylist()
    )


def test_line_number_ordering_allows_nulls_and_ties(folder, output):
    columns = {
        "entry_id": [1, 1, 2, 2, 3, 3],
        "line_no": [9, 8, None, None, 5, 5],
        "amount": [1, 2, 3, 4, 5, 5],
        "extracted_by": list("abcdef"),
    }
    write_file(Path(folder.root, "2024-01-01/a.parquet"), columns)
    settings = Settings(ignored=["extracted_by"], remove_duplicates=True)
    report = run_daily(folder, str(output), settings).report
    assert (report["unique_ids"], report["exact_copies"]) == (3, 1)
    assert report["columns_that_changed"] == {"amount": 2}
    assert sorted(read_export(output)["extracted_by"].to_pylist()) == ["a", "d", "f"]


def test_empty_files_produce_zero_counts(folder, output, caplog):
    write_file(
        Path(folder.root, "2024-01-01/a.parquet"), {"own_id": pa.array([], pa.int64())}
    )
    result = run_daily(
        folder, str(output), Settings(key="own_id", remove_duplicates=True)
    )
    assert not any(result.report.values())
    assert (result.most_affected_date, result.findings.of("exported_rows")) == (
        "none",
        {"": 0},
    )
    assert set(result.findings.of("missing_column")) == {"transaction_id", "entry_id"}
    assert "no rows" in caplog.text


def test_missing_key_column_raises(folder, output):
    write_file(Path(folder.root, "2024-01-01/a.parquet"), {"amount": [1]})
    with pytest.raises(ValueError, match="amount"):
        run_daily(folder, str(output))


@pytest.mark.parametrize("relative", ["", "out", "..", "../in/../in/out"])
def test_output_must_not_overlap_the_input(small_folder, relative):
    with pytest.raises(ValueError, match="overlaps"):
        run_daily(small_folder, f"{small_folder.root}/{relative}")
