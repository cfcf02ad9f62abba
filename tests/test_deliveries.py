"""Tests for reading delivery folders from disk: paths, Parquet footers and schema drift."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType
from ledgersieve.sources.combined import combine, read_deliveries
from ledgersieve.sources.deliveries import DeliveryFolder
from ledgersieve.sources.footers import read_footers
from ledgersieve.storage import materialize
from tests.support import collect_tuples, write_file


def write_deliveries(folder: DeliveryFolder, **files: dict) -> DeliveryFolder:
    for subfolder, columns in files.items():
        write_file(Path(folder.root, subfolder, "part.parquet"), columns)
    return folder


def test_filename_is_unescaped_and_source_date_is_its_first_date(spark, tmp_path):
    expected_dates = {
        "2024-03-18/a.parquet": "2024-03-18",
        "2024-03-19+late/evening run/a.parquet": "2024-03-19",
        "2024-03-20/resend_of_2024-03-18/a.parquet": "2024-03-20",
        "2024-13-45/a.parquet": "2024-13-45",
        "day=2024-03-21/100% füße [1].parquet": "2024-03-21",
        "inbox/extract_2024-03-22.parquet": "2024-03-22",
        "top.parquet": "",
        "x 24-01-01/a.parquet": "",
    }
    root = tmp_path / "the [in]box + 5% é"
    for filename in [*expected_dates, "2024-03-18/notes.txt"]:
        write_file(root / filename, {"entry_id": [1]})
    df = read_deliveries(DeliveryFolder(spark, f"{root}/", date_in_root=False))
    assert df.columns == ["entry_id", "filename", "source_date"]
    assert dict(collect_tuples(df, "filename", "source_date")) == expected_dates


def test_date_in_root_takes_precedence_unless_disabled(spark, tmp_path):
    write_file(
        tmp_path / "day=2020-01-01/2021-01-01/day=2024-03-18/a.parquet",
        {"entry_id": [1]},
    )
    folder = DeliveryFolder(
        spark, str(tmp_path / "day=2020-01-01"), r"day=(\d{4}-\d\d-\d\d)"
    )
    assert read_deliveries(folder).first().source_date == "2020-01-01"
    assert (
        read_deliveries(replace(folder, date_in_root=False)).first().source_date
        == "2024-03-18"
    )


def test_empty_or_missing_folder_raises(folder):
    with pytest.raises(FileNotFoundError, match="no readable Parquet files"):
        read_deliveries(folder)
    with pytest.raises(FileNotFoundError, match="no folder"):
        read_deliveries(replace(folder, root=f"{folder.root}/missing"))


def test_provenance_column_collision_requires_rename(folder):
    write_deliveries(folder, a={"entry_id": [1], "filename": ["scan.pdf"]})
    with pytest.raises(ValueError, match="filename"):
        read_deliveries(folder)
    df = read_deliveries(replace(folder, rename={"filename": "attachment"}))
    assert collect_tuples(df, "attachment", "filename") == [
        ("scan.pdf", "a/part.parquet")
    ]


def test_feed_defaults_to_top_level_folder(folder):
    footers_df = read_footers(
        write_deliveries(folder, ledger={"id": [1]}, payments={"key": ["a"]})
    )
    assert collect_tuples(footers_df, "feed", "file_columns") == [
        ("ledger", [("id", "bigint")]),
        ("payments", [("key", "string")]),
    ]


def test_columns_are_matched_by_name_and_dropped_only_by_a_declared_schema(folder):
    write_deliveries(
        folder,
        a={"id": [1], "amount": [10]},
        b={"AMOUNT": [20], "note": ["x"], "id": [2]},
        c={"id": [3]},
    )
    combined = combine(folder, read_footers(folder))
    expected = [(1, 10, None), (2, 20, "x"), (3, None, None)]
    assert collect_tuples(combined.rows.drop("filename", "source_date")) == expected
    assert (combined.dropped, combined.converted) == ({}, {})
    projected = combine(
        folder, read_footers(folder), StructType.fromDDL("Note string, absent date")
    )
    assert projected.dropped == {"id": 3, "amount": 2}
    projected_df = projected.rows
    assert projected_df.columns[:2] == ["Note", "absent"]
    assert collect_tuples(projected_df, "Note", "absent") == [
        ("x", None),
        (None, None),
        (None, None),
    ]


def test_types_are_widened_across_files(folder):
    write_deliveries(
        folder,
        a={
            "id": pa.array([1], pa.int16()),
            "amount": pa.array([Decimal("1.125")], pa.decimal128(5, 3)),
            "origin": pa.array([{"n": 1}], pa.struct({"n": pa.int32()})),
        },
        b={
            "id": [2**40],
            "amount": [Decimal("123456789.5")],
            "origin": [{"n": 2**40, "m": "x"}],
        },
    )
    combined = combine(folder, read_footers(folder))
    assert combined.converted == {}
    assert collect_tuples(combined.rows, "id", "amount", "origin") == [
        (1, Decimal("1.125"), (1, None)),
        (2**40, Decimal("123456789.5"), (2**40, "x")),
    ]


PRE_EPOCH_TIMESTAMP = datetime(1969, 1, 1, 1, 2, 3, 4)


@pytest.mark.parametrize(
    ("first", "second", "values"),
    [
        ([None], ["x"], [None, "x"]),
        ([[]], [["x"]], [[], ["x"]]),
        ([2**63 - 1], [Decimal("2.5")], [2**63 - 1, Decimal("2.5")]),
        ([Decimal("2.5")], pa.array([1], pa.int8()), [Decimal("2.5"), 1]),
        ([-1], pa.array([2**64 - 1], pa.uint64()), [-1, 2**64 - 1]),
        (pa.array([1], pa.int16()), [2.5], [1, 2.5]),
        (
            [PRE_EPOCH_TIMESTAMP.date()],
            [PRE_EPOCH_TIMESTAMP],
            [datetime(1969, 1, 1), PRE_EPOCH_TIMESTAMP],
        ),
        (
            pa.array([PRE_EPOCH_TIMESTAMP], pa.timestamp("ns")),
            [PRE_EPOCH_TIMESTAMP],
            [PRE_EPOCH_TIMESTAMP, PRE_EPOCH_TIMESTAMP],
        ),
        ([12], [12.75], [12, 12.75]),
        ([12.75], [12], [12.75, 12]),
        ([Decimal("1.24")], [123456.509], [1.24, 123456.509]),
        ([2**63 - 1], [0.5], [2**63 - 1, Decimal("0.5")]),
        ([2**63 - 1], [1e300], [str(2**63 - 1), "1.0E300"]),
        ([1], ["A1"], ["1", "A1"]),
        (["A1"], [1], ["A1", "1"]),
        ([Decimal(10**37 + 1)], [Decimal("0.25")], [str(10**37 + 1), "0.25"]),
        ([{"n": [1]}], [{"N": ["x"]}], [(["1"],), (["x"],)]),
        ([{"m": 1, "n": None}], [True], ['{"m":1,"n":null}', "true"]),
        (
            [PRE_EPOCH_TIMESTAMP.time()],
            [Decimal(10**40)],
            ["01:02:03.000004", str(10**40)],
        ),
    ],
)
def test_narrower_type_in_first_file_causes_no_data_loss(folder, first, second, values):
    df = read_deliveries(
        write_deliveries(folder, a={"value": first}, b={"value": second})
    )
    assert [value for _, value in collect_tuples(df, "filename", "value")] == values


def test_incompatible_types_are_cast_and_reported(folder):
    write_deliveries(
        folder,
        a={"id": [1], "amount": [10]},
        b={"id": [2, 3], "amount": ["20", "n/a"]},
        c={"id": [4], "Amount": [[40]]},
        d={"id": [5, 6, 7], "amount": [12.75, 13.0, None]},
    )
    combined = combine(
        folder, read_footers(folder), StructType.fromDDL("id long, amount long")
    )
    assert (combined.converted, combined.changed) == ({"amount": 3}, {"amount": 3})
    amounts = [amount for _, amount in collect_tuples(combined.rows, "id", "amount")]
    assert amounts == [10, 20, None, None, 12, 13, None]


def test_corrupt_files_are_counted_and_skipped(folder):
    write_deliveries(folder, good={"id": [1]})
    valid_bytes = Path(folder.root, "good/part.parquet").read_bytes()
    # Synthetic corruption: an empty file, non-Parquet data, a truncated file and a corrupt footer.
    corrupt_contents = [
        b"",
        b"x",
        valid_bytes[:-20],
        valid_bytes[:-60] + b"\xff" * 52 + valid_bytes[-8:],
    ]
    for i, content in enumerate(corrupt_contents):
        Path(folder.root, f"{i}.parquet").write_bytes(content)
    combined = combine(folder, read_footers(folder), numbered=True)
    assert combined.unreadable == 4
    assert collect_tuples(combined.rows) == [(1, 0, "good/part.parquet", "")]


def test_detects_and_reads_each_timestamp_encoding(folder):
    epoch_nanos = 1_700_000_000_123_456_789
    write_deliveries(
        folder, nanos={"nanos": pa.array([epoch_nanos], pa.timestamp("ns"))}
    )
    micros = pa.array([epoch_nanos // 1000], pa.timestamp("us"))
    write_deliveries(folder, micros={"micros": micros})
    int96_path = Path(folder.root, "old.parquet")
    write_file(int96_path, {"old": micros}, use_deprecated_int96_timestamps=True)
    assert collect_tuples(read_footers(folder).selectExpr("inline(file_columns)")) == [
        ("micros", "timestamp_ntz"),
        ("nanos", "timestamp_nanos"),
        ("old", "timestamp"),
    ]
    combined = combine(folder, read_footers(folder))
    summary_df = combined.rows.selectExpr(
        "max(nanos)", "unix_micros(max(old))", "count(micros)"
    )
    assert collect_tuples(summary_df) == [(micros[0].as_py(), epoch_nanos // 1000, 1)]
    assert combined.changed == {"nanos": 1}


def test_nanosecond_timestamps_keep_timezone_and_round_down_at_any_nesting_level(
    folder,
):
    tz_aware_type = pa.timestamp("ns", "Asia/Tokyo")
    list_type = pa.list_(pa.timestamp("ns"))
    write_deliveries(
        folder,
        a={
            "at": pa.array([-1], tz_aware_type),
            "seen": pa.array([[1000, 2001, None]], list_type),
        },
    )
    combined = combine(folder, read_footers(folder))
    assert combined.rows.dtypes[:2] == [
        ("at", "timestamp"),
        ("seen", "array<timestamp_ntz>"),
    ]
    assert collect_tuples(combined.rows.selectExpr("unix_micros(at)")) == [(-1,)]
    assert combined.changed == {"at": 1, "seen": 1}


def test_reads_hidden_files_but_skips_temporary_folders(folder):
    filenames = [".held/a.parquet", "2025-01-01/a.parquet", "2025-01-02/_late.parquet"]
    filenames += ["_day=2025-01-04/a.parquet", "_resent/2025-01-03/a.parquet"]
    for filename in [*filenames, "out/_temporary/0/part.parquet"]:
        write_file(Path(folder.root, filename), {"id": [1, 2, 3]}, row_group_size=2)
    combined = combine(folder, read_footers(folder), numbered=True)
    expected = [
        (filename, row_index, row_index + 1)
        for filename in filenames
        for row_index in range(3)
    ]
    assert collect_tuples(combined.rows, "filename", "_row_index", "id") == expected
    assert (combined.unfinished, combined.unreadable) == (1, 0)


def test_columns_that_differ_only_in_case_are_both_kept(folder):
    write_deliveries(folder, a={"amount": [1]}, b={"Amount": [20], "amount": [2]})
    combined = combine(folder, read_footers(folder))
    assert collect_tuples(combined.rows, "amount", "Amount_2") == [(1, None), (2, 20)]
    assert combined.renamed == {"Amount_2": 1}


def test_file_arriving_after_footer_scan_is_not_read(folder):
    footers_df = materialize(
        read_footers(write_deliveries(folder, a={"id": [1]})), "footers"
    )
    assert collect_tuples(
        combine(write_deliveries(folder, b={"id": ["x"]}), footers_df).rows, "id"
    ) == [(1,)]


def test_collected_metadata_and_query_plan_scale_with_schema_count_not_file_count(
    folder,
):
    write_deliveries(
        folder,
        **{f"f{n % 90}/{n}": {"id": [n if n % 2 else str(n)]} for n in range(2000)},
    )
    footers_df = materialize(
        read_footers(write_deliveries(folder, a={"odd": [1]})), "footers"
    )
    combined = combine(folder, footers_df)
    assert len(combined.layouts) == 3
    assert collect_tuples(
        combined.rows.selectExpr("count(*)", "count(DISTINCT id)")
    ) == [(2001, 2000)]
    plan = combined.rows._jdf.queryExecution().optimizedPlan().toString()
    assert (
        "part.parquet" not in plan and plan.count("MapInArrow") == 1 and "Union" in plan
    )
