"""Tests for streaming jobs, covering restarts between deliveries and micro-batch replay."""

import os
from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgersieve import Feed
from ledgersieve.plans.latest_table import LatestTable
from ledgersieve.sinks.dated_table import DatePartitionedTable
from ledgersieve.sources.footers import FOOTER_SCHEMA
from ledgersieve.sources.landings import LandingLog
from ledgersieve.streaming import exports, monitors
from ledgersieve.streaming.running import STATE_STORE_SETTING
from tests.support import (
    create_deliveries_df,
    create_df,
    settings,
    collect_tuples,
    write_file,
)

KEY = "entry_id"
FEED = Feed(KEY, line="line_no")
SCHEMA = "entry_id int, note string"


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def feed_stream(folder, output) -> Callable:
    """Write each batch, process it, then replay it to simulate a crash before the commit."""

    def run(start_query: Callable, *batches: DataFrame) -> None:
        for batch_id, batch_df in enumerate(batches):
            batch_df.coalesce(1).write.parquet(folder.root, mode="append")
            start_query(folder.raw_stream(batch_df.schema)).awaitTermination()
            for commit_file in Path(output, "progress/commits").iterdir():
                if commit_file.name.lstrip(".").split(".")[0] == str(batch_id):
                    commit_file.unlink()
            replay_query = start_query(folder.raw_stream(batch_df.schema))
            replay_query.awaitTermination()
            assert replay_query.lastProgress.batchId == batch_id
            assert "addBatch" in replay_query.lastProgress.durationMs

    return run


@pytest.fixture
def landings(folder, output) -> LandingLog:
    return LandingLog(
        folder, f"{output}/landings", StructType.fromDDL("entry_id long"), 1
    )


@pytest.fixture
def run_export(spark, landings, output) -> Callable:
    """Export newly landed files and return the reports for all batches so far."""

    def run() -> list:
        landings.scan()
        exports.start_export(landings.new_rows(), KEY, output).awaitTermination()
        return exports.batch_reports(spark, output)

    return run


def test_exports_each_file_once_including_late_arrivals(
    spark, folder, output, run_export
):
    write_file(Path(folder.root, "day=2024-01-09/a.parquet"), {KEY: [1, None]})
    assert run_export() == [(0, 2, 1)]
    late_file = Path(folder.root, "old/2024-01-01+late/a b.parquet")
    write_file(late_file, {KEY: [1]})
    os.utime(late_file, (86400, 86400))
    assert run_export() == run_export() == [(0, 2, 1), (1, 1, 0)]
    assert collect_tuples(exports.read_appended(spark, output)) == [
        (1, "day=2024-01-09/a.parquet", "2024-01-09"),
        (1, "old/2024-01-01+late/a b.parquet", "2024-01-01"),
        (None, "day=2024-01-09/a.parquet", "2024-01-09"),
    ]


def test_export_includes_hidden_files_quarantines_invalid_files_and_reports_every_batch(
    spark, folder, landings, run_export, caplog
):
    for name in ["a", "b", "c", "d", "e", "2025-01-02/_late", "_resent/a", ".held/a"]:
        write_file(
            Path(folder.root, f"{name}.parquet"), {"ENTRY_ID": pa.array([1], pa.int8())}
        )
    write_file(Path(folder.root, "text.parquet"), {KEY: ["A1"]})
    Path(folder.root, "cut.parquet").write_bytes(b"PAR1 damage made up for the test")
    with settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "3"}):
        reports = run_export()
    assert [report.batch for report in reports] == list(range(10))
    assert sorted(report.rows for report in reports) == [0] * 2 + [1] * 8
    quarantined = collect_tuples(
        landings.history().filter("state != 'loaded'"), "filename", "state"
    )
    assert quarantined == [("cut.parquet", "unreadable"), ("text.parquet", "unfit")]
    assert "2 files are set aside" in caplog.text
    write_file(Path(folder.root, "cut.parquet"), {KEY: [2, 3]})
    assert run_export()[10:] == [(10, 2, 0)]


def test_running_stream_picks_up_files_from_subsequent_scans(folder, landings):
    def raise_on_first_row(batch_df: DataFrame, _: int) -> None:
        raise ValueError(f"saw {batch_df.first().entry_id}")

    query = landings.new_rows().writeStream.foreachBatch(raise_on_first_row).start()
    write_file(Path(folder.root, "a.parquet"), {KEY: [7]})
    with pytest.raises(StreamingQueryException, match="saw 7"):
        landings.follow(query, "1 second")


def test_replayed_batch_is_appended_once(spark, output, feed_stream):
    df = create_deliveries_df(spark, SCHEMA, {"2024-01-01": [(1, "x"), (None, "x")]})
    feed_stream(lambda stream: exports.start_export(stream, KEY, output), df)
    assert collect_tuples(exports.read_appended(spark, output)) == collect_tuples(df)


def test_overwritten_file_replaces_its_rows_once_across_restarts(
    spark, folder, landings, output
):
    def run_mirror(**keys_by_file: list) -> list:
        for name, keys in keys_by_file.items():
            write_file(Path(folder.root, f"2024-01-01/{name}.parquet"), {KEY: keys})
        assert landings.scan() == len(keys_by_file)
        exports.start_mirror(landings, table, output).awaitTermination()
        return collect_tuples(table.read(), KEY, "file_version")

    table = DatePartitionedTable(spark, f"{output}/current")
    assert run_mirror(a=[1], b=[2]) == [(1, 1), (2, 1)]
    assert run_mirror(a=[3]) == run_mirror() == [(2, 1), (3, 2)]
    assert run_mirror(a=[], b=[]) == []


@pytest.mark.parametrize("batches_per_snapshot", [1, 100])
def test_out_of_order_rows_do_not_overwrite_newer_rows(
    spark, tmp_path, output, feed_stream, batches_per_snapshot
):
    files = {
        "2024-01-01": [(1, "older"), (2, "older"), (None, "older")],
        "2024-01-02": [
            (3, "older"),
            (1, "newer"),
            (3, "newer"),
            (None, "newer"),
            (2, "newer"),
        ],
    }
    df = create_deliveries_df(spark, SCHEMA, files)
    first_batch_filter = "(note = 'newer') != (entry_id <=> 2)"
    table = LatestTable(spark, str(tmp_path / "table"), FEED)
    feed_stream(
        lambda stream: exports.start_latest_table(
            stream, table, output, batches_per_snapshot=batches_per_snapshot
        ),
        df.filter(first_batch_filter),
        df.filter(f"NOT ({first_batch_filter})"),
    )
    assert collect_tuples(table.read(), KEY, "note") == [
        (key, "newer") for key in (1, 2, 3, None)
    ]


def test_drops_only_exact_duplicates_with_non_null_keys(spark, output, feed_stream):
    feed_stream(
        lambda stream: exports.start_deduplication(stream, FEED, output),
        create_deliveries_df(
            spark, SCHEMA, {"2024-01-01": [(1, None)] * 9 + [(None, "x")] * 2}
        ),
        create_deliveries_df(
            spark, SCHEMA, {"2020-01-01": [(1, None), (1, ""), (2, None), (None, "x")]}
        ),
    )
    deduplicated = collect_tuples(
        spark.read.parquet(f"{output}/rows.parquet"), KEY, "note"
    )
    assert deduplicated == [(1, ""), (1, None), (2, None), *[(None, "x")] * 3]
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_timeline_emits_updated_keys_and_retains_all_state(spark, output, feed_stream):
    feed_stream(
        lambda stream: monitors.start_timeline(stream, KEY, output),
        create_deliveries_df(
            spark, "entry_id int", {"2024-01-09": [(1,), (2,), (2,)], "x": [(3,), (3,)]}
        ),
        create_deliveries_df(
            spark, "entry_id int", {"2023-01-09": [(1,), (2,), (4,), (None,), (None,)]}
        ),
    )
    assert collect_tuples(spark.read.parquet(f"{output}/updates/batch=1"), KEY) == [
        (1,),
        (2,),
    ]
    assert collect_tuples(monitors.read_timeline(spark, KEY, output)) == [
        (1, 2, date(2023, 1, 9), date(2024, 1, 9), 365),
        (2, 3, date(2023, 1, 9), date(2024, 1, 9), 365),
        (3, 2, None, None, None),
    ]


def test_late_rows_clear_low_volume_warning(spark, output, feed_stream):
    rows = [(1,), (2,), (3,), (None,)]
    feed_stream(
        lambda stream: monitors.start_delivery_health(stream, KEY, output),
        create_deliveries_df(
            spark, "entry_id int", {"2024-01-01": rows, "2024-01-02": rows[:1]}
        ),
        create_deliveries_df(
            spark, "entry_id int", {"2024-01-02": rows[1:], "undated": rows[:1]}
        ),
    )
    assert collect_tuples(spark.read.parquet(f"{output}/health.parquet")) == [
        ("", 1, 1, 0, True),
        ("2024-01-01", 1, 4, 1, False),
        ("2024-01-02", 1, 4, 1, False),
    ]


def test_late_file_that_sorts_first_becomes_the_baseline(spark, output, feed_stream):
    def create_footers_df(file_schemas: dict) -> DataFrame:
        rows = [
            (name, name[0], datetime(2024, 1, 1), schema)
            for name, schema in file_schemas.items()
        ]
        return create_df(spark, FOOTER_SCHEMA, rows)

    feed_stream(
        lambda stream: monitors.start_schema_alerts(stream, output),
        create_footers_df(
            {"a/1+/f": [("id", "int")], "a/2/f": [("id", "string")], "b/1/f": None}
        ),
        create_footers_df({"a/1/f": [("ID", "int")], "a/0/f": None}),
    )
    status_df = spark.read.parquet(f"{output}/status.parquet")
    assert collect_tuples(status_df) == [("a", "a/1/f", 4, 1, 2), ("b", None, 1, 1, 0)]
