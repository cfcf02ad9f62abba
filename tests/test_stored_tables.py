"""Tests for incremental table updates, including idempotency and failure recovery."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from ledgersieve import Feed
from ledgersieve.operators.duplicates import appearances_distribution
from ledgersieve.plans.compaction import compact_dates
from ledgersieve.plans.incremental import KeyCounts, replace_files
from ledgersieve.plans.latest_table import LatestTable
from ledgersieve.plans.run_history import WARNING_SCHEMA, RunHistory
from ledgersieve.sinks.dated_table import DatePartitionedTable
from ledgersieve.sinks.export import export_parquet
from ledgersieve.storage import Location
from tests.support import (
    create_deliveries_df,
    file_contents,
    create_df,
    collect_tuples,
    write_file,
)

FEED = Feed("entry_id", line="line_no")
SCHEMA = "entry_id int, note string"


@pytest.fixture
def history(spark) -> DataFrame:
    files = {
        "2024-01-01": [(1, "old")],
        "2024-01-05/a": [(2, "old"), (3, "old"), (4, "old")],
        "2024-01-05/b": [(5, "old")],
        "2024-02-30": [(6, "old")],
        "undated": [(None, "old"), (None, "old")],
    }
    return create_deliveries_df(spark, SCHEMA, files)


@pytest.fixture
def drop(spark) -> DataFrame:
    files = {
        "2024-01-03": [(5, "back-dated")],
        "2024-01-05/a": [(4, "corrected")],
        "2024-01-09": [(1, "new"), (7, "new"), (None, "new")],
    }
    return create_deliveries_df(spark, SCHEMA, files)


MERGED = [
    (1, "new", "replaced"),
    (2, "old", "kept"),
    (3, "old", "kept"),
    (4, "corrected", "replaced"),
    (5, "old", "kept"),
    (6, "old", "kept"),
    (7, "new", "inserted"),
    (None, "new", "replaced"),
]


def test_refresh_rewrites_only_affected_partitions_idempotently(
    spark, tmp_path, history, drop
):
    table = DatePartitionedTable(spark, str(tmp_path))
    table.create(history)
    files_before = file_contents(tmp_path / "source_date=2024-01-01")
    expected = collect_tuples(
        history.filter("filename != '2024-01-05/a/part.parquet'").union(drop)
    )
    for _ in range(2):
        assert replace_files(table, drop) == ["2024-01-03", "2024-01-05", "2024-01-09"]
        assert collect_tuples(table.read()) == expected
    assert (
        files_before
        and file_contents(tmp_path / "source_date=2024-01-01") == files_before
    )


def test_refresh_updates_undated_partition(spark, tmp_path, history):
    table = DatePartitionedTable(spark, str(tmp_path))
    table.create(history)
    replace_files(table, create_deliveries_df(spark, SCHEMA, {"other": [(8, "new")]}))
    assert collect_tuples(table.read([""]), "entry_id", "source_date") == [
        (8, ""),
        (None, ""),
        (None, ""),
    ]


def test_merge_keeps_latest_records_and_is_idempotent(spark, tmp_path, history, drop):
    table = LatestTable(spark, str(tmp_path), FEED)
    table.merge(history, "history")
    files_before = file_contents(tmp_path / "batch_no=0")
    for _ in range(2):
        table.merge(drop, "drop")
        assert (
            collect_tuples(
                table.read_with_actions("drop"), "entry_id", "note", "action"
            )
            == MERGED
        )
    assert files_before and file_contents(tmp_path / "batch_no=0") == files_before


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame whose write task fails on the row with entry_id 7."""
    return df.withColumn("note", expr("IF(entry_id = 7, raise_error('lost'), note)"))


def test_merge_is_atomic_and_writes_only_incoming_batch(spark, tmp_path, history, drop):
    table = LatestTable(spark, str(tmp_path), FEED)
    table.merge(history, "history")
    files_before = file_contents(tmp_path)
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.merge(inject_task_failure(drop.repartition(2)), "drop")
    assert (
        file_contents(tmp_path).items() >= files_before.items()
        and table.read().count() == 7
    )
    table.merge(drop, "drop")
    assert (
        collect_tuples(table.read_with_actions("drop"), "entry_id", "note", "action")
        == MERGED
    )
    new_files = set(tmp_path.glob("batch_no=*/*.parquet")) - set(files_before)
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == drop.count()


def test_retraction_restores_superseded_rows_across_snapshots(
    spark, tmp_path, history, drop
):
    table = LatestTable(spark, str(tmp_path), FEED)
    for df, name in ((history, "history"), (drop, "drop")):
        table.merge(df, name)
        table.compact()
    assert collect_tuples(table.read(), "entry_id", "note") == [
        row[:2] for row in MERGED
    ]
    assert all("batch_no=3" in path for path in table.read().inputFiles())
    for day in (9, 9, 20):
        table.retract(date(2024, 1, day))
    expected = [
        (key, note.replace("new", "old"), note == "new")
        for key, note, _ in MERGED
        if key != 7
    ]
    assert (
        collect_tuples(table.read_with_restored(), "entry_id", "note", "restored")
        == expected
    )
    table.compact()
    table.merge(drop, "sent again")
    assert collect_tuples(table.read(), "entry_id", "note") == [
        row[:2] for row in MERGED
    ]


@pytest.mark.parametrize("moves", [0, 2, 4, 5])
def test_interrupted_refresh_reads_consistently_and_recovers_after_relocation(
    spark, tmp_path, history, drop, moves
):
    remaining_moves = iter(range(moves))
    original_move_to = Location.move_to

    def move_or_interrupt(source: Location, target: Location) -> None:
        if next(remaining_moves, None) is None:
            raise KeyboardInterrupt
        original_move_to(source, target)

    table = DatePartitionedTable(spark, str(tmp_path / "table"))
    table.create(history)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "move_to", move_or_interrupt)
        replace_files(table, drop)
    expected = collect_tuples(
        history.filter("filename != '2024-01-05/a/part.parquet'").union(drop)
    )
    assert collect_tuples(table.read()) == (
        expected if moves else collect_tuples(history)
    )
    replace_files(
        DatePartitionedTable(
            spark, str((tmp_path / "table").rename(tmp_path / "moved"))
        ),
        drop,
    )
    assert (
        collect_tuples(DatePartitionedTable(spark, str(tmp_path / "moved")).read())
        == expected
    )


def test_corrupt_metadata_raises_without_data_loss(spark, tmp_path, history, drop):
    partitioned_table = DatePartitionedTable(spark, str(tmp_path / "dated"))
    latest_table = LatestTable(spark, str(tmp_path / "latest"), FEED)
    partitioned_table.create(history)
    latest_table.merge(history, "history")
    for metadata_path in tmp_path.rglob("_*.json"):
        # Simulate corruption with truncated JSON.
        Location(spark, str(metadata_path)).write_text('{"cut off')
    files_before = file_contents(tmp_path)
    for update in (partitioned_table.create, lambda df: latest_table.merge(df, "drop")):
        with pytest.raises(ValueError, match="damaged"):
            update(drop)
    assert file_contents(tmp_path) == files_before
    (tmp_path / "dated/_schema.json").unlink()
    with pytest.raises(ValueError, match="has data but no"):
        partitioned_table.create(drop)


def test_failed_export_leaves_previous_export_readable(spark, tmp_path, history, drop):
    export_parquet(history, str(tmp_path / "export"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        export_parquet(
            inject_task_failure(drop.repartition(2)), str(tmp_path / "export")
        )
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "export"))
    ) == collect_tuples(history)


def test_compaction_minimizes_files_per_partition_and_is_idempotent(
    spark, tmp_path, as_if_large
):
    sizes = {
        f"2024-01-0{n}": counts
        for n, counts in enumerate([[1] * 7, [3, 1], [4, 1], [0, 2]], 1)
    }
    for day, row_counts in sizes.items():
        for part, row_count in enumerate(row_counts):
            ids = {"id": pa.array(range(10 * part, 10 * part + row_count), pa.int64())}
            write_file(tmp_path / f"source_date={day}/part-{part}.parquet", ids)
    table = DatePartitionedTable(spark, str(tmp_path))
    table.adopt(StructType.fromDDL("id long, source_date string"))
    rows = collect_tuples(table.read())
    files_before = file_contents(tmp_path / "source_date=2024-01-02")
    assert compact_dates(table, rows_per_file=3) == [
        "2024-01-01",
        "2024-01-03",
        "2024-01-04",
    ]
    assert table.files_per_date() == dict(zip(sizes, [3, 2, 2, 1]))
    assert (
        compact_dates(table, rows_per_file=3) == []
        and collect_tuples(table.read()) == rows
    )
    assert file_contents(tmp_path / "source_date=2024-01-02") == files_before


def test_run_history_diffs_against_previous_run_when_recorded_twice(spark, tmp_path):
    runs = RunHistory(spark, str(tmp_path))
    warnings = {"monday": {"a": 1, "b": 2, "c": 3}, "tuesday": {"b": 2, "c": 4, "d": 5}}
    for name in ("monday", "tuesday", "tuesday"):
        runs.record(
            name,
            create_df(
                spark, WARNING_SCHEMA, [("w", *w) for w in warnings[name].items()]
            ),
        )
    assert collect_tuples(runs.changes("tuesday").drop("finding")) == [
        ("a", 1, None, "resolved"),
        ("b", 2, 2, "unchanged"),
        ("c", 3, 4, "changed"),
        ("d", None, 5, "new"),
    ]


def test_key_count_update_matches_full_recount_and_is_idempotent(
    spark, tmp_path, history, drop
):
    counts = KeyCounts(spark, str(tmp_path), FEED.key)
    counts.create(history)
    for _ in range(2):
        assert collect_tuples(counts.update(drop, "drop")) == [
            (1, 6, 3),
            (2, 1, 2),
            (3, 0, 1),
        ]
        assert collect_tuples(appearances_distribution(counts.read(), FEED.key)) == [
            (1, 3),
            (2, 2),
            (3, 1),
        ]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        DatePartitionedTable(spark, str(tmp_path)).read()


def test_export_overwrites_only_previous_exports(tmp_path, history):
    target = tmp_path / "odd [name], {too}"
    for _ in range(2):
        assert export_parquet(history, str(target)).rows.count() == 8
    (target / "notes.txt").write_text("put here by someone else")
    with pytest.raises(FileExistsError):
        export_parquet(history, str(target))


def test_sinks_refuse_to_overwrite_source_files(spark, tmp_path, history):
    write_file(tmp_path / "part-000.parquet", {"entry_id": [1]})
    files_before = file_contents(tmp_path)
    for path in (tmp_path, tmp_path / "part-000.parquet"):
        with pytest.raises(FileExistsError):
            export_parquet(history, str(path))
        with pytest.raises(FileExistsError):
            DatePartitionedTable(spark, str(path)).create(history)
    assert file_contents(tmp_path) == files_before


def test_merge_widens_table_on_schema_drift(spark, tmp_path, history):
    table = LatestTable(spark, str(tmp_path), FEED)
    table.merge(history, "history")
    files = {"2024-01-09": [(0, 1.0), (9, 1.5)]}
    table.merge(
        create_deliveries_df(spark, "extra int, entry_id double", files), "drop"
    )
    merged_df = table.read().filter("entry_id < 3")
    assert collect_tuples(merged_df, "entry_id", "note", "extra", "source_date") == [
        (1, None, 0, "2024-01-09"),
        (1.5, None, 9, "2024-01-09"),
        (2, "old", None, "2024-01-05"),
    ]
