"""End-to-end tests for every CLI command."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgersieve.cli import main
from ledgersieve.plans.latest_table import LatestTable
from tests.support import collect_tuples, write_file


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "out"


def test_cli_run_and_verify(small_folder, output, monkeypatch, caplog):
    monkeypatch.setenv("LEDGER_PATH", small_folder.root)
    monkeypatch.setenv("OUTPUT_PATH", str(output))
    assert main(["verify"]) == 2
    assert main(["run", "--record-as", "monday"]) == 0
    assert "4 files were checked" in caplog.text
    assert "low_volume '2024-03-20' went from None to 1: new" in caplog.text
    assert main(["verify"]) == 0
    write_file(Path(small_folder.root, "2024-03-26/part.parquet"), {"entry_id": ["Z"]})
    assert main(["verify"]) == 1


def test_cli_combine_merges_schemas_and_logs_drift(folder, output, caplog):
    write_file(Path(folder.root, "2024-01-01/a.parquet"), {"id": [1], "amount": [1]})
    write_file(Path(folder.root, "2024-01-02/a.parquet"), {"ID": [2], "note": ["x"]})
    assert main(["combine", "--input", folder.root, "--output", str(output)]) == 0
    exported = pq.read_table(output / "combined.parquet").sort_by("id")
    actual = exported.select(["id", "amount", "names_match"]).to_pydict()
    assert actual == {"id": [1, 2], "amount": [1, None], "names_match": [True, False]}
    assert "'2024-01-02' has the columns ['ID', 'note']" in caplog.text
    assert exported["note"].to_pylist() == [None, "x"]


def test_values_altered_by_declared_schema_are_counted_and_fail_verification(
    folder, output, caplog
):
    columns = {"entry_id": [1, 2], "amount": [12.75, 3.0], "note": ["x", "y"]}
    write_file(Path(folder.root, "2024-01-01/a.parquet"), columns)
    path_args = ["--input", folder.root, "--output", str(output)]
    schema_args = ["--schema", "entry_id long, amount long"]
    assert main(["combine", *path_args, *schema_args]) == 0
    assert "dropped_column: {'note': 1}" in caplog.text
    assert "changed_values: {'amount': 1}" in caplog.text
    assert (
        main(["verify", *path_args]) == main(["verify", *path_args, *schema_args]) == 1
    )
    assert (
        main(
            [
                "merge",
                *path_args,
                *schema_args,
                "--output",
                str(output / "table"),
                "--name",
                "a",
            ]
        )
        == 0
    )
    assert "altered: {'amount': 1}" in caplog.text


@pytest.mark.parametrize(
    ("keep", "result", "rows"),
    [
        ("all", "rows.parquet", 15),
        ("distinct", "rows.parquet", 12),
        ("current", "current", 15),
        ("latest", "latest", 10),
        ("timeline", "updates/batch=0", 3),
        ("health", "health.parquet", 4),
    ],
)
def test_cli_watch_writes_output_for_each_mode(
    spark, small_folder, output, keep, result, rows
):
    watch_args = [
        "watch",
        "--input",
        small_folder.root,
        "--output",
        str(output),
        "--keep",
        keep,
    ]
    assert main(watch_args) == 2
    assert main([*watch_args, "--schema", "entry_id string, amount decimal(18,2)"]) == 0
    path = str(output / result)
    output_df = (
        LatestTable.open(spark, path).read()
        if keep == "latest"
        else spark.read.parquet(path)
    )
    assert output_df.count() == rows


def test_cli_watch_schemas_tracks_incoming_files(spark, folder, output):
    for day, column in [
        ("2024-01-02", "id"),
        ("2024-01-03", "id"),
        ("2024-01-01", "ID"),
    ]:
        write_file(Path(folder.root, "ledger", day, "a.parquet"), {column: [1]})
        assert (
            main(["watch-schemas", "--input", folder.root, "--output", str(output)])
            == 0
        )
    status_df = spark.read.parquet(str(output / "status.parquet"))
    assert collect_tuples(status_df) == [
        ("ledger", "ledger/2024-01-01/a.parquet", 3, 0, 2)
    ]


def test_cli_quarantine_merge_snapshot_and_retract(spark, small_folder, output):
    common_args = ["--input", small_folder.root, "--output"]
    assert main(["quarantine", *common_args, str(output)]) == 0
    assert (
        pq.read_table(output / "quarantine.parquet")["reasons"].to_pylist()
        == ["null_key"] * 2
    )
    assert main(["merge", *common_args, str(output / "latest"), "--name", "first"]) == 0
    table_args = ["--table", str(output / "latest")]
    export_path = output / "latest.parquet"
    assert main(["snapshot", *table_args, "--export", str(export_path)]) == 0
    assert pq.read_table(export_path).num_rows == 10
    assert main(["retract", *table_args, "--date", "2024-03-25"]) == 0
    assert LatestTable.open(spark, table_args[1]).read().count() == 9


def test_cli_query_writes_result(spark, warehouse, output):
    command = [
        "query",
        "top_duplicate_ids",
        "--warehouse",
        warehouse,
        "--output",
        str(output),
    ]
    assert main(command) == 0
    assert pq.read_table(output).num_rows == 10
