"""Tests for validation edge cases and audit job output."""

from datetime import date, datetime, timedelta
from itertools import combinations

import pytest

from ledgersieve import Feed
from ledgersieve.functions.columns import fingerprint
from ledgersieve.operators import validation, volume
from ledgersieve.operators.bookkeeping import find_double_postings, epoch_micros
from ledgersieve.operators.files import find_similar_files
from ledgersieve.operators.history import get_snapshot_as_of, version_history
from ledgersieve.sources.tables import LEDGER, footers, table
from tests.support import create_deliveries_df, create_df, settings, collect_tuples


@pytest.mark.parametrize(
    ("counts", "median", "low"),
    [([5, 10, 10], 10, []), ([4, 10, 10], 10, [4]), ([1, 2, 4, 90], 3, [1])],
)
def test_flags_counts_strictly_below_half_the_interpolated_median(
    spark, counts, median, low
):
    flagged = volume.flag_low_volume(
        create_df(spark, "row_count long", zip(counts))
    ).collect()
    assert {row.median_row_count for row in flagged} == {median}
    assert [row.row_count for row in flagged if row.is_low] == low


def test_counts_only_sql_nulls_in_existing_columns(spark):
    df = create_df(
        spark, "transaction_id string, entry_id int", [("", None), ("N/A", 1)]
    )
    assert collect_tuples(validation.count_mandatory_nulls(df)) == [
        ("entry_id", 1, "warning"),
        ("transaction_id", 0, "ok"),
    ]
    assert collect_tuples(validation.count_mandatory_nulls(df.toDF("a", "b"))) == [
        (None, None, "missing")
    ]


def test_rule_results_match_for_single_and_multiple_scans(spark, warehouse):
    entries_df = table(spark, warehouse, "ledger_entries")
    rules_df = table(spark, warehouse, "quality_rules")
    expected = collect_tuples(validation.evaluate_rules(entries_df, rules_df))
    assert (
        collect_tuples(
            validation.evaluate_rules(entries_df, rules_df, rules_per_scan=4)
        )
        == expected
    )


def test_version_history_supports_point_in_time_snapshots(small_ledger):
    history_df = version_history(small_ledger, LEDGER).filter("entry_id IN ('A', 'I')")
    snapshots = {
        day: collect_tuples(
            get_snapshot_as_of(history_df, date(2024, 3, day)), "entry_id", "amount"
        )
        for day in (17, 24, 25)
    }
    assert snapshots == {17: [], 24: [("A", 10)], 25: [("A", 11), ("I", 90)]}


def test_finds_double_postings_across_timestamps_and_time_buckets(spark):
    offset_seconds = {
        1: -600,
        2: 0,
        5000: 0,
        90000: 0,
        3: 600.5,
        4: 21599.5,
        5: 22199.5,
        6: 43200,
    }
    midnight = datetime(2024, 1, 2)
    rows = [
        (key, 1, 5, "USD", None, midnight + timedelta(seconds=s))
        for key, s in offset_seconds.items()
    ]
    schema = "id long, account_id int, amount int, currency string, narrative string"
    entries_df = create_deliveries_df(
        spark, f"{schema}, posted_at timestamp_ntz", {"2024-01-02": rows}
    )
    double_postings_df = find_double_postings(entries_df, Feed("id", "line_no"))
    assert collect_tuples(
        double_postings_df, "id", "previous_id", "gap_seconds", "same_narrative"
    ) == [
        (2, 1, 600, True),
        (5, 4, 600, True),
        (5000, 2, 0, True),
        (90000, 5000, 0, True),
    ]


def test_epoch_micros_ignores_session_time_zone_dst(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 23),
    ]
    expected = [
        ((ts - datetime(1970, 1, 1)) // timedelta.resolution,) for ts in timestamps
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        df = create_df(spark, "posted_at timestamp_ntz", zip(timestamps))
        assert collect_tuples(df.select(epoch_micros("posted_at"))) == sorted(expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_finds_exactly_the_file_pairs_at_or_above_jaccard_threshold(spark, threshold):
    id_sets = {
        f"{start}-{stop}": {-1, *range(start, stop)}
        for start in (0, 1, 3, 9)
        for stop in (0, 4, 11, 14, 15)
    }
    df = create_deliveries_df(
        spark, "id int", {name: zip([*ids, -1, None]) for name, ids in id_sets.items()}
    )
    files = sorted((f"{name}/part.parquet", ids) for name, ids in id_sets.items())
    expected = [
        (
            name_a,
            name_b,
            len(ids_a),
            len(ids_b),
            len(ids_a & ids_b) / len(ids_a | ids_b),
        )
        for (name_a, ids_a), (name_b, ids_b) in combinations(files, 2)
        if len(ids_a & ids_b) / len(ids_a | ids_b) >= threshold
    ]
    assert collect_tuples(find_similar_files(df, "id", threshold)) == expected


def test_each_distinct_row_has_one_unique_fingerprint(spark):
    string_pairs = [
        (None, None),
        ("x", None),
        (None, "x"),
        ("", "x"),
        ("x", ""),
        ("ab", "c"),
        ("a", "bc"),
    ]
    arrays = [
        None,
        [],
        [None],
        [[]],
        [[None]],
        [[1], [2]],
        [[1, 2]],
        [[2, 1]],
        [[1, 2], []],
    ]
    structs = [None, (None,), ({},), ({1: None},), ({1: 2, 3: 4},), ({1: 4, 3: 2},)]
    distinct_rows = [
        (*pair, array, struct)
        for pair in string_pairs
        for array in arrays
        for struct in structs
    ]
    reordered_map_row = (None, None, None, ({3: 4, 1: 2},))
    schema = "a string, b string, c array<array<int>>, d struct<m:map<int,int>>"
    df = create_df(spark, schema, [*distinct_rows, *distinct_rows, reordered_map_row])
    fingerprints = (
        df.select(fingerprint(df.schema).alias("print")).select("print.*").collect()
    )
    assert (
        len({high for high, _ in fingerprints})
        == len({low for _, low in fingerprints})
        == len(distinct_rows)
    )
