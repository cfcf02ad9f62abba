"""Tests that sketch-based estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from ledgersieve import Feed
from ledgersieve.operators import sketches
from ledgersieve.queries import estimates
from tests.support import group_rows, read_rows, source_date_of, collect_tuples


def test_approx_unique_ids_daily_and_cumulative(spark, any_warehouse):
    rows_by_date = group_rows(
        read_rows(any_warehouse, "ledger_entries"), source_date_of
    )
    result = sorted(estimates.approx_unique_ids(spark, any_warehouse).collect())
    assert [row.source_date for row in result] == sorted(rows_by_date)
    seen_ids, total_rows = set(), 0
    for row in result:
        ids = {entry["entry_id"] for entry in rows_by_date[row.source_date]} - {None}
        seen_ids |= ids
        total_rows += len(rows_by_date[row.source_date])
        assert (row.row_count, row.rows_so_far) == (
            len(rows_by_date[row.source_date]),
            total_rows,
        )
        assert row.unique_ids == pytest.approx(len(ids), rel=0.02, abs=2)
        assert row.unique_ids_so_far == pytest.approx(len(seen_ids), rel=0.02, abs=2)


def test_key_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    df = spark.range(900_000).selectExpr(
        "IF(id < 300000, NULL, id % 400000) AS key",
        "string(id div 300000) AS source_date",
    )
    sketches_df = sketches.key_sketches(df, "key")
    assert all(
        len(sketch) < 70_000 for [sketch] in sketches_df.select("sketch").collect()
    )
    cumulative = [
        row[-1] for row in collect_tuples(sketches.estimate_unique_ids(sketches_df))
    ]
    assert cumulative == pytest.approx([0, 300_000, 400_000], rel=0.02)


def test_approx_heavy_ids_are_within_error_bounds(spark, any_warehouse):
    result = estimates.approx_heavy_ids(spark, any_warehouse).collect()
    for feed, table, key in [
        ("ledger", "ledger_entries", "entry_id"),
        ("payments", "payment_transactions", "transaction_id"),
    ]:
        rows = read_rows(any_warehouse, table)
        counts = Counter(str(row[key]) for row in rows if row[key] is not None)
        actual = {row.key_value: row.appearances for row in result if row.feed == feed}
        assert {
            key for key, n in counts.items() if n >= max(2, len(rows) / 1000)
        } <= actual.keys()
        for value, estimate in actual.items():
            assert counts[value] >= max(2, len(rows) / 2000)
            assert abs(estimate - counts[value]) <= len(rows) / 2000


def test_finds_heavy_hitters_at_threshold_in_a_million_rows(spark):
    df = spark.range(1_000_000, numPartitions=7).selectExpr(
        "CASE WHEN id % 1000 < 400 THEN -(id % 1000) "
        "WHEN id % 3000 = 500 THEN -500 ELSE id END AS key"
    )
    heavy_hitters = dict(sketches.find_heavy_hitter_keys(df, "key").collect())
    assert heavy_hitters.keys() == {str(-n) for n in range(400)}
    assert all(1000 <= estimate <= 1200 for estimate in heavy_hitters.values())


def test_resend_screen_flags_previously_seen_ids(spark, any_warehouse):
    seen_ids = {
        row["entry_id"] for row in read_rows(any_warehouse, "ledger_entries")
    } - {None}
    incoming_rows = read_rows(any_warehouse, "ledger_refresh")
    result = estimates.approx_resend_screen(spark, any_warehouse).collect()
    assert Counter(row[:3] for row in result) == Counter(
        (row["filename"], row["line_no"], row["entry_id"]) for row in incoming_rows
    )
    assert all(row.maybe_seen for row in result if row.entry_id in seen_ids)
    assert all(row.maybe_seen is False for row in result if row.entry_id is None)
    new_id_flags = {
        row.entry_id: row.maybe_seen for row in result if row.entry_id not in seen_ids
    }
    assert sum(new_id_flags.values()) <= len(new_id_flags) / 100 + 3


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    filter_df = sketches.key_filter(spark.range(100_000), "id")
    assert filter_df.count() * sketches.FILTER_WORDS * 8 < 100_000 * 2.5
    batch_df = spark.range(200_000).selectExpr("int(id) AS id", "'f' AS filename")
    flagged_df = sketches.flag_maybe_seen_keys(batch_df, Feed("id"), filter_df).filter(
        "maybe_seen"
    )
    counts = dict(flagged_df.groupBy(flagged_df.id < 100_000).count().collect())
    assert counts[True] == 100_000 and counts.get(False, 0) < 300


def test_amount_quantiles_are_within_rank_error(spark, any_warehouse):
    rows = read_rows(any_warehouse, "ledger_entries")
    entries = [row for row in rows if row["amount"] is not None]
    groups = group_rows(entries, lambda row: (source_date_of(row), row["currency"]))
    result = estimates.approx_amount_quantiles(spark, any_warehouse).collect()
    assert Counter(row[:2] for row in result) == Counter(groups.keys())
    for day, currency, count, *quantiles in result:
        abs_amounts = sorted(abs(row["amount"]) for row in groups[day, currency])
        assert count == len(abs_amounts) and quantiles == sorted(quantiles)
        for q, value in zip((0.05, 0.5, 0.95), quantiles):
            min_rank = bisect_left(abs_amounts, value) + 1
            max_rank = bisect_right(abs_amounts, value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * count <= max_rank + tolerance
            )


def test_quantiles_are_accurate_for_group_much_larger_than_sketch(spark):
    df = spark.range(1_000_000).selectExpr(
        "1 AS day", "CAST(-id AS DECIMAL(18, 2)) AS amount"
    )
    [(_, _, *quantiles)] = sketches.estimate_amount_quantiles(
        df, "amount", ["day"]
    ).collect()
    assert quantiles == pytest.approx([50_000, 500_000, 950_000], abs=5000)
