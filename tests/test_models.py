"""Tests that models are accurate on held-out data and free of target leakage."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ledgersieve import Feed
from ledgersieve.models.classifier import evaluate, train
from ledgersieve.models.duplicate_pairs import score_pairs
from ledgersieve.models.resend_risk import score_resend_risk
from ledgersieve.models.unusual_files import score_files
from ledgersieve.models.volume_forecast import forecast_volume
from ledgersieve.queries import predictions
from ledgersieve.queries.common_sql import PAYLOAD_COLUMNS
from ledgersieve.queries.predictions import CUTOFF
from ledgersieve.sources.footers import FOOTER_SCHEMA
from ledgersieve.sources.tables import LEDGER, read_calendar, ledger, table
from tests.support import (
    LARGE_DATA_SETTINGS,
    date_of,
    create_deliveries_df,
    create_df,
    group_rows,
    read_rows,
    settings,
    collect_tuples,
)


def area_under_curve(scored: list[tuple[float, bool | None]]) -> float:
    pos, neg = (
        np.array([s for s, label in scored if label is target])
        for target in (True, False)
    )
    return float(np.mean(np.sign(pos[:, None] - neg) + 1) / 2)


def test_evaluate_counts_ties_as_half_and_skips_null_labels(spark):
    scored = [(0.9, True), (0.5, True), (0.5, False), (0.1, False), (0.0, None)]
    metrics = evaluate(
        create_df(spark, "score double, outcome boolean", scored), "score", "outcome"
    )
    assert metrics == pytest.approx((2, 2, area_under_curve(scored), 0.13))


def test_single_class_training_falls_back_to_base_rate(spark):
    train_df = create_df(
        spark, "kind string, outcome boolean", [("a", True), (None, True)]
    )
    probability = train(train_df, ["kind"], "outcome").chance()
    assert collect_tuples(train_df.select(probability)) == [(0.75,), (0.75,)]


def test_classifier_learns_every_category_at_high_cardinality(spark):
    rows = [(f"kind {i}", i % 2 == 0) for i in range(300)] * 5
    train_df = create_df(spark, "kind string, outcome boolean", rows)
    scored_df = train_df.select(
        "outcome", train(train_df, ["kind"], "outcome").chance()
    )
    assert all(
        abs(label - probability) < 0.1 for label, probability in scored_df.collect()
    )


def test_pair_model_predicts_held_out_labels_without_leakage(spark, warehouse):
    labels = {
        row["pair_id"]: row["is_duplicate"]
        for row in read_rows(warehouse, "reviewed_pairs")
        if row["raised_on"] >= CUTOFF or row["is_duplicate"] is None
    }
    scores = collect_tuples(predictions.duplicate_pair_model(spark, warehouse))
    assert [pair_id for pair_id, _, _ in scores] == sorted(labels)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scores
    )
    auc = area_under_curve([(score, labels[pair_id]) for pair_id, score, _ in scores])
    assert auc >= 0.8

    swapped_and_relabelled_df = table(spark, warehouse, "reviewed_pairs").withColumns(
        {
            "entry_id_a": col("entry_id_b"),
            "entry_id_b": col("entry_id_a"),
            "is_duplicate": col("is_duplicate") != (col("raised_on") >= lit(CUTOFF)),
        }
    )
    rescored = score_pairs(
        swapped_and_relabelled_df, ledger(spark, warehouse), LEDGER, CUTOFF
    )
    assert collect_tuples(rescored.rows) == scores
    assert rescored.quality.auc == pytest.approx(1 - auc)


def test_every_pair_is_scored_despite_missing_entries_or_hot_keys(
    spark, awkward_warehouse
):
    pairs = read_rows(awkward_warehouse, "reviewed_pairs")
    held_out_ids = [
        p["pair_id"]
        for p in pairs
        if p["raised_on"] >= CUTOFF or p["is_duplicate"] is None
    ]
    with settings(spark, LARGE_DATA_SETTINGS):
        scores = collect_tuples(
            predictions.duplicate_pair_model(spark, awkward_warehouse)
        )
    assert [pair_id for pair_id, _, _ in scores] == held_out_ids
    assert all(0 <= score <= 1 for _, score, _ in scores)


def revisions(warehouse: str) -> list[tuple]:
    rows = [row for row in read_rows(warehouse, "ledger_entries") if date_of(row)]
    rows.sort(key=lambda row: (date_of(row), row["filename"], row["line_no"]))
    labels = []
    for key, (original, *resends) in group_rows(
        rows, lambda row: row["entry_id"]
    ).items():
        in_window = [
            row for row in resends if 1 <= (date_of(row) - date_of(original)).days <= 14
        ]
        revised = any(
            row[name] != original[name] for row in in_window for name in PAYLOAD_COLUMNS
        )
        if key is not None and date_of(original) >= CUTOFF:
            labels.append((key, date_of(original), revised))
    return sorted(labels)


def test_resend_risk_predicts_held_out_revisions(spark, warehouse):
    risks = collect_tuples(predictions.resend_risk_model(spark, warehouse))
    assert [row[:3] for row in risks] == revisions(warehouse)
    assert all(0 <= risk <= 1 for *_, risk in risks)
    uncensored = [
        (risk, revised) for _, day, revised, risk in risks if day <= date(2025, 3, 17)
    ]
    assert area_under_curve(uncensored) >= 0.7


def test_resend_risk_does_not_depend_on_later_deliveries(spark, awkward_warehouse):
    df = ledger(spark, awkward_warehouse)
    risks = collect_tuples(score_resend_risk(df, LEDGER, CUTOFF).rows)
    assert [row[:3] for row in risks] == revisions(awkward_warehouse)
    as_of_cutoff_df = score_resend_risk(
        df.filter(f"source_date <= '{CUTOFF}'"), LEDGER, CUTOFF
    ).rows
    expected = [(key, risk) for key, day, _, risk in risks if day == CUTOFF]
    assert expected and collect_tuples(as_of_cutoff_df, "entry_id", "risk") == expected


def test_forecast_beats_branch_mean_baseline_without_leakage(spark, warehouse):
    counts = Counter(
        (row["branch_code"], date_of(row))
        for row in read_rows(warehouse, "ledger_entries")
        if row["branch_code"] is not None and date_of(row)
    )
    days = read_rows(warehouse, "delivery_calendar")
    schedule = {day["calendar_date"]: day["delivery_expected"] for day in days}
    train_days = [day for day in schedule if day < CUTOFF]
    branches = {branch for branch, day in counts if day < CUTOFF}
    means = {
        branch: sum(counts[branch, day] for day in train_days) / len(train_days)
        for branch in branches
    }
    forecast = collect_tuples(predictions.volume_forecast(spark, warehouse))
    assert [row[:2] for row in forecast] == sorted(
        product(branches, schedule.keys() - train_days)
    )
    for branch, day, actual, predicted, is_low in forecast:
        assert actual == counts[branch, day] and is_low == (actual < predicted / 2)
        assert predicted >= 0 if schedule[day] else predicted == 0
    error = sum(abs(actual - predicted) for _, _, actual, predicted, _ in forecast)
    assert error < sum(
        abs(actual - means[branch]) for branch, _, actual, _, _ in forecast
    )

    train_df = ledger(spark, warehouse).filter(f"source_date < '{CUTOFF}'")
    refit_df = forecast_volume(
        train_df, read_calendar(spark, warehouse), "branch_code", CUTOFF
    )
    assert [row[3] for row in collect_tuples(refit_df)] == [row[3] for row in forecast]


def test_forecast_captures_weekly_seasonality_and_ignores_outliers(spark):
    def get_baseline(day: date) -> int:
        return [40, 20, 20, 20, 20, 10, 0][day.weekday()]

    days = [date(2025, 1, 6) + timedelta(n) for n in range(42)]
    counts = {day: get_baseline(day) for day in days} | {
        days[1]: 40,
        days[9]: 0,
        days[36]: 9,
    }
    files = {str(day): [("HQ",), (None,)] * count for day, count in counts.items()}
    df = create_deliveries_df(
        spark, "branch string", files | {"undated": [("HQ",), ("other",)] * 99}
    )
    schema = "calendar_date date, day_kind string, delivery_expected boolean"
    calendar_df = create_df(
        spark, schema, [(day, "any", get_baseline(day) > 0) for day in days]
    )
    assert collect_tuples(forecast_volume(df, calendar_df, "branch", days[35])) == [
        ("HQ", day, counts[day], get_baseline(day), day == days[36])
        for day in days[35:]
    ]


def test_injected_faults_are_flagged_with_correct_reason(spark):
    rng = random.Random(0)

    def generate_rows(size: int = 200) -> list[tuple]:
        currencies = rng.choices(["USD", "EUR"], [4, 1], k=size)
        return [
            (rng.getrandbits(60), rng.randrange(1, 999), code) for code in currencies
        ]

    files = {
        f"2024-01-{day:02}": generate_rows(rng.randrange(150, 250))
        for day in range(1, 31)
    }
    faults = {
        "size": generate_rows(3),
        "layout": generate_rows(),
        "nulls in amount": [(key, None, code) for key, _, code in generate_rows()],
        "magnitude of amount": [
            (key, amount * 100, code) for key, amount, code in generate_rows()
        ],
        "mix of currency": [(key, amount, "EUR") for key, amount, _ in generate_rows()],
        "keys repeated within the file": generate_rows(100) * 2,
        "keys delivered before": files["2024-01-05"],
    }
    footer_rows = [
        (
            f"{name}/part.parquet",
            "",
            datetime(2024, 1, 1),
            [(str(name == "layout"), "int")],
        )
        for name in files | faults
    ]
    df = create_deliveries_df(
        spark, "id long, amount int, currency string", files | faults
    )
    footers_df = create_df(spark, FOOTER_SCHEMA, footer_rows)
    scores = score_files(
        df, footers_df, Feed("id", "line_no"), "amount", ["currency"]
    ).collect()
    anomalies = {row.filename: row.main_reason for row in scores if row.is_unusual}
    assert anomalies == {f"{fault}/part.parquet": fault for fault in faults}


def test_every_file_is_ranked_by_its_score(spark, any_warehouse):
    footers = read_rows(any_warehouse, "file_footers")
    footer_filenames = [row["filename"] for row in footers if row["feed"] == "ledger"]
    row_counts = Counter(
        row["filename"] for row in read_rows(any_warehouse, "ledger_entries")
    )
    scores = predictions.unusual_file_scores(spark, any_warehouse).collect()
    assert sorted(row.filename for row in scores) == sorted(
        {*row_counts, *footer_filenames}
    )
    for row in scores:
        assert row.row_count == row_counts[row.filename]
        assert row.file_rank == 1 + sum(other.score > row.score for other in scores)
