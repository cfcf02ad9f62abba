"""Test the quality classifier's components against their definitions and check held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from ledgersieve.llm import quality, queries
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text
from tests.support import create_df, read_rows, collect_tuples

LABELS = "doc_id long, label int"


def example(number: int) -> str:
    """Return synthetic text: prose for even numbers and low-quality text for odd numbers."""
    text = generate_text(number, 40 + number)
    low_quality_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        "buy " * (40 + number),
    ]
    return low_quality_texts[number % 3] if number % 2 else text


@pytest.fixture(scope="module")
def model(spark) -> quality.QualityModel:
    docs_df = documents(
        spark, [*((n, example(n)) for n in range(90)), (None, "x"), (95, None)]
    )
    labels = [
        *((n, 1 - n % 2) for n in range(90)),
        (0, 1),
        (95, None),
        (None, 1),
        (999, 0),
    ]
    return quality.fit_quality_model(docs_df, create_df(spark, LABELS, labels))


def test_document_statistics_match_hand_computed_values():
    empty_stats, stats = quality.document_statistics(
        pa.array(["", "A b c a b c\nlong#9."])
    )
    stats_by_name = dict(zip(quality.STATISTICS, stats))
    assert not empty_stats.any()
    assert [stats_by_name[name] for name in quality.BYTE_CLASSES] == pytest.approx(
        [1 / 19] * 5 + [0]
    )
    assert stats[-4:] == pytest.approx([6 / 7, 4 / 7, 1 / 7, 1 / 7])


def test_features_approximate_a_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    features = quality.FourierFeatures.draw(
        np.zeros(3), np.full(3, 2.0), 20_000, seed=0
    )(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(2) / (2 * 2.0**2))
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_isotonic_curve_pools_violators_by_weight():
    totals = np.array([[1, 0.0, 0], [1, 0.2, 1], [3, 1.2, 1], [2, 1.8, 2]])
    scores, probabilities = quality.fit_isotonic_curve(totals)
    assert (*scores, *probabilities) == pytest.approx((0, 0.35, 0.9, 0, 0.5, 1))


def test_aggregated_normal_equations_match_ridge_solution(model):
    design = model.features(
        quality.document_statistics(pa.array(map(example, range(90))))
    )
    centred_labels = 0.5 - np.arange(90) % 2
    expected = design.T @ np.linalg.solve(
        design @ design.T + 0.5 * np.eye(90), centred_labels
    )
    assert model.weights == pytest.approx(expected, abs=1e-8)


def test_filter_keeps_unseen_prose_and_preserves_columns(spark, model):
    docs_df = documents(spark, [(n, example(n)) for n in range(100, 130)])
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_tuples(filtered_df, "doc_id") == [(n,) for n in range(100, 130, 2)]


def test_edge_case_rows_get_valid_probabilities(spark, model):
    scores = collect_tuples(
        quality.score_quality(documents(spark, EDGE_CASE_ROWS), model)
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[-1] == dict(scores)[-2]
    assert quality.score_quality(documents(spark, []), model).count() == 0


def test_scores_are_independent_of_batching(model):
    texts = [f"{example(n)} {example(n + 1)}" for n in range(41)]
    unbatched_scores = [
        model.probability(pa.array([text]))[0].as_py() for text in texts
    ]
    assert model.probability(pa.array(texts)).to_pylist() == unbatched_scores


def test_saved_model_round_trips_and_rejects_changed_statistics(
    spark, model, tmp_path, monkeypatch
):
    model_dir = str(tmp_path / "model")
    texts = pa.array(map(example, range(100, 130)))
    model.save(spark, model_dir)
    assert quality.QualityModel.load(spark, model_dir).probability(
        texts
    ) == model.probability(texts)
    with pytest.raises(FileExistsError):
        model.save(spark, model_dir)
    monkeypatch.setattr(quality, "STATISTICS", quality.STATISTICS[::-1])
    with pytest.raises(ValueError, match="other statistics"):
        quality.QualityModel.load(spark, model_dir)


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 1.0)])
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = documents(spark, [(1, "a"), (2, None), (3, "b c")])
    fitted_model = quality.fit_quality_model(docs_df, create_df(spark, LABELS, labels))
    assert (
        collect_tuples(quality.score_quality(docs_df, fitted_model), "score")
        == [(score,)] * 3
    )


def test_held_out_recall_and_accuracy_exceed_thresholds(spark, warehouse):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(warehouse, "labels")}
    rows = queries.quality_scores(spark, warehouse).filter("held_out").collect()
    predictions = [
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    ]
    assert np.mean([predicted for label, predicted in predictions if label]) > 0.97
    assert np.mean([label == predicted for label, predicted in predictions]) > 0.92
