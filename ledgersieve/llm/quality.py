"""Document quality classifier using calibrated kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, making the fit
linear. Each partition accumulates its normal equations, Spark sums them, and the driver solves one
small system. Isotonic regression then calibrates ridge scores to probabilities. All labelled rows
are used, and the amount of data collected to the driver depends only on the number of features.
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    floor,
    greatest,
    lit,
    stddev_pop,
    zeroifnull,
)

from ledgersieve.llm.batches import (
    doc_id,
    get_bytes_and_offsets,
    run_starts,
    segment_sums,
    make_text_udf,
    text_or_empty,
)
from ledgersieve.llm.selection import BitmapFilter
from ledgersieve.llm.words import hash_windows, split_words
from ledgersieve.storage import Location, staging_folder, temporary_folder, write_new

MODEL_FILE = "quality.json"
THRESHOLD = 0.3
# Byte classes whose relative frequency in a text is used as a feature.
BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "sentence_marks": b".,;:?'\"()-",
    "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
    "non_ascii": bytes(range(128, 256)),
}
STATISTICS = (
    *BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "log_word_length",
    "short_words",
    "distinct_words",
    "repeats_of_top_word",
    "repeated_trigrams",
)
SHORT_WORD_BYTES = 3
# Standard deviation floor, so that scaling does not amplify near-constant features.
MIN_SPREAD = 0.05
# Calibration bins per unit of ridge score, and the range that scores are clipped to.
CALIBRATION_STEPS, SCORE_LIMITS = 500, (-0.5, 1.5)


def _count_repeats(
    hashes: np.ndarray, text_indices: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count repeats after the first occurrence per text: in total, and of its most common hash."""
    index_bits = texts.bit_length()
    keys = np.sort(
        text_indices.astype(np.uint64) << (64 - index_bits) | hashes >> index_bits
    )
    starts = run_starts(keys)
    repeat_counts = np.diff(starts, append=len(keys)) - 1
    repeated_runs = np.flatnonzero(repeat_counts)
    run_text_indices = (keys[starts[repeated_runs]] >> (64 - index_bits)).astype(
        np.int64
    )
    max_repeats = np.zeros(texts, np.int64)
    np.maximum.at(max_repeats, run_text_indices, repeat_counts[repeated_runs])
    return (
        np.bincount(run_text_indices, repeat_counts[repeated_runs], texts),
        max_repeats,
    )


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of :data:`STATISTICS` per full text. Empty texts yield all zeros."""
    data, offsets = get_bytes_and_offsets(texts)
    histograms = [
        np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])
    ]
    byte_freqs = np.array(histograms) / np.maximum(np.diff(offsets), 1)[:, None]
    words = split_words(texts)
    denominator = np.maximum(words.counts, 1)
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    repeated_words, top_word_repeats = _count_repeats(
        words.hashes, text_indices, len(texts)
    )
    same_text = text_indices[2:] == text_indices[:-2]
    trigrams = hash_windows(words.hashes, range(3))[same_text]
    stats = {
        name: byte_freqs.take(list(members), 1).sum(1)
        for name, members in BYTE_CLASSES.items()
    }
    stats |= {
        "byte_entropy": -(
            byte_freqs * np.log(np.where(byte_freqs > 0, byte_freqs, 1))
        ).sum(1),
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(
            segment_sums(words.lengths, words.bounds) / denominator
        ),
        "short_words": segment_sums(words.lengths <= SHORT_WORD_BYTES, words.bounds)
        / denominator,
        "distinct_words": (words.counts - repeated_words) / denominator,
        "repeats_of_top_word": top_word_repeats / denominator,
        "repeated_trigrams": _count_repeats(
            trigrams, text_indices[2:][same_text], len(texts)
        )[0]
        / denominator,
    }
    return np.column_stack([stats[name] for name in STATISTICS])


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose dot products approximate a Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, bandwidths: np.ndarray, count: int, seed: int
    ) -> FourierFeatures:
        samples = np.random.default_rng(seed).standard_normal((len(centre), count // 2))
        return cls(centre, samples / bandwidths[:, None])

    def __len__(self) -> int:
        return 2 * self.frequencies.shape[1]

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        # Avoid matmul: its rounding depends on row position, so equal texts could score differently.
        angles = sum(map(np.outer, (statistics - self.centre).T, self.frequencies))
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights, with the positive-class prior as intercept, and the calibration curve."""

    features: FourierFeatures
    prior: float
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder, so that later corpora are scored consistently."""
        target = Location(spark, folder)
        payload = {"statistics": STATISTICS, **asdict(self)}
        with staging_folder(target.parent()) as staging:
            (staging / MODEL_FILE).write_text(
                json.dumps(payload, default=np.ndarray.tolist)
            )
            staging.move_to(target)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QualityModel:
        payload = (Location(spark, folder) / MODEL_FILE).read_json()
        if tuple(payload.pop("statistics")) != STATISTICS:
            raise ValueError(
                f"The model in {folder} was fitted on other statistics; fit it again."
            )
        feature_params = {
            name: np.array(values) for name, values in payload.pop("features").items()
        }
        prior = payload.pop("prior")
        model_params = {name: np.array(values) for name, values in payload.items()}
        return cls(FourierFeatures(**feature_params), prior, **model_params)

    def probability(self, texts: pa.Array) -> pa.Array:
        raw_scores = self.prior + (
            self.features(document_statistics(texts)) * self.weights
        ).sum(1)
        return pa.array(np.interp(raw_scores, self.ridge_scores, self.probabilities))


def fit_isotonic_curve(bin_totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run pool-adjacent-violators on rows of (count, score sum, label sum) sorted by score.

    Returns each pool's mean score and mean label, both monotonically increasing.
    """
    pools: list[np.ndarray] = []
    for pool in bin_totals:
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools).T
    return score_sums / counts, label_sums / counts


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    def compute_statistics(texts: pa.Array) -> pa.Array:
        values = document_statistics(texts).ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(STATISTICS), values
        )

    label = F.col("label").cast("double")
    valid_labels = (
        labels.filter(label.between(0, 1))
        .groupBy(doc_id())
        .agg(avg(label).alias("label"))
    )
    statistics = make_text_udf(docs.sparkSession, compute_statistics, "array<double>")(
        text_or_empty()
    )
    doc_stats = (
        BitmapFilter(valid_labels.select("doc_id"))
        .passed(docs)
        .select(doc_id(), statistics.alias("x"))
    )
    return doc_stats.join(valid_labels, "doc_id").select("x", "label")


def _build_design_matrix(
    batch: pa.RecordBatch, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    statistics = batch["x"].flatten().to_numpy().reshape(-1, len(STATISTICS))
    return features(statistics), batch["label"].to_numpy()


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, prior: float
) -> np.ndarray:
    """Compute the feature Gram matrix, augmented with the right-hand side as the last column."""
    shape = (len(features), len(features) + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            design, labels = _build_design_matrix(batch, features)
            sums += np.column_stack([design.T @ design, design.T @ (labels - prior)])
        if sums.any():
            yield pa.record_batch({"row": np.arange(len(sums)), "sums": list(sums)})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            batch_sums = batch["sums"].flatten().to_numpy().reshape(len(batch), -1)
            np.add.at(sums, batch["row"].to_numpy(), batch_sums)
        if len(nonzero_rows := np.flatnonzero(sums.any(1))):
            yield pa.record_batch(
                {"row": nonzero_rows, "sums": list(sums[nonzero_rows])}
            )

    schema = "row long, sums array<double>"
    partial_sums = examples.mapInArrow(compute_partial_sums, schema).repartition("row")
    equations = np.zeros(shape)
    for row, sums in partial_sums.mapInArrow(merge_partial_sums, schema).collect():
        equations[row] = sums
    return equations


def _calibration_totals(
    examples: DataFrame,
    features: FourierFeatures,
    prior: float,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> np.ndarray:
    """Bin examples by leave-one-out score and return (count, score sum, label sum) per bin."""

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design, labels = _build_design_matrix(batch, features)
            leverage = (design @ gram_inverse * design).sum(1)
            scores = (prior + design @ weights - leverage * labels) / (1 - leverage)
            yield pa.record_batch(
                {"score": scores.clip(*SCORE_LIMITS), "label": labels}
            )

    bin_totals = (
        examples.mapInArrow(score_leave_one_out, "score double, label double")
        .groupBy(floor(F.col("score") * CALIBRATION_STEPS))
        .agg(F.count("*"), F.sum("score"), F.sum("label"))
    )
    return np.array(sorted(bin_totals.collect()))[:, 1:]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    feature_count: int = 384,
    bandwidth: float = 4.0,
    ridge_penalty: float = 0.5,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the documents that have a ``label`` in ``labels``: 1 for good, 0 for bad.

    Features use only the text. ``bandwidth`` is the kernel width in standard deviations. Null labels
    and null ids are ignored, multiple labels per id are averaged, and documents are not deduplicated.
    With a single class every score equals that class, and with no examples every score is 0.5.
    """
    with temporary_folder(docs.sparkSession, "quality_examples") as folder:
        examples = write_new(_build_training_examples(docs, labels), folder)
        stat_cols = [F.col("x")[i] for i in range(len(STATISTICS))]
        prior, means, stddevs = examples.agg(
            avg("label"),
            array(*(zeroifnull(avg(col)) for col in stat_cols)),
            array(*(greatest(stddev_pop(col), lit(MIN_SPREAD)) for col in stat_cols)),
        ).first()
        bandwidths = bandwidth * np.array(stddevs)
        features = FourierFeatures.draw(
            np.array(means), bandwidths, feature_count, seed
        )
        if prior is None:
            return QualityModel(
                features, 0.5, np.zeros(len(features)), *np.full((2, 1), 0.5)
            )
        equations = _normal_equations(examples, features, prior)
        gram_inverse = np.linalg.inv(
            equations[:, :-1] + ridge_penalty * np.eye(len(features))
        )
        weights = gram_inverse @ equations[:, -1]
        bin_totals = _calibration_totals(
            examples, features, prior, weights, gram_inverse
        )
    return QualityModel(features, prior, weights, *fit_isotonic_curve(bin_totals))


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    return make_text_udf(docs.sparkSession, model.probability, "double")(
        text_or_empty()
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (probability of good quality) per row, without a shuffle.

    Null and empty texts are scored on all-zero statistics. Long texts are not truncated. Ids may
    be null or duplicated, other columns are ignored, and empty input returns no rows.
    """
    return docs.select(doc_id(), _score_column(docs, model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(_score_column(docs, model) >= threshold)
