"""Train a logistic regression on named columns and evaluate it on held-out labels."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    count_if,
    exp,
    explode,
    from_json,
    get,
    lit,
    pmod,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from ledgersieve.functions.columns import column
from ledgersieve.functions.counting import coalesce_zero
from ledgersieve.storage import materialize_with_metric

log = logging.getLogger(__name__)

# Number of feature hashing buckets. Hashing bounds the model size without dropping categories.
CATEGORY_SLOTS = 1 << 20
SCORE_DECIMALS = 4


class EvaluationMetrics(NamedTuple):
    """Binary classification metrics; ``auc`` is None unless both classes are present."""

    positives: int
    negatives: int
    auc: float | None
    brier_score: float | None


class ScoringResult(NamedTuple):
    """Scored rows and evaluation metrics for the held-out set."""

    rows: DataFrame
    quality: EvaluationMetrics


def _numeric_feature(feature: str) -> Column:
    return coalesce_zero(column(feature).cast("double"))


def _slots(features: Sequence[str]) -> Column:
    """Return the hash buckets of a row's non-null categorical features as strings."""
    hashes = (xxhash64(lit(name), column(name).cast("string")) for name in features)
    buckets = [
        when(column(name).isNotNull(), pmod(hashed, CATEGORY_SLOTS))
        for name, hashed in zip(features, hashes)
    ]
    return array_compact(array(*buckets).cast("array<string>"))


@dataclass(frozen=True)
class Classifier:
    """Logistic regression with an intercept and a weight per numeric feature and hash bucket."""

    intercept: float
    numeric: Mapping[str, float] = field(default_factory=dict)
    categorical: Sequence[str] = ()
    slots: Mapping[str, float] = field(default_factory=dict)

    def chance(self) -> Column:
        """Return the positive-class probability. Nulls and unseen categories are ignored."""
        # Spark map lookups are linear scans, so shard the weights across many small maps.
        shards: list[dict] = [{} for _ in range(len(self.slots) // 8 + 1)]
        for bucket, weight in self.slots.items():
            shards[int(bucket) % len(shards)][bucket] = weight
        weight_table = from_json(lit(json.dumps(shards)), "array<map<string, double>>")

        def add_weight(acc: Column, bucket: Column) -> Column:
            shard = get(weight_table, bucket.cast("int") % len(shards))
            return acc + coalesce_zero(try_element_at(shard, bucket))

        terms = (
            _numeric_feature(name) * weight for name, weight in self.numeric.items()
        )
        log_odds = aggregate(
            _slots(self.categorical), sum(terms, lit(self.intercept)), add_weight
        )
        return 1 / (1 + exp(-log_odds))


def train(examples: DataFrame, features: Sequence[str], label_col: str) -> Classifier:
    """Fit a classifier for the boolean ``label_col``, or a smoothed base rate if a class is absent.

    Identical examples are first aggregated into weighted rows, so each optimiser iteration scans
    only the distinct feature combinations.
    """
    label, count = col("label"), col("count")
    weighted, (positives, negatives) = materialize_with_metric(
        examples.groupBy(*features, col(label_col).cast("int").alias("label")).count(),
        "training",
        array(
            coalesce_zero(F.sum(count * label)),
            coalesce_zero(F.sum(count * (1 - label))),
        ),
    )
    numeric = [
        name
        for name in features
        if isinstance(weighted.schema[name].dataType, NumericType)
    ]
    categorical = [name for name in features if name not in numeric]
    inputs = {f"number_{i}": _numeric_feature(name) for i, name in enumerate(numeric)}
    vectors = weighted.withColumns(inputs | {"_slots": _slots(categorical)})
    input_cols = list(inputs)
    buckets = sorted(
        vectors.select(explode("_slots")).distinct().toArrow()[0].to_pylist()
    )
    if not (positives and negatives and (numeric or buckets)):
        log.warning(
            "Nothing can be learnt from %s positive and %s negative examples.",
            positives,
            negatives,
        )
        return Classifier(math.log((positives + 1) / (negatives + 1)))
    if buckets:
        vectors = CountVectorizerModel.from_vocabulary(
            buckets, "_slots", "_flags"
        ).transform(vectors)
        input_cols.append("_flags")
    vectors = VectorAssembler(inputCols=input_cols, outputCol="features").transform(
        vectors
    )
    model = LogisticRegression(
        weightCol="count", regParam=0.01, maxIter=25, tol=1e-4
    ).fit(vectors)
    weights = model.coefficients.toArray().tolist()
    bucket_weights = dict(zip(buckets, weights[len(numeric) :]))
    return Classifier(
        model.intercept, dict(zip(numeric, weights)), categorical, bucket_weights
    )


def evaluate(scored: DataFrame, score_col: str, label_col: str) -> EvaluationMetrics:
    """Compute and log evaluation metrics for rows with a non-null ``label_col``.

    Scores are rounded to four decimals, so the ROC curve has at most 10,001 thresholds.
    """
    score_counts = scored.groupBy(
        F.round(score_col, SCORE_DECIMALS).alias("score")
    ).agg(count_if(label_col).alias("yes"), count_if(~col(label_col)).alias("no"))
    score = col("score")
    n_pos = col("yes")
    n_neg = col("no")
    negatives_below = F.sum(n_neg).over(Window.orderBy(score)) - n_neg / 2
    metrics_df = score_counts.withColumn("outranked", negatives_below).agg(
        coalesce_zero(F.sum(n_pos)),
        coalesce_zero(F.sum(n_neg)),
        try_divide(
            try_divide(F.sum(n_pos * col("outranked")), F.sum(n_pos)), F.sum(n_neg)
        ),
        try_divide(
            F.sum(n_pos * (1 - score) ** 2 + n_neg * score**2), F.sum(n_pos + n_neg)
        ),
    )
    metrics = EvaluationMetrics(*metrics_df.first())
    log.info("Held-out quality of %s: %s", score_col, metrics)
    return metrics
