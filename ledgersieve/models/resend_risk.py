"""Predict which newly delivered entries will be resent with changes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    floor,
    lit,
    log10,
    lower,
    min_by,
    row_number,
    sign,
    struct,
    trim,
    unix_date,
)

from ledgersieve.feed import Feed
from ledgersieve.functions.columns import column, fingerprint
from ledgersieve.models.classifier import ScoringResult, evaluate, train
from ledgersieve.operators.history import dated
from ledgersieve.storage import materialize_with_metric

HORIZON_DAYS = 14


def _categorical_features() -> dict[str, Column]:
    """Build the categorical features available at delivery time; nulls get their own category."""
    delay = datediff("first_seen", col("posted_at").cast("date"))
    features = {
        "status": col("status"),
        "entry_type": col("entry_type"),
        "channel": col("origin.channel"),
        "amount_digits": floor(log10(F.abs("amount") + 1)),
        "posted_before_delivery": sign(delay),
        "is_correction": col("replaces_id").isNotNull(),
    }
    return {
        name: coalesce(lower(trim(value.cast("string"))), lit("missing"))
        for name, value in features.items()
    }


def label_revisions(
    entries: DataFrame, feed: Feed, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each key's ``first_seen``, original features and ``revised`` label for the horizon.

    Rows are first aggregated by key and date. A date contains a revision if and only if its
    minimum or maximum payload fingerprint differs from the original's.
    """
    key = column(feed.key)
    features = struct(
        *(value.alias(name) for name, value in _categorical_features().items())
    )
    daily_versions = (
        dated(entries, feed.key, "first_seen")
        .select(
            key,
            "first_seen",
            features.alias("traits"),
            fingerprint(feed.payload(entries)).alias("content"),
            struct(*feed.recency()[1:]).alias("place"),
        )
        .groupBy(key, "first_seen")
        .agg(
            min_by(struct("traits", "content"), "place").alias("first"),
            F.min("content").alias("least"),
            F.max("content").alias("greatest"),
        )
    )
    by_date = Window.partitionBy(key).orderBy("day")
    lookahead = by_date.rangeBetween(1, horizon_days)
    original = col("first.content")
    is_revised = (F.min("least").over(lookahead) != original) | (
        F.max("greatest").over(lookahead) != original
    )
    return (
        daily_versions.withColumn("day", unix_date("first_seen"))
        .withColumns(
            {"revised": is_revised.eqNullSafe(True), "turn": row_number().over(by_date)}
        )
        .filter(col("turn") == 1)
        .select(key, "first_seen", "revised", "first.traits.*")
    )


def score_resend_risk(
    entries: DataFrame, feed: Feed, score_from: date, horizon_days: int = HORIZON_DAYS
) -> ScoringResult:
    """Predict the revision ``risk`` of each key first seen on or after ``score_from``.

    To prevent data leakage, training uses only keys whose horizon ended before ``score_from``.
    Evaluation uses only the scored keys whose horizon has fully elapsed.
    """
    horizon = timedelta(horizon_days)
    first_seen = col("first_seen")
    labelled, max_first_seen = materialize_with_metric(
        label_revisions(entries, feed, horizon_days), "revisions", F.max(first_seen)
    )
    training = labelled.filter(first_seen < lit(score_from - horizon))
    classifier = train(training, list(_categorical_features()), "revised")
    scored = labelled.filter(first_seen >= lit(score_from)).select(
        column(feed.key), "first_seen", "revised", classifier.chance().alias("risk")
    )
    horizon_elapsed = date_add(first_seen, horizon_days) <= lit(max_first_seen)
    return ScoringResult(
        scored, evaluate(scored.filter(horizon_elapsed), "risk", "revised")
    )
