"""Classify pairs of similar entries with different keys as double postings, using labelled pairs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    array_size,
    array_union,
    col,
    explode,
    least,
    lit,
    log1p,
    lower,
    split,
    struct,
    try_divide,
    when,
)

from ledgersieve.feed import Feed
from ledgersieve.functions.columns import column
from ledgersieve.models.classifier import ScoringResult, evaluate, train
from ledgersieve.operators.bookkeeping import MICROS_PER_SECOND, epoch_micros
from ledgersieve.operators.skew import skew_aware_left_join
from ledgersieve.operators.versions import get_original_rows
from ledgersieve.storage import materialize

COMPARED_COLUMNS = (
    "account_id",
    "amount",
    "currency",
    "branch_code",
    "entry_type",
    "journal_id",
    "origin.channel",
    "origin.terminal",
    "filename",
)


def _get_original_attributes(
    pairs: DataFrame, entries: DataFrame, feed: Feed
) -> DataFrame:
    """Return the attributes of the first delivered version of each entry in ``pairs``."""
    words = array_remove(split(lower("narrative"), r"[^\p{L}\p{N}]+"), "")
    attributes = struct(
        *COMPARED_COLUMNS, words.alias("words"), epoch_micros("posted_at").alias("time")
    )
    candidate_ids = pairs.select(
        explode(array("entry_id_a", "entry_id_b")).alias("entry")
    )
    return (
        get_original_rows(entries, feed)
        .select(column(feed.key).alias("entry"), attributes.alias("traits"))
        .join(candidate_ids.distinct(), "entry", "left_semi")
    )


def _pair_features(a: Column, b: Column) -> dict[str, Column]:
    """Build symmetric comparison features for a pair of entries."""
    names = [path.split(".")[-1] for path in COMPARED_COLUMNS] + ["words"]
    gap = F.abs(a["time"] - b["time"]) / MICROS_PER_SECOND
    jaccard_similarity = try_divide(
        array_size(array_intersect(a["words"], b["words"])),
        array_size(array_union(a["words"], b["words"])),
    )
    return {
        **{f"same_{name}": a[name] == b[name] for name in names},
        "gap_known": gap.isNotNull(),
        "log_gap": F.round(least(log1p(gap), when(gap.isNotNull(), 12.0)), 1),
        "shared_words": F.round(jaccard_similarity, 1),
    }


def score_pairs(
    pairs: DataFrame, entries: DataFrame, feed: Feed, train_before: date
) -> ScoringResult:
    """Train on the labelled pairs raised before ``train_before``, and score all other pairs.

    Pairs with an entry missing from the ledger are scored on the available features. Labels of
    the scored pairs are used only for evaluation.
    """
    attributes = materialize(
        _get_original_attributes(pairs, entries, feed), "entry_traits"
    )
    for side in "ab":
        join_key = f"entry_id_{side}"
        pairs = skew_aware_left_join(
            pairs, attributes.toDF(join_key, side), join_key, ["pair_id"]
        )
    features = _pair_features(col("a"), col("b"))
    features_df = pairs.withColumns(features)
    is_training = (col("raised_on") < lit(train_before)) & col(
        "is_duplicate"
    ).isNotNull()
    classifier = train(features_df.filter(is_training), list(features), "is_duplicate")
    scored = features_df.filter(~is_training).withColumn("score", classifier.chance())
    scored = materialize(
        scored.select("pair_id", "score", "is_duplicate"), "pair_scores"
    )
    return ScoringResult(
        scored.select("pair_id", "score", (col("score") >= 0.5).alias("predicted")),
        evaluate(scored, "score", "is_duplicate"),
    )
