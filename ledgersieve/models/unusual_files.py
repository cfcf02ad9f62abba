"""Detect anomalous files by comparing per-file metrics with the feed's baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    hypot,
    inline,
    least,
    lit,
    log10,
    max_by,
    min_by,
    percentile_approx,
    sqrt,
    struct,
)

from ledgersieve.feed import Feed
from ledgersieve.functions.columns import column
from ledgersieve.functions.counting import ROW_COUNT_COLUMN, coalesce_zero
from ledgersieve.functions.paths import FILENAME, source_date
from ledgersieve.operators.duplicates import drop_null_keys
from ledgersieve.operators.refresh import count_by_file_and_key
from ledgersieve.operators.schemas import schema_drift
from ledgersieve.operators.skew import with_key_aggregates
from ledgersieve.storage import materialize, materialize_with_metric

# Interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349
# Noise floors for proportion, log10 and boolean measures. They keep small deviations from being
# flagged as anomalies when most files have exactly the same value.
SHARE_NOISE = 0.02
LOG_NOISE = 0.05
FLAG_NOISE = 0.2
ANOMALY_THRESHOLD = 4.0


def _measure(name: str | Column, value: Column, noise: Column | float) -> Column:
    return struct(
        lit(name).alias("measure"),
        value.cast("double").alias("value"),
        lit(noise).alias("noise"),
    )


def _sample_mean_measure(
    name: str | Column, value: Column, size: Column, noise_floor: float = SHARE_NOISE
) -> Column:
    """Build a measure for a mean over ``size`` rows, allowing for sampling error in small files."""
    return _measure(name, value, sqrt(noise_floor**2 + 0.25 / greatest(size, lit(1))))


def _shape_measures(
    rows: DataFrame, footers: DataFrame, feed: Feed, amount: str
) -> DataFrame:
    """Size, layout, nulls per column and magnitude of amounts, also for files without rows."""
    names = [feed.key, *feed.payload(rows).names]
    file_stats = rows.groupBy(FILENAME).agg(
        count("*").alias("rows"),
        avg(log10(F.abs(column(amount)) + 1)).alias("magnitude"),
        array(*(avg(column(name).isNull().cast("int")) for name in names)).alias(
            "nulls"
        ),
    )
    size = coalesce_zero("rows")
    measures = [
        _measure("size", log10(size + 1), sqrt(LOG_NOISE**2 + 0.02 / (size + 1))),
        _measure("layout", ~col("names_match").eqNullSafe(True), FLAG_NOISE),
        _sample_mean_measure(
            f"magnitude of {amount}", col("magnitude"), size, LOG_NOISE
        ),
        *(
            _sample_mean_measure(f"nulls in {name}", col("nulls")[i], size)
            for i, name in enumerate(names)
        ),
    ]
    return file_stats.join(schema_drift(footers), FILENAME, "full").select(
        FILENAME, inline(array(*measures)), size.alias("row_count")
    )


def _duplicate_measures(rows: DataFrame, feed: Feed) -> DataFrame:
    """Measure each file's duplicate key rate and its fraction of previously delivered keys."""
    first_file = min_by(FILENAME, Feed(feed.key).seniority())
    key_count = count("*")
    row_count = F.sum(ROW_COUNT_COLUMN)
    redelivered_count = count_if(col("_first") != col(FILENAME))
    measures = array(
        _sample_mean_measure(
            "keys repeated within the file", 1 - key_count / row_count, row_count
        ),
        _sample_mean_measure(
            "keys delivered before", redelivered_count / key_count, key_count
        ),
    )
    file_key_counts = materialize(
        count_by_file_and_key(drop_null_keys(rows, feed.key), feed.key), "file_keys"
    )
    return (
        with_key_aggregates(
            file_key_counts, feed.key, {"_first": first_file}, [FILENAME]
        )
        .groupBy(FILENAME)
        .agg(measures.alias("measures"))
        .select(FILENAME, inline("measures"))
    )


def _distribution_measures(
    rows: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    """Compute each file's total variation distance from the feed for each categorical column."""
    values = [
        struct(lit(name).alias("category"), col(name).cast("string").alias("value"))
        for name in categorical_cols
    ]
    size = F.sum("count").over(Window.partitionBy(FILENAME, "category"))
    counts, total = materialize_with_metric(
        rows.select(FILENAME, explode(array(*values)).alias("kind"))
        .groupBy(FILENAME, "kind")
        .count(),
        "file_mixes",
        F.sum("count") / len(categorical_cols),
    )
    distance = 1 - F.sum(
        least(col("overall") / (total or 1), col("count") / col("size"))
    )
    measure = _sample_mean_measure(
        concat(lit("mix of "), "category"), distance, F.sum("count")
    )
    return (
        with_key_aggregates(counts, "kind", {"overall": F.sum("count")}, [FILENAME])
        .withColumn("category", col("kind.category"))
        .withColumn("size", size)
        .groupBy(FILENAME, "category")
        .agg(measure.alias("measured"))
        .select(FILENAME, "measured.*")
    )


def _rank_by_score(scored: DataFrame) -> DataFrame:
    """Rank files using counts per score to avoid a global sort of files. Ties share a rank.

    Scores have low cardinality: they are bounded by the noise floors and rounded to two decimals.
    """
    num_higher = F.sum("count").over(Window.orderBy(desc("score"))) - col("count")
    ranks = (
        scored.groupBy("score")
        .count()
        .select("score", (num_higher + 1).alias("file_rank"))
    )
    return scored.join(broadcast(ranks), "score").select(*scored.columns, "file_rank")


def score_files(
    rows: DataFrame,
    footers: DataFrame,
    feed: Feed,
    amount: str,
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Rank a feed's files by anomaly score and report the ``main_reason`` for each.

    Each measure's baseline is its median and interquartile range over all files, which are robust
    to outliers. A file's ``score`` is its largest absolute deviation from a baseline, in standard
    deviations (a robust z-score).
    """
    measures = materialize(
        _shape_measures(rows, footers, feed, amount)
        .unionByName(_duplicate_measures(rows, feed), allowMissingColumns=True)
        .unionByName(
            _distribution_measures(rows, categorical_cols), allowMissingColumns=True
        )
        .filter(col("value").isNotNull()),
        "file_measures",
    )
    baselines = measures.groupBy("measure").agg(
        percentile_approx("value", [0.25, 0.5, 0.75]).alias("quartiles")
    )
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    z_score = F.abs(col("value") - median) / hypot((q3 - q1) / IQR_PER_STDDEV, "noise")
    scored = (
        measures.join(broadcast(baselines), "measure")
        .withColumn("distance", F.round(z_score, 2))
        .groupBy(FILENAME)
        .agg(
            source_date().alias("source_date"),
            F.max("row_count").alias("row_count"),
            F.max("distance").alias("score"),
            max_by("measure", struct("distance", "measure")).alias("main_reason"),
        )
        .withColumn("is_unusual", col("score") >= ANOMALY_THRESHOLD)
    )
    return _rank_by_score(scored)
