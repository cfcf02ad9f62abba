"""Per-file statistics and detection of duplicate and near-duplicate files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgersieve.feed import Feed
from ledgersieve.functions.columns import column, fingerprint
from ledgersieve.functions.counting import coalesce_zero
from ledgersieve.functions.paths import (
    FILENAME,
    SOURCE_DATE,
    delivery_date,
    with_source_date,
)
from ledgersieve.operators.duplicates import drop_null_keys
from ledgersieve.operators.skew import (
    skew_aware_left_join,
    get_slice_rows,
    with_key_aggregates,
)
from ledgersieve.storage import materialize

SIGNATURE_SIZE = 1024
# More than six standard errors for a similarity near 0.8 estimated from SIGNATURE_SIZE keys.
ESTIMATE_MARGIN = 0.1


def flag_rows_by_file(rows: DataFrame, files: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's ``filename`` is in ``files``.

    The filenames are materialized first so the join has accurate size statistics and can avoid
    shuffling ``rows``.
    """
    filenames = materialize(files.select(FILENAME).distinct(), "file_names")
    salt_cols = [fingerprint(rows.schema)]
    flagged = skew_aware_left_join(
        rows, filenames.withColumn(flag_col, lit(True)), FILENAME, salt_cols
    )
    return flagged.fillna(False, [flag_col])


def file_inventory(rows: DataFrame, footers: DataFrame, key: str) -> DataFrame:
    """Return the source date, counts and load state of every file in ``rows`` or ``footers``."""
    counts = rows.groupBy(FILENAME).agg(
        count("*").alias("row_count"),
        count_distinct(column(key)).alias("unique_ids"),
        count_if(column(key).isNull()).alias("null_key_rows"),
    )
    footer_status = footers.select(
        FILENAME, col("file_columns").isNull().alias("_unreadable")
    )
    date_status = (
        when(col(SOURCE_DATE) == "", "none")
        .when(delivery_date().isNull(), "invalid")
        .otherwise("valid")
    )
    state = (
        when(col("row_count") > 0, "loaded")
        .when(col("_unreadable"), "unreadable")
        .otherwise("empty")
    )
    return with_source_date(counts.join(footer_status, FILENAME, "full")).select(
        FILENAME,
        SOURCE_DATE,
        date_status.alias("date_status"),
        *(coalesce_zero(name).alias(name) for name in counts.columns[1:]),
        state.alias("state"),
    )


def _checksums(hash_col: str) -> list[Column]:
    """Sum fingerprints into order-independent checksums. Unlike XOR, duplicates do not cancel."""
    return [
        F.sum(col(hash_col)[half].cast("decimal(28,0)")) for half in ("high", "low")
    ]


def find_redelivered_files(rows: DataFrame, feed: Feed) -> DataFrame:
    """Find files with exactly the same rows as an earlier file, in any order, and their originals.

    Each file is reduced to a checksum during the scan, so no rows are shuffled or compared.
    """
    content_fields = [rows.schema[feed.key], *feed.payload(rows)]
    files = materialize(
        rows.select(FILENAME, SOURCE_DATE, fingerprint(content_fields).alias("_row"))
        .groupBy(FILENAME, SOURCE_DATE)
        .agg(
            struct(count("*").alias("row_count"), *_checksums("_row")).alias("content")
        ),
        "file_checksums",
    )
    aggs = {"original_filename": min_by(FILENAME, Feed(feed.key).seniority())}
    return (
        with_key_aggregates(files, "content", aggs, [FILENAME])
        .filter(col(FILENAME) != col("original_filename"))
        .select(FILENAME, "original_filename", "content.row_count")
    )


def _group_keys_by_file_set(rows: DataFrame, key: str) -> DataFrame:
    """Group each file's distinct keys into bundles of keys that occur in exactly the same files.

    ``ids`` is the bundle's key count and ``holders`` is the number of files containing it.
    ``size`` is the file's key count, and ``remaining`` counts its keys in this bundle and all
    more frequent bundles.
    """
    file_window = Window.partitionBy(FILENAME)
    frequency_window = file_window.orderBy(desc("holders"), desc("bundle"))
    file_keys = materialize(
        drop_null_keys(rows, key).select(FILENAME, column(key)).distinct(), "file_keys"
    )
    file_keys = file_keys.withColumn("_file", fingerprint([rows.schema[FILENAME]]))
    aggs = {"holders": count("*"), **dict(zip(("_high", "_low"), _checksums("_file")))}
    return (
        with_key_aggregates(file_keys, key, aggs, [FILENAME])
        .withColumn("bundle", struct("_high", "_low"))
        .groupBy(FILENAME, "holders", "bundle")
        .agg(count("*").alias("ids"))
        .withColumns(
            {
                "size": F.sum("ids").over(file_window),
                "remaining": F.sum("ids").over(frequency_window),
            }
        )
        .filter(col("holders") > 1)
    )


def _candidate_pairs(bundles: DataFrame, threshold: float) -> DataFrame:
    """Use prefix filtering to find file pairs whose similarity could reach ``threshold``."""
    prefix_bundles = bundles.filter(col("remaining") / col("size") >= threshold)
    num_salts = ceil(F.pow("holders", 2) / get_slice_rows(bundles.sparkSession) ** 2)
    num_salts = least(num_salts, col("holders"))

    def build_join_side(suffix: str, salt: Column) -> DataFrame:
        return prefix_bundles.select(
            "bundle",
            salt.alias("slice"),
            col(FILENAME).alias(f"filename_{suffix}"),
            col("size").alias(f"ids_{suffix}"),
            col("remaining").alias(f"remaining_{suffix}"),
        )

    max_overlap = least("remaining_a", "remaining_b")
    return (
        build_join_side("a", pmod(xxhash64(FILENAME), num_salts))
        .join(
            build_join_side("b", explode(sequence(lit(0), num_salts - 1))),
            ["bundle", "slice"],
        )
        .filter(
            (col("filename_a") < col("filename_b"))
            & (_jaccard(max_overlap) >= threshold)
        )
        .select("filename_a", "filename_b", "ids_a", "ids_b")
        .distinct()
    )


def _jaccard(overlap: Column) -> Column:
    return overlap / (col("ids_a") + col("ids_b") - overlap)


def _compute_signatures(bundles: DataFrame, max_size: int) -> DataFrame:
    """Select up to ``max_size`` bundles per file, each weighted by the keys it represents.

    Files with more bundles are sampled systematically, keeping the bundles that contain
    ``max_size`` evenly spaced keys.
    """
    sampling_interval = col("size") / max_size
    num_samples = expr(
        f"remaining * {max_size} div size - (remaining - ids) * {max_size} div size"
    )
    is_estimated = count("*").over(Window.partitionBy(FILENAME)) > max_size
    return bundles.select(
        col(FILENAME).alias("filename_a"),
        "bundle",
        when(is_estimated, num_samples * sampling_interval)
        .otherwise(col("ids"))
        .alias("ids"),
        when(is_estimated, ESTIMATE_MARGIN).otherwise(0).alias("margin"),
    ).filter("ids > 0")


def find_similar_files(
    rows: DataFrame,
    key: str,
    threshold: float = 0.8,
    signature_size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Find all file pairs whose key sets have a Jaccard similarity of at least ``threshold``.

    Candidates come from prefix filtering (Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection", 2008): two similar files must share one of their rarest keys, so a key
    present in every file generates no candidates. Keys are first bundled by the set of files they
    occur in, so the joins scale with the number of distinct overlap patterns, not the row count.

    Each candidate pair needs at most ``signature_size`` rows. The result is exact unless a file
    has more shared bundles than that. Its similarities are then estimated, and pairs less than
    :data:`ESTIMATE_MARGIN` below the threshold are also returned.
    """
    bundles = materialize(_group_keys_by_file_set(rows, key), "key_bundles")
    pairs = _candidate_pairs(bundles, threshold)
    bundles_b = bundles.select(col(FILENAME).alias("filename_b"), "bundle")
    return (
        pairs.join(_compute_signatures(bundles, signature_size), "filename_a")
        .join(bundles_b, ["filename_b", "bundle"])
        .groupBy(*pairs.columns, "margin")
        .agg(_jaccard(least(F.sum("ids"), "ids_a", "ids_b")).alias("similarity"))
        .filter(col("similarity") >= threshold - col("margin"))
        .drop("margin")
    )
