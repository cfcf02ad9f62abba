"""Exact deduplication by progressive refinement, using only DataFrame functions.

Texts are grouped by length, then groups with more than one row are split by a prefix hash. Only
texts that still share a group are re-read and hashed in full. Each level is an aggregation, so
large duplicate groups are combined map-side before the shuffle. Its result is passed to the next
level as a :class:`~ledgersieve.llm.selection.BitmapFilter`, so grouping never shuffles the text.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single
space. Case and leading or trailing whitespace are significant. Null text is treated as empty.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    row_number,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from ledgersieve.llm.batches import doc_id, text_or_empty
from ledgersieve.llm.selection import BitmapFilter
from ledgersieve.operators.skew import with_key_aggregates
from ledgersieve.storage import materialize

PREFIX_CHARS = 128


def normalised_text() -> Column:
    """Collapse whitespace runs for comparison, skipping single spaces (the common case)."""
    return regexp_replace(text_or_empty(), r"\s(?:\s+|(?<! ))", " ")


def _digest() -> Column:
    return unhex(sha2(normalised_text(), 256)).alias("digest")


def _compute_text_signatures(
    docs: DataFrame, prefix_chars: int, *extra_columns: Column
) -> DataFrame:
    texts = docs.select(doc_id(), normalised_text().alias("text"), *extra_columns)
    signature_columns = {
        "length": octet_length("text"),
        "prefix": xxhash64(substring("text", 1, prefix_chars)),
    }
    return materialize(texts.withColumns(signature_columns).drop("text"), "outlines")


def _build_candidate_filter(signatures: DataFrame) -> BitmapFilter:
    """Build a filter on the ids of texts that share both length and prefix with another text."""
    for group_keys in (["length"], ["length", "prefix"]):
        duplicate_keys = (
            signatures.groupBy(*group_keys).count().filter("count > 1").drop("count")
        )
        signatures = BitmapFilter(
            materialize(duplicate_keys, "shared_outlines")
        ).passed(signatures)
    return BitmapFilter(materialize(signatures.select("doc_id"), "suspects"))


def group_exact_duplicates(
    docs: DataFrame,
    described_by: Mapping[str, Column] | None = None,
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each input row.

    Exactly one row per duplicate group is kept: the one with the smallest id, nulls last. Identical
    rows all count towards ``group_size``, but at most one is kept. Empty input returns no rows.
    ``described_by`` adds named expressions over the documents; no other columns are read.
    """
    described_by = described_by or {}
    detail_columns = [
        expr.alias(f"detail_{i}") for i, expr in enumerate(described_by.values())
    ]
    signatures = _compute_text_signatures(docs, prefix_chars, *detail_columns)
    candidate_filter = _build_candidate_filter(signatures)

    # Row ids distinguish identical rows. They are nondeterministic, so materialize them before use.
    row_id = monotonically_increasing_id().alias("number")
    hashed = candidate_filter.passed(docs).select(
        doc_id(), _digest(), row_id, *detail_columns
    )
    digests = materialize(hashed, "digests")
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "number")
    aggregates = {"first": F.min(sort_key), "group_size": count("*")}
    candidates = with_key_aggregates(
        digests, "digest", aggregates, ["number"]
    ).withColumns(
        {"keep_id": col("first.doc_id"), "kept": col("number") == col("first.number")}
    )
    singletons = candidate_filter.stopped(signatures).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long"), "kept": lit(True)}
    )
    aliased_details = [
        col(f"detail_{i}").alias(name) for i, name in enumerate(described_by)
    ]
    output_columns = ["doc_id", "keep_id", "group_size", "kept", *aliased_details]
    return candidates.select(output_columns).union(singletons.select(output_columns))


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the rows that :func:`group_exact_duplicates` keeps, preserving all columns.

    Only candidate duplicates are shuffled, and each task sends just its first row per group.
    """
    candidate_filter = _build_candidate_filter(
        _compute_text_signatures(docs, prefix_chars)
    )
    digest_window = Window.partitionBy("digest").orderBy(
        asc_nulls_last("doc_id"), "row.text"
    )
    deduplicated = (
        candidate_filter.passed(docs)
        .select(doc_id(), _digest(), struct("*").alias("row"))
        .withColumn("place", row_number().over(digest_window))
        .filter("place = 1")
    )
    return candidate_filter.stopped(docs).union(deduplicated.select("row.*"))
