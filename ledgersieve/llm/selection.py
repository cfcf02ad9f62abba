"""Filter documents by key while avoiding a shuffle of their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    count,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from ledgersieve.llm.batches import doc_id, text_or_empty
from ledgersieve.storage import materialize_with_metric

# Maximum number of rows to broadcast. Each row holds two longs.
MAX_BROADCAST_ROWS = 1 << 20
WORD_BITS = 64


class BitmapFilter:
    """A single-hash Bloom filter over keys, with few false positives and no false negatives.

    It has at most ``words`` 64-bit words, so it can always be broadcast. With far more keys than
    bits it saturates and passes all rows, which is slower but still correct. Null is a valid key.
    """

    def __init__(self, keys: DataFrame, words: int = MAX_BROADCAST_ROWS) -> None:
        self._names, self._words = keys.columns, words
        word_index, mask = self._place(keys)
        self._bitmap = keys.groupBy(word_index.alias("word")).agg(
            bit_or(mask).alias("bits")
        )

    def _place(self, df: DataFrame) -> tuple[Column, Column]:
        key_hash = xxhash64(*(df[name].cast("long") for name in self._names))
        mask = call_function(
            "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
        )
        return pmod(shiftright(key_hash, 6), self._words), mask

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        word_index, mask = self._place(df)
        bitmap = broadcast(self._bitmap.toDF("word", "bits"))
        return df.join(
            bitmap,
            (bitmap.word == word_index) & (bitmap.bits.bitwiseAND(mask) != 0),
            how,
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return self._join(df, "left_semi")

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the remaining rows, whose key is definitely not in the filter."""
        return self._join(df, "left_anti")


def text_hash() -> Column:
    """Hash the text to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64(text_or_empty()).alias("text_hash")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), text_hash(), text_or_empty())


def _anti_join_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    keyed_docs = docs.select(doc_id(), text_hash(), struct("*").alias("row"))
    condition = keyed_docs.doc_id.eqNullSafe(keys.doc_id) & (
        keyed_docs.text_hash == keys.text_hash
    )
    return keyed_docs.join(keys, condition, "left_anti").select("row.*")


def exclude_documents(
    docs: DataFrame, exclusions: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Drop the documents that match ``exclusions`` on ``doc_id`` and ``text_hash``.

    Keys are counted first and broadcast up to ``max_broadcast_rows``. Above that, only documents
    passing a :class:`BitmapFilter` are shuffled. If the filter would saturate, all are shuffled.
    """
    keys, key_count = materialize_with_metric(
        exclusions.select("doc_id", "text_hash").distinct(), "unwanted", count("*")
    )
    if key_count <= max_broadcast_rows:
        return _anti_join_documents(docs, broadcast(keys))
    if key_count > WORD_BITS * max_broadcast_rows:
        return _anti_join_documents(docs, keys)
    prefilter = BitmapFilter(keys.select("doc_id"), max_broadcast_rows)
    return prefilter.stopped(docs).union(
        _anti_join_documents(prefilter.passed(docs), keys)
    )
