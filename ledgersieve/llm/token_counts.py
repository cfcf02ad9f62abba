"""Exact token counts using the whole-token fast path in :mod:`ledgersieve.llm.tokenization`."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from ledgersieve.llm.batches import doc_id, map_texts, valid_utf8_text, text_or_empty
from ledgersieve.llm.tokenization import (
    TOKENIZER_SLICE_BYTES,
    load_vocabulary,
    shared_encoder,
)


def count_tokens(docs: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, in one pass without a shuffle.

    Counts match those of the ``tokenizer`` file's native library on the full text, without
    BOS/EOS tokens, truncation or padding. Special tokens within a text follow that library's
    default handling. Null and empty texts have a count of 0. Ids may be null or duplicated,
    other columns are ignored, and empty input returns no rows.
    """
    vocabulary = load_vocabulary(tokenizer)

    def count_batch_tokens(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counts = shared_encoder(vocabulary).count(batch["text"])
        yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts))

    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    texts = docs.select(doc_id(), n_bytes, valid_utf8_text())
    schema = "doc_id long, n_bytes long, n_tokens long"
    return map_texts(texts, count_batch_tokens, schema, TOKENIZER_SLICE_BYTES)
