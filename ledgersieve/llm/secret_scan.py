"""Regex-based credential scanning, prefiltered by a trigram index.

Each rule's pattern implies a Boolean query over trigrams. Intersecting their posting lists gives
the candidate texts to run the pattern on. A rule without required trigrams runs on every text.

The index is partitioned by document: each segment stores a batch of texts with their postings.
Posting lists thus do not grow with the corpus, and indexing and searching need no shuffle or join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, concat_ws, transform

from ledgersieve.llm.batches import doc_id, map_texts, valid_utf8_text
from ledgersieve.llm.trigrams import TrigramIndex, trigram_query
from ledgersieve.workers import ship_package

FINDINGS_SCHEMA = (
    "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
)
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
SEGMENT_SCHEMA = """doc_ids array<long>, texts array<string>,
    trigrams array<int>, starts array<int>, postings array<int>"""


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports the span of ``group`` in each leftmost, non-overlapping match.

    A match is skipped if ``length_group`` (by default, the span) is shorter than ``min_length``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    length_group: int | None = None


# Assignments to credential keywords, AWS access key ids, and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        length_group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", "[0-9a-f]{16,}"),
)
# The base rules plus other publicly documented credential formats.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\sA-Za-z0-9+/=]*"),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bauthorization: *bearer +([\w.~+/=-]{16,})", group=1),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", group=1),
)


class _Scanner:
    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._queries = [trigram_query(rule.pattern) for rule in rules]

    @cached_property
    def wanted(self) -> np.ndarray:
        """Boolean mask of the trigrams referenced by any rule's query."""
        mask = np.zeros(1 << 24, bool)
        mask[[trigram for query in self._queries for trigram in query.trigrams()]] = (
            True
        )
        return mask

    def scan(
        self, ids: pa.Array, texts: pa.Array, index: TrigramIndex
    ) -> pa.RecordBatch:
        decoded = texts.to_pylist()
        spans: list[list[tuple[str, int, int]]] = [[] for _ in decoded]
        for rule, pattern, query in zip(self._rules, self._patterns, self._queries):
            length_group = (
                rule.group if rule.length_group is None else rule.length_group
            )
            for text_index in index.candidates(query).tolist():
                for match in pattern.finditer(decoded[text_index]):
                    if (
                        match.end(length_group) - match.start(length_group)
                        >= rule.min_length
                    ):
                        spans[text_index].append((rule.kind, *match.span(rule.group)))
        sorted_spans = [
            sorted(doc_spans, key=lambda span: span[1]) for doc_spans in spans
        ]
        return pa.record_batch(
            {"doc_id": ids, "spans": pa.array(sorted_spans, SPANS_TYPE)}
        )


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` per row, indexing only the trigrams the rules use.

    A span has ``kind``, ``start`` and ``end`` (code point offsets, end exclusive). Spans are sorted
    by start, then by rule order, and spans of different kinds may overlap. Null and empty texts
    have no spans, and long texts are not truncated. Ids may be null or duplicated, other columns
    are ignored, and empty input returns no rows.

    Case-insensitive matching and character classes such as ``\\w`` are ASCII-only.
    """
    scanner = _Scanner(rules)

    def scan_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex.of(batch["text"], scanner.wanted)
        yield scanner.scan(batch["doc_id"], batch["text"], index)

    return map_texts(
        docs.select(doc_id(), valid_utf8_text()), scan_batch, FINDINGS_SCHEMA
    )


def build_index(docs: DataFrame) -> DataFrame:
    """Build a full trigram index, one row per segment, to store and reuse as rules change."""

    def build_segment(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex.of(batch["text"])
        columns = {
            "doc_ids": batch["doc_id"],
            "texts": batch["text"],
            "trigrams": index.trigrams,
            "starts": index.starts,
            "postings": index.postings,
        }
        yield pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(col)], col)
                for name, col in columns.items()
            }
        )

    return map_texts(
        docs.select(doc_id(), valid_utf8_text()), build_segment, SEGMENT_SCHEMA
    )


def search_index(
    segments: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Scan an index from :func:`build_index`, with the same output as :func:`find_secrets`."""
    ship_package(segments.sparkSession)
    scanner = _Scanner(rules)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts, *index_arrays in zip(*batch.columns):
                index = TrigramIndex(
                    len(texts), *(arr.values.to_numpy() for arr in index_arrays)
                )
                yield scanner.scan(ids.values, texts.values, index)

    projected = segments.select("doc_ids", "texts", "trigrams", "starts", "postings")
    return projected.mapInArrow(scan_partition, FINDINGS_SCHEMA)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    parts = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(parts, ",")
