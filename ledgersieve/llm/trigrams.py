"""Build a trigram index over a segment of texts and convert regexes to trigram queries.

Queries have no false negatives. Both the index and the queries lowercase A-Z, so one index
supports case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _constants as opcodes
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgersieve.llm.batches import get_bytes_and_offsets, run_starts

# A subpattern that expands to more literals than this is treated as a wildcard.
MAX_EXPANSIONS = 12


@dataclass(frozen=True)
class Query:
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    terms: frozenset[int | Query]

    def trigrams(self) -> set[int]:
        nested = (
            term.trigrams() if isinstance(term, Query) else {term}
            for term in self.terms
        )
        return set().union(*nested)


MATCH_ALL = Query(True, frozenset())


def _all_of(queries: Iterable[Query]) -> Query:
    return Query(True, frozenset(queries) - {MATCH_ALL})


def _any_of(queries: Iterable[Query]) -> Query:
    terms = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)


def _query_for_literals(literals: Iterable[bytes]) -> Query:
    def extract_trigrams(text: bytes) -> frozenset[int]:
        return frozenset(
            int.from_bytes(text[i : i + 3], "little") for i in range(len(text) - 2)
        )

    return _any_of(Query(True, extract_trigrams(text)) for text in literals)


def _expand_literals(parts: Iterable[tuple]) -> set[bytes] | None:
    """Return all literals matched by a sequence of regex nodes, or None if there are too many."""
    literals = {b""}
    for opcode, value in parts:
        options: list[set[bytes] | None] = [None]
        if opcode is opcodes.LITERAL:
            options = [{chr(value).encode(errors="surrogatepass").lower()}]
        elif opcode is opcodes.RANGE and value[1] - value[0] < MAX_EXPANSIONS:
            options = [
                _expand_literals([(opcodes.LITERAL, code)])
                for code in range(value[0], value[1] + 1)
            ]
        elif opcode is opcodes.IN:
            options = [_expand_literals([member]) for member in value]
        elif opcode is opcodes.BRANCH:
            options = [_expand_literals(branch) for branch in value[1]]
        elif opcode is opcodes.SUBPATTERN and not value[1] & re.UNICODE:
            options = [_expand_literals(value[3])]
        elif opcode in (opcodes.MAX_REPEAT, opcodes.MIN_REPEAT) and value[:2] == (0, 1):
            options = [{b""}, _expand_literals(value[2])]
        elif opcode in (opcodes.AT, opcodes.ASSERT, opcodes.ASSERT_NOT):
            continue
        if None in options:
            return None
        literals = {
            prefix + suffix
            for prefix in literals
            for option in options
            for suffix in option
        }
        if len(literals) > MAX_EXPANSIONS:
            return None
    return literals


def _required_trigrams(parts: Iterable[tuple]) -> Query:
    """Build a query by expanding runs of regex nodes to literals and recursing into the rest."""
    clauses, run = [], []
    for part in parts:
        opcode, value = part
        if _expand_literals([*run, part]) is None:
            clauses.append(_query_for_literals(_expand_literals(run)))
            run = []
        if _expand_literals([part]) is not None:
            run.append(part)
        elif opcode is opcodes.BRANCH:
            clauses.append(_any_of(map(_required_trigrams, value[1])))
        elif opcode is opcodes.SUBPATTERN and not value[1] & re.UNICODE:
            clauses.append(_required_trigrams(value[3]))
        elif opcode in (opcodes.MAX_REPEAT, opcodes.MIN_REPEAT) and value[0] > 0:
            clauses.append(_required_trigrams(value[2]))
    return _all_of([*clauses, _query_for_literals(_expand_literals(run))])


def trigram_query(pattern: str) -> Query:
    """Return the query a text must satisfy to match ``pattern``, compiled with ``re.ASCII``.

    Returns :data:`MATCH_ALL` if the pattern has no required trigrams.
    """
    return _required_trigrams(regex_parser.parse(pattern, re.ASCII))


@dataclass(frozen=True)
class TrigramIndex:
    """Inverted index over sorted ``trigrams``; posting list ``i`` begins at ``starts[i]``."""

    texts: int
    trigrams: np.ndarray
    starts: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, mask: np.ndarray | None = None) -> TrigramIndex:
        """Index all trigrams, or only those selected by a boolean ``mask`` of length 2 ** 24."""
        content, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
        trigrams = (
            np.ndarray(len(content), "<u4", content.tobytes() + bytes(4), strides=1)
            & 0xFFFFFF
        )
        positions = (
            np.arange(len(trigrams))
            if mask is None
            else np.flatnonzero(mask.take(trigrams))
        )
        text_ids = np.searchsorted(offsets, positions, "right") - 1
        entries = (trigrams[positions].astype(np.int64) << 32 | text_ids)[
            positions + 3 <= offsets[text_ids + 1]
        ]
        entries.sort()
        entries = entries[run_starts(entries)]
        starts = run_starts(entries >> 32)
        parts = (entries[starts] >> 32, np.append(starts, len(entries)), entries)
        return cls(len(texts), *(part.astype(np.int32) for part in parts))

    def _holding(self, term: int | Query) -> np.ndarray:
        if isinstance(term, Query):
            return self.candidates(term)
        start, end = np.searchsorted(self.trigrams, [term, term + 1])
        return self.postings[self.starts[start] : self.starts[end]]

    def candidates(self, query: Query) -> np.ndarray:
        """Return the indices of the texts that satisfy the query."""
        if not query.terms:
            return np.arange(self.texts)
        posting_lists = sorted(map(self._holding, query.terms), key=len)
        return reduce(np.intersect1d if query.needs_all else np.union1d, posting_lists)
