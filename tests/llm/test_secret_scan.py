"""Test secret scanning against a brute-force regex scan. All credentials are fake."""

import re
from collections import Counter
from hashlib import sha256

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersieve.llm import queries
from ledgersieve.llm.secret_scan import (
    DEFAULT_RULES,
    build_index,
    find_secrets,
    search_index,
)
from ledgersieve.llm.trigrams import MATCH_ALL, TrigramIndex, trigram_query
from ledgersieve.storage import materialize
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import collect_tuples, write_file

FAKE_SECRETS = {
    "assign": '😀 Api_Key\' = "not-a-real-value"',
    "access": "AKIA" + "X" * 14,
    "hex": "0123456789abcdef",
    "private_key": "-----BEGIN MADE UP PRIVATE KEY-----\nxxxx\n-----END",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 10,
    "web_token": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "bearer": "Authorization: Bearer " + "x" * 16,
    "url_password": "ftp://nobody:made-up@example.com",
}
ATOMS = st.sampled_from(
    [*"aBé.", "abc", "cab", "[ab]", "[^a]", "[a-c]", r"\w", r"(?:\b)"]
)
PATTERN_TEMPLATES = [
    "{}{}",
    "{}{}",
    "({}|{})",
    "(?:{})?{}",
    "{}(?:{})+",
    "(?:{})*{}",
    "(?i:{}){}",
    "(?!{}){}",
]
PATTERNS = st.recursive(
    ATOMS,
    lambda part: st.builds(str.format, st.sampled_from(PATTERN_TEMPLATES), part, part),
    max_leaves=6,
)
TEXTS = st.lists(st.sampled_from([*"aAbBcé ", "abc", "cab", "ABC"]), max_size=4).map(
    "".join
)


def reference_scan(text: str | None) -> tuple:
    spans = [
        (rule.kind, *match.span(rule.group))
        for rule in DEFAULT_RULES
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match.group(rule.length_group or rule.group)) >= rule.min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


@settings(deadline=None, max_examples=300)
@given(PATTERNS, st.lists(TEXTS, min_size=8, max_size=16))
def test_candidates_include_all_matching_texts(pattern, texts):
    candidates = TrigramIndex.of(pa.array(texts)).candidates(trigram_query(pattern))
    matching_indices = {
        i for i, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    }
    assert matching_indices <= set(candidates)


def test_index_prunes_non_matching_texts_unless_rule_has_no_trigrams():
    index = TrigramIndex.of(pa.array([*FAKE_SECRETS.values(), "tok", "en AK", "IA"]))
    for i, rule in enumerate(DEFAULT_RULES):
        query = trigram_query(rule.pattern)
        assert (query == MATCH_ALL) == (rule.kind == "hex")
        assert list(index.candidates(query)) == (
            [*range(12)] if query == MATCH_ALL else [i]
        )
        assert [span[0] for span in reference_scan(FAKE_SECRETS[rule.kind])] == [
            rule.kind
        ]


def test_direct_and_indexed_scans_match_reference(spark):
    texts = [*FAKE_SECRETS.values(), " ".join([LONG_TEXT, *FAKE_SECRETS.values()])]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    docs_df = documents(spark, rows)
    expected = Counter((doc_id, reference_scan(text)) for doc_id, text in rows)
    for result_df in (
        find_secrets(docs_df),
        search_index(materialize(build_index(docs_df), "index")),
    ):
        assert (
            Counter((doc_id, tuple(spans)) for doc_id, spans in result_df.collect())
            == expected
        )
    assert find_secrets(documents(spark, [])).count() == 0


def test_query_matches_hand_computed_spans(spark, tmp_path):
    expected_spans = {
        "é token=0123456789abcdef": "assign:2:24,hex:8:24",
        "token=secret: swallowed-by-the-short-match": "",
        "passwd:elevenchars AKIA0123456789012 0123456789abcde": "",
        "to\u212aen=a-kelvin-sign-is-no-k": "",
    }
    write_file(
        tmp_path / "documents.parquet",
        {"doc_id": range(4), "text": list(expected_spans)},
    )
    rows = collect_tuples(queries.secret_spans(spark, str(tmp_path)))
    assert rows[0][:4] == (0, 1, 0, 1)
    for row, spans in zip(rows, expected_spans.values(), strict=True):
        assert row[4:] == (sha256(spans.encode()).hexdigest(), spans)


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    expected_spans = {
        '😀 Api_Key\' = "twelve-chars"': "assign:2:26",
        '😀 Api_Key\' = "elevenchars"': "",
        "0123456789abcdefapikey=twelve-chars": "hex:0:17,assign:16:35",
        f"secret: {FAKE_SECRETS['access']} PASSWD=twelve-chars": "assign:0:26,access:8:26,assign:27:46",
    }
    write_file(
        tmp_path / "documents.parquet",
        {"doc_id": range(4), "text": list(expected_spans)},
    )
    rows = collect_tuples(queries.secret_spans(spark, str(tmp_path)))
    assert [row[1:4] for row in rows] == [(1, 0, 0), (0, 0, 0), (1, 0, 1), (2, 1, 0)]
    for row, spans in zip(rows, expected_spans.values(), strict=True):
        assert row[4:] == (sha256(spans.encode()).hexdigest(), spans)
