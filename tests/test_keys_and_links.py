"""Tests for key collisions, gaps, replacement chains and linked groups against Python references."""

import random
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from ledgersieve import Feed
from ledgersieve.operators.components import connected_components
from ledgersieve.operators.keys import BLOCK_BITS, find_key_gaps
from ledgersieve.operators.links import resolve_replacement_chains
from ledgersieve.queries.keys import key_spelling_collisions, linked_key_groups
from tests.support import (
    create_deliveries_df,
    create_df,
    group_rows,
    read_rows,
    collect_tuples,
)


def reference_connected_components(edges: list[tuple]) -> set[frozenset]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components = set()
    while neighbours:
        members = set()
        frontier = {next(iter(neighbours))}
        while frontier:
            members |= frontier
            frontier = set().union(*map(neighbours.pop, frontier)) - members
        components.add(frozenset(members))
    return components


def test_finds_keys_that_collide_after_normalization(spark, any_warehouse):
    def normalize_key(key: str) -> str:
        trimmed = unicodedata.normalize("NFKC", key).strip(" \t\r\n")
        return re.sub("[a-z]", lambda match: match.group().upper(), trimmed)

    payments = read_rows(any_warehouse, "payment_transactions")
    counts = Counter(row["transaction_id"] for row in payments)
    expected = [
        (
            key,
            len(raw),
            sum(map(counts.get, raw)),
            min(raw, key=lambda text: (-counts[text], text)),
        )
        for key, raw in group_rows(counts.keys() - {None}, normalize_key).items()
        if key and len(raw) > 1
    ]
    assert expected and collect_tuples(
        key_spelling_collisions(spark, any_warehouse)
    ) == sorted(expected)


def test_linked_key_groups(spark, any_warehouse):
    edges = [
        (key, key if row["entry_id"] is None else row["entry_id"])
        for row in read_rows(any_warehouse, "payment_transactions")
        if (key := row["transaction_id"])
    ]
    expected = []
    for members in reference_connected_components(edges):
        keys = [member for member in members if isinstance(member, str)]
        expected += [
            (key, min(keys), len(keys), len(members) - len(keys)) for key in keys
        ]
    assert collect_tuples(linked_key_groups(spark, any_warehouse)) == sorted(expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("edges_per_piece", [150, 1000])
def test_connected_components_on_path_star_and_random_graphs(spark, edges_per_piece):
    rng = random.Random(0)
    edges = [
        *((f"path {n}", f"path {n + 1}") for n in range(300)),
        *(("hub", f"spoke {n}") for n in range(300)),
        *((str(rng.randrange(400)), str(rng.randrange(400))) for _ in range(200)),
        ("alone", "alone"),
    ]
    edges_df = create_df(spark, "a string, b string", edges)
    labels = connected_components(edges_df, edges_per_piece).collect()
    components = group_rows(labels, lambda row: row.component).values()
    assert len(labels) == len({row.node for row in labels})
    assert {
        frozenset(row.node for row in rows) for rows in components
    } == reference_connected_components(edges)


def test_resolves_long_replacement_chains_and_detects_cycles(spark):
    chain = [(0, None), *((n, n - 1) for n in range(1, 200))]
    cycle = [(1000 + n, 1000 + (n + 1) % 8) for n in range(8)]
    edge_cases = [(2000, 1003), (2001, 2001), (3000, 2999), (3001, 3000), (None, 5)]
    files = {"2024-01-02": chain + cycle + edge_cases, "2024-01-01": [(0, 199)]}
    df = create_deliveries_df(spark, "entry_id int, replaces_id int", files)
    assert collect_tuples(
        resolve_replacement_chains(df, Feed("entry_id", "line_no"), "replaces_id")
    ) == [
        *((n, 0, n, "resolved") for n in range(1, 200)),
        *((n, None, None, "cycle") for n in [*range(1000, 1008), 2000, 2001]),
        (3000, 2999, 1, "missing"),
        (3001, 2999, 2, "missing"),
    ]


def test_finds_key_gaps_across_block_boundaries(spark):
    rng = random.Random(0)
    bounds = sorted(
        {sign * 2**bits for bits in (*BLOCK_BITS, 17, 62) for sign in (-1, 0, 1)}
    )
    ids = [
        bound + offset
        for bound in bounds
        for offset in range(-130, 130)
        if rng.random() < 0.8
    ]
    df = create_df(spark, "id long", [(n,) for n in [*ids, *ids[::3], None]])
    expected = [(a + 1, b - 1, b - a - 1) for a, b in pairwise(ids) if b - a > 1]
    assert collect_tuples(find_key_gaps(df, "id")) == expected
