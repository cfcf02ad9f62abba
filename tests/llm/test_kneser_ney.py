"""Test the Kneser-Ney language model against a recursive, dictionary-based reference."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgersieve.llm import kneser_ney, queries
from ledgersieve.llm.hash_arrays import ShardedHashTable
from ledgersieve.llm.kneser_ney import (
    KneserNeyModel,
    PartitionConfig,
    score_texts,
    train_kneser_ney,
)
from ledgersieve.llm.words import hash_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text, words_of
from tests.support import read_rows, collect_tuples

START, END = " start", " end"


class ReferenceKneserNey:
    def __init__(self, texts: list, order: int) -> None:
        self.order = order
        ngram_counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.seen = Counter(ngram[-1] for ngram in ngram_counts.elements())
        self.levels = []
        for _ in range(order):
            counts_of_counts = Counter(ngram_counts.values())
            discounts = [
                0,
                *kneser_ney.estimate_discounts(
                    *(counts_of_counts[k] for k in range(1, 5))
                ),
            ]
            context_totals = Counter()
            backoff_mass = defaultdict(float)
            for ngram, count in ngram_counts.items():
                context_totals[ngram[:-1]] += count
                backoff_mass[ngram[:-1]] += discounts[min(count, 3)]
            self.levels.insert(
                0, (ngram_counts, context_totals, backoff_mass, discounts)
            )
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + words_of(text) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.seen) + 1)
        ngram_counts, context_totals, backoff_mass, discounts = self.levels[
            len(ngram) - 1
        ]
        backoff_prob = self.chance(ngram[1:])
        count = ngram_counts[ngram]
        total = context_totals[ngram[:-1]]
        return (
            (count - discounts[min(count, 3)] + backoff_mass[ngram[:-1]] * backoff_prob)
            / total
            if total
            else backoff_prob
        )

    def scores(self, text: str | None) -> tuple:
        ngrams = self.grams(text)
        counts = [self.seen[ngram[-1]] for ngram in ngrams]
        smoothed_total = self.seen.total() + 0.5 * (len(self.seen) + 1)
        base_score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in counts
        )
        score = math.fsum(math.log10(self.chance(ngram)) for ngram in ngrams)
        return len(ngrams), sum(map(bool, counts)), base_score, score


@pytest.mark.parametrize(
    ("order", "sizing"),
    [
        (1, PartitionConfig()),
        (2, PartitionConfig(150, fan_out=2)),
        (3, PartitionConfig(100, 4, 0)),
        (4, PartitionConfig(300)),
    ],
)
def test_scores_match_reference_regardless_of_partitioning(spark, order, sizing):
    train_rows = [(n, generate_text(n % 30, n)) for n in range(40)] + [
        (None, None),
        (1, "the"),
        (1, "the"),
    ]
    model = train_kneser_ney(documents(spark, train_rows), order, sizing=sizing)
    rows = EDGE_CASE_ROWS + train_rows[::5]
    reference = ReferenceKneserNey([text for _, text in train_rows], order)
    scored_df = score_texts(documents(spark, rows), model, sizing)
    actual = collect_tuples(scored_df.drop("doc_id", "perplexity"))
    assert np.allclose(
        actual, sorted(reference.scores(text) for _, text in rows), rtol=1e-9
    )


def test_saved_model_probabilities_sum_to_one(spark, tmp_path):
    texts = [generate_text(n, 60) for n in range(20)]
    model_dir = str(tmp_path / "a model")
    docs_df = documents(spark, enumerate(texts))
    train_kneser_ney(docs_df, folder=model_dir)
    with pytest.raises(FileExistsError):
        train_kneser_ney(docs_df, folder=model_dir)
    model = KneserNeyModel.load(spark, model_dir)
    ids, _ = model.vocabulary.get(
        hash_rows([kneser_ney._hash_tokens(pa.array(texts))[0]])
    )
    vocab_ids = [kneser_ney.UNKNOWN_ID, *np.unique(ids)]
    for context in ([], ids[:1], ids[:2], [kneser_ney.UNKNOWN_ID, ids[3]]):
        sequences = np.array([[*context, next_id] for next_id in vocab_ids])
        lengths = np.full(*sequences.shape)
        keys = model.gram_keys(sequences.ravel(), lengths)
        probabilities = model.probabilities(
            lengths, map(ShardedHashTable.get, model.tables, keys)
        )
        assert probabilities.reshape(sequences.shape)[:, -1].sum() == pytest.approx(1)


def test_model_is_distributed_to_executors_when_it_cannot_be_memory_mapped(
    spark, tmp_path
):
    docs_df = documents(spark, [(n, generate_text(n, 30)) for n in range(5)])
    local_model = train_kneser_ney(docs_df, order=2, folder=str(tmp_path / "model"))
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.models.link./all", tmp_path.as_uri())
    remote_model = KneserNeyModel.load(spark, "viewfs://models/all/model")
    assert collect_tuples(score_texts(docs_df, remote_model)) == collect_tuples(
        score_texts(docs_df, local_model)
    )


def test_estimates_discounts_from_counts_of_counts():
    assert kneser_ney.estimate_discounts(100, 50, 20, 10) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert (
        kneser_ney.estimate_discounts(100, 1, 90, 10) == kneser_ney.FALLBACK_DISCOUNTS
    )


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = train_kneser_ney(documents(spark, []))
    assert collect_tuples(score_texts(documents(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0, 0, 1)
    ]
    for sizing in (PartitionConfig(), PartitionConfig(mapped_bytes=0)):
        assert score_texts(documents(spark, []), model, sizing).count() == 0


@pytest.mark.parametrize("kept_bits", [32, 64])
def test_hash_table_returns_stored_values_and_zero_for_missing_keys(
    tmp_path, kept_bits
):
    table = ShardedHashTable(tmp_path.as_uri(), shards=3, width=2, kept_bits=kept_bits)
    keys = np.sort(hash_rows([np.arange(50_000)]))
    is_stored = (np.arange(len(keys)) % 2 == 0) & (keys % 3 != 2)
    for shard in range(3):
        shard_keys = keys[is_stored & (keys % 3 == shard)]
        table.write_shard(shard, shard_keys, [shard_keys % 7, shard_keys >> 20])
    assert np.array_equal(
        list(table.get(keys)), [keys % 7 * is_stored, (keys >> 20) * is_stored]
    )


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_text(
    spark, warehouse
):
    texts = {row["doc_id"]: row["text"] for row in read_rows(warehouse, "documents")}
    train_texts = [
        text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 5 != 1
    ]
    reference = ReferenceKneserNey(train_texts, order=3)
    rows = queries.language_model_scores(spark, warehouse).collect()
    assert len(rows) == len(texts) and rows[0].train_tokens == reference.seen.total()
    for row in rows[::10]:
        actual = (row.n_tokens, row.n_known, row.base_score, row.score)
        assert actual == pytest.approx(reference.scores(texts[row.doc_id]), rel=1e-9)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
