"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Texts are tokenized into ASCII-lowercased words followed by an end token. The model is not pruned.

Training counts words and assigns ids by descending frequency. It then counts the highest-order
n-grams and derives each lower order from the distinct n-grams of the order above, with one shuffle
per order. Each n-gram record stores its own count and its context statistics, so no joins between
tables are needed. Scoring memory-maps the tables on every worker and needs no shuffle if the model
fits. For larger models, each worker maps a subset of the shards and n-grams are routed to it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, octet_length

from ledgersieve.llm.batches import (
    sizes_to_offsets,
    doc_id,
    map_texts,
    segment_positions,
    segment_sums,
    text_or_empty,
)
from ledgersieve.llm.gram_blocks import (
    BLOCK_SCHEMA,
    MAX_FAN_OUT,
    NgramBatch,
    ShufflePlan,
    partition_ngrams,
    aggregate_shards,
)
from ledgersieve.llm.hash_arrays import (
    MAPPED_BYTES,
    ShardedHashTable,
    tables_fit_on_worker,
)
from ledgersieve.llm.routed_lookups import (
    unpack_lookup_results,
    map_slices,
    materialize_slices,
    with_lookup_results,
)
from ledgersieve.llm.words import hash_rows, pad_segments, split_words
from ledgersieve.storage import Location, new_scratch_path

MODEL_FILE = "model.json"
SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
END_HASH = 0
UNKNOWN_ID, START_ID, FIRST_WORD_ID = 0, 1, 2
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Words repeat far more than n-grams do, so a vocabulary shard covers more text.
TEXT_BYTES_PER_VOCABULARY_ENTRY = 32
# Pre-aggregating more text at once reduces shuffle volume, so avoid splitting a typical batch.
MODEL_SLICE_BYTES = 9 << 20


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings for training and scoring. They do not affect scores.

    Attributes:
        tokens_per_shard: Approximate number of records a task holds at a time.
        fan_out: Maximum number of tasks to which one task sends blocks.
        mapped_bytes: Tables up to this size are fully memory-mapped by every worker. Larger ones
            are looked up per shard, which requires a shuffle.
    """

    tokens_per_shard: int = 1 << 20
    fan_out: int = MAX_FAN_OUT
    mapped_bytes: int = MAPPED_BYTES

    def route(self, num_records: float) -> ShufflePlan:
        return ShufflePlan.to_at_least(
            num_records / self.tokens_per_shard, self.fan_out
        )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens and the token count of each text."""
    words = split_words(texts)
    return np.insert(words.hashes, words.bounds[1:], END_HASH), words.counts + 1


def _windows(ids: np.ndarray, counts: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the n-gram ending at each token as columns, left-padding texts with start tokens."""
    padded, starts = pad_segments(ids, counts, order - 1, START_ID)
    positions = np.repeat(starts, counts) + segment_positions(counts)
    return [padded[positions - lag] for lag in reversed(range(order))]


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    counts_of_counts = (n1, n2, n3, n4)
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    ratio = n1 / (n1 + 2 * n2)
    discounts = tuple(
        k - (k + 1) * ratio * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _interpolate(
    lower_prob: np.ndarray,
    count: np.ndarray,
    context: Sequence,
    discounts: Sequence[float],
) -> np.ndarray:
    total, *extension_counts = context
    discounted = count - np.array([0, *discounts]).take(
        np.minimum(count, 3).astype(np.int64)
    )
    backoff_mass = sum(discount * n for discount, n in zip(discounts, extension_counts))
    return np.where(
        total > 0,
        (discounted + backoff_mass * lower_prob) / np.maximum(total, 1),
        lower_prob,
    )


@dataclass(frozen=True)
class KneserNeyModel:
    """A persisted Kneser-Ney model.

    Attributes:
        vocabulary: Each token's id and count.
        tables: One table of n-gram counts per order. Lower orders store continuation counts (the
            number of distinct preceding words) along with context statistics: the total count of
            the n-gram's extensions and how many of them have counts of 1, 2 and 3+.
        root: The same four statistics for the empty context.
        tokens: The number of training tokens.
    """

    vocabulary: ShardedHashTable
    tables: list[ShardedHashTable]
    discounts: list[list[float]]
    root: list[int]
    tokens: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KneserNeyModel:
        model_dir = Location(spark, folder)
        metadata = json.loads((model_dir / MODEL_FILE).read_text())
        vocabulary, *tables = (
            ShardedHashTable((model_dir / name).uri(), *shape)
            for name, *shape in metadata.pop("tables")
        )
        return cls(vocabulary, tables, **metadata)

    @property
    def outcomes(self) -> int:
        """The number of distinct training tokens, plus one for out-of-vocabulary words."""
        return sum(self.root[1:]) + 1

    def gram_keys(self, ids: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        """Return keys per order: the all-start-token n-gram, then the n-gram ending at each token."""
        windows = [
            np.insert(w, 0, START_ID) for w in _windows(ids, counts, len(self.tables))
        ]
        return [hash_rows(windows[-n:]) for n in range(1, len(windows) + 1)]

    def probabilities(
        self, counts: np.ndarray, records: Iterable[np.ndarray]
    ) -> np.ndarray:
        """Compute each token's probability from the table records for its :meth:`gram_keys`."""
        offsets = sizes_to_offsets(counts)
        probabilities = np.full(offsets[-1], 1 / self.outcomes)
        context = self.root
        for (count, *context_stats), discounts in zip(records, self.discounts):
            probabilities = _interpolate(probabilities, count[1:], context, discounts)
            # The n-gram ending at one token is the context of the next.
            context = [column[:-1].copy() for column in context_stats]
            for column in context:
                column[offsets[:-1]] = column[0]
        return probabilities

    def scores(
        self,
        counts: np.ndarray,
        train_counts: np.ndarray,
        records: Iterable[np.ndarray],
    ) -> dict:
        """Aggregate scores per text. ``train_counts`` holds each token's training frequency."""
        offsets = sizes_to_offsets(counts)
        unigram = (train_counts + 0.5) / (self.tokens + 0.5 * self.outcomes)
        return {
            "n_tokens": counts,
            "n_known": segment_sums(train_counts > 0, offsets),
            "base_score": np.add.reduceat(np.log10(unigram), offsets[:-1]),
            "score": np.add.reduceat(
                np.log10(self.probabilities(counts, records)), offsets[:-1]
            ),
        }


def _encode_slices(texts: DataFrame, vocabulary: ShardedHashTable) -> DataFrame:
    """Return one row per slice of texts, with token ``ids`` looked up in the vocabulary shards."""

    def to_slice_row(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lists = (
            pa.ListArray.from_arrays([0, len(batch)], column)
            for column in batch.columns
        )
        yield pa.record_batch(list(lists), ["doc_ids", "texts"])

    def get_token_keys(row: dict) -> list[np.ndarray]:
        return [hash_rows(_hash_tokens(pa.array(row["texts"]))[:1])]

    def encode_tokens(row: dict) -> Iterator[dict]:
        hashes, counts = _hash_tokens(pa.array(row["texts"]))
        ((ids, train_counts),) = unpack_lookup_results(
            row, [vocabulary], [hash_rows([hashes])]
        )
        yield {
            "slice": [row["slice"]],
            "doc_ids": pa.array([row["doc_ids"]], pa.list_(pa.int64())),
            "counts": [counts],
            "ids": [ids.tobytes()],
            "seen": [train_counts.tobytes()],
        }

    slices = map_texts(texts, to_slice_row, "doc_ids array<long>, texts array<string>")
    slices = materialize_slices(
        slices.withColumn("slice", monotonically_increasing_id())
    )
    schema = (
        "slice long, doc_ids array<long>, counts array<long>, ids binary, seen binary"
    )
    return map_slices(
        with_lookup_results(slices, [vocabulary], get_token_keys), encode_tokens, schema
    )


def _unpack_token_ids(encoded_slice: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(encoded_slice["ids"], np.uint64), np.array(
        encoded_slice["counts"]
    )


def _build_vocabulary(
    texts: DataFrame, vocabulary: ShardedHashTable, plan: ShufflePlan
) -> int:
    """Write the vocabulary and return the total token count."""

    def count_tokens(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        hashes, counts = np.unique(_hash_tokens(batch["text"])[0], return_counts=True)
        yield partition_ngrams(NgramBatch([hashes], [counts]), plan)

    def write_shard(
        shard: int, keys: np.ndarray, grams: NgramBatch
    ) -> Iterator[pa.RecordBatch]:
        (counts,) = grams.counts
        # Assign small ids to frequent words so that the n-gram blocks compress well.
        ranks = np.argsort(np.argsort(counts, kind="stable")[::-1])
        ids = FIRST_WORD_ID + ranks * vocabulary.shards + shard
        vocabulary.write_shard(shard, keys, [ids, counts])
        yield pa.record_batch({"tokens": [int(counts.sum())]})

    blocks = map_texts(texts, count_tokens, BLOCK_SCHEMA, MODEL_SLICE_BYTES)
    totals = aggregate_shards(blocks, plan, 1, 1, write_shard, "tokens long")
    return totals.agg(F.sum("tokens")).first()[0]


def _write_ngram_shard(
    table: ShardedHashTable,
    onward: ShufflePlan | None,
    shard: int,
    keys: np.ndarray,
    grams: NgramBatch,
) -> Iterator[pa.RecordBatch]:
    """Write a shard and emit each n-gram's suffix and context counts for the next lower order."""
    table.write_shard(shard, keys, grams.counts)
    if onward:
        count = grams.counts[0]
        zeros = np.zeros(len(keys), bool)
        # An n-gram made up of start tokens only occurs as a context, so its count is 0.
        yield partition_ngrams(
            NgramBatch(grams.words[1:], [count > 0, zeros, zeros, zeros, zeros]), onward
        )
        context_counts = [zeros, count, count == 1, count == 2, count > 2]
        yield partition_ngrams(NgramBatch(grams.words[:-1], context_counts), onward)


def _count_highest_order_ngrams(
    texts: DataFrame,
    vocabulary: ShardedHashTable,
    order: int,
    plan: ShufflePlan,
    sizing: PartitionConfig,
) -> DataFrame:
    def build_blocks(ids: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield partition_ngrams(
            NgramBatch(_windows(ids, counts, order), [np.ones(len(ids), bool)]), plan
        )

    if not tables_fit_on_worker(texts.sparkSession, [vocabulary], sizing.mapped_bytes):
        encoded = _encode_slices(texts, vocabulary)
        return map_slices(
            encoded, lambda row: build_blocks(*_unpack_token_ids(row)), BLOCK_SCHEMA
        )
    local_vocabulary = vocabulary.mappable(texts.sparkSession)

    def count_ngrams(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        hashes, counts = _hash_tokens(batch["text"])
        return build_blocks(local_vocabulary.get(hash_rows([hashes]))[0], counts)

    return map_texts(texts, count_ngrams, BLOCK_SCHEMA, MODEL_SLICE_BYTES)


def _counts_of_counts(spark: SparkSession, tables: list[ShardedHashTable]) -> list[Row]:
    """Return each order's total count and the number of n-grams with count 1, 2, 3, 4 and > 0."""

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for order, table in enumerate(tables, 1):
                if shard < table.shards:
                    records = table.open(shard).all_rows()
                    counts, num_ngrams = np.unique(records[:, 0], return_counts=True)
                    orders = np.full(len(counts), order)
                    yield pa.record_batch(
                        {"size": orders, "c": counts.astype(int), "grams": num_ngrams}
                    )

    shards = spark.range(max(table.shards for table in tables))
    count, num_ngrams = col("c"), col("grams")
    bins = {
        "ones": count == 1,
        "twos": count == 2,
        "threes": count == 3,
        "fours": count == 4,
    }
    metrics = {"total": count, "grams": count > 0, **bins}
    order_stats = (
        shards.mapInArrow(compute_histograms, "size long, c long, grams long")
        .union(
            spark.range(1, len(tables) + 1, numPartitions=1).selectExpr("id", "0", "0")
        )
        .groupBy("size")
        .agg(
            *(
                F.sum(num_ngrams * value.cast("long")).alias(name)
                for name, value in metrics.items()
            )
        )
    )
    return sorted(order_stats.collect())


def train_kneser_ney(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    sizing: PartitionConfig = PartitionConfig(),
) -> KneserNeyModel:
    """Train on all texts in ``docs`` and save the model to a new ``folder`` on shared storage.

    A null or empty text counts as a single end token, and duplicate rows are counted each time.
    With an empty corpus, every token is unknown and has probability 1. The folder defaults to a
    path under ``spark.checkpoint.dir``.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    spark = docs.sparkSession
    model_dir = Location(spark, folder or new_scratch_path(spark, "language_model"))
    if model_dir.exists():
        raise FileExistsError(f"{model_dir.path} exists already, and is left as it is.")
    # Spark distributes directories by basename, so the names must be unique across models.
    suffix = uuid.uuid4().hex[:12]

    def make_table(
        name: str, plan: ShufflePlan, width: int, kept_bits: int = 32
    ) -> ShardedHashTable:
        return ShardedHashTable(
            (model_dir / f"{name}-{suffix}").uri(), plan.shards, width, kept_bits
        )

    texts = docs.select(doc_id(), text_or_empty())
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    estimated_entries = text_bytes / TEXT_BYTES_PER_VOCABULARY_ENTRY
    vocabulary = make_table(
        "vocabulary", sizing.route(estimated_entries), width=2, kept_bits=64
    )
    num_tokens = _build_vocabulary(texts, vocabulary, sizing.route(estimated_entries))

    plans = [
        None,
        sizing.route(2 * estimated_entries),
        *[sizing.route(num_tokens)] * (order - 1),
    ]
    blocks = _count_highest_order_ngrams(texts, vocabulary, order, plans[order], sizing)
    tables = []
    for n in range(order, 0, -1):
        table = make_table(f"order-{n}", plans[n], width=5 if n < order else 1)
        write_shard = partial(_write_ngram_shard, table, plans[n - 1])
        blocks = aggregate_shards(blocks, plans[n], n, table.width, write_shard)
        tables.insert(0, table)
    blocks.write.save(format="noop", mode="append")
    order_stats = _counts_of_counts(spark, tables)

    unigrams = order_stats[0]
    metadata = {
        "tables": [
            [table.uri.rpartition("/")[2], table.shards, table.width, table.kept_bits]
            for table in (vocabulary, *tables)
        ],
        "discounts": [
            estimate_discounts(s.ones, s.twos, s.threes, s.fours) for s in order_stats
        ],
        "root": [
            unigrams.total,
            unigrams.ones,
            unigrams.twos,
            unigrams.grams - unigrams.ones - unigrams.twos,
        ],
        "tokens": num_tokens,
    }
    (model_dir / MODEL_FILE).write_text(json.dumps(metadata))
    return KneserNeyModel.load(spark, model_dir.path)


def _score_with_local_lookups(texts: DataFrame, model: KneserNeyModel) -> DataFrame:
    all_tables = (model.vocabulary, *model.tables)
    vocabulary, *tables = (table.mappable(texts.sparkSession) for table in all_tables)

    def score_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        hashes, counts = _hash_tokens(batch["text"])
        ids, train_counts = vocabulary.get(hash_rows([hashes]))
        records = map(ShardedHashTable.get, tables, model.gram_keys(ids, counts))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], **model.scores(counts, train_counts, records)}
        )

    return map_texts(texts, score_batch, SCORE_SCHEMA, MODEL_SLICE_BYTES)


def _score_with_routed_lookups(texts: DataFrame, model: KneserNeyModel) -> DataFrame:
    def get_ngram_keys(row: dict) -> list[np.ndarray]:
        return model.gram_keys(*_unpack_token_ids(row))

    def score_slice(row: dict) -> Iterator[dict]:
        counts = np.array(row["counts"])
        train_counts = np.frombuffer(row["seen"], np.uint64)
        scores = model.scores(
            counts,
            train_counts,
            unpack_lookup_results(row, model.tables, get_ngram_keys(row)),
        )
        yield {"doc_id": pa.array(row["doc_ids"], pa.int64()), **scores}

    encoded = materialize_slices(_encode_slices(texts, model.vocabulary))
    return map_slices(
        with_lookup_results(encoded, model.tables, get_ngram_keys),
        score_slice,
        SCORE_SCHEMA,
    )


def score_texts(
    docs: DataFrame, model: KneserNeyModel, sizing: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and the likelihood of its full text under the model.

    ``score`` is the log10 probability and ``perplexity`` is the inverse probability per token.
    ``base_score`` is the log10 probability under a unigram model with add-0.5 smoothing.
    ``n_known`` is how many of the ``n_tokens`` were seen in training. A null or empty text is scored
    as a single end token. Ids may be null or duplicated, other columns are ignored, and empty input
    returns no rows.
    """
    fits_on_worker = tables_fit_on_worker(
        docs.sparkSession, [model.vocabulary, *model.tables], sizing.mapped_bytes
    )
    texts = docs.select(doc_id(), text_or_empty())
    scored = (
        _score_with_local_lookups(texts, model)
        if fits_on_worker
        else _score_with_routed_lookups(texts, model)
    )
    return scored.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))
