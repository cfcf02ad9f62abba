"""Queries that run each operator on a full corpus folder with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ledgersieve.llm import chat, corpus, packing, quality, secret_scan, sharding
from ledgersieve.llm.batches import doc_id, text_or_empty
from ledgersieve.llm.decontamination import flag_contamination
from ledgersieve.llm.exact_duplicates import group_exact_duplicates, normalised_text
from ledgersieve.llm.kneser_ney import score_texts, train_kneser_ney
from ledgersieve.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from ledgersieve.llm.token_counts import count_tokens
from ledgersieve.llm.tokenization import tokenizer_path

TOKEN_LIMIT = 4096
SHARDS = 8

EXACT_GROUPS_SQL = r"""
WITH hashed AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, text_sha256
FROM hashed WINDOW copies AS (PARTITION BY text_sha256)"""


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model trained on 80% of the labels."""
    docs = corpus.table(spark, folder, "documents")
    return quality.score_quality(
        docs, corpus.fit_corpus_quality_model(docs, folder)
    ).select(
        "doc_id",
        corpus.in_fold(corpus.QUALITY_FOLD).alias("held_out"),
        "score",
        (col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a trigram model trained on 80% of the corpus."""
    docs = corpus.table(spark, folder, "documents")
    held_out = corpus.in_fold(corpus.LANGUAGE_MODEL_FOLD)
    model = train_kneser_ney(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    docs = corpus.table(spark, folder, "documents")
    counts = count_tokens(docs, tokenizer_path(corpus.COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains benchmark text."""
    docs, benchmark = (
        corpus.table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    docs = corpus.table(spark, folder, "documents")
    return near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def chat_audit(
    turns: DataFrame, template: chat.ChatTemplate = chat.ChatTemplate()
) -> DataFrame:
    """Format conversations, parse them back, and hash each one's turns and trainable text."""
    examples = chat.expand_replies(turns, template, keep_unanswered=True)
    parsed = examples.select(
        "conv_id",
        when(col("is_whole"), template.parse(col("text"))).alias("turns"),
        struct("n_turns", template.unescape(chat.trainable_text()).alias("text")).alias(
            "reply"
        ),
        length("text").alias("chars"),
        "is_reply",
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    loss_text = array_join(sort_array(collect_list("reply"))["text"], "")
    return parsed.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        count_if("is_reply").alias("n_examples"),
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of eight shards, and report its shard after scaling to nine."""
    docs = corpus.table(spark, folder, "documents").select(
        doc_id(),
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    rebalanced_shard = sharding.shard_for_key(
        col("doc_id"), sharding.uniform_tree(SHARDS + 1)
    )
    sharded = sharding.assign_shards(docs, sharding.uniform_tree(SHARDS))
    return sharded.withColumn("grown_shard", rebalanced_shard)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest of the base rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(corpus.table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(secret_scan.format_spans(filter_spans(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        secret_scan.format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus into context windows, replacing each chunk's token ids with a checksum."""
    docs = corpus.table(spark, folder, "documents")
    tokenizer = tokenizer_path(corpus.PACKING_TOKENIZER)
    chunks = packing.tokenize_and_chunk(docs, tokenizer, corpus.END_OF_DOCUMENT).select(
        "doc_id", "start", "length", crc32("token_ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_windows(chunks, packing.compute_lane_count(docs))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that are identical after whitespace normalisation."""
    digest = {"text_sha256": sha2(normalised_text(), 256)}
    return group_exact_duplicates(
        corpus.table(spark, folder, "documents"), described_by=digest
    )
