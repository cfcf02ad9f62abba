"""Helpers for a corpus directory that stores each table as ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from ledgersieve.llm.quality import QualityModel, fit_quality_model

NUM_FOLDS = 5
QUALITY_FOLD, LANGUAGE_MODEL_FOLD = 0, 1
COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0


def table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``conversations``."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def fit_corpus_quality_model(docs: DataFrame, corpus_dir: str) -> QualityModel:
    """Train a classifier on the corpus's quality labels, excluding the held-out fold."""
    labels = table(docs.sparkSession, corpus_dir, "labels").filter(
        ~in_fold(QUALITY_FOLD)
    )
    return fit_quality_model(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )
