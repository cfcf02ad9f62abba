"""Turn raw documents into packed training data: filter, deduplicate, decontaminate and pack.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder with the labels
and the benchmark. Each result is written to shared storage and read back by the next stage, so
losing an executor never recomputes an earlier stage. With ``--work FOLDER`` the results are
persisted there, and an interrupted run resumes after its last completed stage when restarted.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.llm import corpus
from ledgersieve.llm.decontamination import drop_contaminated
from ledgersieve.llm.exact_duplicates import drop_exact_duplicates
from ledgersieve.llm.near_duplicates import drop_near_duplicates
from ledgersieve.llm.packing import assemble_windows, pack_documents
from ledgersieve.llm.quality import drop_low_quality
from ledgersieve.llm.stages import require_new_location, run_stages, write_atomically
from ledgersieve.llm.tokenization import tokenizer_path
from ledgersieve.session import build_session
from ledgersieve.storage import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with the quality classifier, treating null as empty. A no-op without labels."""
    return drop_low_quality(docs, corpus.fit_corpus_quality_model(docs, sf_dir))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the lowest id. Null equals empty."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per cluster (80% five-word shingle similarity) and texts with no words."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text. Null and empty texts are kept."""
    return drop_contaminated(docs, corpus.table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and window. Empty text yields one end token."""
    return pack_documents(
        docs, tokenizer_path(corpus.PACKING_TOKENIZER), corpus.END_OF_DOCUMENT
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_first_copies),
    ("near_dedup", keep_one_of_similar),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents. An empty table gives an empty result."""
    return run_stages(spark, STAGES, sf_dir, new_scratch_path(spark, "stages"))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into padded training windows."
    )
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the windows")
    parser.add_argument(
        "--work", help="folder that keeps each stage's result, to resume from"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)-7s %(message)s")
    logging.getLogger("ledgersieve").setLevel(logging.INFO)

    spark = build_session()
    output = require_new_location(spark, args.output)
    chunks = run_stages(
        spark, STAGES, args.corpus, args.work or new_scratch_path(spark, "stages")
    )
    write_atomically(assemble_windows(chunks, pad_id=corpus.END_OF_DOCUMENT), output)


if __name__ == "__main__":
    main()
