"""Run a single corpus operator on a Parquet table and write the result to a new directory."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgersieve.llm import chat, packing, quality, secret_scan, sharding
from ledgersieve.llm.decontamination import drop_contaminated, find_overlaps
from ledgersieve.llm.exact_duplicates import (
    drop_exact_duplicates,
    group_exact_duplicates,
)
from ledgersieve.llm.kneser_ney import KneserNeyModel, score_texts, train_kneser_ney
from ledgersieve.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from ledgersieve.llm.stages import require_new_location, write_atomically
from ledgersieve.llm.token_counts import count_tokens
from ledgersieve.session import build_session
from ledgersieve.storage import Location, escape_glob, staging_folder

log = logging.getLogger(__name__)

UNUSABLE_INPUT = 2

# A command returns the DataFrame to write, or None if it writes its own output.
Command = Callable[[DataFrame, Namespace], DataFrame | None]


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"There is no table at {path}.")
    return spark.read.parquet(escape_glob(path))


def _fit_quality(docs: DataFrame, args: Namespace) -> None:
    """Train a quality classifier on labelled documents and save it."""
    labels = _read_parquet(docs.sparkSession, args.labels)
    model = quality.fit_quality_model(
        docs, labels.withColumn("label", col(args.label_column))
    )
    model.save(docs.sparkSession, args.output)


def _filter_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop low-quality documents using a saved quality classifier."""
    model = quality.QualityModel.load(docs.sparkSession, args.model)
    if args.report:
        return quality.score_quality(docs, model)
    return quality.drop_low_quality(docs, model, args.threshold)


def _train_language_model(docs: DataFrame, args: Namespace) -> None:
    """Train a Kneser-Ney language model on all documents and save it."""
    train_kneser_ney(docs, args.order, args.output)


def _score_language(docs: DataFrame, args: Namespace) -> DataFrame:
    """Compute each document's perplexity under a saved language model."""
    return score_texts(docs, KneserNeyModel.load(docs.sparkSession, args.model))


def _count_tokens(docs: DataFrame, args: Namespace) -> DataFrame:
    """Count the bytes and tokens in each document."""
    return count_tokens(docs, args.tokenizer)


def _decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents that contain benchmark text."""
    operator = find_overlaps if args.report else drop_contaminated
    return operator(docs, _read_parquet(docs.sparkSession, args.benchmark))


def _drop_exact_duplicates(docs: DataFrame, args: Namespace) -> DataFrame:
    """Deduplicate documents that are identical after whitespace normalisation."""
    return group_exact_duplicates(docs) if args.report else drop_exact_duplicates(docs)


def _drop_near_duplicates(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    operator = near_duplicate_groups if args.report else drop_near_duplicates
    return operator(docs, SimilarityConfig(args.shingle_words, args.threshold))


def _format_chat(turns: DataFrame, args: Namespace) -> DataFrame:
    """Build one training example per reply, with the preceding turns as context."""
    return chat.expand_replies(turns, trained_role=args.role)


def _shard(docs: DataFrame, args: Namespace) -> None:
    """Partition the documents into one subdirectory per shard."""
    spark = docs.sparkSession
    if args.tree:
        tree = [
            sharding.Shard(**shard) for shard in Location(spark, args.tree).read_json()
        ]
    else:
        tree = sharding.uniform_tree(args.shards)
    target = Location(spark, args.output)
    with staging_folder(target.parent()) as staging_dir:
        sharding.write_shards(
            sharding.assign_shards(docs, tree, args.key), staging_dir.path
        )
        staging_dir.move_to(target)


def _index_trigrams(docs: DataFrame, args: Namespace) -> DataFrame:
    """Build a trigram index of the documents that can be rescanned when rules change."""
    return secret_scan.build_index(docs)


def _scan_secrets(rows: DataFrame, args: Namespace) -> DataFrame:
    """Find the spans in each document that look like credentials."""
    rules = secret_scan.DEFAULT_RULES
    if args.rules:
        rule_configs = Location(rows.sparkSession, args.rules).read_json()
        rules = [secret_scan.Rule(**rule) for rule in rule_configs]
    operator = secret_scan.search_index if args.indexed else secret_scan.find_secrets
    return operator(rows, rules)


def _pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Tokenise the documents and pack them into padded training windows."""
    chunks = packing.pack_documents(docs, args.tokenizer, args.end_id, args.window)
    return packing.assemble_windows(chunks, args.end_id, args.window)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgersieve.llm", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run locally; else the master is spark-submit's"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, report_help: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        subparser.add_argument("--input", required=True, help="Parquet file or folder")
        subparser.add_argument("--output", required=True, help="new folder")
        if report_help:
            subparser.add_argument(
                "--report", action="store_true", help=f"write {report_help} instead"
            )
        return subparser

    fit_parser = add_command("fit-quality", _fit_quality)
    fit_parser.add_argument(
        "--labels", required=True, help="table of doc_id and a label, 1 for good"
    )
    fit_parser.add_argument("--label-column", default="quality")
    filter_parser = add_command(
        "filter-quality", _filter_quality, report_help="every document's score"
    )
    filter_parser.add_argument("--model", required=True, help="output of fit-quality")
    filter_parser.add_argument("--threshold", type=float, default=quality.THRESHOLD)

    add_command("train-lm", _train_language_model).add_argument(
        "--order", type=int, default=3
    )
    score_parser = add_command("score-lm", _score_language)
    score_parser.add_argument("--model", required=True, help="output of train-lm")

    add_command(
        "drop-copies", _drop_exact_duplicates, report_help="every document's group"
    )
    near_dedup_parser = add_command(
        "drop-similar", _drop_near_duplicates, report_help="every document's group"
    )
    near_dedup_parser.add_argument(
        "--shingle-words", type=int, default=SimilarityConfig.shingle_words
    )
    near_dedup_parser.add_argument(
        "--threshold", type=float, default=SimilarityConfig.threshold
    )
    decontaminate_parser = add_command(
        "decontaminate", _decontaminate, report_help="the overlapping stretches"
    )
    decontaminate_parser.add_argument(
        "--benchmark", required=True, help="table of item_id and text"
    )

    add_command("index-trigrams", _index_trigrams)
    scan_parser = add_command("scan-secrets", _scan_secrets)
    scan_parser.add_argument(
        "--rules",
        help="JSON list of kind, pattern and maybe group, min_length and length_group",
    )
    scan_parser.add_argument(
        "--indexed", action="store_true", help="the input is from index-trigrams"
    )

    add_command("format-chat", _format_chat).add_argument(
        "--role", default="assistant", help="who replies"
    )
    shard_parser = add_command("shard", _shard)
    shard_parser.add_argument(
        "--key", default="doc_id", help="rows that agree in it share a shard"
    )
    layout_group = shard_parser.add_mutually_exclusive_group(required=True)
    layout_group.add_argument(
        "--shards", type=int, help="that many shards of equal weight"
    )
    layout_group.add_argument(
        "--tree", help="JSON list of number, region, rack and weight"
    )

    count_parser = add_command("count-tokens", _count_tokens)
    pack_parser = add_command("pack", _pack)
    for subparser in (count_parser, pack_parser):
        subparser.add_argument(
            "--tokenizer", required=True, help="local .json or .model file"
        )
    pack_parser.add_argument(
        "--end-id", type=int, required=True, help="ends each document, and pads"
    )
    pack_parser.add_argument("--window", type=int, default=packing.WINDOW_TOKENS)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code. Existing output is never modified."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)-7s %(message)s")
    spark = build_session(args.cores)
    try:
        output = require_new_location(spark, args.output)
        if output.overlaps(Location(spark, args.input)):
            raise ValueError("The output may not lie inside the input.")
        result = args.handler(_read_parquet(spark, args.input), args)
        if result is not None:
            write_atomically(result, output)
    except (FileExistsError, FileNotFoundError, ValueError) as exc:
        log.error("%s", exc)
        return UNUSABLE_INPUT
    return 0
