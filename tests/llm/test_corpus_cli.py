"""End-to-end tests for the CLI commands, using synthetic documents with Parquet input and output."""

import json

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ledgersieve.llm import cli, corpus
from ledgersieve.llm.tokenization import tokenizer_path
from tests.llm.test_quality import example
from tests.llm.texts import replace_words, generate_text
from tests.support import file_contents, write_file

QUESTION = generate_text(1, 20)
# The password is a fake test value.
TEXTS = [generate_text(2, 200)] * 2 + [
    replace_words(generate_text(2, 200), [9]),
    f"so {QUESTION}",
    "passwd=notarealvalue",
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    write_file(tmp_path / "docs", {"doc_id": range(len(TEXTS)), "text": TEXTS})
    return lambda line: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in line.split()]
    )


@pytest.fixture
def output_of(run, tmp_path):
    def run_and_read_output(line: str, sort_by: str = "doc_id") -> dict[str, list]:
        assert run(f"{line} --output @out") == 0
        return pq.read_table(tmp_path / "out").sort_by(sort_by).to_pydict()

    return run_and_read_output


@pytest.mark.parametrize(
    ("line", "column", "expected"),
    [
        ("drop-copies", "doc_id", [0, 2, 3, 4]),
        ("drop-similar --report", "component_id", [0, 0, 0, 3, 4]),
        ("decontaminate --benchmark @benchmark", "doc_id", [0, 1, 2, 4]),
    ],
)
def test_filter_commands_write_expected_rows_and_reports(
    output_of, tmp_path, line, column, expected
):
    write_file(tmp_path / "benchmark", {"item_id": [7], "text": [QUESTION]})
    assert output_of(f"{line} --input @docs")[column] == expected


def test_saved_classifier_filters_unseen_corpus(run, output_of, tmp_path):
    for name, ids in {"seen": range(60), "unseen": range(60, 70)}.items():
        labels = [1 - doc_id % 2 for doc_id in ids]
        write_file(
            tmp_path / name,
            {"doc_id": ids, "text": map(example, ids), "quality": labels},
        )
    assert run("fit-quality --input @seen --labels @seen --output @model") == 0
    output = output_of("filter-quality --input @unseen --model @model")
    assert output["doc_id"] == [60, 62, 64, 66, 68]


def test_saved_language_model_gives_training_text_lowest_perplexity(
    run, output_of, tmp_path
):
    write_file(tmp_path / "trusted", {"doc_id": [0], "text": [QUESTION]})
    assert run("train-lm --input @trusted --order 2 --output @model") == 0
    assert (
        np.argmin(output_of("score-lm --input @docs --model @model")["perplexity"]) == 3
    )


@pytest.mark.parametrize(
    ("line", "end_ids"),
    [("count-tokens", 0), ("pack --end-id 0 --window 64", len(TEXTS))],
)
def test_count_and_pack_commands_account_for_all_tokens(output_of, line, end_ids):
    path = tokenizer_path(corpus.PACKING_TOKENIZER)
    encoded = Tokenizer.from_file(str(path)).encode_batch(
        TEXTS, add_special_tokens=False
    )
    output = output_of(f"{line} --input @docs --tokenizer {path}", sort_by="n_tokens")
    assert sum(output["n_tokens"]) == sum(map(len, encoded)) + end_ids


def test_scans_saved_index_with_custom_rules(run, output_of, tmp_path):
    (tmp_path / "rules").write_text(
        json.dumps([{"kind": "own", "pattern": "real[a-z]+"}])
    )
    assert run("index-trigrams --input @docs --output @index") == 0
    output = output_of("scan-secrets --indexed --input @index --rules @rules")
    assert output["spans"] == [
        [],
        [],
        [],
        [],
        [{"kind": "own", "start": 11, "end": 20}],
    ]


def test_zero_weight_shard_gets_no_documents(output_of, tmp_path):
    tree = [{"number": n, "region": "north", "rack": "a", "weight": n} for n in (0, 1)]
    (tmp_path / "tree").write_text(json.dumps(tree))
    output = output_of("shard --input @docs --tree @tree")
    assert (output["text"], output["shard"]) == (TEXTS, [1] * len(TEXTS))


def test_chat_loss_mask_covers_only_the_reply(output_of, tmp_path):
    # Synthetic conversation.
    turns = {
        "conv_id": [1, 1],
        "turn": [0, 1],
        "role": ["user", "bot"],
        "text": ["hi", "hello"],
    }
    write_file(tmp_path / "turns", turns)
    output = output_of("format-chat --input @turns --role bot", sort_by="conv_id")
    masks = zip(output["text"], output["loss_start"], output["loss_end"])
    assert [text[start:end] for text, start, end in masks] == ["hello"]


@pytest.mark.parametrize("paths", ["@docs @docs", "@ @inside", "@missing @out"])
def test_invalid_paths_fail_without_modifying_files(run, tmp_path, paths):
    before = file_contents(tmp_path)
    assert (
        run("drop-copies --input {} --output {}".format(*paths.split()))
        == cli.UNUSABLE_INPUT
    )
    assert file_contents(tmp_path) == before
