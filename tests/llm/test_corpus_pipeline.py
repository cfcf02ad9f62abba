"""Pipeline tests on a synthetic corpus with documents that target each filtering stage."""

import pyarrow as pa
import pytest

import corpus_pipeline
from ledgersieve.storage import materialize
from tests.llm.test_quality import example
from tests.llm.texts import EDGE_CASE_ROWS, documents, replace_words, generate_text
from tests.support import file_contents, collect_tuples, write_file

NO_IDS = pa.array([], pa.int64())
NO_TEXTS = pa.array([], pa.string())
QUESTION = generate_text(700, 25)


@pytest.fixture
def corpus(tmp_path):
    """Create a corpus directory with a benchmark and empty label and document tables."""
    write_file(tmp_path / "benchmark.parquet", {"item_id": [1], "text": [QUESTION]})
    write_file(tmp_path / "labels.parquet", {"doc_id": NO_IDS, "quality": NO_IDS})
    write_file(tmp_path / "documents.parquet", {"doc_id": NO_IDS, "text": NO_TEXTS})
    return tmp_path


def ids_after_each_stage(spark, rows: list[tuple], corpus_dir) -> list[list]:
    docs_df, ids_by_stage = documents(spark, rows), []
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, str(corpus_dir)), name)
        assert name == "packing" or docs_df.dtypes == input_df.dtypes
        per_doc_df = docs_df.filter("start = 0") if name == "packing" else docs_df
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_tuples(per_doc_df, "doc_id")]
        )
    return ids_by_stage


def test_each_stage_removes_only_its_target_documents(spark, corpus):
    write_file(corpus / "labels.parquet", {"doc_id": range(80), "quality": [1, 0] * 40})
    rows = [(n, example(n)) for n in range(90)]
    rows += [
        (100, f"{generate_text(701, 50)} {QUESTION}"),
        (101, replace_words(example(88), [60])),
    ]
    rows += [(102, example(86).replace(" ", "  ", 1))]
    clean_ids = list(range(0, 90, 2))
    extra_ids_by_stage = [[100, 101, 102], [100, 101], [100], [], []]
    assert ids_after_each_stage(spark, rows, corpus) == [
        clean_ids + ids for ids in extra_ids_by_stage
    ]


def test_all_stages_handle_edge_case_rows(spark, corpus):
    scored_ids, *downstream_ids = ids_after_each_stage(spark, EDGE_CASE_ROWS, corpus)
    assert len(scored_ids) == len(EDGE_CASE_ROWS)
    assert downstream_ids == [[-9, -9, -8, -7, -6, -5, -4, -3, -2, None]] * 4


def test_empty_corpus_returns_no_pieces(spark, corpus):
    assert corpus_pipeline.run(spark, str(corpus)).count() == 0


def test_cli_writes_windows_and_reuses_stage_checkpoints(spark, corpus):
    write_file(
        corpus / "documents.parquet",
        {"doc_id": [1, 2, 3], "text": ["a", "a", QUESTION]},
    )
    snapshots = []
    for output_dir in (corpus / "first", corpus / "second"):
        corpus_pipeline.main(
            [str(corpus), str(output_dir), "--work", str(corpus / "work")]
        )
        assert collect_tuples(
            spark.read.parquet(str(output_dir)), "pieces.doc_id", "n_tokens"
        ) == [([1], 2)]
        snapshots.append(file_contents(corpus / "work"))
    assert snapshots[0] == snapshots[1]
