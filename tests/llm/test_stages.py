"""Test stage checkpoints: resuming after a failure and rejecting checkpoints from different input."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from ledgersieve.llm.stages import run_stages
from tests.support import file_contents, collect_tuples, write_file


def even(spark, docs, folder):
    return docs.filter("doc_id % 2 = 0")


def small(spark, docs, folder):
    return docs.filter("doc_id < 5")


def failing(spark, docs, folder):
    return docs.withColumn("text", raise_error("made-up failure").cast("string"))


@pytest.fixture
def run(spark, tmp_path):
    write_file(
        tmp_path / "documents.parquet", {"doc_id": range(10), "text": ["x"] * 10}
    )
    return lambda **stages: run_stages(
        spark, [*stages.items()], str(tmp_path), f"{tmp_path}/work"
    )


def test_failed_run_resumes_after_last_completed_stage(run, tmp_path):
    with pytest.raises(PySparkException, match="made-up failure"):
        run(first=even, second=failing)
    assert [path.name for path in (tmp_path / "work").iterdir()] == ["1-first"]
    assert collect_tuples(run(first=failing, second=small), "doc_id") == [
        (0,),
        (2,),
        (4,),
    ]


def test_rejects_but_preserves_checkpoints_when_input_changes(run, tmp_path):
    run(first=even)
    before = file_contents(tmp_path / "work")
    write_file(
        tmp_path / "documents.parquet", {"doc_id": range(99), "text": ["y"] * 99}
    )
    with pytest.raises(ValueError, match="other input"):
        run(first=even)
    assert file_contents(tmp_path / "work") == before


def test_rejects_checkpoints_when_upstream_stages_change(run):
    run(first=even, second=small)
    with pytest.raises(ValueError, match="other input"):
        run(another=small, second=small)
