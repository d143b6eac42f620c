"""Tests for resuming the pipeline, using stub stages that record each run."""

import pytest
from pyspark.sql.functions import col, concat, lit, raise_error, when

import corpus_pipeline
from panelmill import StepFailed
from tests.llm.results import assert_rows_exactly_equal
from tests.llm.test_pipeline import write_tables


class StubStages:
    """Three stages that each append their name to the text. The stage named by ``failing`` raises during its write."""

    def __init__(self):
        self.ran, self.failing = [], None

    def __iter__(self):
        return ((name, self._stage(name)) for name in "abc")

    def _stage(self, name):
        def stage(spark, docs_df, sf_dir):
            self.ran.append(name)
            should_fail = lit(name == self.failing) & (col("doc_id") == 2)
            text = when(should_fail, raise_error("broken off")).otherwise(
                concat("text", lit(name))
            )
            return docs_df.select("doc_id", text.alias("text"), lit(1).alias("length"))

        return stage


@pytest.fixture
def stages(monkeypatch) -> StubStages:
    monkeypatch.setattr(corpus_pipeline, "STAGES", StubStages())
    return corpus_pipeline.STAGES


@pytest.fixture
def tables(spark, tmp_path) -> str:
    return write_tables(
        spark,
        tmp_path / "tables",
        [(1, "one "), (2, "two "), (None, None)],
        [],
        [(1, "question")],
    )


def test_rerun_resumes_from_failed_stage(spark, stages, tables, tmp_path):
    args = [
        "--tables",
        tables,
        "--output",
        str(tmp_path / "result"),
        "--work",
        str(tmp_path / "work"),
    ]
    stages.failing = "b"
    with pytest.raises(StepFailed, match="b failed"):
        corpus_pipeline.main(args)
    stages.failing = None
    corpus_pipeline.main(args)
    assert stages.ran == list("abbc")
    result_df = spark.read.parquet(str(tmp_path / "result")).select("doc_id", "text")
    assert_rows_exactly_equal(result_df, [(1, "one abc"), (2, "two abc"), (None, None)])


def test_stages_rerun_only_when_input_changes(spark, stages, tables, tmp_path):
    for _ in range(2):
        assert (
            corpus_pipeline.run_resumable(spark, tables, str(tmp_path / "work")).count()
            == 3
        )
    assert stages.ran == list("abc")
    spark.sql("SELECT 2L AS item_id, 'answer' AS text").write.parquet(
        f"{tables}/benchmark.parquet", mode="append"
    )
    corpus_pipeline.run_resumable(spark, tables, str(tmp_path / "work"))
    assert stages.ran == list("abcabc")
