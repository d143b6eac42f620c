"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from panelmill.llm.reports import END_ID, PACKING_VOCABULARY
from panelmill.llm.tokens import ID_TYPE
from panelmill.sources.lake import load
from panelmill.sources.scratch import materialize
from tests.helpers import table
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.results import assert_rows_exactly_equal

PAGE = generate_text("page", 300)
PASSAGE = generate_text("passage", 60)
QUESTION = generate_text("question", 12)
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id, 30)} grobnak zurfle")
    for doc_id in range(100, 140)
]
DUPLICATE_DOCS = [(2, PAGE), (3, replace_words(PAGE, 3, 2)), (1, PAGE)]
SHARED_PASSAGE_DOCS = [
    (4, f"four({PASSAGE})end"),
    (5, f"five[{PASSAGE}]end"),
    (6, f"{generate_text(6, 50)}<{PASSAGE}>"),
]
PASSAGE_REMOVED_DOCS = [(4, "four()end"), (6, f"{generate_text(6, 50)}<>")]
CONTAMINATED_DOCS = [(7, f"{generate_text(7, 30)} {QUESTION.replace('ko', 'KO')}?")]
CLEAN_DOCS = [
    (1, PAGE),
    (8, None),
    (9, ""),
    (None, generate_text("nobody", 30)),
    (10, generate_text("long", 60_000)),
]
CLEAN_DOCS += [(doc_id, generate_text(doc_id, 30)) for doc_id in range(200, 400)]


def write_tables(spark, tables_dir, doc_rows, label_rows, benchmark_rows) -> str:
    docs_df = with_conflicting_columns(make_documents_df(spark, doc_rows)).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs_df.write.parquet(str(tables_dir / "documents.parquet"))
    table(spark, "doc_id bigint, toxic int", label_rows).write.parquet(
        str(tables_dir / "labels.parquet")
    )
    table(spark, "item_id bigint, text string", benchmark_rows).write.parquet(
        str(tables_dir / "benchmark.parquet")
    )
    return str(tables_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    labels = [
        (doc_id, int(doc_id < 200)) for doc_id in [*range(100, 130), *range(200, 350)]
    ]
    rows = (
        TOXIC_DOCS
        + DUPLICATE_DOCS
        + SHARED_PASSAGE_DOCS
        + CONTAMINATED_DOCS
        + CLEAN_DOCS
    )
    return write_tables(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, [(1, QUESTION)]
    )


def test_each_stage_removes_only_expected_content(spark, corpus_dir):
    docs_df = load(spark, corpus_dir, "documents")
    input_dtypes = docs_df.dtypes
    remaining_by_stage = [
        DUPLICATE_DOCS + SHARED_PASSAGE_DOCS + CONTAMINATED_DOCS,
        SHARED_PASSAGE_DOCS[::2] + CONTAMINATED_DOCS,
        PASSAGE_REMOVED_DOCS + CONTAMINATED_DOCS,
        PASSAGE_REMOVED_DOCS,
    ]
    for (_, stage), rows in zip(corpus_pipeline.STAGES, remaining_by_stage):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_dtypes
        expected_rows = [
            (doc_id, text, None if text is None else len(text))
            for doc_id, text in rows + CLEAN_DOCS
        ]
        assert_rows_exactly_equal(
            docs_df.select("doc_id", "text", "n_chars"), expected_rows
        )
        assert_columns_preserved(docs_df)


def test_pipeline_packs_exactly_the_cleaned_text(
    spark, corpus_dir, tokenizer_dir, tmp_path
):
    corpus_pipeline.main(
        ["--tables", corpus_dir, "--output", str(tmp_path / "sequences")]
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / PACKING_VOCABULARY))
    token_ids_by_doc = {}
    for row in (
        spark.read.parquet(str(tmp_path / "sequences")).orderBy("start").collect()
    ):
        token_ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, ID_TYPE)
        )
    assert token_ids_by_doc == {
        doc_id: [*tokenizer.encode(text or "").ids, END_ID]
        for doc_id, text in PASSAGE_REMOVED_DOCS + CLEAN_DOCS
    }


def test_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
