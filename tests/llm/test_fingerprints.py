import pytest
from pyspark.sql.functions import col, lit

from panelmill.llm import fingerprints
from panelmill.llm.fingerprints import (
    containment,
    estimate_collection_containment,
    fingerprint_documents,
    merge_sketches,
    sketch,
)
from tests.helpers import get_physical_plan, table
from tests.llm.brute_force import shingles, split_words
from tests.llm.corpora import (
    assert_columns_preserved,
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.results import assert_rows_exactly_equal


def test_sketch_at_scale_one_matches_shingle_set(spark):
    sketched_df = fingerprint_documents(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_rows())),
        scale=1,
    )
    assert_columns_preserved(sketched_df)
    rows = sketched_df.collect()
    set_pairs = [
        (set(row.sketch), shingles(split_words((row.text or "").lower()), 5))
        for row in rows
    ]
    assert all(row.sketch == sorted(set(row.sketch)) for row in rows)
    assert all(
        len(sketch_a & sketch_b) == len(shingles_a & shingles_b)
        for sketch_a, shingles_a in set_pairs
        for sketch_b, shingles_b in set_pairs
    )


def test_sketch_keeps_exactly_the_hashes_below_threshold(spark):
    text = lit(generate_text("book", 8000))
    sketches = (
        sketch(text, 1),
        sketch(text),
        fingerprints.downsample_sketch(sketch(text, 2), 8),
    )
    full, scaled, downsampled = spark.range(1).select(*sketches).first()
    assert scaled == downsampled == [value for value in full if value < 2**60]
    assert len(scaled) == pytest.approx(1000, rel=0.1)


def test_containment_detects_excerpt_despite_low_jaccard_similarity(spark):
    chapter = generate_text("chapter", 1000)
    texts_df = table(
        spark,
        "a string, b string, c string",
        [(chapter, f"{generate_text(1, 50_000)} {chapter}", generate_text(2, 1000))],
    )
    chapter_sketch, book_sketch, unrelated_sketch = map(sketch, map(col, "abc"))
    estimates = [
        containment(chapter_sketch, book_sketch),
        containment(unrelated_sketch, book_sketch),
        fingerprints.jaccard_similarity(chapter_sketch, book_sketch),
    ]
    result = texts_df.select(
        *estimates,
        containment(
            fingerprints.union_sketches(chapter_sketch, unrelated_sketch), book_sketch
        ),
    ).first()
    assert result[:2] == (1.0, 0.0)
    assert result[2] == pytest.approx(0.02, abs=0.01) and result[3] == pytest.approx(
        0.5, abs=0.1
    )


def test_estimates_document_containment_in_merged_collection(spark):
    text_a = generate_text("one", 500)
    text_b = generate_text("other", 500)
    collection_df = merge_sketches(
        fingerprint_documents(
            make_documents_df(spark, [(1, text_a), (2, text_a), (3, text_b), (4, None)])
        )
    )
    assert collection_df.count() == sum(
        map(
            len, spark.range(1).select(sketch(lit(text_a)), sketch(lit(text_b))).first()
        )
    )
    queries_df = fingerprint_documents(
        make_documents_df(
            spark,
            [(1, text_a), (1, text_b), (2, generate_text("new", 500)), (None, "")],
        )
    )
    assert_rows_exactly_equal(
        estimate_collection_containment(queries_df, collection_df),
        [(1, 1.0), (2, 0.0), (None, None)],
    )


def test_handles_empty_input(spark):
    sketched_df = fingerprint_documents(make_documents_df(spark, []))
    assert (
        estimate_collection_containment(
            sketched_df, merge_sketches(sketched_df)
        ).collect()
        == []
    )


def test_sketch_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        fingerprint_documents(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )
