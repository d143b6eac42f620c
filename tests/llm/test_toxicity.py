import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from panelmill.llm import reports
from panelmill.llm.block_max import BlockMaxIndex, Vectors
from panelmill.llm.toxicity import (
    THRESHOLD,
    ModelLimits,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from panelmill.sources.lake import load
from tests.helpers import table
from tests.llm.corpora import (
    assert_columns_preserved,
    make_edge_case_rows,
    make_documents_df,
    with_conflicting_columns,
)
from tests.llm.results import assert_rows_exactly_equal

# Synthetic placeholders for toxic and neutral words.
TOXIC_WORDS = ["grobnak", "zurfle", "snivvet", "blorpington"]
NEUTRAL_WORDS = [f"word{number}" for number in range(30)]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_comment(seed: int, is_toxic: bool) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choices(NEUTRAL_WORDS, k=40) + rng.choices(TOXIC_WORDS, k=3 * is_toxic)
    )


COMMENTS = [
    (doc_id, make_comment(doc_id, doc_id % 5 == 0)) for doc_id in range(100, 400)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100, 300)]
    return fit_toxicity(
        make_documents_df(spark, COMMENTS), table(spark, LABELS_SCHEMA, labels)
    )


def to_sparse_vectors(matrix: np.ndarray) -> Vectors:
    return Vectors(*np.nonzero(matrix), matrix[matrix > 0], len(matrix))


def matrices(max_rows: int):
    shapes = st.tuples(st.integers(0, max_rows), st.just(6))
    return arrays(
        float,
        shapes,
        elements=st.sampled_from([0, 0, 0, 0.25, 0.5, 1, 3]),
        fill=st.nothing(),
    )


@given(matrices(40), matrices(8), st.integers(1, 6), st.integers(1, 9))
@settings(deadline=None)
def test_index_search_matches_brute_force(examples, queries, k, block_size):
    result = BlockMaxIndex(to_sparse_vectors(examples), block_size).search(
        to_sparse_vectors(queries), k
    )
    for dot_products, indices, scores in zip(
        queries @ examples.T, result.examples, result.scores
    ):
        top_k = sorted(
            (-product, index) for index, product in enumerate(dot_products) if product
        )[:k]
        assert list(zip(-scores, indices)) == top_k + [(0, -1)] * (k - len(top_k))


def test_block_max_pruning_skips_most_blocks():
    rng = np.random.default_rng(1)
    examples = rng.random((3200, 50)) * 0.02 + np.eye(50)[rng.integers(0, 50, 3200)]
    result = BlockMaxIndex(to_sparse_vectors(examples)).search(
        to_sparse_vectors(examples[:100]), 5
    )
    assert (result.examples == np.argsort(-examples[:100] @ examples.T)[:, :5]).all()
    assert result.blocks_read < 0.1 * 100 * 50


def test_evidence_lists_nearest_neighbours_by_cosine_similarity(spark, model):
    term_counts_by_doc = {doc_id: Counter(text.split()) for doc_id, text in COMMENTS}
    doc_frequencies = Counter(
        word for term_counts in term_counts_by_doc.values() for word in term_counts
    )
    idf = {
        word: 1 + math.log((1 + len(COMMENTS)) / (1 + frequency))
        for word, frequency in doc_frequencies.items()
    }

    def build_tfidf_vector(doc_id: int, vocabulary: list[str]) -> np.ndarray:
        term_counts = {
            word: count
            for word, count in term_counts_by_doc[doc_id].items()
            if word in vocabulary
        }
        weights = np.array(
            [
                (
                    (1 + math.log(term_counts[word])) * idf[word]
                    if word in term_counts
                    else 0
                )
                for word in idf
            ]
        )
        return weights / np.linalg.norm(weights)

    examples = {
        doc_id: build_tfidf_vector(doc_id, TOXIC_WORDS) for doc_id in range(100, 300, 5)
    }
    for row in score_toxicity(
        make_documents_df(spark, COMMENTS[200::5]), model
    ).collect():
        similarities = {
            doc_id: example @ build_tfidf_vector(row.doc_id, list(idf))
            for doc_id, example in examples.items()
        }
        assert [neighbour.similarity for neighbour in row.evidence] == pytest.approx(
            sorted(similarities.values())[:-4:-1]
        )
        assert all(
            neighbour.toxic
            and neighbour.similarity == pytest.approx(similarities[neighbour.doc_id])
            for neighbour in row.evidence
        )


def test_drops_unlabelled_toxic_docs_and_keeps_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, COMMENTS[200:] + make_edge_case_rows() + [(None, "GROBNAK, zurfle!")]
        )
    )
    clean_df = drop_toxic(docs_df, model)
    assert_rows_exactly_equal(
        clean_df.select("doc_id", "text"),
        [row for row in COMMENTS[200:] if row[0] % 5] + make_edge_case_rows(),
    )
    assert_columns_preserved(clean_df)
    assert_columns_preserved(score_toxicity(docs_df, model), "Score")


def test_fit_limits_sample_size_and_resolves_edge_case_labels(spark):
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [(None, 1), (1, 0), (4, None), (9, 0), (9, 1), (10, 0), (10, 0), (999, 1)],
    )
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    fitted_model = fit_toxicity(docs_df, with_conflicting_columns(labels_df))
    assert dict(zip(fitted_model.doc_ids, fitted_model.toxic)) == {
        1: False,
        9: True,
        10: False,
    }
    assert len(fit_toxicity(docs_df, labels_df, ModelLimits(examples=2)).doc_ids) == 2


def test_handles_empty_tables(spark):
    empty_model = fit_toxicity(
        make_documents_df(spark, []), table(spark, LABELS_SCHEMA, [])
    )
    assert score_toxicity(make_documents_df(spark, []), empty_model).collect() == []
    scored_rows = score_toxicity(
        make_documents_df(spark, [(1, None), COMMENTS[0]]), empty_model
    ).collect()
    assert all(0 < row.score < THRESHOLD and row.evidence == [] for row in scored_rows)


def test_report_is_accurate_and_calibrated_on_held_out_labels(spark, sample_dir):
    larger_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    held_out_df = (
        reports.toxicity_report(spark, larger_sample_dir)
        .where("held_out")
        .join(load(spark, larger_sample_dir, "labels"), "doc_id")
    )
    scores_pdf = held_out_df.select("score", "predicted", "toxic").toPandas()
    assert (
        scores_pdf.toxic[scores_pdf.predicted == 1].mean() > 0.9
        and scores_pdf.predicted[scores_pdf.toxic == 1].mean() > 0.9
    )
    assert ((scores_pdf.score - scores_pdf.toxic) ** 2).mean() < 0.015
    assert scores_pdf.score.mean() == pytest.approx(scores_pdf.toxic.mean(), abs=0.01)
