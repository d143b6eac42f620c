import pyarrow as pa
import pytest

from panelmill.llm import reports
from panelmill.llm.decontamination import drop_contaminated, find_contamination
from panelmill.llm.sieve import Sieve, build_prefilter_entries
from panelmill.llm.texts import LETTERS_AND_DIGITS, Words
from panelmill.sources.lake import load
from tests.helpers import get_physical_plan, table
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_preserved,
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.results import assert_rows_exactly_equal

# Synthetic benchmark items: a question and answer sharing an id, short and empty items, duplicates, and a null id.
BENCHMARK_ITEMS = [
    (1, "Which of the twelve lanterns on the north pier is lit first?"),
    (1, "The green lantern"),
    (2, generate_text("passage", 70)),
    (10, generate_text("passage", 25)),
    (10, generate_text("passage", 25)),
    (3, "di da la"),
    (None, "One!"),
    (4, "?!"),
    (5, None),
]
CONTAMINATED_ROWS = [
    (
        20,
        "Éé — WHICH of the twelve-lanterns,\non the north_pier is lit? The green lantern.",
    ),
    (21, "which of the twelve lanterns on the north pier"),
    (22, "bathe green lantern, the green lanterns, and the green"),
    (23, "lantern"),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return table(spark, "item_id bigint, text string", items)


@pytest.mark.parametrize(
    "automaton_bytes", [2**20, 2500], ids=["one automaton", "several"]
)
def test_edge_case_rows_match_brute_force(spark, automaton_bytes):
    rows = make_edge_case_rows() + CONTAMINATED_ROWS
    docs_df = table(spark, "doc_id bigint, text string", rows).coalesce(1)
    result_df = find_contamination(
        docs_df, make_benchmark_df(spark), automaton_bytes=automaton_bytes
    )
    assert_rows_exactly_equal(
        result_df.drop("text", "word_spans", "contaminated"),
        brute_force.contamination(rows, BENCHMARK_ITEMS),
    )


def test_spans_index_into_original_text(spark):
    row = find_contamination(
        make_documents_df(spark, CONTAMINATED_ROWS[:1]), make_benchmark_df(spark)
    ).first()
    expected_text = (
        "WHICH of the twelve-lanterns,\non the north_pier is lit? The green lantern"
    )
    assert [row.text[start:end] for start, end in row.char_spans] == [expected_text]
    assert (row.word_spans, row.item_ids) == ([(2, 16)], [1])


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
    assert_rows_exactly_equal(
        drop_contaminated(
            make_documents_df(spark, CONTAMINATED_ROWS), make_benchmark_df(spark, [])
        ),
        CONTAMINATED_ROWS,
    )


def test_preserves_extra_columns(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, CONTAMINATED_ROWS))
    result_df = find_contamination(
        docs_df, with_conflicting_columns(make_benchmark_df(spark))
    )
    assert_columns_preserved(result_df, "n_words", "item_ids", "contaminated")
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark))
    assert_columns_preserved(clean_df)
    assert_rows_exactly_equal(clean_df.select("doc_id", "text"), CONTAMINATED_ROWS[1:])


def test_corpus_is_not_shuffled(spark):
    docs_df = table(spark, "doc_id bigint, text string", CONTAMINATED_ROWS)
    assert "Exchange" not in get_physical_plan(
        find_contamination(docs_df, make_benchmark_df(spark))
    )


def test_multiple_automata_scan_corpus_only_twice(spark):
    rows = [
        *CONTAMINATED_ROWS,
        (24, generate_text("passage", 70)),
        *[(doc_id, generate_text(doc_id, 50)) for doc_id in range(100, 150)],
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = table(spark, "doc_id bigint, text string", rows).coalesce(1)
    result_df = find_contamination(
        docs_df.mapInArrow(count_rows, docs_df.schema),
        make_benchmark_df(spark),
        automaton_bytes=2000,
    )
    assert_rows_exactly_equal(
        result_df.drop("text", "word_spans", "contaminated"),
        brute_force.contamination(rows, BENCHMARK_ITEMS),
    )
    assert rows_read.value == 2 * len(rows)


def test_prefilter_passes_only_words_matching_benchmark(spark):
    item_words = Words.of(
        pa.array([generate_text("passage", 70), "green lantern"]), LETTERS_AND_DIGITS
    )
    prefilter = Sieve.of(
        spark.createDataFrame(pa.table(build_prefilter_entries(item_words, 10)))
    )
    text = f"{generate_text('before', 500)} {generate_text('passage', 12)} {generate_text('after', 500)} Green lantern"
    assert prefilter.passing(
        Words.of(pa.array([text]), LETTERS_AND_DIGITS)
    ).tolist() == [*range(500, 512), 1012, 1013]


def test_saturated_prefilter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr("panelmill.llm.sieve.MOST_CELLS", 2)
    rows = make_edge_case_rows() + CONTAMINATED_ROWS
    result_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark)
    )
    assert_rows_exactly_equal(
        result_df.drop("text", "word_spans", "contaminated"),
        brute_force.contamination(rows, BENCHMARK_ITEMS),
    )


def test_non_adjacent_matches_do_not_form_false_match(spark):
    items = [(1, "north pier"), (2, "green lantern"), (3, "pier green")]
    result_df = find_contamination(
        make_documents_df(spark, [(1, "north pier and green lantern")]),
        make_benchmark_df(spark, items),
    )
    assert_rows_exactly_equal(result_df.select("n_hit", "item_ids"), [(4, [1, 2])])


def test_contamination_report_matches_brute_force(spark, sample_dir, sample_rows):
    reference_rows = brute_force.contamination(
        sample_rows, load(spark, sample_dir, "benchmark").collect()
    )
    expected_rows = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            brute_force.sha256(",".join(sorted(map(str, item_ids)))),
            n_hit > 0,
            spans,
        )
        for doc_id, n_words, n_hit, item_ids, spans in reference_rows
    ]
    assert any(row[5] for row in expected_rows)
    assert_rows_exactly_equal(
        reports.contamination_report(spark, sample_dir), expected_rows
    )
