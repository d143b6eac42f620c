from collections import Counter

import pytest
from pyspark.sql.functions import col

from panelmill.llm import reports
from panelmill.llm.sharding import (
    assign_shards,
    assign_slots,
    find_moved_records,
    shard_of,
    write_shards,
)
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    assert_columns_preserved,
    make_edge_case_rows,
    make_documents_df,
    with_conflicting_columns,
)
from tests.llm.results import assert_rows_exactly_equal

RECORD_COUNT = 40_000
WEIGHTS = {0: 1.0, 5: 2.0, 9: 5.0}


@pytest.fixture
def records(spark):
    return spark.range(RECORD_COUNT).toDF("doc_id")


def compute_reassignment_fractions(
    records, old_shards, new_shards
) -> dict[tuple[int, int], float]:
    move_counts = (
        find_moved_records(records, old_shards, new_shards)
        .groupBy("old_shard", "shard")
        .count()
        .collect()
    )
    return {
        (old_shard, new_shard): count / RECORD_COUNT
        for old_shard, new_shard, count in move_counts
    }


def test_assigns_shards_in_proportion_to_weights_without_shuffle(records):
    sharded_df = assign_shards(records, WEIGHTS)
    fractions = {
        shard: count / RECORD_COUNT
        for shard, count in sharded_df.groupBy("shard").count().collect()
    }
    assert fractions == pytest.approx({0: 1 / 8, 5: 2 / 8, 9: 5 / 8}, abs=0.01)
    assert "Exchange" not in get_physical_plan(sharded_df)


def test_adding_shard_moves_records_evenly_and_only_to_new_shard(records):
    assert compute_reassignment_fractions(records, 8, 9) == pytest.approx(
        {(old_shard, 8): 1 / 72 for old_shard in range(8)}, abs=0.003
    )


def test_removing_or_reweighting_shard_moves_only_its_records(records):
    assert compute_reassignment_fractions(
        records, WEIGHTS, {0: 1.0, 9: 5.0}
    ).keys() == {(5, 0), (5, 9)}
    assert compute_reassignment_fractions(
        records, WEIGHTS, WEIGHTS | {5: 3.0}
    ).keys() == {(0, 5), (9, 5)}


def test_shard_assignment_is_independent_of_key_type(records):
    int_key_shard, string_key_shard = (
        shard_of(col("doc_id").cast(dtype), 8) for dtype in ("int", "string")
    )
    assert (
        assign_shards(records, 8)
        .where((col("shard") != int_key_shard) | (int_key_shard != string_key_shard))
        .isEmpty()
    )


@pytest.mark.parametrize("shards", [0, {0: 0.0}, {0: float("nan")}, {0: float("inf")}])
def test_rejects_invalid_shard_config(spark, shards):
    with pytest.raises(ValueError, match="positive and finite"):
        shard_of(col("doc_id"), shards)


def test_slots_are_contiguous_with_skewed_key(spark, as_if_large):
    rows = (
        make_edge_case_rows()
        + [(77, "again")] * 500
        + [(doc_id, "once") for doc_id in range(100, 1100)]
    )
    result_df = assign_slots(
        with_conflicting_columns(make_documents_df(spark, rows)), 3
    )
    assert_columns_preserved(result_df)
    assert_rows_exactly_equal(result_df.select("doc_id", "text"), rows)
    assignments = result_df.select("shard", "slot", "doc_id").collect()
    for shard, size in Counter(row.shard for row in assignments).items():
        _, slots, doc_ids = zip(
            *sorted(row for row in assignments if row.shard == shard)
        )
        assert slots == tuple(range(size))
        assert list(doc_ids) == sorted(
            doc_ids, key=lambda doc_id: (doc_id is not None, doc_id)
        )


def test_handles_empty_input(spark):
    assert assign_slots(make_documents_df(spark, []), 8).collect() == []


def test_written_shards_contain_assigned_records(spark, tmp_path):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    write_shards(docs_df, str(tmp_path / "shards"), WEIGHTS)
    assert_rows_exactly_equal(
        spark.read.parquet(str(tmp_path / "shards")),
        assign_shards(docs_df, WEIGHTS).collect(),
    )


def test_shard_index_reports_sizes_and_reassignments(spark, sample_dir, sample_rows):
    index_df = reports.shard_index(spark, sample_dir)
    assert_rows_exactly_equal(
        index_df.select("doc_id", "size"),
        [(doc_id, len(text.encode()) + 1) for doc_id, text in sample_rows],
    )
    assert_rows_exactly_equal(
        index_df.where("shard != grown_shard").select("grown_shard").distinct(), [(8,)]
    )
