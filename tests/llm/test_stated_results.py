"""Compare reports with reference SQL and baseline runs while deleting shuffle files to simulate executor loss."""

import pytest

from panelmill.llm import reports, sql
from tests.helpers import assert_matches_sql, run_with_shuffle_loss
from tests.llm.results import assert_rows_exactly_equal

SQL_BY_REPORT = {
    reports.near_duplicate_report: sql.NEAR_DUPLICATE_GROUPS,
    reports.repeated_words_report: sql.WORDS_AFTER_REMOVING_REPEATS,
    reports.repeated_bytes_report: sql.BYTES_AFTER_REMOVING_REPEATS,
}


@pytest.fixture
def small_dir(sample_dir) -> str:
    return sample_dir.removesuffix("sf0.01") + "sf0.001"


@pytest.mark.parametrize("report", SQL_BY_REPORT, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, as_if_large, small_dir, report):
    run_with_shuffle_loss(
        spark,
        lambda: assert_matches_sql(
            report(spark, small_dir), SQL_BY_REPORT[report], small_dir
        ),
    )


@pytest.mark.parametrize(
    "report",
    [reports.stored_token_stream, reports.shard_index],
    ids=["tokens", "shards"],
)
def test_numbering_is_deterministic_across_task_retries(
    spark, as_if_large, small_dir, report
):
    baseline_rows = report(spark, small_dir).collect()
    run_with_shuffle_loss(
        spark,
        lambda: assert_rows_exactly_equal(report(spark, small_dir), baseline_rows),
    )
