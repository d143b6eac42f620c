"""Test streaming queries with restarts, batch replays and late-arriving data."""

from contextlib import suppress
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from panelmill.sources import batched, files
from panelmill.sources.lake import load
from panelmill.streaming import corrections, loads, sql
from panelmill.streaming.inbox import Inbox
from tests.helpers import assert_matches_sql, assert_rows_equal, table
from tests.odd_tables import SCHEMAS


class CrashBeforeCommitInbox(Inbox):
    """An inbox that fails after a batch is written but before Spark commits it to the checkpoint."""

    def start(self, stream_df, output_mode, write_batch):
        def write_batch_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise ConnectionError("lost before the commit")

        return super().start(stream_df, output_mode, write_batch_and_fail)


ACCOUNTS = ["bronze_accounts"]
REVISIONS = ["panel_revisions", "silver_panel"]


@pytest.mark.parametrize(
    ("inputs", "follow", "stored", "statement"),
    [
        (ACCOUNTS, loads.follow_silver, loads.live_silver, sql.LIVE_SILVER),
        (ACCOUNTS, loads.follow_growth, loads.live_growth, sql.LIVE_GROWTH),
        (
            REVISIONS,
            corrections.follow_totals,
            corrections.live_totals,
            sql.LIVE_TOTALS,
        ),
        (
            REVISIONS,
            corrections.follow_leaders,
            corrections.live_leaders,
            sql.LIVE_TOP_TEN,
        ),
        (
            REVISIONS,
            corrections.follow_alerts,
            corrections.raised_alerts,
            sql.REVISION_ALERTS,
        ),
        (
            REVISIONS[:1],
            corrections.follow_activity,
            corrections.live_activity,
            sql.REVISION_ACTIVITY,
        ),
    ],
    ids=["silver", "growth", "totals", "leaders", "alerts", "activity"],
)
def test_batch_replay_is_idempotent(
    spark, odd_dir, tmp_path, inputs, follow, stored, statement
):
    source_df, *static_dfs = [load(spark, odd_dir, name) for name in inputs]
    inbox_dir, checkpoint_dir, output_dir = (
        str(tmp_path / name) for name in ("inbox", "checkpoint", "tables")
    )
    # Shuffle rows across files so batches follow neither arrival nor publication order and duplicates are far apart.
    source_df.repartition(2).write.parquet(inbox_dir)

    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        follow(
            spark,
            CrashBeforeCommitInbox(inbox_dir, checkpoint_dir, files_per_batch=1),
            output_dir,
            *static_dfs,
        ).awaitTermination()
    follow(
        spark,
        Inbox(inbox_dir, checkpoint_dir, files_per_batch=1),
        output_dir,
        *static_dfs,
    ).awaitTermination()

    result = stored(spark, output_dir)
    result_df = result if isinstance(result, DataFrame) else result.read()
    assert_matches_sql(result_df.drop("batch_id"), statement, odd_dir)


def test_top_n_stays_correct_when_candidates_are_exhausted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corrections, "RUNNERS_UP", 1)
    panel = {
        (name, year): float(value)
        for year in (2020, 2021, None)
        for value, name in enumerate("GFEDCBA")
    }
    silver_df = table(
        spark, SCHEMAS["silver_panel"], [(*key, value) for key, value in panel.items()]
    )
    batches = [
        {("D", 2020): 0.5},
        {
            ("A", 2020): None,
            ("B", 2020): None,
            ("C", 2020): None,
            ("A", 2021): 0.0,
            ("New", 2022): 1.0,
        },
        {("B", 2021): 3.0, ("G", 2020): 9.0, ("New", 2022): None},
    ]
    inbox = Inbox(str(tmp_path / "inbox"), str(tmp_path / "checkpoint"))
    output_dir = str(tmp_path / "tables")
    for day, changes in enumerate(batches, start=1):
        now = datetime(2024, 1, day)
        revisions = [
            (
                10 * day + i,
                *key,
                "delete" if value is None else "upsert",
                value,
                now,
                now,
                None,
            )
            for i, (key, value) in enumerate(changes.items())
        ]
        table(spark, SCHEMAS["panel_revisions"], revisions).write.parquet(
            inbox.path, mode="append"
        )
        corrections.follow_leaders(
            spark, inbox, output_dir, silver_df, n=2
        ).awaitTermination()

        panel = {
            key: value for key, value in (panel | changes).items() if value is not None
        }
        expected = []
        for year in {year for _, year in panel}:
            top_n = sorted(
                (-value, name)
                for (name, row_year), value in panel.items()
                if row_year == year
            )[:2]
            expected += [
                (name, year, -value, rank)
                for rank, (value, name) in enumerate(top_n, start=1)
            ]
        assert_rows_equal(corrections.live_leaders(spark, output_dir), expected)


def test_late_row_updates_growth_across_gap_and_writes_only_affected_series(
    spark, tmp_path
):
    inbox = Inbox(str(tmp_path / "inbox"), str(tmp_path / "checkpoint"))
    output_dir = str(tmp_path / "tables")

    def ingest_batch(rows):
        batch_df = table(
            spark, "ano string, nome_do_municipio string, vab_agropecuaria string", rows
        )
        batch_df.write.parquet(inbox.path, mode="append")
        loads.follow_growth(spark, inbox, output_dir).awaitTermination()
        return set(tmp_path.glob("tables/**/*.parquet"))

    unaffected_rows = [
        (str(year), f"other {i}", "1") for i in range(300) for year in range(2010, 2016)
    ]
    files_before = ingest_batch(
        [("2010", "a", "1"), ("2011", "a", "2"), ("2015", "a", "6"), *unaffected_rows]
    )
    files_after = ingest_batch([("2012", "a", "3"), (None, "a", "4")])
    # The new files should contain two silver aggregates and four growth rows.
    assert (
        files_before < files_after
        and sum(pq.read_metadata(path).num_rows for path in files_after - files_before)
        == 2 + 4
    )

    growth_df = loads.live_growth(spark, output_dir).read()
    expected = [
        (2010, 1.0, 4.0, -75.0),
        (2011, 2.0, 1.0, 100.0),
        (2012, 3.0, 2.0, 50.0),
        (2015, 6.0, 3.0, 100.0),
    ]
    assert_rows_equal(growth_df.where("municipio = 'A'").drop("municipio"), expected)
    assert growth_df.count() == 300 * 5 + 4


def test_compaction_tolerates_replays_and_failures(spark, tmp_path, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    def add_batch(batch_id):
        aggregates = [
            ("A", 2020, 2.0**batch_id, 1, None),
            (f"only {batch_id}", None, 1.0, 1, None),
        ]
        silver_table.add(table(spark, silver_table.schema, aggregates), batch_id)

    monkeypatch.setattr(batched, "PARTS_PER_BASE", 2)
    silver_table = loads.live_silver(spark, str(tmp_path))
    for batch_id in range(7):
        # If a batch triggers compaction, its first attempt fails before the new base is marked complete.
        with monkeypatch.context() as patch, suppress(ConnectionError):
            patch.setattr(files, "write_text", raise_connection_error)
            add_batch(batch_id)
        add_batch(batch_id)
        per_batch_rows = [
            (f"only {i}", None, 1.0, 1, None) for i in range(batch_id + 1)
        ]
        assert_rows_equal(
            silver_table.read(),
            [
                ("A", 2020, 2.0 ** (batch_id + 1) - 1, batch_id + 1, None),
                *per_batch_rows,
            ],
        )
    assert len(list(tmp_path.glob("silver/parts/*"))) == 2
