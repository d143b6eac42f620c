import pytest

from panelmill import CheckFailed
from panelmill.cli import job_parameter, main, read_warehouse_config
from panelmill.plans.landing import read_landed_cells
from panelmill.reports.sql import MOVING_AVERAGE
from panelmill.revisions.sql import MERGED_SILVER
from panelmill.sources.lake import input_path, load
from panelmill.sources.warehouse import Warehouse, read_jdbc_table
from panelmill.streaming.sql import REVISION_ALERTS
from tests.dirty_file import DIRTY_CSV, EXPECTED_SILVER
from tests.helpers import assert_matches_sql, assert_rows_equal


@pytest.fixture
def run(spark, warehouse, tmp_path):
    (tmp_path / "bronze").mkdir()
    (tmp_path / "bronze" / "accounts.csv").write_text(DIRTY_CSV, encoding="utf-8")
    (tmp_path / "warehouse").write_text(f"[warehouse]\nurl = {warehouse.url}\n")

    def run_with_paths(command, *path_options):
        main(
            [
                *command.split(),
                *[f"--{name}={tmp_path / name}" for name in path_options],
            ]
        )

    return run_with_paths


def test_layer_commands_run_individually(spark, warehouse, run):
    run("silver", "bronze", "silver")
    run("gold --format orc --top 1", "silver", "gold")
    run("publish --format orc", "gold", "warehouse")
    assert (
        read_jdbc_table(spark, warehouse, "top_municipios_por_ano", "ano").count() == 4
    )
    run("gold --format orc --top 2", "silver", "gold")
    run("sync --format orc", "gold", "warehouse")
    assert (
        read_jdbc_table(spark, warehouse, "top_municipios_por_ano", "ano").count() == 6
    )


def test_dry_run_does_not_require_warehouse(run, capsys):
    run("silver", "bronze", "silver")
    run("gold", "silver", "gold")
    run("dry-run", "gold")
    stdout = capsys.readouterr().out
    assert (
        f"-- pib_por_municipio: {len(EXPECTED_SILVER)} rows, 0 refused" in stdout
        and stdout.count("CREATE TABLE") == 4
    )


def test_land_is_idempotent_and_preserves_earlier_loads(
    spark, run, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    (tmp_path / "bronze" / "accounts.csv").write_text(
        'Ano,Nome\n2010," a,""b"\n,"",extra\n'
    )
    run("land", "bronze", "output")
    first_load_files = set(tmp_path.glob("output/**/*.parquet"))
    (tmp_path / "bronze" / "later.csv").write_text("Nova,ANO\n x\n x\n")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr("panelmill.sources.files.move", raise_connection_error)
        run("land", "bronze", "output")
    for _ in range(2):
        run("land", "bronze", "output")

    initial_cells = [
        (2, 1, "ano", "2010"),
        (2, 2, "nome", ' a,"b'),
        (3, 3, None, "extra"),
    ]
    new_cells = [(2, 1, "nova", " x"), (3, 1, "nova", " x")]
    assert_rows_equal(
        read_landed_cells(spark, str(tmp_path / "output")).drop("file_id"),
        initial_cells + new_cells,
    )
    assert first_load_files < set(tmp_path.glob("output/**/*.parquet"))


def test_inspect_prints_rows_and_null_counts(run, odd_dir, capsys):
    run(f"inspect {input_path(odd_dir, 'federal_states')}")
    stdout = capsys.readouterr().out
    assert "Baixa" in stdout and "null_count" in stdout


def test_refresh_runs_end_to_end(spark, warehouse, run):
    run("refresh --run-id today", "bronze", "silver", "gold", "runs", "warehouse")
    assert_rows_equal(
        read_jdbc_table(spark, warehouse, "pib_por_municipio", "ano"), EXPECTED_SILVER
    )


def test_refresh_supports_custom_panel_spec(spark, warehouse, run, tmp_path):
    (tmp_path / "bronze" / "accounts.csv").write_text(
        "Shop,Week,Net sales\na,1,2\nA,2,3\n"
    )
    (tmp_path / "panel").write_text(
        'sources = { shop = "entity", week = "period", net_sales = "value" }'
    )
    run("refresh --by-year", "bronze", "silver", "gold", "runs", "warehouse", "panel")
    assert (tmp_path / "silver" / "period=2").is_dir()
    assert_rows_equal(
        read_jdbc_table(spark, warehouse, "entity_growth", "period"),
        [("A", 2, 3.0, 2.0, 50.0)],
    )


def test_deliveries_writes_silver_and_quarantine_from_csv_files(spark, run, tmp_path):
    reordered_csv = "Valor adicionado bruto da Agropecuária,NOME DO MUNICÍPIO,ANO\r\n4,Nova,2020\r\n"
    (tmp_path / "bronze" / "reordered.csv").write_text(
        reordered_csv, encoding="utf-8-sig"
    )
    (tmp_path / "bronze" / "other.csv").write_text("a;b\n1;2\n")
    run("deliveries", "bronze", "silver", "quarantine")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "silver")),
        [*EXPECTED_SILVER, ("NOVA", 2020, 4.0)],
    )
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 2


def test_reload_requires_table_partitioned_by_year(spark, run, tmp_path):
    run("silver", "bronze", "silver")
    with pytest.raises(CheckFailed, match="not stored by ano"):
        run("reload --years 2011", "bronze", "silver")

    run("silver --by-year", "bronze", "silver")
    (tmp_path / "bronze" / "accounts.csv").write_text(
        DIRTY_CSV + "2011,Nova,4,MA\n2013,Nova,5,MA\n", encoding="utf-8"
    )
    run("reload --years 2011", "bronze", "silver")
    stored_df = spark.read.parquet(str(tmp_path / "silver")).select(
        "municipio", "ano", "pib"
    )
    assert_rows_equal(stored_df, [*EXPECTED_SILVER, ("NOVA", 2011, 4.0)])


def test_revise_merges_revisions_into_silver(spark, run, odd_dir, tmp_path):
    silver_path = input_path(odd_dir, "silver_panel")
    revisions_path = input_path(odd_dir, "panel_revisions")
    run(
        f"revise --silver {silver_path} --revisions {revisions_path}",
        "output",
        "quarantine",
    )
    stored_df = spark.read.parquet(str(tmp_path / "output")).select(
        "municipio", "ano", "pib", "revision_id"
    )
    assert_matches_sql(stored_df, MERGED_SILVER, odd_dir)


def test_follow_streams_revision_alerts(spark, run, odd_dir, tmp_path):
    load(spark, odd_dir, "panel_revisions").write.parquet(str(tmp_path / "inbox"))
    run(
        f"follow alerts --base {input_path(odd_dir, 'silver_panel')}",
        "inbox",
        "checkpoint",
        "output",
    )
    alerts_df = spark.read.parquet(str(tmp_path / "output" / "alerts"))
    assert_matches_sql(alerts_df.drop("batch_id"), REVISION_ALERTS, odd_dir)


def test_report_output_matches_reference_sql(spark, run, odd_dir, tmp_path):
    run(f"report reports.series.moving_average --tables {odd_dir}", "output")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "output")), MOVING_AVERAGE, odd_dir
    )


def test_job_parameter_parses_typed_values():
    assert dict(map(job_parameter, ["n=3", "years=[1,2]", "text=a=b"])) == {
        "n": 3,
        "years": [1, 2],
        "text": "a=b",
    }


def test_warehouse_config_reads_password_from_environment(tmp_path, monkeypatch):
    # These are dummy credentials.
    monkeypatch.setenv("EXAMPLE_PASSWORD", "100% invented")
    path = tmp_path / "warehouse.ini"
    path.write_text(
        "[warehouse]\nurl = jdbc:example://db\nconnections = 3\npassword = $EXAMPLE_PASSWORD\n"
    )
    assert read_warehouse_config(str(path)) == Warehouse(
        "jdbc:example://db", {"password": "100% invented"}, 3
    )
