import json
import shlex

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import CSV_HEADER, CSV_RECORD
from tiergate.cli import COMMANDS, main
from tiergate.sources.publication import publish
from tiergate.sources.tiers import read_tiers


@pytest.fixture
def run(spark, tmp_path, odd_dir, capsys):
    """Return a CLI runner that expands ``@`` to a temp directory and ``%`` to the input directory."""

    def invoke(command_line, status=0):
        argv = [
            arg.replace("@", str(tmp_path)).replace("%", odd_dir)
            for arg in shlex.split(command_line)
        ]
        assert main(argv) == status
        return capsys.readouterr().out

    return invoke


def test_end_to_end_from_seed_to_export(run, tmp_path):
    assert (
        json.loads(run("seed --destination @/staging --rows 500"))["loaded_rows"] == 500
    )
    report = json.loads(
        run("audit --source @/staging --destination @/tiers --run-time 2026-02-01")
    )
    assert report["clean_rows"] + report["quarantined_rows"] == 500
    assert "DEGRADED" in run("dashboard --published @/tiers --output @/dashboard")
    assert "2026-02-01" in run("show --published @/tiers --table quarantine")
    assert "client_" in run(
        "sql --published @/tiers --statement 'SELECT * FROM raw_sales'"
    )
    run("export --published @/tiers --output @/export")
    assert len(list((tmp_path / "export").iterdir())) == 2
    run("export --published @/tiers --output @/export", status=1)


def test_replay_and_merge_update_published_tiers(run):
    run("audit --source %/raw_sales.parquet --destination @/tiers --no-row-numbers")
    assert "released" in run(
        "replay --corrections %/sales_corrections.parquet --published @/tiers"
    )
    assert "copies" in run("changes --published @/tiers --since 1")
    assert json.loads(run("merge --feed %/sales_feed.parquet --published @/tiers"))[
        "merged_sales"
    ]
    assert len(run("unused --published @/tiers --keep 1").splitlines()) == 3


def test_proposed_corrections_release_quarantined_sales(run, spark, tmp_path):
    run("audit --source %/raw_sales.parquet --destination @/tiers")
    assert "list_price" in run(
        "propose --published @/tiers --data-dir % --output @/fixes"
    )
    outcomes = run("replay --corrections @/fixes --published @/tiers")
    assert "released" in outcomes and "still_rejected" not in outcomes
    assert "content" in run("verify --published @/tiers --version 1")

    corrupted_tables = {
        "clean": read_tiers(spark, f"{tmp_path}/tiers").quarantine.drop("quarantine_id")
    }
    publish(spark, f"{tmp_path}/tiers", corrupted_tables)
    assert "false" in run("verify --published @/tiers", status=1)


def test_updates_resolve_audit_from_published_tiers(run, caplog):
    run("query --name referential_audit --data-dir % --destination @/tiers")
    replay_command = (
        "replay --corrections %/sales_corrections.parquet --published @/tiers"
    )
    run(replay_command, status=1)
    assert "--data-dir" in caplog.text
    assert "untouched" in run(f"{replay_command} --data-dir %")
    assert "products" in run(
        "load-mart --published @/tiers --data-dir % --destination @/mart"
    )


def test_version_history_supports_as_of_queries(run):
    assert "sale_versions" in run(
        "load-versions --feed %/sales_feed.parquet --destination @/past"
    )
    assert "quarantine" in run("as-of --published @/past --time 2026-01-20")


def test_monthly_audit_late_sales_and_run_log(run):
    feed_option = "--feed %/sales_feed.parquet"
    assert "1900-01" in run(
        "audit-by-month --source %/raw_sales.parquet --destination @/months"
    )
    assert "2025-12" in run(
        f"add-late-sales {feed_option} --published @/months --closed-at 2026-01-01"
    )
    log_output = run(f"log-runs {feed_option} --destination @/log --through 2026-01-15")
    assert "2026-01-15" in log_output and "2026-01-27" not in log_output


def test_end_to_end_from_csv_ingestion_to_reports(run, tmp_path):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "sales.csv").write_text(
        f"{CSV_HEADER}\n{','.join(CSV_RECORD)}\n"
    )
    run("ingest --drop-folder @/drop --destination @/staging")
    assert (
        json.loads(run("audit --source @/staging --destination @/tiers"))["clean_rows"]
        == 1
    )
    assert "top_products" in run("reports --published @/tiers --output @/reports")


def test_follow_publishes_tiers_from_feed(run):
    run(
        "follow --job gate --feed %/sales_feed.parquet --destination @/live --progress @/progress"
    )
    assert "quarantine" in run("show --published @/live")


def test_failure_logs_error_and_sets_exit_status(run, caplog):
    run("dashboard --published @/nothing", status=1)
    assert "no table 'clean' is published" in caplog.text
    run("stage --source %/raw_sales.parquet --destination @/staging", status=1)
    assert "longer than 100" in caplog.text


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert "--" in capsys.readouterr().out
