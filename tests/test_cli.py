"""Smoke tests that every job can be run from the CLI."""

from pathlib import Path

import pytest

from spendloom import cli
from spendloom.sources.inputs import table_path
from spendloom.sources.stored import StoredTable
from tests.builders import HEADER, charge, csv_line, write_files


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def csv_dir(tmp_path) -> str:
    return write_files(
        tmp_path / "in", {"file_id=1/a.csv": [HEADER, csv_line(charge(12.34))]}
    )


@pytest.mark.parametrize(
    "function", cli.COMMANDS, ids=lambda function: function.__name__
)
def test_every_command_prints_help(function, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([function.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and function.__doc__[:20] in capsys.readouterr().out


def test_commands_can_be_chained_end_to_end(command, csv_dir, tmp_path):
    snapshot = tmp_path / "warehouse" / "snapshot"
    assert "raw_records" in command("process", csv_dir, tmp_path / "warehouse")
    assert "12.34" in command("sql", snapshot, "SELECT * FROM VW_TOP_EXPENSIVE_DAYS")
    assert "atlas: $12" in command(
        "digest", snapshot, tmp_path / "digest", "--per-team"
    )
    assert "Executive One-liner" in command("narrative", snapshot, tmp_path / "reports")
    assert "any_rule" in command("validate", snapshot, tmp_path / "warehouse")
    assert "2024-01" in command(
        "publish", tmp_path / "warehouse" / "clean_cost_data", tmp_path / "published"
    )
    assert "12.34" in command(
        "share", snapshot, "from_the_command_line", tmp_path / "shared"
    )
    assert "12.34" in command("attach", snapshot, "attached_from_the_command_line")
    assert list(Path(command("folders", snapshot).strip()).glob("*.parquet"))
    assert "VW_TEAM_COST_SHARE" in command("export", snapshot, tmp_path / "exports")
    (exported,) = Path(tmp_path, "exports", "VW_TOP_EXPENSIVE_DAYS").glob("*.csv")
    assert (
        exported.read_text()
        == "date,total_daily_spend,resource_count\n2024-01-01,12.34,1\n"
    )


@pytest.mark.parametrize(
    ("name", "shown"),
    [("load", "12.34"), ("load-raw", "inferred_type"), ("run", "quarantine")],
)
def test_load_commands_print_expected_output(command, csv_dir, tmp_path, name, shown):
    assert shown in command(name, csv_dir, tmp_path / "warehouse")


def test_commands_run_against_data_directory(
    spark, command, csv_dir, small_dir, tmp_path
):
    costs_path, updates_path, files_path = (
        table_path(small_dir, name)
        for name in ("cost_data", "cost_updates", "cost_files")
    )
    assert "2030-05-06" in command(
        "project", small_dir, tmp_path / "plan", "--start", "2030-05-06", "--days", 1
    )
    assert "new_total_cost" in command(
        "upsert", costs_path, updates_path, tmp_path / "warehouse"
    )
    assert "12.34" in command("reload", csv_dir, files_path, tmp_path / "warehouse")
    assert "repairs" in command(
        "repair",
        costs_path,
        table_path(small_dir, "base_rates"),
        tmp_path / "warehouse",
    )
    command(
        "query", "top_spending_teams", small_dir, "--output-dir", tmp_path / "teams"
    )
    assert StoredTable(spark, tmp_path / "teams").read().count() == 3


def test_watch_commands_exit_after_processing_available_data(
    spark, command, csv_dir, small_dir, tmp_path
):
    command("watch-files", csv_dir, tmp_path / "files")
    command("watch-feed", "feed-lateness", small_dir, tmp_path / "feed")
    assert StoredTable(spark, tmp_path / "files" / "cost_data").read().count() == 1
    assert not spark.read.parquet(str(tmp_path / "feed" / "hourly_lateness")).isEmpty()
