"""Tests that each CLI command dispatches to its job with the correct arguments."""

import shutil

import pytest
from tests.files import HEADER, csv_text, read_report, record
from tests.support import line, collect_rows, write_table
from tillroll import cli
from tillroll.streaming.intake import read_intake_sales


@pytest.fixture
def tillroll(spark, capsys):
    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_csv_commands_resolve_columns_from_each_file_header(spark, tillroll, tmp_path):
    input_dir = tmp_path / "in"
    rows = [HEADER, record(quantity=4)]
    input_dir.mkdir()
    (input_dir / "plain.csv").write_text(csv_text(rows))
    (input_dir / "mirrored.csv").write_text(csv_text(map(reversed, rows)))
    tillroll("publish", "--format", "csv", input_dir, tmp_path / "reports")
    assert read_report(tmp_path / "reports" / "total_revenue")[1] == ["20.00"]
    tillroll("load-csv", input_dir, tmp_path / "loaded")
    assert read_report(tmp_path / "loaded" / "audit")[1] == ["2", "2", "0"]
    tillroll("load-csv", input_dir / "plain.csv", tmp_path / "loaded")
    assert read_report(tmp_path / "loaded" / "audit")[1] == ["1", "1", "0"]
    tillroll("watch-csv", input_dir, tmp_path / "intake")
    assert read_intake_sales(spark, str(tmp_path / "intake")).count() == 2


def test_query_prints_preview_or_writes_parquet(spark, tillroll, tmp_path):
    input_dir = write_table(tmp_path / "data", "invoice_lines", [line(unit_price=12.5)])
    preview = tillroll("query", "total_revenue", input_dir)
    assert "revenue: double" in preview and "12.5" in preview
    tillroll("query", "total_revenue", input_dir, "--out", tmp_path / "result")
    assert collect_rows(spark.read.parquet(str(tmp_path / "result"))) == [(12.5,)]


def test_missing_input_exits_with_path_in_error_message(tillroll, tmp_path):
    with pytest.raises(SystemExit, match="nowhere"):
        tillroll("run", tmp_path / "nowhere", tmp_path / "out")
