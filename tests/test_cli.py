"""Test the command-line interface."""

import re
from pathlib import Path

import pytest

from tests.building import history, write_tables
from tillsight.cli import EXIT_QUALITY_GATE_FAILED, main
from tillsight.jobs import JOBS


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_tables(tmp_path / "data", daily_sales=history(3))


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


@pytest.mark.parametrize("document", ["README.md", "docs/results.md"])
def test_docs_mention_every_job(document):
    text = (Path(__file__).parents[1] / document).read_text(encoding="utf-8")
    assert JOBS.keys() <= set(re.findall(r"\w+", text))


def test_passes_options_to_job_and_saves_result(spark, data_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    options = ["--years", "2023", "2030", "--save-to", output_dir]
    assert main(["quarter_year_pivot", data_dir, *options]) == 0
    assert [row.asDict() for row in spark.read.parquet(output_dir).collect()] == [
        {"chain_id": 1, "quarter": "Q1", "y2023": 30, "y2030": None}
    ]


def test_failed_quality_gate_prints_report_and_exits_nonzero(
    data_dir, tmp_path, capsys
):
    output_dir = str(tmp_path / "output")
    assert (
        main(["daily_etl_job", data_dir, "--output-dir", output_dir])
        == EXIT_QUALITY_GATE_FAILED
    )
    assert "too_few_records" in capsys.readouterr().out


def test_sql_command_queries_job_output_tables(data_dir, tmp_path, capsys, caplog):
    output_dir = str(tmp_path / "output")
    assert (
        main(["outlet_etl_job", data_dir, "--output-dir", output_dir])
        == EXIT_QUALITY_GATE_FAILED
    )
    query = "SELECT concat(outcome, ' in ', outlet_id) FROM run_outcomes"
    assert main(["sql", output_dir, query]) == 0
    assert "too_few_records in 1" in capsys.readouterr().out
    assert "Table daily_enriched" in caplog.text


def test_panel_command_renders_csv_report(spark, tmp_path, capsys):
    report = "year,annual_sales,prev_year,yoy_growth_pct\n2022,80,,\n2023,90,80,12.5\n"
    (tmp_path / "yoy_growth.csv").write_text(report)
    assert main(["panel", str(tmp_path), "yoy_table", "--years", "2023"]) == 0
    stdout = capsys.readouterr().out
    assert "+12.5%" in stdout and "2022" not in stdout


@pytest.mark.parametrize("option", [["--factor", "most"], ["--conf", "no.value"]])
def test_invalid_option_is_usage_error(data_dir, option):
    with pytest.raises(SystemExit, match="2"):
        main(["underperformance", data_dir, *option])


def test_nonexistent_path_is_usage_error(data_dir, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["yoy_growth", f"{data_dir}-mistyped"])
    assert "no file or folder" in capsys.readouterr().err
