import pytest

from shoplake import cli
from shoplake.sources.output import OutputFolder


def test_every_job_prints_help(capsys):
    assert {
        "load_all_feeds",
        "stream_dashboard",
        "search_vector_index",
    } <= cli.discover_jobs().keys()
    for args in [[], *([name] for name in cli.discover_jobs())]:
        with pytest.raises(SystemExit, match="0"):
            cli.main([*args, "--help"])
    assert "--report-date" in capsys.readouterr().out


def test_job_runs_with_cli_options(spark, odd, tmp_path):
    dir_args = ["--data-dir", odd.path, "--output-dir", str(tmp_path)]
    cli.main(["top_products", *dir_args, "--n", "3", "--run-time", "2030-01-02"])
    output = OutputFolder(spark, tmp_path)
    assert (output.count("top_products"), output.notes["generated_at"]) == (
        3,
        "2030-01-02T00:00:00",
    )


def test_run_sql_accepts_typed_parameters(spark, odd, tmp_path):
    statement = "SELECT typeof(:since) AS since, typeof(:least) AS least, :name AS name"
    params = ["since:timestamp=2024-01-01", "least:decimal=1.50", "name=a=b"]
    result_dir = str(tmp_path / "result")
    cli.main(
        [
            "run_sql",
            "--data-dir",
            odd.path,
            "--statement",
            statement,
            "--params",
            *params,
            "--result-dir",
            result_dir,
        ]
    )
    assert spark.read.parquet(result_dir).first() == (
        "timestamp_ntz",
        "decimal(3,2)",
        "a=b",
    )


def test_command_fails_on_missing_table(spark, tmp_path):
    with pytest.raises(LookupError, match="holds no table"):
        cli.main(["load_all_feeds", "--data-dir", str(tmp_path)])
