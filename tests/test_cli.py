"""Tests for the command-line interface."""

import pytest

from curbstone import cli


def test_list_shows_jobs_with_descriptions(capsys):
    cli.main(["list"])
    lines = [
        line.split()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert {"curate_trips", "scd2_refresh", "stream_pass_rates"} <= {
        words[0] for words in lines
    }
    assert all(len(words) > 4 for words in lines)


def test_run_passes_options_as_job_parameters(spark, sample, tmp_path):
    output_path = str(tmp_path / "result")
    as_of_dates = ["2024-01-15", "2024-02-15"]
    cli.main(
        ["run", "zones_as_of", sample, "--moments", *as_of_dates, "--save", output_path]
    )
    assert {row.as_of_ts.day for row in spark.read.parquet(output_path).collect()} == {
        15
    }


def test_validation_failure_exits_with_error_message(spark, sample, tmp_path):
    rules_file = tmp_path / "rules.toml"
    rules_file.touch()
    with pytest.raises(SystemExit, match="has no rules"):
        cli.main(
            ["run", "configured_quality_rules", sample, "--rules-file", str(rules_file)]
        )
