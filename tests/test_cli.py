"""The command-line entry point lists every job and parses parameters."""

from verity.__main__ import available_jobs, main, parse_params


def test_jobs_are_listed(capsys):
    jobs = available_jobs()
    assert {"extended_daily_run", "backfill_daily_runs", "volume_drop", "null_check"} <= set(jobs)
    assert main(["--list"]) == 0
    assert "extended_daily_run" in capsys.readouterr().out


def test_parameters_are_typed():
    assert parse_params(["as_of=2024-03-15", "k=5", "r=0.5"]) == {"as_of": "2024-03-15", "k": 5, "r": 0.5}


def test_job_runs_from_the_command_line(spark, sf001, capsys):
    assert main(["total_count", "--source", sf001]) == 0
    assert "ITEM_LOADS" in capsys.readouterr().out
