"""Test the command-line interface."""

import pytest

from adloom import catalog, cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_prints_one_line_per_job(capsys):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.discover_jobs())


def test_run_accepts_parameters_and_saved_result_can_be_previewed(
    small_dir, warehouse, capsys
):
    assert (
        cli.main(
            [
                "run",
                "audit_sample",
                "--data",
                small_dir,
                "--set",
                "size=1",
                "--save",
                warehouse.root,
            ]
        )
        == 0
    )
    sample_df = warehouse.read("audit_sample")
    assert (
        sample_df.count()
        == sample_df.select("platform", "pipeline_status").distinct().count()
    )
    capsys.readouterr()
    assert (
        cli.main(["preview", "audit_sample", "--data", warehouse.root, "--rows", "2"])
        == 0
    )
    assert "stratum_rows" in capsys.readouterr().out


def test_failed_check_returns_nonzero_exit_code(small_dir):
    assert cli.main(["run", "constraint_audit", "--data", small_dir]) == 1


@pytest.mark.parametrize(
    "option", [["--set", "colour=red"], ["--set", "size=many"], ["--out", "somewhere"]]
)
def test_run_rejects_invalid_job_options(small_dir, option):
    with pytest.raises(SystemExit):
        cli.main(["run", "audit_sample", "--data", small_dir, *option])
