"""The command line lists the ready-made jobs and runs one with exports."""

from __future__ import annotations

import os

from cohortlab import cli


def test_list_names_every_job(capsys):
    assert cli.main(["list"]) == 0
    names = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"monthly_composition", "find_ids", "project_ltv", "forecast_mau", "run_fetch_tasks"} <= names


def test_run_writes_requested_formats(spark, sf001, tmp_path, capsys):
    out = tmp_path / "reports"
    assert cli.main(["run", "monthly_composition", "--tables", sf001, "--out", str(out), "--format", "csv", "json", "xlsx"]) == 0
    lines = [line.split("\t") for line in capsys.readouterr().out.splitlines() if "\t" in line]
    status = {parts[0]: parts[1] for parts in lines}
    assert status == {"csv": "written", "json": "written", "xlsx": "skipped"}
    written = sorted(os.listdir(out))
    assert [w.rsplit(".", 1)[1] for w in written] == ["csv", "json"]
    assert all(w.startswith("monthly_composition_") for w in written)


def test_unknown_job_is_refused(capsys):
    assert cli.main(["run", "no_such_job", "--tables", "/nowhere"]) == 2
