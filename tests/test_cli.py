"""The command line lists jobs and runs one over a data folder."""

from __future__ import annotations

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args: str, cwd: str | None = None) -> subprocess.CompletedProcess:
    env = dict(os.environ, PYTHONPATH=REPO)
    command = [sys.executable, "-m", "starmart", *args]
    return subprocess.run(command, capture_output=True, text=True, env=env, cwd=cwd, timeout=600)


def test_list_names_jobs():
    out = _run("--list")
    assert out.returncode == 0
    names = [line.split()[0] for line in out.stdout.splitlines() if line.strip()]
    assert "sales_by_category" in names and "star_join" in names and "sales_stream_ingest" in names


def test_runs_a_job(small_dir, tmp_path):
    out = _run("sales_by_country", small_dir, "--show", "3", cwd=str(tmp_path))
    assert out.returncode == 0, out.stderr[-2000:]
    assert "Total_Sales" in out.stdout


def test_unknown_job_is_refused():
    out = _run("no_such_job", "/nowhere")
    assert out.returncode != 0 and "unknown job" in out.stderr
