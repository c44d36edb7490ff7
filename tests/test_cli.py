"""The command line lists every job with the first line of its description."""

from __future__ import annotations

from fleetday.cli import catalog, main


def test_unknown_job_is_refused(capsys):
    assert main(["run", "no_such_job", "/nowhere"]) == 2


def test_run_writes_a_result(tmp_path):
    import os
    import subprocess
    import sys

    from tests.conftest import data_dir

    out = tmp_path / "count"
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")]))
    done = subprocess.run(
        [sys.executable, "-m", "fleetday", "run", "reservation_count", data_dir("sf0.001"),
         "--output", str(out), "--show", "1"],
        capture_output=True, text=True, timeout=600, env=env)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "qtd_reservas" in done.stdout
    assert any(name.endswith(".parquet") for name in os.listdir(out))
