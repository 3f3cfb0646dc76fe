"""The command-line runner lists jobs and writes a job's result."""

import tempfile
from pathlib import Path

from tidewell.__main__ import main
from tidewell.plans.jobs import JOBS


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = {line.split(":", 1)[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == set(JOBS)


def test_run_writes_the_result(spark, data_root):
    out = Path(tempfile.mkdtemp(prefix="cli-")) / "oldest"
    assert main(["run", "oldest_per_family", str(data_root / "sf0.001"), str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == JOBS["oldest_per_family"](spark, str(data_root / "sf0.001")).count()
