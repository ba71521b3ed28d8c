"""The command line runs a job by name and writes its table."""

from __future__ import annotations

from peakreel.__main__ import main
from tests.conftest import data_dir


def test_cli_writes_a_job_result(spark, tmp_path):
    out = str(tmp_path / "ranking")
    main(["top_contents", "--root", data_dir("sf0.001"), "--day", "20230905", "--n", "3", "--write", out,
          "--show", "0"])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]
