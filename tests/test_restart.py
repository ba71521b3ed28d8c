"""What later runs do with earlier results: corrected input, broken manifests, new sessions. Rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import subprocess
import sys

from pyspark.sql import functions as F

from peakreel.functions import manifest as M
from peakreel.sources.schemas import TABLES
from tests.conftest import data_dir

AT = dt.datetime(2023, 9, 4, 1)


def log_rows(channel):
    return [(i, "20230904/20230904_01_bookmark.csv", AT, "web", f"u{i}", channel, "", "C1", "hd", "00:01:00") for i in range(3)]


def test_only_whole_json_objects_count(spark):
    good = ['{"clip_number": 3.0, "clips": []}', ' {"clip_number": "3"}\n']
    bad = ['{"clip_number": 3} tail', "{'clip_number': 3}", '{"clip_number": 3}, {"a": 1}', '{"clip_number": 3', "[3]", "3", "", None]
    rows = spark.createDataFrame([(b,) for b in good + bad], "body string").select(
        "body", M.is_json_object(F.col("body")).alias("ok"), M.clip_number(F.col("body")).alias("n")).collect()
    assert [r.ok for r in rows] == [True] * len(good) + [False] * len(bad)
    assert [r.n for r in rows[:2]] == [3, 3]


def test_new_process_resumes_in_the_same_folder(tmp_path):
    command = [sys.executable, "-m", "peakreel", "highlights_backfill", "--root", data_dir("sf0.001"), "--checkpoint-dir", str(tmp_path), "--show", "0", "--master", "local[2]"]
    seen = []
    for _ in range(2):
        subprocess.run(command, check=True, capture_output=True, timeout=300, cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
        seen.append({p: p.stat().st_mtime_ns for p in tmp_path.glob("highlights_backfill-*/clips/log_date=*/*.parquet")})
    assert len(seen[0]) >= 7 and seen[0] == seen[1]
