"""In-place merges: manifest upserts, keyed upserts and the resumable backfill."""

from __future__ import annotations

import datetime as dt

from peakreel.plans import multiday
from peakreel.sources.sinks import upsert_partitions
from tests.compare import assert_same
from tests.conftest import data_dir, duck_views

T0 = dt.datetime(2023, 9, 11, 0, 0)
# Invented manifest files: rewrites, a tie on written_at, broken bodies.
FILES = [
    ("json/A.json", T0, '{"clip_number": 3, "clips": [{"start_time": "00:01:00", "end_time": "00:02:00"}]}'),
    ("json/A.json", T0 + dt.timedelta(days=2), '{"clip_number": 3'),
    ("json/B.json", T0, '{"clips": []}'),
    ("json/B.json", T0, '{"clips": [{"start_time": "00:03:00", "end_time": "00:04:00"}]}'),
    ("json/007.json", T0 + dt.timedelta(days=1), '{"clip_number": "3", "clips": [{}]}'),
]


def test_upsert_partitions_replaces_by_null_safe_key(spark, tmp_path):
    table = str(tmp_path / "t")
    schema = "day string, key string, n bigint"
    upsert_partitions(spark, spark.createDataFrame([("d1", None, 1), ("d1", "a", 1), ("d2", "a", 5)], schema),
                      table, ["day", "key"], ["day"])
    upsert_partitions(spark, spark.createDataFrame([("d1", None, 2), ("d1", "b", 1)], schema), table,
                      ["day", "key"], ["day"])
    upsert_partitions(spark, spark.createDataFrame([("d1", None, 2), ("d1", "b", 1)], schema), table,
                      ["day", "key"], ["day"])
    got = sorted(spark.read.parquet(table).select("day", "key", "n").collect(), key=lambda r: (r.day, r.key or ""))
    assert [tuple(r) for r in got] == [("d1", None, 2), ("d1", "a", 1), ("d1", "b", 1), ("d2", "a", 5)]


def test_backfill_resumes_with_missing_days_only(spark, tmp_path):
    root = data_dir("sf0.001")
    out = str(tmp_path / "bf")
    first = multiday.highlights_backfill(spark, root, out_dir=out)
    days = sorted(r[0] for r in first.select("log_date").distinct().collect())
    # Drop the last two days' output, as if the run had stopped; the rerun fills only those.
    import shutil
    for d in days[-2:]:
        shutil.rmtree(f"{out}/clips/log_date={d}")
    again = multiday.highlights_backfill(spark, root, out_dir=out)
    assert_same(again, duck_views(root), multiday.HIGHLIGHTS_BACKFILL_SQL)
