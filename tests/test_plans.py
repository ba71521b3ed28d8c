"""Physical plan checks: pushdown, no Python UDFs or cartesian products, few log scans."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from peakreel.functions.logfile import log_date
from peakreel.operators import audience as A
from peakreel.operators import histogram as H
from peakreel.plans import daily, logs, multiday, render, viewing
from peakreel.plans.common import on_demand_day
from peakreel.sources import tables
from tests.conftest import data_dir

FORBIDDEN = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def final_plan(df, capsys, mode: str = "formatted") -> str:
    df.collect()
    capsys.readouterr()
    df.explain(mode=mode)
    return capsys.readouterr().out


def log_scans(df, capsys) -> int:
    """Scans of the log in the final (adaptive) plan; reused exchanges do not scan again."""
    final = final_plan(df, capsys, "simple").split("== Initial Plan ==")[0]
    return len([line for line in final.splitlines() if "FileScan" in line and "bookmark.parquet" in line])


@pytest.mark.parametrize("n", [1, 5, 50])
def test_flagship_plan(spark, capsys, n):
    root = data_dir("sf0.01")
    rows, _ = on_demand_day(spark, root, "20230905")
    manifests = H.build_manifests(daily.day_highlights(rows, tables.vod(spark, root), n, 3), 3)
    plan = final_plan(manifests, capsys)
    assert not [f for f in FORBIDDEN if f in plan]
    assert log_scans(manifests, capsys) <= 2
    assert "StringStartsWith(log_file,20230905/)" in plan and "EqualTo(channel_type,V)" in plan
    assert "ReadSchema: struct<log_file:string,user_id:string,channel_type:string,content_id:string" in plan


@pytest.mark.parametrize("job", [logs.heaviest_users, logs.bookmark_quality_report, multiday.daily_program_ranking,
                                 multiday.peak_minute_viewers, render.highlight_render_plan])
def test_reports_have_no_python_or_cartesian(spark, capsys, scratch, job):
    kwargs = {"out_dir": scratch} if job is render.highlight_render_plan else {}
    plan = final_plan(job(spark, data_dir("sf0.001"), **kwargs), capsys)
    assert not [f for f in FORBIDDEN if f in plan]


def test_top_k_uses_partial_group_limit(spark, capsys):
    rows, _ = on_demand_day(spark, data_dir("sf0.001"), "20230905")
    plan = final_plan(H.peak_minutes(H.playback_histogram(rows), 3), capsys)
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [multiday.program_viewer_trend, logs.hourly_playback_volume, logs.unknown_titles,
                                 logs.heaviest_users, logs.bookmark_quality_report, viewing.next_titles])
def test_distinct_rows_are_held_in_many_small_tasks(spark, capsys, job):
    assert "REPARTITION_BY_NUM" in final_plan(job(spark, data_dir("sf0.001")), capsys, "simple")


@pytest.fixture
def large_catalogue(spark):
    """Plans as for a catalogue that is too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_daily_ranking_does_not_sort_viewers_to_find_their_programs(spark, capsys, large_catalogue):
    root = data_dir("sf0.001")
    rows = A.on_demand(tables.bookmarks(spark, root)).withColumn("log_date", log_date("log_file"))
    plan = final_plan(A.program_audience(rows, tables.vod(spark, root), ["log_date"]), capsys)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_span_ranking_does_not_sort_viewers_to_find_their_programs(spark, capsys, large_catalogue):
    root = data_dir("sf0.001")
    rows, _ = on_demand_day(spark, root, multiday.RANKING_SPAN)
    plan = final_plan(A.program_audience(rows, tables.vod(spark, root)), capsys)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_span_manifests_do_not_sort_viewers_to_find_their_programs(spark, capsys, large_catalogue):
    root = data_dir("sf0.001")
    rows, _ = on_demand_day(spark, root, multiday.MANIFEST_SPAN)
    plan = final_plan(H.build_manifests(daily.day_highlights(rows, tables.vod(spark, root), 5, 3), 3), capsys)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_viewers_of_one_title_meet_the_catalogue_in_many_tasks(spark):
    # Made up for this test: 2,000 viewers of one title, which is filed under two programs, and one unknown viewer.
    viewers = spark.createDataFrame([("T1", f"u{i}") for i in range(2000)] + [("T1", None)], "content_id string, viewer string")
    vod = spark.createDataFrame([("T1", "P1"), ("T1", "P1"), ("T1", None), ("T2", "P2")], "content_id string, program_id string")
    found = A.with_programs(viewers, vod).withColumn("task", F.spark_partition_id()).collect()
    assert Counter((r["content_id"], r["program_id"]) for r in found) == {("T1", "P1"): 2001, ("T1", None): 2001}
    assert max(Counter(r["task"] for r in found).values()) < len(found) / 4


def test_span_manifests_deal_the_viewers_of_one_title_to_many_tasks(spark, capsys):
    root = data_dir("sf0.001")
    rows, _ = on_demand_day(spark, root, multiday.MANIFEST_SPAN)
    plan = final_plan(H.build_manifests(daily.day_highlights(rows, tables.vod(spark, root), 5, 3), 3), capsys, "simple")
    assert len(re.findall(r"Exchange hashpartitioning\(content_id#\d+, _piece#\d+, \d+\), REPARTITION_BY_NUM", plan.split("== Initial Plan ==")[0])) == 2


def test_backfill_shuffles_viewers_only_to_the_tasks_it_asks_for(spark, capsys):
    root = data_dir("sf0.001")
    rows, day = on_demand_day(spark, root, "20230905")
    clips = multiday.backfill_clips(rows.withColumn("log_date", F.lit(day)), tables.vod(spark, root), 5, 3)
    plan = final_plan(clips, capsys, "simple").split("== Initial Plan ==")[0]
    moves = re.findall(r"Exchange hashpartitioning\(.*?viewer#\d+.*", plan)
    assert moves and all("REPARTITION_BY_NUM" in move for move in moves)


def test_backfill_day_with_odd_rows(spark):
    # Made up for this test: unknown viewers, a row without title, one without position, a repeated row, a title in no or two programs.
    log = [("T1", "u1", "00:01:05"), ("T1", "u1", "00:01:05"), ("T1", "u2", "00:02:00"), ("T2", None, "00:00:01"), ("T2", "", None),
           ("T3", "u1", "x"), (None, "u3", "00:00:01"), ("T4", "u3", "00:00:01"), ("T4", "u4", "00:00:01"), ("T4", "u5", "00:00:01")]
    rows = spark.createDataFrame(log, "content_id string, user_id string, media_time string").withColumn("log_date", F.lit("20230905"))
    vod = spark.createDataFrame([("T1", "P1"), ("T1", "P1"), ("T1", None), ("T2", "P2"), ("T3", "P1"), (None, "P3")], "content_id string, program_id string")
    clips = multiday.backfill_clips(rows, vod, 3, 3).select("log_date", "program_rank", "content_id", "clip_index", "start_sec", "log_count")
    assert sorted(map(tuple, clips.collect())) == [
        ("20230905", 1, "T1", 0, 60, 2), ("20230905", 1, "T1", 1, 120, 1), ("20230905", 3, "T2", 0, 0, 1)]
    assert multiday.backfill_clips(rows.limit(0), vod, 3, 3).count() == 0
