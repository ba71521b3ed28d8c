"""A small hand-made day of raw CSV logs run through the whole highlight chain.

All rows are invented for the test: ties, null and empty users, off-channel
rows, minute 59, a duplicate catalogue row, a null program and an unwatched
title. The raw layout (one folder per day, positional CSV columns) is read
through the CSV readers.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from peakreel.operators import audience as A
from peakreel.operators import histogram as H
from peakreel.sources.sinks import publish_manifests, read_manifest_store
from peakreel.sources.tables import scan_bookmark_csv, scan_vod_csv

DAY1_H00 = """x,x,x,x,u1,V,x,E1,x,00:59:10
x,x,x,x,u2,V,x,E1,x,00:59:20
x,x,x,x,u1,V,x,E1,x,00:59:30
x,x,x,x,u1,V,x,E1,x,00:59:59
x,x,x,x,u1,V,x,E1,x,00:05:00
x,x,x,x,u2,V,x,E1,x,00:05:59
x,x,x,x,u2,V,x,E1,x,01:02:03
x,x,x,x,,V,x,E1,x,01:02:40
x,x,x,x,u1,V,x,E1,x,00:06:00
x,x,x,x,u1,V,x,E1,x,junk
"""
DAY1_H01 = """x,x,x,x,u3,V,x,E2,x,00:01:00
x,x,x,x,u4,V,x,E2,x,00:01:10
x,x,x,x,u5,V,x,E2,x,00:01:20
x,x,x,x,u1,V,x,E3,x,23:59:30
x,x,x,x,u2,V,x,E3,x,23:59:40
x,x,x,x,u1,V,x,E4,x,00:00:10
x,x,x,x,u2,V,x,E4,x,00:02:10
x,x,x,x,u6,V,x,E5,x,00:03:00
x,x,x,x,u7,V,x,E9,x,00:04:00
x,x,x,x,u8,L,x,E1,x,00:06:10
x,x,x,x,u9,v,x,E1,x,00:06:20
"""
DAY2_H00 = "x,x,x,x,u9,V,x,E4,x,00:30:00\n"
VOD = "x,E1,x,P1\nx,E2,x,P1\nx,E3,x,P2\nx,E4,x,P3\nx,E4,x,P3\nx,E5,x,\nx,E6,x,P4\n"
TIMELINE = [("E1", 299999, 1), ("E1", 300000, 2), ("E1", 300400, 3), ("E1", 301000, 4), ("E1", 309999, 5),
            ("E1", 310000, 6), ("E1", 360000, 7), ("E1", 3540500, 8), ("E1", 3599999, 9), ("E1", 3780000, 10)]


@pytest.fixture(scope="module")
def fixture_root(tmp_path_factory):
    root = tmp_path_factory.mktemp("logs")
    # Invented side catalogues: two live channels, one movie, two members (one with a short row).
    files = {"20170101/20170101_00_bookmark.csv": DAY1_H00, "20170101/20170101_01_bookmark.csv": DAY1_H01,
             "20170102/20170102_00_bookmark.csv": DAY2_H00, "content/vod.csv": VOD,
             "content/live.csv": "K001,News\nK002,Sports\n", "content/movie.csv": "MV000001,Film,120\n",
             "member/member.csv": "u1,2016-01-01,1990,F\nu2\n"}
    for rel, text in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write(text)
    return str(root)


@pytest.fixture(scope="module")
def day(spark, fixture_root):
    rows = A.on_demand(scan_bookmark_csv(spark, fixture_root, "20170101"))
    vod = scan_vod_csv(spark, os.path.join(fixture_root, "content/vod.csv"))
    return rows, vod


def test_scan_reads_only_the_day(spark, fixture_root):
    log = scan_bookmark_csv(spark, fixture_root, "20170101")
    assert log.count() == 21
    assert {r[0] for r in log.select("log_date").distinct().collect()} == {"20170101"}


def test_scan_of_missing_day_fails(spark, fixture_root):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        scan_bookmark_csv(spark, fixture_root, "20991231").count()


def test_program_ranking(day):
    rows, vod = day
    ranked = A.rank_programs(A.program_audience(rows, vod)).orderBy("rank").collect()
    assert [(r.rank, r.program_id, r.content_id, r.viewers) for r in ranked] == [
        (1, "P1", "E1", 5), (2, "P2", "E3", 2), (3, "P3", "E4", 2), (4, None, "E5", 1)]


def test_top_titles_and_clips(day):
    rows, vod = day
    chosen = A.chosen_titles(A.top_programs(A.program_audience(rows, vod), 3))
    clips = H.peak_minutes(H.playback_histogram(A.restrict_to_titles(rows, chosen)), 3)
    got = sorted((r.content_id, r.clip_index, r.start_time, r.end_time, r.log_count) for r in clips.collect())
    assert got == [("E1", 0, "00:59:00", "01:00:00", 4), ("E1", 1, "00:05:00", "00:06:00", 2),
                   ("E1", 2, "01:02:00", "01:03:00", 2), ("E3", 0, "23:59:00", "24:00:00", 2),
                   ("E4", 0, "00:00:00", "00:01:00", 1), ("E4", 1, "00:02:00", "00:03:00", 1)]


def test_negative_n_is_rejected(day):
    rows, vod = day
    with pytest.raises(ValueError):
        A.top_programs(A.program_audience(rows, vod), -1)


def test_manifests_round_trip(spark, day, tmp_path):
    rows, vod = day
    chosen = A.chosen_titles(A.top_programs(A.program_audience(rows, vod), 3))
    manifests = H.build_manifests(H.peak_minutes(H.playback_histogram(A.restrict_to_titles(rows, chosen)), 3), 3)
    # A title id with leading zeros must come back as text.
    manifests = manifests.unionByName(manifests.where(F.col("content_id") == "E3").withColumn(
        "content_id", F.lit("007")))
    path = str(tmp_path / "manifests")
    publish_manifests(manifests, path)
    back = {r.content_id: r for r in read_manifest_store(spark, path).collect()}
    assert set(back) == {"E1", "E3", "E4", "007"}
    assert back["E3"].clip_number == 3
    assert [(c.start_time, c.end_time) for c in back["E3"].clips] == [("23:59:00", "24:00:00")]
    assert [c.start_time for c in back["E1"].clips] == ["00:59:00", "00:05:00", "01:02:00"]
    # A rerun replaces a title's manifest and leaves the others.
    publish_manifests(manifests.where(F.col("content_id") == "E1").withColumn("clip_number", F.lit(5)), path)
    back = {r.content_id: r.clip_number for r in read_manifest_store(spark, path).collect()}
    assert back == {"E1": 5, "E3": 3, "E4": 3, "007": 3}


@pytest.fixture(scope="module")
def e1_clips(spark, day):
    rows, vod = day
    chosen = A.chosen_titles(A.top_programs(A.program_audience(rows, vod), 1))
    clips = H.peak_minutes(H.playback_histogram(A.restrict_to_titles(rows, chosen)), 3)
    timeline = spark.createDataFrame(TIMELINE, "content_id string, pos_ms bigint, row_id bigint")
    return clips, timeline


def test_flat_manifest_files(spark, tmp_path):
    from peakreel.sources.sinks import read_manifest_files
    folder = tmp_path / "json"
    folder.mkdir()
    # Invented manifests in the flat one-file-per-title layout, one pretty-printed.
    (folder / "007.json").write_text('{"clip_number": 3, "clips": [{"start_time": "00:01:00", "end_time": "00:02:00"}]}')
    (folder / "E1.json").write_text('{\n  "clip_number": 3,\n  "clips": [\n    {"start_time": "00:05:00", '
                                    '"end_time": "00:06:00"},\n    {"start_time": "00:01:00", "end_time": "00:02:00"}]\n}')
    got = {r.content_id: [c.start_time for c in r.clips] for r in read_manifest_files(spark, str(folder)).collect()}
    assert got == {"007": ["00:01:00"], "E1": ["00:05:00", "00:01:00"]}


def test_side_table_by_kind(spark):
    from peakreel.sources.tables import scan_side_table
    from tests.conftest import data_dir
    assert scan_side_table(spark, data_dir("sf0.001"), "live").columns[0] == "channel_id"
    assert scan_side_table(spark, data_dir("sf0.001"), "member").columns[0] == "user_id"


def test_daily_job_over_raw_csv_layout(spark, fixture_root, tmp_path):
    from peakreel.plans.daily import daily_highlight_manifests_from_csv
    out = str(tmp_path / "out")
    run = daily_highlight_manifests_from_csv(spark, fixture_root, os.path.join(fixture_root, "content/vod.csv"),
                                             "20170101", n=3, out_dir=out)
    got = {r.content_id: [(c.start_time, c.end_time) for c in r.clips] for r in run.collect()}
    assert got == {"E1": [("00:59:00", "01:00:00"), ("00:05:00", "00:06:00"), ("01:02:00", "01:03:00")],
                   "E3": [("23:59:00", "24:00:00")], "E4": [("00:00:00", "00:01:00"), ("00:02:00", "00:03:00")]}
    stored = {r.content_id: r.clip_number for r in read_manifest_store(spark, f"{out}/manifests").collect()}
    assert stored == {"E1": 3, "E3": 3, "E4": 3}


def test_render_plan_from_flat_manifest_files(spark, tmp_path):
    from peakreel.plans.render import render_plan_from_manifests
    folder = tmp_path / "json"
    folder.mkdir()
    # An invented manifest with two clips in rank order.
    (folder / "E1.json").write_text('{"clip_number": 3, "clips": [{"start_time": "00:59:00", "end_time": "01:00:00"},'
                                    ' {"start_time": "00:05:00", "end_time": "00:06:00"}]}')
    plan = render_plan_from_manifests(spark, str(folder), flat_files=True)
    got = sorted((r.kind, r.clip_index if r.clip_index is not None else -1, r.end_time or "", r.output_path)
                 for r in plan.collect())
    assert got == [("clip", 0, "01:00:00", "./clips/E1_clip_0.mp4"), ("clip", 1, "00:06:00", "./clips/E1_clip_1.mp4"),
                   ("preview", 0, "00:59:10", "./clips/E1_gif_0.gif"), ("preview", 1, "00:05:10", "./clips/E1_gif_1.gif"),
                   ("reel", -1, "", "./clips/E1_highlight.mp4"), ("thumbnail", 0, "", "./clips/E1_thumbnail_0.jpg"),
                   ("thumbnail", 1, "", "./clips/E1_thumbnail_1.jpg")]
    assert {r.source_path for r in plan.collect()} == {"./videos/E1.mp4"}


def test_sql_views_over_the_raw_layout(spark, fixture_root):
    from peakreel.sources.tables import register_csv_views
    register_csv_views(spark, fixture_root, "20170101")
    counts = {v: spark.table(v).count() for v in ("bookmark", "content", "movie", "vod", "member")}
    assert counts == {"bookmark": 21, "content": 2, "movie": 1, "vod": 7, "member": 2}
    ranked = spark.sql("""
        SELECT v._c3 AS program_id, count(DISTINCT b._c4) AS viewers
        FROM bookmark b JOIN (SELECT DISTINCT _c1, _c3 FROM vod) v ON b._c7 = v._c1
        WHERE b._c5 = 'V' GROUP BY v._c3""").collect()
    assert {r.program_id: r.viewers for r in ranked} == {"P1": 5, "P2": 2, "P3": 2, None: 1}
    assert spark.table("member").where("_c0 = 'u2'").first()["_c1"] is None


def test_command_line_runs_the_raw_layout(spark, fixture_root, tmp_path):
    from peakreel.__main__ import main
    out = str(tmp_path / "out")
    main(["daily_highlight_manifests_from_csv", "--root", fixture_root, "--catalog", os.path.join(fixture_root, "content/vod.csv"),
          "--day", "20170101", "--out", out, "--show", "0"])
    main(["render_plan_from_manifests", "--root", f"{out}/manifests", "--write", f"{out}/plan", "--show", "0"])
    assert spark.read.parquet(f"{out}/plan").count() > 0
