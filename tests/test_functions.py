"""Column functions: media-time parsing, time text, path splitting, manifest bodies, day patterns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from peakreel.functions import manifest as M
from peakreel.functions.logfile import day_pattern_to_like, file_hour_start, log_hour
from peakreel.functions.mediatime import bucket_start, hms, position_seconds, preview_end
from peakreel.operators.audience import filter_content


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,pos", [
    ("01:02:03", 3723), ("1:2:3", 3723), ("01:02:03.5", 3723), ("2017-01-01 01:02:03", 3723),
    ("2017-01-01T01:02:03", 3723), ("01:02", 3720), ("24:00:00", 86400), (" 00:59:59 ", 3599),
    ("999:59:59", 3599999), ("00:60:00", None), ("1234", None), ("2017-01-01", None), ("junk", None),
    ("", None), (None, None), ("00:00:-5", None), ("12:3a:00", None), (":01:02", None), ("NaN", None),
    ("-1", None), ("1000:00:00", None),
])
def test_position_seconds(spark, text, pos):
    assert one(spark, position_seconds, text) == pos


def test_bucket_and_text(spark):
    df = spark.createDataFrame([(3723,), (3599,), (86395,), (None,)], "s bigint")
    rows = df.select(hms(bucket_start("s")).alias("b"), preview_end("s").alias("p")).collect()
    assert [(r.b, r.p) for r in rows] == [("01:02:00", "01:02:13"), ("00:59:00", "01:00:09"),
                                         ("23:59:00", "24:00:05"), (None, None)]


@pytest.mark.parametrize("start,end", [("00:05:00", "00:05:10"), ("00:59:55", "01:00:05"), ("23:59:55", "24:00:05")])
def test_preview_end_carries_and_never_wraps(spark, start, end):
    assert one(spark, lambda c: preview_end(position_seconds(c)), start) == end


def test_filter_content_exact_and_pattern(spark):
    df = spark.createDataFrame([("C_1",), ("CX1",), (None,), ("c_1",)], "content_id string")
    assert sorted(r[0] for r in filter_content(df, "C_1").collect()) == ["C_1"]
    assert sorted(r[0] for r in filter_content(df, "C_1", pattern=True).collect()) == ["CX1", "C_1"]


@pytest.mark.parametrize("body,is_obj,n_clips", [
    ("{}", True, None), ('{"clips":[]}', True, 0), ('{"clips":null}', True, None), ('[1,2]', False, None),
    ('{"clip_number": 3', False, None), ("", False, None), (None, False, None), ('"x"', False, None),
    ('{\n "clip_number": 2,\n "clips": [{"start_time": "00:00:00", "end_time": "00:01:00"}], "note": "n"}', True, 1),
])
def test_manifest_body_checks(spark, body, is_obj, n_clips):
    df = spark.createDataFrame([(body,)], "b string")
    row = df.select(M.is_json_object(F.col("b")).alias("o"), M.clips_length(F.col("b")).alias("n")).first()
    assert (row.o, row.n) == (is_obj, n_clips)


@pytest.mark.parametrize("body,number", [('{"clip_number": 3}', 3), ('{"clip_number": "3"}', 3),
                                         ('{"clip_number": "x"}', None), ("{}", None)])
def test_clip_number(spark, body, number):
    assert one(spark, M.clip_number, body) == number


def test_content_id_from_path_keeps_leading_zeros(spark):
    assert one(spark, M.content_id_from_path, "json/007.json") == "007"
    assert one(spark, M.content_id_from_path, "007.json") == "007"


def test_log_file_hour_and_start(spark):
    row = spark.createDataFrame([("20230904/20230904_07_bookmark.csv",)], "f string").select(
        log_hour(F.col("f")).alias("h"), F.unix_timestamp(file_hour_start(F.col("f"))).alias("t")).first()
    assert row.h == 7 and row.t == 1693810800


def test_day_pattern_to_like():
    assert day_pattern_to_like("2023090?") == "2023090_"
    assert day_pattern_to_like("2023*") == "2023%"
    assert day_pattern_to_like("a_b%") == "a\\_b\\%"


def test_scan_bookmarks_day_and_pattern(spark):
    from peakreel.sources.tables import scan_bookmarks
    from tests.conftest import data_dir
    root = data_dir("sf0.001")
    one = scan_bookmarks(spark, root, "20230905")
    assert {r[0] for r in one.select("log_date").distinct().collect()} == {"20230905"}
    span = scan_bookmarks(spark, root, "2023090?")
    assert {r[0] for r in span.select("log_date").distinct().collect()} == {f"2023090{d}" for d in range(4, 10)}
    assert scan_bookmarks(spark, root, "*").count() == spark.read.parquet(f"{root}/bookmark.parquet").count()
    with pytest.raises(FileNotFoundError):
        scan_bookmarks(spark, root, "20991231")
    with pytest.raises(FileNotFoundError):
        scan_bookmarks(spark, root, "1999*")


def test_pattern_prefix_reaches_the_scan(spark, capsys):
    from peakreel.functions.logfile import folder_matches
    from tests.conftest import data_dir
    df = spark.read.parquet(f"{data_dir('sf0.001')}/bookmark.parquet").where(folder_matches("2023090?"))
    df.explain()
    assert "StringStartsWith(log_file,2023090)" in capsys.readouterr().out
