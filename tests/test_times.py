"""Time parsing and zone-free time arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridelake.functions import paths, times

TEXTS = [
    ("2013-05-19 20:39:34", dt.datetime(2013, 5, 19, 20, 39, 34)),
    ("2013-05-19T20:39:34", dt.datetime(2013, 5, 19, 20, 39, 34)),
    ("  2013-05-19 20:39:34 ", dt.datetime(2013, 5, 19, 20, 39, 34)),
    ("2013-05-19 20:39:34.5", dt.datetime(2013, 5, 19, 20, 39, 34, 500000)),
    ("2012-02-29 01:02:03", dt.datetime(2012, 2, 29, 1, 2, 3)),
    ("2013-02-30 10:00:00", None),
    ("2011-02-30 25:61:00", None),
    ("0000-00-00 00:00:00", None),
    ("2013-05-19 24:00:00", None),
    ("2013-5-19 20:39:34", None),
    ("2013-05-19 20:39", None),
    ("12/03/2012 08:15", None),
    ("2013-05-19  20:39:34", None),
    ("", None),
    ("NULL", None),
    ("n/a " * 40, None),
    (None, None),
]


def test_parse_time_text(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TEXTS)], "i int, t string")
    got = {r.i: r.ts for r in df.select("i", times.parse_time_text("t").alias("ts")).collect()}
    for i, (text, expected) in enumerate(TEXTS):
        assert got[i] == expected, text


def test_duration_ignores_the_session_time_zone(spark):
    # 01:50 to 03:10 on the night clocks move forward in New York.
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 1, 50), dt.datetime(2024, 3, 10, 3, 10))],
                               "p timestamp_ntz, d timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        minutes = df.select(times.duration_minutes("p", "d").alias("m")).first().m
        hour = df.select(times.pickup_hour("p").alias("h")).first().h
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert minutes == 80.0
    assert hour == 1


def test_duration_before_1970_cuts_down(spark):
    df = spark.createDataFrame([(dt.datetime(1960, 1, 1, 0, 0, 0, 900000), dt.datetime(1960, 1, 1, 0, 0, 1, 100000))],
                               "p timestamp_ntz, d timestamp_ntz")
    assert df.select(times.duration_minutes("p", "d").alias("m")).first().m == 1 / 60


def test_weekday_numbering(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 10), dt.datetime(2024, 1, 13, 23))], "a timestamp_ntz, b timestamp_ntz")
    row = df.select(times.pickup_dow("a").alias("a"), times.pickup_dow("b").alias("b")).first()
    assert (row.a, row.b) == (1, 7)


def test_folder_year_and_named_month(spark):
    df = spark.createDataFrame([("lake/yellow/2019/yellow_tripdata_2019-04.parquet",), ("elsewhere/x.parquet",)], "p string")
    rows = df.select(paths.folder_year("p").alias("y"), paths.named_month("p").alias("m")).collect()
    assert (rows[0].y, rows[0].m) == (2019, 4)
    assert (rows[1].y, rows[1].m) == (None, None)


ODD_PATHS = [
    "lake/yellow/2019/yellow_tripdata_2019-04.parquet",
    "lake/green/2014/green_tripdata_2014-12.parquet",
    "lake/yellow/2013/yellow_tripdata_2013-08 (1).parquet",
    "lake/yellow/2017/backup/yellow_tripdata_2017-01.parquet",
    "lake/yellow/2020/yellow_tripdata_2020-13.parquet",
    "lake/yellow/20190/x.parquet",
    "lake/yellow/201/x.parquet",
    "lake/yellow/2019",
    "lake/yellow/2019/",
    "lake//2019/x.parquet",
    "lakes/yellow/2019/x.parquet",
    "other/yellow/2019/x.parquet",
    "lake/yellow/+201/x.parquet",
    "yellow_tripdata_2019-4.parquet",
    "lake/yellow/2019/yellow_tripdata_2019-04.parquet.part",
    "",
    None,
]


def test_path_parsing_matches_the_regular_expressions(spark):
    df = spark.createDataFrame([(p,) for p in ODD_PATHS], "p string")
    regex_year = F.regexp_extract("p", r"^lake/[^/]+/(\d{4})/", 1).try_cast("int")
    regex_named = r"_(\d{4})-(\d{2})\.parquet$"
    rows = df.select("p", paths.folder_year("p").alias("y"), regex_year.alias("ry"),
                     paths.named_year("p").alias("ny"), paths.named_month("p").alias("nm"),
                     F.regexp_extract("p", regex_named, 1).try_cast("int").alias("rny"),
                     F.regexp_extract("p", regex_named, 2).try_cast("int").alias("rnm")).collect()
    for r in rows:
        assert (r.y, r.ny, r.nm) == (r.ry, r.rny, r.rnm), r.p


def test_time_shape_matches_the_pattern(spark):
    texts = [t for t, _ in TEXTS] + ["2013-05-19 20:39:34.", "2013-05-19 20:39:34.12a", "2013-05-19 20:39:34x",
                                     "2013-05-19X20:39:34", "٢013-05-19 20:39:34", "2013-05-19 20:39:345"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", times.has_time_shape(F.trim("t")).alias("a"),
                     F.trim("t").rlike(times.TIME_TEXT_PATTERN).alias("b")).collect()
    for r in rows:
        assert bool(r.a) == bool(r.b), repr(r.t)


def test_named_month_test_matches_the_regular_expression(spark):
    stamps = [dt.datetime(2019, 4, 1, 0, 0), dt.datetime(2019, 4, 30, 23, 59, 59), dt.datetime(2019, 5, 1),
              dt.datetime(2009, 1, 15), dt.datetime(999, 4, 2), None]
    rows = [(p, t) for p in ODD_PATHS + ["lake/yellow/2019/yellow_tripdata_2019-04.parquet",
                                         "yellow_tripdata_2019-13.parquet", "x_2019-04.parquet"]
            for t in stamps]
    df = spark.createDataFrame(rows, "p string, t timestamp_ntz")
    regex_named = r"_(\d{4})-(\d{2})\.parquet$"
    ry = F.regexp_extract("p", regex_named, 1).try_cast("int")
    rm = F.regexp_extract("p", regex_named, 2).try_cast("int")
    expected = F.coalesce((F.year("t") == ry) & (F.month("t") == rm), F.lit(False))
    got = F.coalesce(paths.names_month_of("p", "t"), F.lit(False))
    out = df.select("p", "t", got.alias("got"), expected.alias("want")).collect()
    assert any(r.got for r in out)
    for r in out:
        assert r.got == r.want, (r.p, r.t)


def test_year_folder_range_matches_folder_year(spark):
    extra = ["lake/yellow/2011/a.parquet", "lake/yellow/2024/b.parquet", "lake/yellow/2010/c.parquet",
             "lake/yellow/2025/d.parquet", "lake/green/2015/e.parquet", "lake/yellow/2015", "lake/yellow/2015/",
             "lake/yellowx/2015/f.parquet", "lake/yellow/20151/g.parquet"]
    df = spark.createDataFrame([(p,) for p in ODD_PATHS + extra], "p string")
    want = F.coalesce(F.col("p").startswith("lake/yellow/") & paths.folder_year("p").between(2011, 2024),
                      F.lit(False))
    got = F.coalesce(paths.in_year_folder_range("p", "yellow", 2011, 2024), F.lit(False))
    rows = df.select("p", got.alias("got"), want.alias("want")).collect()
    assert any(r.got for r in rows)
    for r in rows:
        assert r.got == r.want, r.p
