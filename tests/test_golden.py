"""Small golden cases for the general-purpose operators; all rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from tickwell.functions import web
from tickwell.functions.keys import surrogate_key
from tickwell.operators import checks, reshape
from tickwell.operators.dedup import deduplicate


def test_surrogate_key_golden_hash(spark):
    df = spark.createDataFrame([("a", "b", "c"), ("a", None, "c")], "x string, y string, z string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y", "z")).collect()]
    assert keys[0] == "7b193b3d33184464106f41ddf733783b"
    assert keys[1] != keys[0]


def test_union_relations_pads_and_casts(spark):
    a = spark.createDataFrame([(1, "drew", 2)], "id int, name string, favorite_number int")
    b = spark.createDataFrame([(2, "green", "7")], "id int, favorite_color string, favorite_number string")
    out = reshape.union_relations({"a": a, "b": b}).orderBy("id").collect()
    assert [tuple(r) for r in out] == [("a", 1, "drew", 2, None), ("b", 2, None, 7, "green")]


def test_deduplicate_keeps_highest_version(spark):
    df = spark.createDataFrame([(1, "click", 1), (1, "click", 2), (2, "view", 1)], "user_id int, event string, version int")
    out = sorted(tuple(r) for r in deduplicate(df, ["user_id"], "version").collect())
    assert out == [(1, "click", 2), (2, "view", 1)]


def test_pivot_values_zero_fill_and_apostrophe(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "blue"), ("M", "red"), ("M", "it's")], "size string, color string")
    out = {r["size"]: r for r in reshape.pivot_values(df, ["size"], "color", ["red", "blue", "it's"]).collect()}
    assert (out["S"]["red"], out["S"]["blue"], out["S"]["it_s"]) == (1, 1, 0)
    assert (out["M"]["red"], out["M"]["blue"], out["M"]["it_s"]) == (1, 0, 1)


def test_unpivot_keeps_nulls_and_booleans(spark):
    df = spark.createDataFrame([(1, True, None)], "customer_id int, is_updated boolean, segment string")
    out = sorted(tuple(r) for r in reshape.unpivot_columns(df, ["customer_id"], ["is_updated", "segment"]).collect())
    assert out == [(1, "is_updated", "true"), (1, "segment", None)]


def test_date_spine_excludes_end(spark):
    bounds = spark.createDataFrame([(dt.date(2023, 1, 1), dt.date(2023, 1, 10))], "lo date, hi date")
    days = reshape.date_spine(bounds, "lo", "hi").collect()
    assert len(days) == 9 and days[-1][0] == dt.date(2023, 1, 9)
    months = reshape.date_spine(spark.createDataFrame([(dt.date(2023, 1, 1), dt.date(2023, 4, 1))], "lo date, hi date"),
                                "lo", "hi", datepart="month").collect()
    assert [r[0] for r in months] == [dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2023, 3, 1)]


def test_generate_series_and_select_except(spark):
    assert [r[0] for r in reshape.generate_series(spark, 3).collect()] == [1, 2, 3]
    df = spark.createDataFrame([(1, 2, 3)], "A int, b int, c int")
    assert reshape.select_except(df, ["a"], prefix="p_").columns == ["p_b", "p_c"]


def test_safe_divide_and_bucket_edges(spark):
    df = spark.createDataFrame([(6.0, 3.0), (1.0, 0.0), (1.0, None), (None, 2.0)], "n double, d double")
    assert [r[0] for r in df.select(reshape.safe_divide(F.col("n"), F.col("d"))).collect()] == [2.0, None, None, None]
    xs = spark.createDataFrame([(-1.0,), (0.0,), (9.99,), (10.0,), (None,)], "x double")
    assert [r[0] for r in xs.select(reshape.bucket(F.col("x"), 0.0, 10.0, 5)).collect()] == [0, 1, 5, 6, None]


def test_url_parts(spark):
    # Made-up URLs.
    urls = ["https://example.com/a/b?ref=x&y=1", "example.com", "android-app://com.example.app/path", "example.com?ref="]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    out = df.select(web.url_host(F.col("url")), web.url_path(F.col("url")), web.url_parameter(F.col("url"), "ref")).collect()
    assert out[0][0] == "example.com" and out[0][1] == "a/b" and out[0][2] == "x"
    assert out[1][1] == "example.com" and out[3][1] == "" and out[3][2] is None


def test_not_null_proportion_bounds_inclusive(spark):
    rows = [("g", 1.0 if i < 99 else None) for i in range(100)] + [("h", None), ("h", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = {r["g"]: r["proportion"] for r in checks.not_null_proportion(df, "v", 0.99, 1.0, ["g"]).collect()}
    assert out == {"h": 0.5}


def test_sequential_values_reports_gaps(spark):
    days = [dt.date(2020, 1, d) for d in (1, 2, 3, 5, 6, 9)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    out = [(r["day"], r["previous"]) for r in checks.sequential_values(df, F.col("d")).orderBy("day").collect()]
    assert out == [(dt.date(2020, 1, 5), dt.date(2020, 1, 3)), (dt.date(2020, 1, 9), dt.date(2020, 1, 6))]


def test_normalize_headers(spark):
    assert reshape.normalize_headers(spark.createDataFrame([(1,)], "`Adj Close-X` int")).columns == ["adj_close_x"]
