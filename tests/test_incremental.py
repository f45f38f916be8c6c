"""Incremental jobs on small hand-made tables: time zones, late runs, part files, padded text."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tests.tables import ts, write_tables
from tickwell.functions import web
from tickwell.operators import forecast
from tickwell.plans import warehouse
from tickwell.sources.tables import schema_ddl
from tickwell.streaming import price_stream


@pytest.fixture()
def far_zone():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "Asia/Tokyo"
    time.tzset()
    yield
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_old_snapshot_run_is_rejected_after_an_unchanged_one(spark, scratch):
    profile = lambda day: {"symbol": "AAA", "company_name": "A", "load_timestamp": ts(f"2024-01-0{day}T18:00:00")}
    tables = write_tables(spark, f"{scratch}/t", {"company_profiles": [profile(1), profile(5)]})
    warehouse.company_snapshot_job(spark, tables, f"{scratch}/snapshot")
    history, last = warehouse.read_snapshot(spark, f"{scratch}/snapshot")
    assert (history.count(), last) == (1, dt.datetime(2024, 1, 5, 18))
    batch = spark.read.parquet(f"{tables}/company_profiles.parquet").limit(1)
    with pytest.raises(ValueError):
        warehouse.apply_snapshot_run(history, batch, dt.datetime(2024, 1, 3), last)
    assert warehouse.apply_snapshot_run(history, batch, dt.datetime(2024, 1, 6), last).count() == 1


@pytest.mark.parametrize("files", [1, 3])
def test_stream_loads_a_table_of_any_number_of_files(spark, scratch, sf0001, files):
    bars = spark.read.schema(schema_ddl("price_bars")).parquet(f"{sf0001}/price_bars.parquet")
    bars.repartition(files).write.parquet(f"{scratch}/price_bars.parquet")
    assert price_stream.price_stream_load_job(spark, scratch).count() == bars.count()
    assert price_stream.price_stream_load_job(spark, sf0001).count() == bars.count()


def test_short_series_scale_by_the_rows_before_their_first_sample(spark):
    rows = [(f"{s}{i}", s, dt.date(2024, 1, 1) + dt.timedelta(i), *[float(i)] * len(forecast.MODEL_FEATURES)) for s, n in (("A", 51), ("B", 52), ("C", 53)) for i in range(n)]
    names = ", ".join(f"{c} double" for c in forecast.MODEL_FEATURES)
    features = spark.createDataFrame(rows, f"stock_price_id string, symbol string, date date, {names}")
    bounds = forecast.minmax_scale(features, "train").select("symbol", "close_lo", "close_hi").distinct().collect()
    found = {r.symbol: (r.close_lo, r.close_hi) for r in bounds}
    assert found["A"] == (0.0, 49.0) and found["B"] == (0.0, 49.0) and None not in found["C"]


def test_url_parts(spark):
    urls = {"http://a.com/b/c?ref=x&y=1": ("a.com", "b/c", "x"), "a.com?ref=": ("a.com", "", None), "a.com": ("a.com", "a.com", None),
            "android-app://com.x/p": ("com.x", "/com.x/p", None), "https://a.com/": ("a.com", "", None), "": ("", "", None)}
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    got = table.select("url", web.url_host(F.col("url")), web.url_path(F.col("url")), web.url_parameter(F.col("url"), "ref")).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == urls
