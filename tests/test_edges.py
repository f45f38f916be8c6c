"""Edge cases on small made-up tables: every row below is invented for the test."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tickwell.plans import marts, staging, warehouse
from tickwell.plans.warehouse import Warehouse
from tickwell.sources.tables import schema_ddl
from tickwell.streaming import price_stream
from tests.tables import ts, write_tables


def _profile(symbol, load, **kw):
    row = {"symbol": symbol, "company_name": "Made Up Co", "sector": "Tech", "industry": "Software",
           "ceo": "A. Person", "price": 10.0, "is_actively_trading": True, "load_timestamp": ts(load)}
    row.update(kw)
    return row


def _bar(symbol, day, close, load="2020-06-01 18:00:00", **kw):
    row = {"symbol": symbol, "date": ts(day + " 00:00:00"), "open_price": close, "high_price": close + 1,
           "low_price": close - 1, "close_price": close, "volume": 100, "load_timestamp": ts(load)}
    row.update(kw)
    return row


def test_snapshot_versions_only_on_change(spark, scratch):
    folder = write_tables(spark, scratch, {"company_profiles": [
        _profile("AAA", "2020-01-01 18:00:00"),
        _profile("AAA", "2020-01-02 18:00:00"),               # re-sent unchanged: no new version
        _profile("AAA", "2020-01-03 18:00:00", ceo=None),     # CEO turns NULL: new version
        _profile("AAA", "2020-01-04 18:00:00", ceo=None),     # unchanged again
        _profile("AAA", "2020-01-05 18:00:00"),               # CEO back: new version
    ]})
    snap = warehouse.company_snapshot_job(spark, folder).orderBy("valid_from").collect()
    assert [r["valid_from"] for r in snap] == [ts("2020-01-01 18:00:00"), ts("2020-01-03 18:00:00"), ts("2020-01-05 18:00:00")]
    assert [r["valid_to"] for r in snap] == [ts("2020-01-03 18:00:00"), ts("2020-01-05 18:00:00"), None]
    assert snap[1]["ceo"] == "Unknown"
    dim = warehouse.dim_company_job(spark, folder).orderBy("valid_from").collect()
    assert dim[0]["valid_from"] == dt.datetime(1900, 1, 1) and dim[-1]["valid_to"] == dt.datetime(9999, 12, 31)
    assert [r["is_current"] for r in dim] == [False, False, True]


def test_incremental_snapshot_run_equals_replay_and_rejects_old_runs(spark, scratch):
    runs = [
        _profile("AAA", "2020-01-01 18:00:00"), _profile("BBB", "2020-01-01 18:00:00"),
        _profile("AAA", "2020-01-02 18:00:00", sector="Energy"),
    ]
    folder = write_tables(spark, scratch + "/t", {"company_profiles": runs[:2]})
    history = warehouse.company_snapshot_job(spark, folder)
    batch = spark.createDataFrame([tuple(runs[2].get(c) for c, _ in _fields())], schema_ddl("company_profiles"))
    updated = warehouse.apply_snapshot_run(history, batch, ts("2020-01-02 18:00:00"))
    full = warehouse.company_snapshot(spark.createDataFrame(
        [tuple(r.get(c) for c, _ in _fields()) for r in runs], schema_ddl("company_profiles")))
    key = ["scd_id", "symbol", "sector", "valid_from", "valid_to"]
    assert sorted(map(tuple, updated.select(*key).collect())) == sorted(map(tuple, full.select(*key).collect()))
    with pytest.raises(ValueError):
        warehouse.apply_snapshot_run(updated, batch, ts("2020-01-02 18:00:00"))


def _fields():
    from tickwell.sources.tables import TABLE_FIELDS
    return TABLE_FIELDS["company_profiles"]


def test_change_day_bar_gets_new_version_report_gets_old(spark, scratch):
    folder = write_tables(spark, scratch, {
        "company_profiles": [
            _profile("AAA", "2020-01-01 10:00:00"),
            _profile("AAA", "2020-03-02 10:00:00", sector="Energy"),
        ],
        "price_bars": [_bar("AAA", "2020-03-02", 10.0)],
        "earnings_reports": [{"symbol": "AAA", "fiscal_date_ending": ts("2019-12-31 00:00:00"), "reported_date": "2020-03-02",
                              "report_type": "quarterly", "reported_eps": 1.0, "load_timestamp": ts("2020-03-03 18:00:00")}],
    })
    wh = Warehouse(spark, folder)
    versions = {r["company_key"]: r["valid_from"] for r in wh.dim_company.collect()}
    bar_key = wh.fact_stock_price.first()["company_key"]
    report_key = wh.fact_earnings.first()["company_key"]
    assert versions[bar_key] == ts("2020-03-02 10:00:00")
    assert versions[report_key] == dt.datetime(1900, 1, 1)


def test_staging_cuts_and_keys(spark, scratch):
    folder = write_tables(spark, scratch, {
        "earnings_reports": [
            {"symbol": " AAA ", "fiscal_date_ending": ts("2020-03-31 00:00:00"), "reported_date": "None",
             "report_time": "post-market", "report_type": "quarterly", "load_timestamp": ts("2020-05-01 18:00:00")},
            {"symbol": "AAA", "fiscal_date_ending": ts("2020-03-31 00:00:00"), "reported_date": "2020-04-30",
             "report_time": "pre-market", "report_type": "quarterly", "load_timestamp": ts("2020-05-01 18:00:00")},
        ],
        "balance_sheets": [{"symbol": "AAA", "fiscal_date_ending": ts("2020-03-31 00:00:00"), "report_type": "quarterly",
                            "total_assets": 2.5, "goodwill": 3.5, "inventory": float("nan"),
                            "load_timestamp": ts("2020-05-01 18:00:00")}],
    })
    e = {r["symbol"] + "|" + str(r["reported_date"]): r for r in staging.earnings_job(spark, folder).collect()}
    padded, plain = e["AAA|None"], e["AAA|2020-04-30"]
    assert padded["report_time"] == "post-marke" and padded["earnings_id"] != plain["earnings_id"]
    b = staging.balance_sheet_job(spark, folder).first()
    assert (b["total_assets"], b["goodwill"], b["inventory"]) == (2, 4, None)


def test_calendar_keys_and_out_of_range_dates(spark, scratch):
    folder = write_tables(spark, scratch, {
        "company_profiles": [_profile("AAA", "2020-01-01 10:00:00")],
        "price_bars": [_bar("AAA", "1999-12-31", 5.0), _bar("AAA", "2000-01-03", 5.0)],
    })
    facts = {r["date_key"] for r in warehouse.fact_stock_price_job(spark, folder).collect()}
    assert facts == {None, 20000103}
    outside = warehouse.fact_days_outside(spark, folder, dt.date(2000, 1, 1), dt.date(2030, 12, 31)).collect()
    assert [(r["table"], r["day"]) for r in outside] == [("price_bars", dt.date(1999, 12, 31))]


def test_earnings_impact_needs_a_bar_three_days_later(spark, scratch):
    days = ["2020-03-02", "2020-03-03", "2020-03-04", "2020-03-05", "2020-03-06", "2020-03-09"]
    folder = write_tables(spark, scratch, {
        "company_profiles": [_profile("AAA", "2020-01-01 10:00:00")],
        "price_bars": [_bar("AAA", d, 10.0 + i) for i, d in enumerate(days)],
        "earnings_reports": [
            {"symbol": "AAA", "fiscal_date_ending": ts(fd), "reported_date": rd,
             "report_type": "quarterly", "load_timestamp": ts("2020-03-10 18:00:00")}
            for fd, rd in [("2019-12-31 00:00:00", "2020-03-02"), ("2019-09-30 00:00:00", "2020-03-04"),
                           ("2019-06-30 00:00:00", None)]
        ] + [{"symbol": "AAA", "fiscal_date_ending": ts("2019-12-31 00:00:00"), "reported_date": None,
              "report_type": "annual", "load_timestamp": ts("2020-03-10 18:00:00")}],
    })
    rows = marts.earnings_impact_job(spark, folder).collect()
    assert [r["report_date"] for r in rows] == [20200302]
    assert float(rows[0]["price_impact_3_days_pct"]) == 30.0


def test_market_cap_later_load_wins(spark, scratch):
    folder = write_tables(spark, scratch, {
        "company_profiles": [_profile("AAA", "2020-01-01 10:00:00")],
        "market_caps": [
            {"symbol": "AAA", "date": dt.date(2020, 1, 2), "market_cap": 1, "load_timestamp": ts("2020-01-02 18:00:00")},
            {"symbol": "AAA", "date": dt.date(2020, 1, 2), "market_cap": 2, "load_timestamp": ts("2020-01-03 18:00:00")},
        ],
    })
    rows = warehouse.fact_market_cap_job(spark, folder).collect()
    assert [(r["market_cap"], r["date_key"]) for r in rows] == [(2, 20200102)]


def test_stream_survives_restart_and_replay(spark, scratch, sf0001):
    bars = spark.read.schema(schema_ddl("price_bars")).parquet(sf0001 + "/price_bars.parquet")
    landing, raw, ckpt = (os.path.join(scratch, p) for p in ("landing", "raw", "ckpt"))
    stamps = sorted(r[0] for r in bars.select("load_timestamp").distinct().collect())
    cuts = [stamps[len(stamps) // 3], stamps[2 * len(stamps) // 3]]
    parts = [bars.where(F.col("load_timestamp") <= cuts[0]),
             bars.where((F.col("load_timestamp") > cuts[0]) & (F.col("load_timestamp") <= cuts[1])),
             bars.where(F.col("load_timestamp") > cuts[1])]
    parts[0].coalesce(1).write.parquet(os.path.join(landing, "batch0"))
    os.rename(next(p for p in _files(os.path.join(landing, "batch0"))), os.path.join(landing, "f0.parquet"))
    price_stream.run_price_stream(spark, landing, raw, ckpt, file_glob="f*.parquet")
    for i in (1, 2):
        parts[i].coalesce(1).write.parquet(os.path.join(landing, f"batch{i}"))
        os.rename(next(p for p in _files(os.path.join(landing, f"batch{i}"))), os.path.join(landing, f"f{i}.parquet"))
    # Forget the last commit so the restart replays that micro-batch.
    price_stream.run_price_stream(spark, landing, raw, ckpt, file_glob="f*.parquet")
    commits = sorted(os.listdir(os.path.join(ckpt, "commits")), key=lambda n: (len(n), n))
    last = [c for c in commits if not c.startswith(".")][-1]
    os.remove(os.path.join(ckpt, "commits", last))
    crc = os.path.join(ckpt, "commits", f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    price_stream.run_price_stream(spark, landing, raw, ckpt, file_glob="f*.parquet")
    out = price_stream.read_raw(spark, raw)
    assert out.count() == bars.count()
    assert out.exceptAll(bars).count() == 0 and bars.exceptAll(out).count() == 0


def _files(folder):
    return [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")]
