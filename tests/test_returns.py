"""Daily closes, sector returns and post-earnings drift on small made-up rows, checked
against values worked out by hand."""

import datetime as dt

import pytest
from tickwell.operators.returns import daily_closes
from tickwell.plans import marts


def _d(s):
    return dt.date.fromisoformat(s)


def test_daily_closes_one_close_per_day_returns_and_leads(spark):
    # Made-up bars: two bars on one day (greater id wins), a NULL close, a zero close.
    rows = [
        ("a1", "AAA", "2020-01-02", 10.0),
        ("a2", "AAA", "2020-01-03", 11.0),
        ("a9", "AAA", "2020-01-03", 12.0),
        ("a3", "AAA", "2020-01-06", None),
        ("a4", "AAA", "2020-01-07", 0.0),
        ("a5", "AAA", "2020-01-08", 6.0),
        ("b1", "BBB", "2020-01-02", 5.0),
    ]
    bars = spark.createDataFrame(
        [(i, s, _d(d), c) for i, s, d, c in rows], "stock_price_id string, symbol string, date date, close_price double"
    )
    got = {(r.symbol, r.date.isoformat()): (r.close, r.ret, r.close_1, r.close_2)
           for r in daily_closes(bars, (1, 2)).collect()}
    assert got == {
        ("AAA", "2020-01-02"): (10.0, None, 12.0, 0.0),
        ("AAA", "2020-01-03"): (12.0, pytest.approx(0.2), 0.0, 6.0),
        ("AAA", "2020-01-07"): (0.0, -1.0, 6.0, None),
        ("AAA", "2020-01-08"): (6.0, None, None, None),
        ("BBB", "2020-01-02"): (5.0, None, None, None),
    }


def _companies(spark, rows):
    return spark.createDataFrame(
        rows, "company_key string, symbol string, sector string, valid_from timestamp_ntz, is_current boolean"
    )


def test_sector_returns_use_current_sector_and_equal_weights(spark):
    t = dt.datetime
    companies = _companies(spark, [
        ("k1", "AAA", "Energy", t(1900, 1, 1), False),
        ("k2", "AAA", "Tech", t(2020, 1, 5), True),
        ("k3", "BBB", "Tech", t(1900, 1, 1), True),
        ("k4", "CCC", None, t(1900, 1, 1), True),
    ])
    # Made-up bars; DDD has no company version and is left out.
    rows = [("AAA", "2020-01-02", 10.0), ("AAA", "2020-01-03", 11.0),
            ("BBB", "2020-01-02", 20.0), ("BBB", "2020-01-03", 18.0),
            ("CCC", "2020-01-02", 4.0), ("CCC", "2020-01-03", 5.0),
            ("DDD", "2020-01-02", 1.0), ("DDD", "2020-01-03", 2.0)]
    bars = spark.createDataFrame(
        [(f"{s}{d}", s, _d(d), c) for s, d, c in rows], "stock_price_id string, symbol string, date date, close_price double"
    )
    got = sorted((r.sector or "", r.date.isoformat(), r.symbols, r.mean_return, r.worst_return, r.best_return)
                 for r in marts.sector_returns(bars, companies).collect())
    assert got == [
        ("", "2020-01-03", 1, pytest.approx(0.25), pytest.approx(0.25), pytest.approx(0.25)),
        ("Tech", "2020-01-03", 2, pytest.approx(0.0), pytest.approx(-0.1), pytest.approx(0.1)),
    ]


def test_earnings_drift_by_surprise_bucket(spark):
    closes = [10.0, 11.0, 12.0, 13.0, 14.0, 15.0, 16.0]
    days = [dt.date(2020, 3, 2) + dt.timedelta(days=i) for i in range(len(closes))]
    bars = spark.createDataFrame(
        [(f"p{i}", "AAA", d, c) for i, (d, c) in enumerate(zip(days, closes))],
        "stock_price_id string, symbol string, date date, close_price double",
    )
    # Made-up reports: a beat on the first bar, a miss on the third, one with no
    # surprise on the last bar, and one on a day without a bar (no event).
    reports = spark.createDataFrame(
        [("AAA", 20200302, 3.0), ("AAA", 20200304, -1.0), ("AAA", 20200308, None), ("AAA", 20200310, 2.0)],
        "symbol string, reported_date_key int, surprise_percentage double",
    )
    got = {r.surprise_bucket: r.asDict() for r in marts.earnings_drift(reports, bars, (1, 5)).collect()}
    assert set(got) == {"beat", "miss", "unknown"}
    beat = got["beat"]
    assert (beat["events"], beat["events_1d"], beat["events_5d"]) == (1, 1, 1)
    assert beat["mean_return_1d"] == pytest.approx(0.1) and beat["mean_return_5d"] == pytest.approx(0.5)
    miss = got["miss"]
    assert (miss["events"], miss["events_1d"], miss["events_5d"]) == (1, 1, 0)
    assert miss["mean_return_1d"] == pytest.approx(1 / 12) and miss["mean_return_5d"] is None
    unknown = got["unknown"]
    assert (unknown["events"], unknown["events_1d"], unknown["mean_return_1d"]) == (1, 0, None)
