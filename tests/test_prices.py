"""Adjustments, one price level, valuation and gaps: against SQL and worked by hand."""

import datetime as dt

import pytest

from tickwell.operators import price_series
from tickwell.plans import prices, warehouse
from tests.tables import ts, write_tables


# All bars, reports and profiles below are made up for the tests.

def _bar(symbol, day, close, load, **other):
    return {"symbol": symbol, "date": ts(f"{day} 00:00:00"), "open_price": close, "high_price": close and close * 1.1,
            "low_price": close, "close_price": close, "volume": 10, "load_timestamp": ts(load), **other}


def test_split_and_dividend_bring_old_bars_to_the_last_level(spark, scratch):
    first, second, third = "2020-01-07 18:00:00", "2020-01-08 09:00:00", "2020-01-08 18:00:00"
    folder = write_tables(spark, scratch, {"price_bars": [
        _bar("AAA", "2020-01-02", 100.0, first), _bar("AAA", "2020-01-03", 100.0, first),
        _bar("AAA", "2020-01-03", 100.0, first),                    # copy: counts once
        _bar("AAA", "2020-01-06", 110.0, first), _bar("AAA", "2020-01-07", 120.0, first),
        # Four shared bars, a half each but one: the median of the middle two is a half.
        _bar("AAA", "2020-01-03", 50.0, second), _bar("AAA", "2020-01-06", 55.0, second),
        _bar("AAA", "2020-01-07", 66.0, second), _bar("AAA ", "2020-01-07", 1.0, second),
        _bar("AAA", "2020-01-02", float("nan"), second),
        # A second load on that day: a dividend of 2 %, over an even number of bars.
        _bar("AAA", "2020-01-06", 53.9, third), _bar("AAA", "2020-01-07", 64.02, third),
        # One re-sent bar is an event but no adjustment.
        _bar("BBB", "2020-01-02", 10.0, first), _bar("BBB", "2020-01-02", 5.0, second),
        _bar("BBB", "2020-01-03", 8.0, first),
    ]})
    events = prices.split_events_job(spark, folder).orderBy("symbol", "load_timestamp").collect()
    assert [(e.symbol, str(e.load_timestamp), str(e.previous_load), e.shared_bars, e.kind) for e in events] == [
        ("AAA", second, first, 3, "split"), ("AAA", third, second, 2, "dividend"), ("BBB", second, first, 1, "split")]
    assert {str(e.event_date) for e in events} == {"2020-01-08"}
    assert [e.factor for e in events] == pytest.approx([0.5, (53.9 / 55 + 64.02 / 66) / 2, 0.5])
    dividend = events[1].factor

    got = {(r.symbol, str(r.date), r.close_price is None): r for r in prices.adjusted_price_history_job(spark, folder).collect()}
    assert got["AAA", "2020-01-03", False].close_price == pytest.approx(50 * dividend)
    assert got["AAA", "2020-01-06", False].close_price == pytest.approx(53.9)
    assert got["AAA", "2020-01-02", True].adjustment_factor == pytest.approx(dividend)
    assert [got["BBB", d, False].close_price for d in ("2020-01-02", "2020-01-03")] == [5.0, 8.0]


def _report(fiscal, reported, eps, load="2020-12-01 18:00:00", symbol="AAA", **other):
    return {"symbol": symbol, "fiscal_date_ending": ts(f"{fiscal} 00:00:00"), "reported_date": reported,
            "reported_eps": eps, "report_type": "quarterly", "load_timestamp": ts(load), **other}


def test_valuation_knows_only_what_was_reported_by_the_day(spark, scratch):
    folder = write_tables(spark, scratch, {
        "price_bars": [_bar("AAA", d, 60.0, "2021-01-01 18:00:00") for d in
                       ("2019-04-01", "2020-01-31", "2020-02-01", "2020-05-02", "2020-08-02", "2020-11-02")],
        "earnings_reports": [
            _report("2019-03-31", "2019-05-01", 1.0), _report("2019-06-30", "2019-08-01", 1.0),
            _report("2019-09-30", "2019-11-01", 1.0), _report("2019-12-31", "2020-02-01", 3.0),
            _report("2020-03-31", "2020-05-01", None),
            # The same quarter under a padded symbol, reported and loaded later.
            _report("2020-03-31", "2020-08-01", 5.0, "2020-12-02 18:00:00", symbol="AAA "),
            _report("2020-06-30", "2020-11-01", -20.0),
            _report("2020-09-30", "None", 9.0), _report("2019-12-31", "2020-02-01", 50.0, report_type="annual"),
        ],
    })
    got = prices.trailing_valuation_job(spark, folder).orderBy("date").collect()
    assert [(str(r.latest_fiscal_date), r.trailing_eps, r.pe_ratio) for r in got] == [
        ("None", None, None),                 # nothing known
        ("2019-09-30", None, None),           # three quarters
        ("2019-12-31", 6.0, 10.0),            # known from the report day on
        ("2020-03-31", None, None),           # one of the four is missing
        ("2020-03-31", 10.0, 6.0),            # the later loaded report of that quarter
        ("2020-06-30", -11.0, None),          # a loss has no ratio
    ]


def test_two_spellings_of_a_symbol_share_one_line_of_versions(spark, scratch):
    def profile(symbol, load, sector):
        return {"symbol": symbol, "company_name": "Made Up Co", "sector": sector, "load_timestamp": ts(load)}

    folder = write_tables(spark, scratch, {
        "company_profiles": [
            profile("AAA", "2020-01-01 18:00:00", "Tech"), profile("AAA ", "2020-01-01 18:00:00", "Tech"),
            profile("AAA ", "2020-03-01 18:00:00", "Energy"), profile("AAA", "2020-05-01 18:00:00", "Retail"),
        ],
        "price_bars": [_bar("AAA", d, 1.0, "2020-06-01 18:00:00") for d in ("2019-06-03", "2020-02-03", "2020-04-01", "2020-05-04")],
    })
    versions = warehouse.dim_company_job(spark, folder).orderBy("valid_from", "valid_to").collect()
    assert versions[0].valid_from == dt.datetime(1900, 1, 1) and versions[-1].valid_to == dt.datetime(9999, 12, 31)
    assert all(a.valid_to == b.valid_from for a, b in zip(versions, versions[1:]))
    assert [v.is_current for v in versions] == [False, False, False, True]
    facts = warehouse.fact_stock_price_job(spark, folder).collect()
    assert len(facts) == 4
    sector = {v.company_key: v.sector for v in versions}
    assert [sector[f.company_key] for f in sorted(facts, key=lambda f: f.date_key)] == ["Tech", "Tech", "Energy", "Retail"]


def test_index_weighs_returns_by_the_cap_before_the_day(spark, scratch):
    load = "2020-02-01 18:00:00"
    closes = {"AAA": (10.0, 11.0, 11.0), "BBB": (10.0, 9.0, 18.0), "CCC": (1.0, 5.0, 5.0)}
    days = ("2020-01-02", "2020-01-03", "2020-01-06")
    caps = [("AAA", "2020-01-02", 300), ("BBB", "2020-01-01", 100), ("BBB", "2020-01-03", 300), ("CCC", "2020-01-06", 900)]
    folder = write_tables(spark, scratch, {
        "price_bars": [_bar(s, d, c, load) for s, prices_ in closes.items() for d, c in zip(days, prices_)],
        "market_caps": [{"symbol": s, "date": dt.date.fromisoformat(d), "market_cap": c, "load_timestamp": ts(load)} for s, d, c in caps],
    })
    got = [tuple(r)[1:] for r in prices.market_index_job(spark, folder).orderBy("date").collect()]
    # 300 at +10 % and 100 at -10 %, then 300 at 0 % and 300 at +100 %.
    assert got == [pytest.approx((5.0, 105.0, 2, 400.0)), pytest.approx((50.0, 157.5, 2, 600.0))]


def test_trades_buy_once_and_sell_at_the_next_downward_signal(spark):
    flags = "du-uu-d-"          # down, up and rows without signal
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(len(flags))]
    signals = spark.createDataFrame([(f"p{i}", "AAA", d, f == "u", f == "d") for i, (d, f) in enumerate(zip(days, flags))],
                                    "stock_price_id string, symbol string, date date, macd_cross_up boolean, macd_cross_down boolean")
    adjusted = spark.createDataFrame([(f"p{i}", 10.0 + i) for i in range(len(flags))], "stock_price_id string, close_price double")
    (trade,) = price_series.signal_trades(signals, adjusted).collect()
    assert tuple(trade) == ("p1", "AAA", days[1], 11.0, days[6], 16.0, 5, pytest.approx((16 / 11 - 1) * 100))
    (open_,) = price_series.signal_trades(signals.where("stock_price_id < 'p6'"), adjusted).collect()
    assert tuple(open_)[4:] == (None, None, None, None)
