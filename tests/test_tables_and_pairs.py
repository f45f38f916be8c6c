"""Downloads with two header rows, table reloads, unions by name, top values and correlations
of pairs, on made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tests.tables import ts, write_tables
from tickwell.operators import reshape
from tickwell.plans import sql_text, utilities
from tickwell.sources import catalog, downloads
from tickwell.sources.tables import read_table

FIELDS = "Date,Close,High,Low,Open,Volume"
TWO_ROWS = f"{FIELDS}\n,AAA ,AAA ,AAA ,AAA ,AAA \n2020-01-02,1.5,2,1,1.25,100\n2020-01-03 05:00:00,,NaN,1,1,\n"
EXPECTED = [("2020-01-02 00:00:00", 1.25, 2.0, 1.0, 1.5, 100, "AAA "), ("2020-01-03 05:00:00", 1.0, None, 1.0, None, None, "AAA ")]


def _bars(spark, *bodies):
    frame = spark.createDataFrame([("AAA ", b) for b in bodies], "symbol string, body string")
    return sorted((str(r.date), *r[1:]) for r in downloads.price_bars(frame).collect())


def test_downloads_in_any_column_order_and_with_one_header_row(spark):
    assert _bars(spark, TWO_ROWS) == EXPECTED
    lines = [line.split(",") for line in TWO_ROWS.strip("\n").split("\n")]
    for line in lines:
        line.append("Adj Close" if line[0] == "Date" else line[1])      # a further field
    turned = "\r\n".join(",".join(line[i] for i in (4, 6, 2, 0, 5, 1, 3)) for line in lines)
    assert _bars(spark, turned) == EXPECTED
    assert _bars(spark, "\n".join(line for i, line in enumerate(TWO_ROWS.split("\n")) if i != 1)) == EXPECTED
    assert _bars(spark, "", FIELDS, FIELDS + "\n,AAA ,AAA ,AAA ,AAA ,AAA ", None) == []


def test_download_of_two_tickers_gives_a_row_for_each(spark):
    got = _bars(spark, "Date,Close,Close,Volume\n,BBB,CCC,CCC\n2020-01-02,1,2,3")
    assert got == [("2020-01-02 00:00:00", None, None, None, 1.0, None, "BBB"), ("2020-01-02 00:00:00", None, None, None, 2.0, 3, "CCC")]


def test_downloads_are_read_from_files(spark, scratch):
    with open(f"{scratch}/AAA .csv", "w", encoding="utf-8") as file:
        file.write(TWO_ROWS)
    got = downloads.read_downloads(spark, scratch).collect()
    assert [tuple(r) for r in got] == [("AAA ", TWO_ROWS)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reload_gives_the_source_as_it_is(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(catalog.table_reload_job(spark, tables), "select * from market_caps", tables)


def test_own_table_is_emptied_reloaded_and_dropped(spark, sf0001):
    source = read_table(spark, sf0001, "market_caps")
    table = catalog.OwnTable(spark, "own_table_test", source)
    with pytest.raises(ValueError):
        catalog.OwnTable(spark, "own_table_test", source)
    assert table.reload(source).count() == table.reload(source).count() == source.count()
    assert table.reload(source.limit(3)).count() == 3
    table.empty()
    assert table.rows.isEmpty() and table.rows.dtypes == source.dtypes
    table.drop()
    table.drop()
    assert not spark.catalog.tableExists("own_table_test")


def test_union_of_tables_by_name_pattern(spark, sf0001, scratch):
    assert_same_rows(utilities.report_union_job(spark, sf0001), sql_text(utilities.__file__, "report_union"), sf0001)
    folder = write_tables(spark, scratch, {"cash_flows": [{"symbol": "AAA", "load_timestamp": ts("2020-01-01 00:00:00")}]})
    rows = utilities.report_union_job(spark, folder, ["cash_*", "tick?rs"])
    assert [(r.table_name, r.symbol, r.company) for r in rows.collect()] == [("cash_flows", "AAA", None)]


def test_top_values_number_all_or_the_first(spark):
    counts = {"b": 3, "a": 3, "c": 5, "e": 1, "d": 1}
    frame = spark.createDataFrame([(v,) for v, n in counts.items() for _ in range(n)] + [(None,)], "v string").repartition(3)
    ranked = [("c", 5, 1), ("a", 3, 2), ("b", 3, 3), ("d", 1, 4), ("e", 1, 5)]
    assert sorted(map(tuple, reshape.top_values(frame, "v").collect()), key=lambda r: r[2]) == ranked
    assert sorted(map(tuple, reshape.top_values(frame, "v", limit=3).collect()), key=lambda r: r[2]) == ranked[:3]
    many = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("x"))
    assert reshape.numbered(many, [F.col("x")], "n").where("n <> x + 1").isEmpty()
