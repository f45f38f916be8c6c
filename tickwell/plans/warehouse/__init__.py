"""Star schema: calendar dimensions, the company history and dimension, and facts.

Facts take their calendar key from the date itself (``date_key``), equal to a left
join on the fixed calendar without any join, and take the company version valid at
their time with the bucketed point-in-time join.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwell.functions.calendar import CALENDAR_END, CALENDAR_START, date_key, key_to_date, timestamp_literal
from tickwell.operators.dedup import latest_per_key
from tickwell.operators.history import apply_run, replay_history
from tickwell.operators.pit_join import point_in_time_join
from tickwell.plans import staging
from tickwell.sources.fields import BALANCE_SHEET_MEASURES, CASH_FLOW_MEASURES, INCOME_STATEMENT_MEASURES
from tickwell.session import fresh_path, scratch_root
from tickwell.sources.tables import read_table

log = logging.getLogger(__name__)

OPEN_END = dt.datetime(9999, 12, 31)
BACKDATED_START = dt.datetime(1900, 1, 1)


# --- calendars -------------------------------------------------------------------------

def _days(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    n = (end - start).days + 1
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))


def calendar_dimension(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day in ``[start, end]``: key, parts, ISO weekday and week, names, flags."""
    d = F.col("d")
    return _days(spark, start, end).select(
        date_key(d, start, end).alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day_of_month"),
        F.month(d).alias("month_number"),
        F.quarter(d).alias("quarter_number"),
        F.year(d).alias("year_number"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.weekofyear(d).alias("week_of_year"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        (d == F.last_day(d)).alias("is_month_end"),
    )


LEGACY_START = dt.date(2010, 1, 1)
LEGACY_END = dt.date(2035, 12, 31)


def legacy_calendar(spark: SparkSession, start: dt.date = LEGACY_START, end: dt.date = LEGACY_END) -> DataFrame:
    """Older calendar layout: Monday as 0, day of year, month-start flag, names padded to 9."""
    d = F.col("d")
    return _days(spark, start, end).select(
        date_key(d, start, end).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekday(d).alias("day_of_week"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        (F.dayofmonth(d) == 1).alias("is_month_start"),
        (d == F.last_day(d)).alias("is_month_end"),
    )


def fact_days_outside(spark: SparkSession, tables_dir: str, start: dt.date, end: dt.date) -> DataFrame:
    """Fact dates (calendar day of price dates and fiscal dates) outside ``[start, end]``,
    with the table and the number of rows: the rows a calendar of that span cannot key."""
    sources = [("price_bars", "date")] + [
        (t, "fiscal_date_ending")
        for t in ("earnings_reports", "balance_sheets", "cash_flows", "income_statements")
    ]
    parts = []
    for table, col in sources:
        day = F.to_date(F.col(col))
        parts.append(
            read_table(spark, tables_dir, table)
            .select(day.alias("day"))
            .where(~F.col("day").between(F.lit(start), F.lit(end)))
            .groupBy("day").count()
            .select(F.lit(table).alias("table"), "day", F.col("count").alias("n_rows"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _report_outside(spark: SparkSession, tables_dir: str, start: dt.date, end: dt.date) -> None:
    summary = (
        fact_days_outside(spark, tables_dir, start, end)
        .groupBy("table")
        .agg(F.sum("n_rows").alias("n"), F.min("day").alias("first"), F.max("day").alias("last"))
        .collect()
    )
    for row in summary:
        log.warning(
            "%s: %d rows dated outside the calendar %s..%s (%s to %s); their date key is NULL",
            row["table"], row["n"], start, end, row["first"], row["last"],
        )


def dim_date_job(spark: SparkSession, tables_dir: str, report_outside: bool = True) -> DataFrame:
    """Calendar dimension 2000-2030; logs fact dates it cannot key."""
    if report_outside:
        _report_outside(spark, tables_dir, CALENDAR_START, CALENDAR_END)
    return calendar_dimension(spark)


def dim_time_job(spark: SparkSession, tables_dir: str, report_outside: bool = True) -> DataFrame:
    """Legacy calendar 2010-2035; logs fact dates it cannot key."""
    if report_outside:
        _report_outside(spark, tables_dir, LEGACY_START, LEGACY_END)
    return legacy_calendar(spark)


# --- company history -------------------------------------------------------------------

def company_snapshot(company_profiles: DataFrame) -> DataFrame:
    """Type-2 history of staged profiles, one snapshot run per distinct load_timestamp."""
    staged = staging.stage_company(latest_per_key(company_profiles, ["symbol", "load_timestamp"]))
    checked = [c for c in staged.columns if c not in ("company_info_id", "source_load_timestamp")]
    versions = replay_history(
        staged, key="company_info_id", run_col="source_load_timestamp", check_cols=checked
    )
    return versions.select("scd_id", *staged.columns, "valid_from", "valid_to")


def apply_snapshot_run(
    history: DataFrame, profiles_batch: DataFrame, run_ts: dt.datetime, last: dt.datetime | None = None
) -> DataFrame:
    """Apply one profile load (all rows stamped ``run_ts``) to a stored snapshot.

    Raises ``ValueError`` when ``run_ts`` is not later than ``last``, the last applied run.
    A run that changed nothing leaves no version, so callers keep ``last`` beside the
    snapshot (see :func:`write_snapshot`); without it the newest version stands in.
    """
    last = last or history.agg(F.max("valid_from")).first()[0]
    if last is not None and run_ts <= last:
        raise ValueError(f"snapshot run {run_ts} is not later than the last applied run {last}")
    staged = staging.stage_company(latest_per_key(profiles_batch, ["symbol"]))
    checked = [c for c in staged.columns if c not in ("company_info_id", "source_load_timestamp")]
    return apply_run(history, staged, "company_info_id", run_ts, checked)


def dim_company(snapshot: DataFrame) -> DataFrame:
    """Versions whose validity tiles 1900 to 9999-12-31 for every symbol.

    A symbol stored in several spellings has the versions of all of them in one line, so
    each moment has one version.  Two spellings that changed in the same run leave an
    empty interval.
    """
    line = Window.partitionBy("symbol").orderBy("valid_from", "company_info_id")
    following = F.lead("valid_from").over(line)
    profile_cols = [c for c in snapshot.columns if c not in ("scd_id", "company_info_id", "valid_from", "valid_to")]
    return snapshot.select(
        F.col("scd_id").alias("company_key"),
        F.col("company_info_id").alias("company_id"),
        *profile_cols,
        F.when(F.row_number().over(line) == 1, timestamp_literal(BACKDATED_START))
        .otherwise(F.col("valid_from")).alias("valid_from"),
        F.coalesce(following, timestamp_literal(OPEN_END)).alias("valid_to"),
        following.isNull().alias("is_current"),
    )


# --- facts -----------------------------------------------------------------------------

def fact_stock_price(stg_prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Each staged bar with the version valid on its trade day (bounds cut to days)."""
    joined = point_in_time_join(
        stg_prices, companies, "symbol", F.col("date"), ["company_key"], by_day=True, buckets=False
    )
    return joined.select(
        "stock_price_id", "company_key", "symbol", date_key("date").alias("date_key"),
        "open_price", "high_price", "low_price", "close_price", "volume", "source_load_timestamp",
    )


def fact_earnings(stg: DataFrame, companies: DataFrame) -> DataFrame:
    """Earnings keyed to the version valid at the report date (midnight, full timestamps)."""
    joined = point_in_time_join(stg, companies, "symbol", F.col("reported_date"), ["company_key"])
    return joined.select(
        "earnings_id", "company_key", "symbol", "report_type",
        date_key("fiscal_date_ending").alias("fiscal_date_key"),
        date_key("reported_date").alias("reported_date_key"),
        "reported_eps", "estimated_eps", "surprise", "surprise_percentage", "report_time",
        "source_load_timestamp",
    )


def fact_statement(stg: DataFrame, companies: DataFrame, id_col: str, measures: list[str]) -> DataFrame:
    """A statement keyed to the version valid at its fiscal date (midnight, full timestamps)."""
    joined = point_in_time_join(stg, companies, "symbol", F.col("fiscal_date_ending"), ["company_key"])
    return joined.select(
        id_col, "company_key", "symbol", "report_type",
        date_key("fiscal_date_ending").alias("fiscal_date_key"),
        "reported_currency", *measures, "source_load_timestamp",
    )


def fact_market_cap(market_caps: DataFrame, companies: DataFrame) -> DataFrame:
    """Latest cap per raw (symbol, date), keyed to the version valid that day."""
    latest = latest_per_key(market_caps, ["symbol", "date"]).select(
        F.trim("symbol").alias("symbol"), "date", "market_cap",
        F.col("load_timestamp").alias("source_load_timestamp"),
    )
    joined = point_in_time_join(latest, companies, "symbol", F.col("date"), ["company_key"], by_day=True)
    return joined.select(
        "symbol", "date", date_key("date").alias("date_key"), "company_key", "market_cap",
        "source_load_timestamp",
    )


def price_history(fact_prices: DataFrame) -> DataFrame:
    """Price facts with a calendar day and a company version, prices as doubles.

    A fact's company key always comes from the dimension and its date key from the
    calendar, so membership in both is a NULL test -- no join back to either.
    """
    return fact_prices.where(F.col("date_key").isNotNull() & F.col("company_key").isNotNull()).select(
        "stock_price_id", "symbol", key_to_date("date_key").alias("date"),
        *[F.col(c).cast("double").alias(c) for c in ("open_price", "high_price", "low_price", "close_price")],
        "volume",
    )


class Warehouse:
    """The warehouse layers of one raw-table folder, built lazily and shared.

    Price facts stay partitioned by symbol, in ``price_partitions`` if given.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, price_partitions: int | None = None):
        self.price_partitions = price_partitions
        self.spark = spark
        self.tables_dir = tables_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def stg_stock_price(self) -> DataFrame:
        return staging.stg_stock_price(self.raw("price_bars"))

    @cached_property
    def stg_earnings(self) -> DataFrame:
        return staging.stg_earnings(self.raw("earnings_reports"))

    @cached_property
    def stg_balance_sheet(self) -> DataFrame:
        return staging.stg_balance_sheet(self.raw("balance_sheets"))

    @cached_property
    def stg_cash_flow(self) -> DataFrame:
        return staging.stg_cash_flow(self.raw("cash_flows"))

    @cached_property
    def stg_income_statement(self) -> DataFrame:
        return staging.stg_income_statement(self.raw("income_statements"))

    @cached_property
    def company_snapshot(self) -> DataFrame:
        return company_snapshot(self.raw("company_profiles"))

    @cached_property
    def dim_company(self) -> DataFrame:
        return dim_company(self.company_snapshot)

    @cached_property
    def dim_date(self) -> DataFrame:
        return calendar_dimension(self.spark)

    @cached_property
    def fact_stock_price(self) -> DataFrame:
        prices = staging.stg_stock_price(self.raw("price_bars"), by_symbol=True, partitions=self.price_partitions)
        return fact_stock_price(prices, self.dim_company)

    @cached_property
    def fact_earnings(self) -> DataFrame:
        return fact_earnings(self.stg_earnings, self.dim_company)

    @cached_property
    def fact_balance_sheet(self) -> DataFrame:
        return fact_statement(self.stg_balance_sheet, self.dim_company, "balance_sheet_id", BALANCE_SHEET_MEASURES)

    @cached_property
    def fact_cash_flow(self) -> DataFrame:
        return fact_statement(self.stg_cash_flow, self.dim_company, "cash_flow_id", CASH_FLOW_MEASURES)

    @cached_property
    def fact_income_statement(self) -> DataFrame:
        return fact_statement(
            self.stg_income_statement, self.dim_company, "income_statement_id", INCOME_STATEMENT_MEASURES
        )

    @cached_property
    def fact_market_cap(self) -> DataFrame:
        return fact_market_cap(self.raw("market_caps"), self.dim_company)

    @cached_property
    def price_history(self) -> DataFrame:
        return price_history(self.fact_stock_price)


# --- jobs --------------------------------------------------------------------------------

def write_snapshot(snapshot: DataFrame, last_run: dt.datetime | None, path: str) -> None:
    """Write a snapshot to a new path, with the last applied run beside it."""
    snapshot.write.mode("errorifexists").parquet(f"{path}/versions")
    run = F.lit(None).cast("timestamp_ntz") if last_run is None else timestamp_literal(last_run)
    snapshot.sparkSession.range(1).select(run.alias("last_run")).write.mode("errorifexists").parquet(f"{path}/run")


def read_snapshot(spark: SparkSession, path: str) -> tuple[DataFrame, dt.datetime | None]:
    """A written snapshot and its last applied run."""
    return spark.read.parquet(f"{path}/versions"), spark.read.parquet(f"{path}/run").first().last_run


def company_snapshot_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Company history replayed over every profile load, written as a table to a new path."""
    path = out_dir or fresh_path(scratch_root(spark), "company-snapshot")
    last = read_table(spark, tables_dir, "company_profiles").agg(F.max("load_timestamp")).first()[0]
    write_snapshot(Warehouse(spark, tables_dir).company_snapshot, last, path)
    return read_snapshot(spark, path)[0]


def dim_company_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(spark, tables_dir).dim_company


def fact_stock_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(spark, tables_dir).fact_stock_price


def fact_earnings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(spark, tables_dir).fact_earnings


def fact_balance_sheet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(spark, tables_dir).fact_balance_sheet


def fact_cash_flow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(spark, tables_dir).fact_cash_flow


def fact_income_statement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(spark, tables_dir).fact_income_statement


def fact_market_cap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(spark, tables_dir).fact_market_cap


def price_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(spark, tables_dir).price_history
