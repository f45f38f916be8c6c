"""Company figures as they were known at a time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwell.functions.cleaning import nan_to_null


def free_cash_flow(cash_flows: DataFrame, income_statements: DataFrame) -> DataFrame:
    """Operating cash flow less capital expenditure per staged report, and its share of revenue."""
    key = ["symbol", "fiscal_date_ending", "report_type"]
    newest = Window.partitionBy(*key).orderBy(F.desc("source_load_timestamp"), "income_statement_id")
    income = income_statements.withColumn("_n", F.row_number().over(newest)).where("_n = 1").select(*key, "total_revenue")
    flow = (F.col("operating_cashflow") - F.col("capital_expenditures")).alias("free_cash_flow")
    reports = cash_flows.select("cash_flow_id", "symbol", "report_type", "fiscal_date_ending", flow).join(income, key, "left")
    share = F.try_divide(F.col("free_cash_flow").cast("double"), F.col("total_revenue"))
    return reports.select("cash_flow_id", "symbol", "report_type", "fiscal_date_ending", "free_cash_flow", share.alias("revenue_share"))


def month_end_panel(reports: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Each symbol's latest quarter at every month end, with the figures loaded by then.

    ``reports`` names raw report tables with their measures.  A quarter is known once each table
    has a row of it; of its rows loaded by the month end the newest counts.
    """
    quarter = ["symbol", "quarter"]
    rows = {}
    for name, (table, measures) in reports.items():
        stored = [F.col(c).alias(f"_{c}") for c in ("symbol", "fiscal_date_ending", "report_type")]
        rows[name] = table.where(F.trim("report_type") == "quarterly").select(
            F.trim("symbol").alias("symbol"), F.to_date("fiscal_date_ending").alias("quarter"), "load_timestamp", *stored,
            *[nan_to_null(m).alias(m) for m in measures],
        )
    first = [r.groupBy(*quarter).agg(F.min("load_timestamp").alias(f"first_{n}")) for n, r in rows.items()]
    known = reduce(lambda a, b: a.join(b, quarter), first)
    known = known.select(*quarter, F.last_day(F.greatest(*[f"first_{n}" for n in rows])).alias("month_end"))

    # The latest quarter known holds from its month to the one before the next change.
    newest_load = reduce(DataFrame.union, [r.agg(F.max("load_timestamp").alias("t")) for r in rows.values()]).agg(F.max("t")).first()[0]
    if newest_load is None:
        end = F.lit(None).cast("date")
    else:
        end = F.last_day(F.lit(newest_load.date()))
    by_month = Window.partitionBy("symbol").orderBy("month_end")
    months = known.groupBy("symbol", "month_end").agg(F.max("quarter").alias("quarter")).select(
        "symbol", F.max("quarter").over(by_month).alias("quarter"), F.trunc("month_end", "month").alias("since"),
        F.coalesce(F.add_months(F.trunc(F.lead("month_end").over(by_month), "month"), -1), end).alias("until"),
    )
    month = F.explode(F.sequence("since", "until", F.expr("interval 1 month"))).alias("month")
    panel = months.select(*quarter, month).select(*quarter, F.last_day("month").alias("month_end"))

    newest = Window.partitionBy("symbol", "month_end").orderBy(F.desc("load_timestamp"), "_symbol", "_fiscal_date_ending", "_report_type")
    out = panel
    for name, (_, measures) in reports.items():
        held = panel.join(rows[name], quarter).where(F.to_date("load_timestamp") <= F.col("month_end"))
        held = held.withColumn("_n", F.row_number().over(newest)).where("_n = 1")
        out = out.join(held.select("symbol", "month_end", F.col("load_timestamp").alias(f"load_{name}"), *measures), ["symbol", "month_end"])
    figures = [m for _, measures in reports.values() for m in measures]
    return out.select(
        "symbol", "month_end", F.col("quarter").alias("fiscal_date_ending"), *figures,
        F.greatest(*[f"load_{n}" for n in reports]).alias("last_load"),
    )
