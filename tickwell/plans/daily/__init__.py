"""The daily load cycle over landed provider responses.

Every calendar day of landed responses is one run.  A run takes the day's company profiles
and the one report feed planned for that day, keeps only reports newer than what its symbol
already has, merges them into a lake per endpoint and appends them to the raw tables.  Any
number of days is replayed in one job: what a run finds stored is a running maximum over the
runs before it, so no loop over days is needed.

State folder::

    runs/             one row per run: day, load stamp and where each endpoint's lake lies now
    batch-*/new/      the rows that a batch of runs added, with their decoded values
    batch-*/lake/     lakes after the batch, newest row per key
    batch-*/rejected  responses that were not accepted
    price_runs/       the same for price loads
    raw/<table>/      append-only raw tables

A batch counts once ``runs`` holds it.  One that broke off is repeated from the same lakes, and
rows that it had already appended are not appended again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwell.functions.calendar import timestamp_literal
from tickwell.operators import payloads
from tickwell.operators.dedup import latest_per_key
from tickwell.plans import ingest
from tickwell.session import fresh_path, scratch_root
from tickwell.sources.fields import REPORT_ENDPOINTS
from tickwell.sources.files import read_lake, write_lake
from tickwell.sources.tables import TABLE_FIELDS, read_table, schema_ddl

RUN_SCHEMA = "run_date date, load_timestamp timestamp_ntz, lakes map<string, string>"
RAW_TABLE = {"profile": "company_profiles"} | {e: spec["table"] for e, spec in REPORT_ENDPOINTS.items()}
LAKE_KEY = {"profile": ["symbol"]} | {e: ingest.REPORT_KEY for e in REPORT_ENDPOINTS}


def new_reports(planned: DataFrame, endpoint: str, stored: DataFrame | None) -> DataFrame:
    """Decoded records that are newer than all reports of their symbol from earlier runs and
    from ``stored (symbol, watermark)``; a record fetched twice in a run comes from its latest fetch."""
    fetched = planned.where(F.col("endpoint") == endpoint)
    newest = payloads.newest_report_day(F.lit(endpoint), F.col("_v"))
    before = Window.partitionBy("symbol").orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    marks = fetched.groupBy("symbol", "run_date").agg(F.max(newest).alias("newest"))
    marks = marks.select("symbol", "run_date", F.max("newest").over(before).alias("known"))
    if stored is not None:
        marks = marks.join(stored, "symbol", "left").withColumn("known", F.greatest("known", "watermark")).drop("watermark")
    records = payloads.decode_reports(fetched, endpoint).withColumn("run_date", F.to_date("fetched_at"))
    new = records.join(marks, ["symbol", "run_date"]).where(
        F.col("fiscal_date_ending").isNotNull() & (F.col("known").isNull() | (F.col("fiscal_date_ending") > F.col("known")))
    )
    return latest_per_key(new.drop("known"), ["run_date", *ingest.REPORT_KEY], F.struct("fetched_at", "fetch_id"))


def new_profiles(planned: DataFrame) -> DataFrame:
    """Each run's profile per symbol: the last record of its latest fetch."""
    records = payloads.decode_profiles(planned).withColumn("run_date", F.to_date("fetched_at"))
    return latest_per_key(records, ["run_date", "symbol"], F.struct("fetched_at", "fetch_id", "record_no")).drop("record_no")


def _last_run(spark: SparkSession, log_dir: str):
    runs = read_lake(spark, log_dir, RUN_SCHEMA)
    return None if runs is None else runs.orderBy(F.desc("load_timestamp")).first()


def _log_runs(runs: DataFrame, lakes: Mapping[str, str], log_dir: str) -> None:
    paths = F.create_map(*[F.lit(x) for pair in lakes.items() for x in pair]).cast("map<string,string>")
    runs.select("run_date", "load_timestamp", paths.alias("lakes")).write.mode("append").parquet(log_dir)


def raw_table(spark: SparkSession, state_dir: str, name: str, before: DataFrame | None = None) -> DataFrame:
    """A raw table: the rows in ``before``, if given, and all that the daily runs appended."""
    appended = read_lake(spark, f"{state_dir}/raw/{name}", schema_ddl(name))
    if appended is None:
        return before if before is not None else spark.createDataFrame([], schema_ddl(name))
    return appended if before is None else before.unionByName(appended)


def missed_reports(accepted: DataFrame) -> DataFrame:
    """Reports in accepted responses that the daily runs lost, each with the fetch to load it from.

    A report is lost if its feed was never planned on a day that fetched it, if it came after a
    later one of its symbol, or if its newest values differ from those loaded.
    """
    accepted = accepted.withColumn("run_date", F.to_date("fetched_at"))
    planned = accepted.where(F.col("endpoint") == ingest.planned_report("run_date"))
    lost = []
    for endpoint in REPORT_ENDPOINTS:
        records = payloads.decode_reports(accepted, endpoint).where("fiscal_date_ending is not null")
        values = F.struct(*[c for c in records.columns if c not in (*ingest.REPORT_KEY, "fetch_id", "fetched_at")])
        newest = records.groupBy(*ingest.REPORT_KEY).agg(
            F.max_by(F.struct("fetch_id", values.alias("values")), F.struct("fetched_at", "fetch_id")).alias("newest"),
            F.max(ingest.planned_report(F.to_date("fetched_at")) == endpoint).alias("on_plan"),
        )
        loaded = new_reports(planned, endpoint, None).select(*ingest.REPORT_KEY, F.col("fetch_id").alias("loaded_fetch_id"), values.alias("loaded"))
        reason = (
            F.when(F.col("loaded_fetch_id").isNull(), F.when(F.col("on_plan"), "behind_watermark").otherwise("not_planned"))
            .when(~F.col("loaded").eqNullSafe(F.col("newest.values")), "restated")
        )
        both = newest.join(loaded, ingest.REPORT_KEY, "left").withColumn("reason", reason).where("reason is not null")
        lost.append(both.select(F.lit(endpoint).alias("endpoint"), *ingest.REPORT_KEY, "reason", "newest.fetch_id", "loaded_fetch_id"))
    return reduce(DataFrame.unionByName, lost)


def missed_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed reports that a replay of the daily cycle would not hold in their newest form."""
    scratch_root(spark)
    classified = ingest.triaged(spark, tables_dir).checkpoint(eager=True)
    return missed_reports(classified.where("status = 'ok'"))
