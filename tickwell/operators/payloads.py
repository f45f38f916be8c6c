"""Landed provider responses: triage and typed decoding.

Each payload is parsed once into a VARIANT (``try_parse_json``; invalid JSON gives NULL)
and every field is read from it with typed, lenient extraction.  Decoding is a narrow
transformation: records are exploded from the payload's own row, and the "first record
per fiscal date" rule is applied inside the row's arrays, so no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwell.functions.cleaning import parse_day_ts, parse_double
from tickwell.sources.fields import PROFILE_FIELDS, REPORT_ENDPOINTS, provider_key

REPORT_REJECT_KEYS = ["Note", "Error Message", "Information"]
PROFILE_REJECT_KEYS = ["Error Message", "Information"]
# Text values that stand for a missing value in report records.
MISSING_TEXT = ["None", "nan", ""]


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def _has_key(v: Column, key: str) -> Column:
    return F.try_variant_get(v, _path(key), "variant").isNotNull()


def _text(v: Column, key: str) -> Column:
    return F.try_variant_get(v, _path(key), "string")


def _array(v: Column, key: str) -> Column:
    return F.try_variant_get(v, _path(key), "array<variant>")


def with_variant(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("_v", F.try_parse_json("payload"))


def triage_status(payloads_v: DataFrame) -> DataFrame:
    """Add ``status`` ('invalid_json', 'rejected', 'empty', 'ok') and ``reason``."""
    v = F.col("_v")
    endpoint = F.col("endpoint")
    report_reason = F.coalesce(*[F.when(_has_key(v, k), F.lit(k)) for k in REPORT_REJECT_KEYS])
    profile_reason = F.coalesce(*[F.when(_has_key(v, k), F.lit(k)) for k in PROFILE_REJECT_KEYS])
    is_report = endpoint.isin(list(REPORT_ENDPOINTS))
    reason = F.when(v.isNull(), None).when(is_report, report_reason).when(endpoint == "profile", profile_reason)
    report_empty = F.lit(False)
    for name, spec in REPORT_ENDPOINTS.items():
        a, q = spec["arrays"]
        n = F.coalesce(F.size(_array(v, a)), F.lit(0)) + F.coalesce(F.size(_array(v, q)), F.lit(0))
        report_empty = F.when(endpoint == name, n <= 0).otherwise(report_empty)
    records = F.try_variant_get(v, "$", "array<variant>")
    profile_ok = (F.size(records) > 0) & F.forall(
        records, lambda x: F.startswith(F.schema_of_variant(x), F.lit("OBJECT"))
    )
    empty = F.when(is_report, report_empty).when(endpoint == "profile", ~F.coalesce(profile_ok, F.lit(False))).otherwise(F.lit(False))
    status = (
        F.when(v.isNull(), "invalid_json")
        .when(reason.isNotNull(), "rejected")
        .when(empty, "empty")
        .otherwise("ok")
    )
    return payloads_v.withColumn("reason", reason).withColumn("status", status)


def triage(payloads: DataFrame) -> DataFrame:
    """One row per landed response: fetch_id, symbol, endpoint, status, reason."""
    return triage_status(with_variant(payloads)).select("fetch_id", "symbol", "endpoint", "status", "reason")


def _clean_text(c: Column) -> Column:
    return F.when(~c.isin(MISSING_TEXT), c)


def _first_per_date(records: Column, report_type: str) -> Column:
    """Records of one array tagged with their report type, keeping only the first record
    of each fiscal date (NULL dates equal) in array order."""
    tagged = F.transform(
        records,
        lambda r, i: F.struct(
            r.alias("rec"),
            i.alias("pos"),
            F.coalesce(parse_day_ts(F.try_variant_get(r, "$.fiscalDateEnding", "string")).cast("string"), F.lit("~")).alias("day"),
        ),
    )
    days = F.transform(tagged, lambda s: s["day"])
    first = F.filter(tagged, lambda s: F.array_position(days, s["day"]) == s["pos"] + 1)
    return F.transform(first, lambda s: F.struct(F.lit(report_type).alias("report_type"), s["rec"].alias("rec")))


def newest_report_day(endpoint: Column, v: Column) -> Column:
    """Greatest parsed fiscal date over both record arrays of a report payload, read
    straight from the arrays without decoding the records (NULL when there is none)."""
    out = F.lit(None).cast("timestamp_ntz")
    for name, spec in REPORT_ENDPOINTS.items():
        days = [
            F.coalesce(
                F.transform(_array(v, key), lambda r: parse_day_ts(F.try_variant_get(r, "$.fiscalDateEnding", "string"))),
                F.array().cast("array<timestamp_ntz>"),
            )
            for key in spec["arrays"]
        ]
        out = F.when(endpoint == name, F.array_max(F.concat(*days))).otherwise(out)
    return out


def decode_reports(accepted_v: DataFrame, endpoint: str) -> DataFrame:
    """Typed rows of one report endpoint from accepted payloads (with their ``_v``)."""
    spec = REPORT_ENDPOINTS[endpoint]
    annual, quarterly = spec["arrays"]
    v = F.col("_v")
    recs = F.concat(
        F.coalesce(_first_per_date(_array(v, annual), "annual"), F.array()),
        F.coalesce(_first_per_date(_array(v, quarterly), "quarterly"), F.array()),
    )
    exploded = accepted_v.where(F.col("endpoint") == endpoint).select(
        "fetch_id", "symbol", "fetched_at", F.explode(recs).alias("r")
    )
    rec = F.col("r.rec")
    text_cols = [_clean_text(_text(rec, provider_key(c))).alias(c) for c in spec["text"]]
    measure_cols = [parse_double(_clean_text(_text(rec, provider_key(m)))).alias(m) for m in spec["measures"]]
    return exploded.select(
        "fetch_id", "symbol",
        parse_day_ts(_text(rec, "fiscalDateEnding")).alias("fiscal_date_ending"),
        F.col("r.report_type").alias("report_type"),
        *text_cols, *measure_cols, "fetched_at",
    )


def decode_profiles(accepted_v: DataFrame) -> DataFrame:
    """Typed company rows from accepted profile payloads; the requested symbol wins."""
    recs = F.try_variant_get(F.col("_v"), "$", "array<variant>")
    exploded = accepted_v.where(F.col("endpoint") == "profile").select(
        "fetch_id", "symbol", "fetched_at", F.posexplode(recs).alias("pos", "rec")
    )
    rec = F.col("rec")
    cols = []
    for name, kind in PROFILE_FIELDS:
        key = provider_key(name)
        if kind == "double":
            cols.append(parse_double(_text(rec, key)).alias(name))
        elif kind == "boolean":
            raw = F.try_variant_get(rec, _path(key), "variant")
            cols.append(
                F.when(F.schema_of_variant(raw) == "BOOLEAN", F.try_variant_get(rec, _path(key), "boolean")).alias(name)
            )
        elif kind == "timestamp_ntz":
            cols.append(parse_day_ts(_text(rec, key)).alias(name))
        else:
            cols.append(_text(rec, key).alias(name))
    return exploded.select(
        "fetch_id", (F.col("pos") + 1).cast("int").alias("record_no"), "symbol", *cols, "fetched_at"
    )
