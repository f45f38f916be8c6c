import pytest

from tickwell.plans import sql_text, utilities
from tests.support import assert_same_rows

NAMES = [
    "deduplicate", "pivot_values", "unpivot_columns", "date_spine", "blank_to_null", "bucket_counts",
    "url_breakdown", "top_values", "null_profile", "null_safe_measures",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_utilities_match_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    job = getattr(utilities, f"{name}_job")
    assert_same_rows(job(spark, tables), sql_text(utilities.__file__, name), tables)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_duplicate_rows_and_copy_free_table(spark, request, folder, scratch):
    tables = request.getfixturevalue(folder)
    out = scratch + "/distinct"
    dups = utilities.duplicate_rows_job(spark, tables, out_dir=out)
    assert_same_rows(dups, sql_text(utilities.__file__, "duplicate_rows"), tables)
    bars = spark.read.parquet(tables + "/price_bars.parquet")
    surplus = dups.agg({"surplus": "sum"}).first()[0] or 0
    written = spark.read.parquet(out)
    assert written.count() == bars.count() - surplus
    assert written.count() == written.distinct().count()
