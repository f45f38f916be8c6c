from pyspark.sql import functions as F

from tickwell.llm import site_quality


def test_held_out_documents_are_judged_right(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    fitted, held_out = labels.where("doc_id % 4 <> 0"), labels.where("doc_id % 4 = 0")
    judged = site_quality.judge_documents(documents.withColumn("rejected", F.lit("own")), fitted)
    assert judged.count() == documents.count()
    rows = judged.join(held_out.select("doc_id", "quality", F.col("toxic").alias("is_toxic")), "doc_id").toPandas()
    bad = (rows.quality == 0) | (rows.is_toxic == 1)
    assert rows.rejected[bad].mean() > 0.6 and rows.rejected[~bad].mean() < 0.05


def test_odd_rows_and_missing_labels(spark):
    rows = [(i, "good plain words here" if i % 2 else "bad ### $$$ %%%", f"s{i % 3}", "en") for i in range(60)]
    rows += [(90, None, None, None), (91, "", "s1", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(40)] + [(50, None, 1)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.rejected for r in site_quality.judge_documents(documents, labels).collect()}
    assert len(got) == 62 and all(got[i] == (i % 2 == 0) for i in range(60))
    assert not any(r.rejected for r in site_quality.judge_documents(documents, labels.limit(0)).collect())
