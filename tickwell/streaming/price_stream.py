"""Restartable incremental load of landed price files into the raw price table.

A file stream with a declared schema reads only files not yet committed in its
checkpoint; ``trigger(availableNow=True)`` processes what has landed and stops.  Each
micro-batch is written to its own folder named by batch id with overwrite, so a batch
replayed after a failure replaces its own output instead of doubling it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwell.session import fresh_path, scratch_root
from tickwell.sources.tables import PRICE_BAR_FIELDS, schema_ddl

PRICE_COLUMNS = [name for name, _ in PRICE_BAR_FIELDS]


def run_price_stream(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Append every landed price file not yet processed to ``raw_dir``, then stop."""
    reader = spark.readStream.schema(schema_ddl("price_bars")).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{raw_dir}/batch_id={batch_id}")

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw price table written by the stream (batch folders hidden)."""
    return spark.read.parquet(raw_dir).select(*PRICE_COLUMNS)


def price_stream_load_job(
    spark: SparkSession, tables_dir: str, raw_dir: str | None = None, checkpoint_dir: str | None = None
) -> DataFrame:
    """Stream the landed price table, one file or a folder of them, into a raw table and return that."""
    root = scratch_root(spark)
    raw_dir = raw_dir or fresh_path(root, "raw-price-stream")
    checkpoint_dir = checkpoint_dir or fresh_path(root, "price-stream-checkpoint")
    # Given as a pattern, the table may be a single file as well as a folder.
    run_price_stream(spark, f"{tables_dir}/{{price_bars.parquet}}", raw_dir, checkpoint_dir)
    return read_raw(spark, raw_dir)
