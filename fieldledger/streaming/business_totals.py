"""Running business totals per crop year and crop from a stream of detail files.

A streaming aggregation keeps the running sums in Spark's state store; the
checkpoint records both the files already read and the state, so a stopped
query restarts without losing or double counting rows. Each micro-batch
rewrites the small totals table (one row per year and crop) through
``foreachBatch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

TOTALS_COLUMNS = ("commodity_year", "commodity_code", "rows", "liabilities", "total_prem", "indemnity")


def running_totals(stream: DataFrame) -> DataFrame:
    """The streaming aggregate: rows and null-skipping money sums per year and crop."""
    return stream.groupBy("commodity_year", "commodity_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("liability_amount").alias("liabilities"),
        F.sum("total_premium_amount").alias("total_prem"),
        F.sum("indemnity_amount").alias("indemnity"),
    )


def finish_totals(df: DataFrame) -> DataFrame:
    """Totals as stored: an all-null sum is 0, money as decimal(20,4)."""
    return df.select(
        "commodity_year",
        "commodity_code",
        F.col("rows").cast("bigint").alias("rows"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("decimal(20,4)").alias(c) for c in ("liabilities", "total_prem", "indemnity")],
    )


def start_business_totals(
    spark: SparkSession,
    source_dir: str,
    totals_path: str,
    checkpoint: str,
    schema,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume) the totals stream over the Parquet files landing in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        finish_totals(batch).write.mode("overwrite").parquet(totals_path)

    w = running_totals(stream).writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def business_totals_batch(df: DataFrame) -> DataFrame:
    """The same totals over a table read at once (what the stream converges to)."""
    return finish_totals(running_totals(df))


def stream_business_totals_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the totals stream over the landed detail files until caught up; return the totals."""
    from fieldledger.session import new_output_dir

    base = new_output_dir(spark, "business_totals")
    source = f"{root.rstrip('/')}/sob_units*.parquet"
    schema = spark.read.parquet(source).schema
    q = start_business_totals(spark, source, f"{base}/totals", f"{base}/_checkpoint", schema)
    q.awaitTermination()
    return spark.read.parquet(f"{base}/totals").select(*TOTALS_COLUMNS)
