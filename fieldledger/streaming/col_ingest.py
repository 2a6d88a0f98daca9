"""Continuous ingest of cause-of-loss lines as they land.

Each micro-batch splits good lines from bad ones. Bad lines go to a
quarantine folder with their reason, written per batch id so a replayed
batch overwrites its own output. Good lines are reduced to one line per
(archive, text) with the smallest id, compared with the lines already stored
for the same archives, and appended by archive; a replay therefore adds
nothing. If a later batch brings a smaller id for a stored line, only that
archive's folder is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldledger.functions.text import remove_nul
from fieldledger.plans.losses import parse_cause_of_loss, quarantine_reason
from fieldledger.session import path_exists, storage_root

LINES_SCHEMA = "line_id bigint, archive string, member string, line string"


def split_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good lines with a de-duplication key, bad lines with their reason)."""
    tagged = batch.withColumn("reason", quarantine_reason(F.col("line")))
    bad = tagged.filter(F.col("reason").isNotNull()).select("line_id", "archive", "reason")
    good = tagged.filter(F.col("reason").isNull()).withColumn("line", remove_nul(F.col("line")))
    return good.withColumn("line_key", F.sha2("line", 256)), bad


def first_of_each_line(good: DataFrame) -> DataFrame:
    """One row per (archive, line text): the smallest line id."""
    return good.groupBy("archive", "line", "line_key").agg(F.min("line_id").alias("line_id"))


def _typed(lines: DataFrame) -> DataFrame:
    return parse_cause_of_loss(lines, keep=("line_id", "archive", "line_key"))


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_path: str, quarantine_path: str) -> None:
    """Apply one micro-batch to the typed table and the quarantine.

    Only the folders of the batch's own archives are read, so the cost of a
    batch doesn't grow with what was ingested before.
    """
    good, bad = split_batch(batch)
    bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
    fresh = new = first_of_each_line(good)
    if path_exists(spark, out_path):
        storage_root(spark)
        archives = [r[0] for r in fresh.select("archive").distinct().collect()]
        stored = spark.read.parquet(out_path).filter(F.col("archive").isin(archives))
        held = stored.select("archive", "line_key", F.col("line_id").alias("_held"))
        matched = fresh.join(held, ["archive", "line_key"], "left").checkpoint()
        new = matched.filter("_held is null").drop("_held")
        better = matched.filter("line_id < _held").drop("_held")
        touched = [r[0] for r in better.select("archive").distinct().collect()]
        if touched:
            kept = stored.filter(F.col("archive").isin(touched)).join(better, ["archive", "line_key"], "left_anti")
            merged = kept.unionByName(_typed(better)).checkpoint()
            merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("archive").parquet(out_path)
    _typed(new).write.mode("append").partitionBy("archive").parquet(out_path)


def start_col_ingest(
    spark: SparkSession,
    source_dir: str,
    out_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume) ingest of the line files landing in ``source_dir``."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, i: ingest_batch(spark, df, i, out_path, quarantine_path)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_ingested(spark: SparkSession, out_path: str) -> DataFrame:
    """The typed rows of all distinct good lines ingested so far."""
    from fieldledger.schemas import CAUSE_OF_LOSS_LAYOUT

    return spark.read.parquet(out_path).select("line_id", *[n for n, _ in CAUSE_OF_LOSS_LAYOUT])


def stream_col_ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the landed cause-of-loss line files as a stream until caught up."""
    from fieldledger.session import new_output_dir

    base = new_output_dir(spark, "col_ingest")
    source = f"{root.rstrip('/')}/col_lines*.parquet"
    q = start_col_ingest(spark, source, f"{base}/rows", f"{base}/quarantine", f"{base}/_checkpoint")
    q.awaitTermination()
    return read_ingested(spark, f"{base}/rows")
