"""Landing raw reader datagrams as clean, day-partitioned taps.

The same micro-batch writer serves a batch run (the whole table as one
batch) and a stream.  Each batch drops resends by event id, sends malformed
messages with their raw text to a quarantine folder, and appends only events
not landed before; that check reads just the day partitions the batch
touches.  A replayed micro-batch after a restart therefore adds no row twice,
and no unbounded de-duplication state is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwallet.functions.periods import VENUE_TZ
from arcwallet.operators.taps import distinct_events, landed_taps
from arcwallet.session import checkpoint_root
from arcwallet.sources.ledger import read_ledger
from arcwallet.sources.tables import read_tap_stream

CLEAN_COLUMNS = ["event_id", "ts", "rfid", "device_mac", "device_ip", "local_day"]
QUARANTINE_COLUMNS = ["event_id", "ts", "message", "device_ip", "local_day"]


def _new_only(spark: SparkSession, rows: DataFrame, path: str, lo, hi) -> DataFrame:
    existing = read_ledger(spark, path)
    if existing is None:
        return rows
    seen = existing.filter(F.col("local_day").between(lo, hi)).select("event_id")
    return rows.join(seen, "event_id", "left_anti")


def land_batch(batch: DataFrame, out_dir: str, tz: str = VENUE_TZ) -> None:
    """Land one batch of raw taps under ``out_dir``/clean and /quarantine."""
    spark = batch.sparkSession
    checkpoint_root(spark)
    parsed = landed_taps(distinct_events(batch), tz).checkpoint(eager=True)
    span = parsed.agg(F.min("local_day").alias("lo"), F.max("local_day").alias("hi")).first()
    if span is None or span["lo"] is None:
        return
    for name, cond, cols in (("clean", F.col("valid"), CLEAN_COLUMNS),
                             ("quarantine", ~F.col("valid"), QUARANTINE_COLUMNS)):
        path = f"{out_dir}/{name}"
        rows = _new_only(spark, parsed.filter(cond).select(*cols), path, span["lo"], span["hi"])
        # Rebalance by day: each day folder gets few, well-sized files, and
        # adaptive execution splits a very busy day across tasks.
        (rows.hint("rebalance", "local_day")
         .write.mode("append").partitionBy("local_day").parquet(path))


def read_landed(spark: SparkSession, out_dir: str, name: str = "clean") -> DataFrame:
    cols = CLEAN_COLUMNS if name == "clean" else QUARANTINE_COLUMNS
    df = spark.read.parquet(f"{out_dir}/{name}")
    return df.select(*[F.col(c).cast("date").alias(c) if c == "local_day" else F.col(c)
                       for c in cols])


def start_tap_landing(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                      tz: str = VENUE_TZ, processing_time: str | None = None,
                      max_files_per_trigger: int | None = None):
    """Start the landing stream over Parquet files arriving under ``source``.

    With ``processing_time`` unset the stream processes what is available
    and stops (``availableNow``); otherwise it runs on that trigger.
    """
    stream = read_tap_stream(spark, source, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(lambda df, _bid: land_batch(df, out_dir, tz))
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()
