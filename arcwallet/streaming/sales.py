"""Per-day, per-customer top-up sales kept current from a payment stream.

Every micro-batch writes the counts and sums of its own payments, per local day
and customer, to its own folder (a batch replayed after a restart finds its
committed folder and writes nothing again).  The current figures are the sums
over all batches.  The stream keeps no state and needs no watermark, so a
payment counts however late it arrives, and a wrongly dated one affects no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwallet.functions.periods import VENUE_TZ, local_day
from arcwallet.functions.plays import is_live
from arcwallet.sources.ledger import write_once
from arcwallet.sources.tables import read_stream

REFRESH = "5 minutes"


def daily_customer_sales(payments: DataFrame, tz: str = VENUE_TZ) -> DataFrame:
    """Transactions and sales per local day and customer."""
    return (payments.filter(is_live())
            .groupBy(local_day("created_at", tz).alias("local_day"), "customer_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("transactions"),
                 F.sum("recharge_amount").cast("bigint").alias("sales")))


def _write_batch(out_dir: str, tz: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(daily_customer_sales(batch, tz).withColumn("batch_id", F.lit(batch_id)),
                   f"{out_dir}/batch_id={batch_id}")
    return write


def start_daily_sales(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                      tz: str = VENUE_TZ, processing_time: str | None = REFRESH,
                      max_files_per_trigger: int | None = None):
    """Start the stream; ``processing_time=None`` processes what is there and stops."""
    payments = read_stream(spark, "payments", source, max_files_per_trigger)
    writer = (payments.writeStream.foreachBatch(_write_batch(out_dir, tz))
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()


def _child_ids(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers N of the committed sub-folders ``<prefix>N`` of ``folder``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                ids.append(int(name[len(prefix):]))
    return sorted(ids)


def _added_up(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(F.col("local_day").cast("date").alias("local_day"), "customer_id")
            .agg(F.sum("transactions").alias("transactions"), F.sum("sales").alias("sales")))


def _rows_since(spark: SparkSession, out_dir: str, after: int) -> DataFrame | None:
    """Batch rows with a batch id above ``after``, plus the newest snapshot."""
    ids = [i for i in _child_ids(spark, out_dir, "batch_id=") if i > after]
    parts = []
    if ids:
        parts.append(spark.read.parquet(*[f"{out_dir}/batch_id={i}" for i in ids])
                     .select("local_day", "customer_id", "transactions", "sales", "batch_id"))
    if after >= 0:
        parts.append(spark.read.parquet(f"{out_dir}/snapshots/upto={after}")
                     .withColumn("batch_id", F.lit(after).cast("bigint"))
                     .select("local_day", "customer_id", "transactions", "sales", "batch_id"))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def current_daily_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """The figures of each (local day, customer) over all payments the stream has read.

    Reads the newest compacted snapshot and only the batches written after
    it, so the read does not grow with the age of the stream.
    """
    snaps = _child_ids(spark, f"{out_dir}/snapshots", "upto=")
    rows = _rows_since(spark, out_dir, snaps[-1] if snaps else -1)
    if rows is None:
        return spark.createDataFrame([], "local_day date, customer_id bigint, "
                                         "transactions bigint, sales bigint")
    return _added_up(rows)


def compact_daily_sales(spark: SparkSession, out_dir: str) -> int | None:
    """Fold all committed batches into a new snapshot ``snapshots/upto=N``.

    Safe to run while the stream is writing (later batches stay outside the
    snapshot) and to rerun; nothing is deleted.  Returns N, or None when
    there is nothing to compact.
    """
    ids = _child_ids(spark, out_dir, "batch_id=")
    if not ids:
        return None
    snaps = _child_ids(spark, f"{out_dir}/snapshots", "upto=")
    last = ids[-1]
    if snaps and snaps[-1] >= last:
        return snaps[-1]
    rows = _rows_since(spark, out_dir, snaps[-1] if snaps else -1)
    rows = rows.filter(F.col("batch_id") <= last)
    write_once(_added_up(rows), f"{out_dir}/snapshots/upto={last}")
    return last
