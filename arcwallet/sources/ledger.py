"""Appending rows to Parquet ledgers without duplicating retried inserts.

A retried insert repeats a row under a new ``id`` with the same ``guid``.  An
append keeps, within the batch, the lowest id of each guid (rows without a
guid are all kept) and skips rows whose id or guid the ledger already holds,
so appending the same batch again adds nothing.  A retry may carry another day
than the first attempt, so the check covers the whole ledger, but it reads only
the id and guid columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from arcwallet.session import checkpoint_root


def drop_retries(batch: DataFrame, key: str = "id", guid: str = "guid") -> DataFrame:
    """Keep the lowest ``key`` per non-null ``guid``; keep all rows without one."""
    firsts = (batch.filter(F.col(guid).isNotNull()).groupBy(guid)
              .agg(F.min(key).alias(key)))
    with_guid = batch.join(firsts, [guid, key], "left_semi")
    return with_guid.unionByName(batch.filter(F.col(guid).isNull()))


def read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append_ledger(spark: SparkSession, batch: DataFrame, path: str,
                  partition_col: str = "local_day", key: str = "id",
                  guid: str = "guid") -> DataFrame:
    """Append the new rows of ``batch`` to the ledger at ``path``.

    ``batch`` must carry ``partition_col``.  Returns the rows that were
    written.
    """
    new = drop_retries(batch, key, guid)
    existing = read_ledger(spark, path)
    if existing is not None:
        new = (new.join(existing.select(key), key, "left_anti")
               .join(existing.select(guid).filter(F.col(guid).isNotNull()), guid, "left_anti"))
    checkpoint_root(spark)
    new = new.checkpoint(eager=True)
    (new.hint("rebalance", partition_col)
     .write.mode("append").partitionBy(partition_col).parquet(path))
    return new


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` has committed (its ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` to ``path`` unless an earlier write there has committed.

    Outputs keyed by a batch id or a run folder are deterministic, so a
    rerun finds the committed copy and adds nothing.  Nothing is deleted: an
    attempt that failed before its commit published no data files (Spark's
    commit protocol moves them into place only at job commit).  Returns
    whether it wrote.
    """
    if committed(df.sparkSession, path):
        return False
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True
