"""Reading the venue tables under fixed schemas, and writing ledgers.

Readers only declare the projection; Catalyst prunes unused columns and
pushes filters into the Parquet scan, so a job that needs two columns of
``billing`` reads two columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwallet.sources.schemas import LEDGER_AND_MASTER, TABLE_COLUMNS, schema_of


def conform(df: DataFrame, name: str, keep: Sequence[str] = ()) -> DataFrame:
    """Project ``df`` onto the fixed schema of table ``name``.

    Present columns are cast to their declared type; absent ones get the
    model default (or null).  Extra columns are dropped, but for those in
    ``keep``, which follow.
    """
    present = set(df.columns)
    cols: list[Column] = []
    for c in TABLE_COLUMNS[name]:
        if c.name in present:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
        else:
            cols.append(F.lit(c.default).cast(c.dtype).alias(c.name))
    return df.select(*cols, *keep)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """A file-stream source path for table ``name`` stored as one Parquet file.

    File streams watch a folder or a glob; the one-item glob ``{name.parquet}``
    names exactly that file.  Landing folders are passed to the readers as is.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def load_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Load one table from Parquet under its fixed schema."""
    return conform(spark.read.parquet(path), name)


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load table ``name`` from a folder holding ``<name>.parquet`` files."""
    return load_table(spark, name, table_path(tables_dir, name))


def table_row_counts(spark: SparkSession, tables_dir: str,
                     names=LEDGER_AND_MASTER) -> DataFrame:
    """One row per table: its name and row count after typed loading.

    The counts are computed by Spark as one union of per-table aggregates,
    so each table is scanned once (only its footer row counts are needed).
    """
    parts = [load(spark, tables_dir, n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_stream(spark: SparkSession, name: str, path: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed Parquet files of table ``name`` as an unbounded stream."""
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform(reader.parquet(path), name)


def read_tap_stream(spark: SparkSession, path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Reader datagrams landed as Parquet files, read as a stream."""
    return read_stream(spark, "taps", path, max_files_per_trigger)
