"""Shared steps of the corpus jobs: reading inputs, running batch functions, cutting lineage."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arcwallet.session import fresh_run_dir, ship_package


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` with this package available on every executor.

    Python workers serve one task after another, so each task gives the memory
    that it no longer uses back to the system, and the first task of another
    stage also what was kept for the stage before.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_kept(TaskContext.get().stageId())
        yield from fn(batches)
        release_memory()

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


#: What a Python worker keeps from one task to the next of the same stage.
KEPT: dict[str, tuple] = {}
_STAGE: list[int] = []


def drop_kept(stage: int) -> None:
    """Forget what tasks of other stages kept."""
    if _STAGE != [stage]:
        _STAGE[:] = [stage]
        if KEPT:
            KEPT.clear()
            release_memory()


def release_memory() -> None:
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)      # in the GNU C library only
    if trim:
        trim(0)


def filter_batches(df: DataFrame, keep: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """Rows, with all columns, for which ``keep`` gives true."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(keep(batch)))
    return map_batches(df, run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema))


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Later steps start from these files, so they neither repeat the work nor lose
    it with an executor.
    """
    path = fresh_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_text(path: str) -> str:
    """A vocabulary file, read where the job is planned and sent along with it."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def regroup(df: DataFrame, partitions: int, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
            schema: str) -> DataFrame:
    """Send every row to the task that its column ``to`` names, and run ``fn`` once per task."""
    return map_batches(df.repartitionById(partitions, "to"), fn, schema)


def packets(to: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Split parallel arrays by receiver, so that one row carries all that goes to it."""
    if not len(to):
        return
    order = np.argsort(to, kind="stable")
    receivers, at = np.unique(to[order], return_index=True)
    for receiver, lo, hi in zip(receivers.tolist(), at.tolist(), [*at[1:].tolist(), len(to)], strict=True):
        yield receiver, [c[order[lo:hi]] for c in columns]


def numbered(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add a number, gapless from 0, to the rows of each value of the integer column ``key``.

    Every task numbers its own rows; the counts of the tasks before it are added
    afterwards, so no task sees all rows of a value.
    """
    at, fields = df.columns.index(key), ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(0, np.int64)
        for batch in batches:
            keys = batch.column(at).to_numpy()
            counts = np.bincount(keys, minlength=len(seen))
            seen = np.pad(seen, (0, len(counts) - len(seen)))
            order = np.argsort(keys, kind="stable")
            rank = np.empty(len(keys), np.int64)
            rank[order] = np.arange(len(keys)) - np.repeat(np.cumsum(counts) - counts - seen, counts)
            seen = seen + counts
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(keys), part, np.int32)), pa.array(rank)],
                                             [*batch.schema.names, "_part", "_rank"])

    rows = written(map_batches(df, run, f"{fields}, _part int, _rank long"), "numbered")
    counts = rows.groupBy("_part", key).agg(F.count("*").alias("_n"))
    upto = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    before = counts.select("_part", key, (F.sum("_n").over(upto) - F.col("_n")).alias("_before"))
    return (rows.join(before, ["_part", key]).withColumn(name, F.col("_before") + F.col("_rank")).select(*df.columns, name))
