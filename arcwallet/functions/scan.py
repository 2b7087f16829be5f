"""Running totals per key that stay parallel when one key is very busy.

A window ``partitionBy(key).orderBy(ts)`` puts every row of a key in one
task; a card holding a third of all taps would then be a single straggler.
``running_sums`` computes the same totals in two levels instead:

1. rows are cut into blocks by a coarse ordering column (for example the
   hour of the event time) and each ``(key, block)`` is summed;
2. a window over the small per-block table gives each block its offset (the
   sum of all earlier blocks of the key);
3. a window over ``(key, block)`` adds the running total inside the block.

Blocks bound the work of any one task by the events of one key in one
block, not by all events of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arcwallet.session import checkpoint_root

DEFAULT_BLOCK_SECONDS = 3600
# Rows per block aimed at: large enough that ordinary keys form a single block,
# small enough that one block fits a task comfortably.
DEFAULT_BLOCK_ROWS = 50_000


def time_block(ts: str | Column, block_seconds: int = DEFAULT_BLOCK_SECONDS) -> Column:
    """Block number of an event time: whole ``block_seconds`` since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(c) / F.lit(block_seconds)).cast("bigint")


def running_sums(df: DataFrame, keys: list[str], block: str, order: list[str],
                 sums: dict[str, str | Column], inclusive: bool = True,
                 one_block: bool = False) -> DataFrame:
    """Add running sums per ``keys`` in ``(block, *order)`` order.

    ``sums`` maps an output column to the value summed.  ``block`` must be
    non-decreasing along ``order`` within a key (a time bucket of the first
    order column).  With ``inclusive=False`` a row's own value is left out.
    Null values count as 0.  ``one_block=True`` (every key is a single
    block, see ``blocks_for``) skips the block offsets.
    """
    vals = {out: (F.col(v) if isinstance(v, str) else v) for out, v in sums.items()}
    base = df.select("*", *[F.coalesce(c, F.lit(0)).alias(f"_v_{o}") for o, c in vals.items()])
    if one_block:
        joined = base.select("*", *[F.lit(0).cast("bigint").alias(f"_o_{o}") for o in vals])
    else:
        per_block = base.groupBy(*keys, block).agg(
            *[F.sum(f"_v_{o}").alias(f"_b_{o}") for o in vals])
        before = (Window.partitionBy(*keys).orderBy(block)
                  .rowsBetween(Window.unboundedPreceding, -1))
        offsets = per_block.select(
            *keys, block,
            *[F.coalesce(F.sum(f"_b_{o}").over(before), F.lit(0)).alias(f"_o_{o}")
              for o in vals])
        joined = base.join(offsets, on=[*keys, block], how="inner")
    upto = 0 if inclusive else -1
    inside = (Window.partitionBy(*keys, block).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, upto))
    out = joined
    for o in vals:
        out = out.withColumn(o, (F.col(f"_o_{o}")
                                 + F.coalesce(F.sum(f"_v_{o}").over(inside), F.lit(0))))
    return out.drop(*[f"_v_{o}" for o in vals], *[f"_o_{o}" for o in vals])


def row_blocks(df: DataFrame, keys: list[str], order: list[str], block: str = "blk",
               target_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Number blocks of about ``target_rows`` rows along ``(keys, order)``.

    Rows are range-partitioned by key and order, and the partition is the
    block.  So blocks hold equal numbers of rows however unevenly these are
    spread in time, and a busy key covers as many blocks as it needs.  The
    result is checkpointed, since another run could draw other bounds.
    """
    checkpoint_root(df.sparkSession)
    blocks = max(1, -(-df.count() // target_rows))
    return (df.repartitionByRange(blocks, *keys, *order)
            .withColumn(block, F.spark_partition_id().cast("bigint")).checkpoint(eager=True))


def with_previous(df: DataFrame, keys: list[str], order: list[str], columns: list[str],
                  target_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``previous_<column>`` from the row before, per ``keys`` in ``order``.

    The row before the first one of a block is the last one of the key's
    block before; those are carried forward over the small table of blocks.
    """
    rows = row_blocks(df, keys, order, "_blk", target_rows)
    inside = Window.partitionBy(*keys, "_blk").orderBy(*order)
    last = (rows.groupBy(*keys, "_blk")
            .agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("_last"))
            .withColumn("_carried", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_blk")))
            .where("_carried is not null").drop("_last"))
    found = (rows.withColumn("_inside", F.lag(F.struct(*columns)).over(inside))
             .join(last, [*keys, "_blk"], "left").withColumn("_before", F.coalesce("_inside", "_carried")))
    return found.select(*df.columns, *(F.col(f"_before.{c}").alias(f"previous_{c}") for c in columns))


def running_sum_and_max(df: DataFrame, keys: list[str], block: str, order: list[str],
                        value: str, sum_out: str, max_out: str, prev_max_out: str) -> DataFrame:
    """Running sum ``P`` of ``value`` per key, and the running maximum of ``P``.

    Adds ``sum_out`` (``P_k``, inclusive), ``max_out`` (max of ``P_j`` for
    ``j <= k``) and ``prev_max_out`` (for ``j < k``; null on a key's first
    row), all in one blocked pass: each block contributes its sum and its
    largest inner prefix, a window over the small per-block table turns those
    into offsets, and windows inside each block finish the job.
    """
    inside = Window.partitionBy(*keys, block).orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    before_row = inside.rowsBetween(Window.unboundedPreceding, -1)
    local = (df.withColumn("_v", F.coalesce(F.col(value), F.lit(0)))
             .withColumn("_l", F.sum("_v").over(upto)))
    per_block = local.groupBy(*keys, block).agg(F.sum("_v").alias("_s"), F.max("_l").alias("_x"))
    earlier = (Window.partitionBy(*keys).orderBy(block)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (per_block
               .withColumn("_off", F.coalesce(F.sum("_s").over(earlier), F.lit(0)))
               .withColumn("_mprev", F.max(F.col("_off") + F.col("_x")).over(earlier))
               .select(*keys, block, "_off", "_mprev"))
    joined = local.join(offsets, on=[*keys, block], how="inner")
    return (joined
            .withColumn(sum_out, F.col("_off") + F.col("_l"))
            .withColumn("_lm", F.max("_l").over(upto))
            .withColumn("_lmp", F.max("_l").over(before_row))
            .withColumn(max_out, F.greatest(F.col("_mprev"), F.col("_off") + F.col("_lm")))
            .withColumn(prev_max_out, F.greatest(F.col("_mprev"), F.col("_off") + F.col("_lmp")))
            .drop("_v", "_l", "_off", "_mprev", "_lm", "_lmp"))


def largest_group(df: DataFrame, keys: list[str]) -> int:
    """Rows in the largest group of ``keys`` (0 when empty): one small job."""
    row = df.groupBy(*keys).count().agg(F.max("count").alias("m")).first()
    return int(row["m"] or 0) if row is not None else 0


def blocks_for(df: DataFrame, keys: list[str], ts: str, block: str = "blk",
               target_rows: int = DEFAULT_BLOCK_ROWS) -> tuple[DataFrame, bool]:
    """Block numbers for ``df`` and whether any key spans several blocks.

    When no key has more than ``target_rows`` rows every key is one block
    (number 0) and nothing is shuffled for it; otherwise the blocks are those of
    ``row_blocks``.  ``n_blocks`` is the number of blocks of the key.
    """
    if largest_group(df, keys) <= target_rows:
        return (df.withColumn(block, F.lit(0).cast("bigint"))
                .withColumn("n_blocks", F.lit(1).cast("bigint")), False)
    rows = row_blocks(df, keys, [ts], block, target_rows)
    return rows.join(rows.groupBy(*keys).agg(F.count_distinct(block).alias("n_blocks")), keys), True
