"""Tap settlement on a stream, with the wallet of every card kept as state.

Malformed taps, unknown cards and unusable readers are decided without
state (they never enter the shuffle by card, so an empty card id is not a hot
key).  Other taps are grouped by a hash bucket of their card, and each bucket
keeps a map from card to wallet (main, bonus) and the position
``(ts, event_id)`` of the last tap applied.  A trigger reads and writes only
the wallets of cards that were tapped; bucketing keeps the number of Python
calls at the number of buckets instead of the number of active cards.

Within a micro-batch a card's taps apply in ``(ts, event_id)`` order.  A tap
before the card's last one is either a resend or late.  Resends are identical,
so they carry their old time: the events settled so far are listed by day, and
only the days of such taps are looked up.  What is found there is dropped; the
rest goes to the rejected output.  State never times out.

Every micro-batch writes decisions, rejected taps and play billing rows to
folders keyed by its batch id; a batch replayed after a restart finds its
committed folders and writes nothing again, so a restart neither repeats nor
loses a decision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from arcwallet.functions.cards import reader_reply
from arcwallet.functions.periods import local_day
from arcwallet.operators.settlement import play_billing_rows
from arcwallet.operators.taps import opening_wallets, screen_taps
from arcwallet.session import checkpoint_root, ship_package
from arcwallet.sources.ledger import write_once
from arcwallet.sources.tables import read_tap_stream

_FIELDS = [("event_id", T.LongType()), ("ts", T.TimestampType()), ("rfid", T.StringType()),
           ("device_mac", T.StringType()), ("customer_id", T.LongType()),
           ("setup_id", T.LongType()), ("price", T.LongType()), ("game_id", T.LongType()),
           ("game_name", T.StringType()), ("decision", T.StringType()),
           ("balance_before", T.LongType()), ("main_before", T.LongType()),
           ("bonus_before", T.LongType()), ("main_after", T.LongType()),
           ("bonus_after", T.LongType()), ("status", T.StringType())]
OUTPUT = T.StructType([T.StructField(n, t) for n, t in _FIELDS])
CARD = T.StructType([T.StructField("rfid", T.StringType())])
WALLET = T.StructType([T.StructField(n, T.LongType()) for n in ("main", "bonus", "last_ts", "last_event")])
#: State keys of a stream. Fixed, so that a restart under other session settings finds its wallets.
BUCKETS = 128
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
MAP_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COLUMNS = [n for n, _ in _FIELDS]
_NUMBERS = COLUMNS[10:15]


class Wallets(StatefulProcessor):
    """Settles the taps of one bucket of cards; each card's wallet is an entry of its own."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.wallets = handle.getMapState("wallets", CARD, WALLET)

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        taps = pd.concat(list(rows), ignore_index=True)
        taps["at"] = taps["ts"].to_numpy("datetime64[us]").astype(np.int64)
        taps = taps.drop_duplicates(["rfid", "at", "event_id"]).sort_values(["rfid", "at", "event_id"], ignore_index=True)
        decided: list[tuple] = []
        columns = (taps[c].tolist() for c in ("rfid", "main0", "bonus0", "at", "event_id", "price"))
        for card, own in groupby(zip(*columns, strict=True), key=itemgetter(0)):
            opened = self.wallets.getValue((card,)) if self.wallets.containsKey((card,)) else None
            wallet = settle_card(list(own), opened, decided)
            if wallet != opened:
                self.wallets.updateValue((card,), wallet)
        results = pd.DataFrame(decided, columns=["decision", *_NUMBERS, "status"]).astype(dict.fromkeys(_NUMBERS, "Int64"))
        out = pd.concat([taps[COLUMNS[:9]], results], axis=1)
        yield out[out["status"].notna()]

    def close(self) -> None:
        pass


def settle_card(taps: list[tuple], wallet: tuple | None, decided: list[tuple]) -> tuple | None:
    """Apply one card's taps, in order, to its wallet (main, bonus, last time, last event).

    Taps are (card, opening main, opening bonus, time, event, price); without a
    wallet yet, the card opens with its opening balances.  Adds a row to
    ``decided`` for each tap.  Its status is APPLIED, EARLIER for taps before the
    last one, and null for the last one itself, sent again.
    """
    main, bonus, *last = wallet or (*taps[0][1:3], None, None)
    for *_, at, event, price in taps:
        if last[0] is not None and (at, event) <= tuple(last):
            decided.append((*[None] * 6, "EARLIER" if (at, event) < tuple(last) else None))
            continue
        total, before = main + bonus, (main, bonus)
        approved = total >= price
        if approved:
            main = max(main - price, -1)
            bonus = total - price - main
        last = [at, event]
        decided.append(("APPROVED" if approved else "DECLINED", total, *before, main, bonus, "APPLIED"))
    return None if last[0] is None else (main, bonus, *last)


def settle_stream(taps: DataFrame, customers: DataFrame, readers: DataFrame,
                  buckets: int = BUCKETS) -> DataFrame:
    """Streaming decisions: stateless errors plus the stateful fold per card.

    ``buckets`` is the number of state keys (hash buckets of card ids); it is
    fixed by the first run of a checkpoint and must not change afterwards.
    """
    ship_package(taps.sparkSession)
    # The static sides are fixed for the life of the stream: compute the
    # opening wallets once instead of re-aggregating customers every trigger.
    checkpoint_root(taps.sparkSession)
    wallets = opening_wallets(customers).checkpoint(eager=True)
    screened = screen_taps(taps, None, readers, dedupe=False, wallets=wallets)
    errors = screened.filter(F.col("error")).select(
        "event_id", "ts", "rfid", "device_mac", "customer_id",
        *[F.lit(None).cast(t).alias(n) for n, t in _FIELDS[5:9]],
        F.lit("ERROR").alias("decision"),
        *[F.lit(None).cast("bigint").alias(n) for n, _ in _FIELDS[10:15]],
        F.lit("APPLIED").alias("status"))
    cards = (screened.filter(~F.col("error"))
             .select("event_id", "ts", "rfid", "device_mac", "customer_id", "setup_id", "price",
                     "game_id", "game_name", "main0", "bonus0",
                     F.pmod(F.xxhash64("rfid"), F.lit(buckets)).alias("bucket"))
             .groupBy("bucket")
             .transformWithStateInPandas(Wallets(), OUTPUT, "append", "none"))
    return cards.unionByName(errors.select(*COLUMNS))


def new_events(earlier: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """Those taps of ``earlier`` (with ``day``) that no micro-batch before this one has settled or rejected.

    The events of this micro-batch are listed already, so each of their days has a folder.
    """
    spark = earlier.sparkSession
    days = [r.day for r in earlier.select("day").distinct().collect()]      # calendar days, however many taps
    if not days:
        return earlier
    listed = (spark.read.schema("event_id long, day string, batch_id long").option("basePath", f"{out_dir}/events")
              .parquet(*(f"{out_dir}/events/day={day}" for day in days)))
    return earlier.join(listed.where(F.col("batch_id") < batch_id).select("event_id", "day"), ["event_id", "day"], "left_anti")


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        checkpoint_root(batch.sparkSession)
        batch = batch.withColumn("day", local_day("ts").cast("string")).checkpoint(eager=True)
        # A replayed batch lists its events twice, which changes no answer.
        (batch.select("event_id", "day", F.lit(batch_id).alias("batch_id")).hint("rebalance", "day")
         .write.mode("append").partitionBy("day", "batch_id").parquet(f"{out_dir}/events"))
        applied = (batch.where("status = 'APPLIED'").drop("day")
                   .withColumn("response", reader_reply(F.col("decision"), F.col("balance_before"))))
        earlier = batch.where("status = 'EARLIER'").withColumn("status", F.lit("REJECTED"))
        write_once(applied, f"{out_dir}/decisions/batch_id={batch_id}")
        write_once(new_events(earlier, out_dir, batch_id).drop("day"), f"{out_dir}/rejected/batch_id={batch_id}")
        write_once(play_billing_rows(applied), f"{out_dir}/billing/batch_id={batch_id}")
    return write


def start_tap_settlement(spark: SparkSession, source: str, customers: DataFrame,
                         readers: DataFrame, out_dir: str, checkpoint: str,
                         processing_time: str | None = None,
                         max_files_per_trigger: int | None = None):
    """Start settling taps landed as Parquet files under ``source``."""
    decisions = settle_stream(read_tap_stream(spark, source, max_files_per_trigger),
                              customers, readers)
    writer = (decisions.writeStream.outputMode("append").foreachBatch(_write_batch(out_dir))
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, MAP_STATE_STORE)        # the stream keeps the setting it starts with
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def read_decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per event from all micro-batches written so far (first wins)."""
    rows = spark.read.option("basePath", f"{out_dir}/decisions").parquet(
        f"{out_dir}/decisions/batch_id=*")
    keep = [c for c in rows.columns if c not in ("event_id", "batch_id")]
    return (rows.groupBy("event_id")
            .agg(F.min_by(F.struct(*keep), F.col("batch_id")).alias("r"))
            .select("event_id", "r.*"))
