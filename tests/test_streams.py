"""Streams equal their batch results across micro-batches and restarts."""

from __future__ import annotations

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from arcwallet.functions.periods import local_day
from arcwallet.functions.plays import is_live
from arcwallet.operators import taps as tp
from arcwallet.operators.settlement import settle_taps
from arcwallet.sources.tables import load
from arcwallet.streaming import landing, sales, settlement
from tests.conftest import sample_dir


def _split_by_time(table_path: str, ts_col: str, out_dir: str, parts: int,
                   order=None) -> list[str]:
    """Write the table as ``parts`` files in time order, oldest file first.

    ``order`` lists the slices in the order their files are written.
    """
    table = pq.read_table(table_path)
    table = table.take(pc.sort_indices(table, [(ts_col, "ascending")]))
    os.makedirs(out_dir, exist_ok=True)
    size = -(-table.num_rows // parts)
    names = []
    for n, i in enumerate(order or range(parts)):
        name = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), name)
        os.utime(name, (time.time() + n, time.time() + n))
        names.append(name)
    return names


def _readers(spark, folder):
    return tp.reader_map(load(spark, folder, "devices"), load(spark, folder, "setups"),
                         load(spark, folder, "games"))


def test_landing_stream_equals_batch_and_restarts(spark, tmp_path):
    folder = sample_dir("sf0.001")
    src = str(tmp_path / "src")
    _split_by_time(os.path.join(folder, "taps.parquet"), "ts", src, 3)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    landing.start_tap_landing(spark, src, out, cp, max_files_per_trigger=1).awaitTermination()
    first = landing.read_landed(spark, out).count()
    # Restart from the same checkpoint, and even replay the whole input again.
    landing.start_tap_landing(spark, src, out, cp).awaitTermination()
    landing.start_tap_landing(spark, src, out, str(tmp_path / "cp2")).awaitTermination()
    got = landing.read_landed(spark, out)
    want = (tp.landed_taps(tp.distinct_events(load(spark, folder, "taps")))
            .filter(F.col("valid")).select(*landing.CLEAN_COLUMNS))
    assert got.count() == first
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    bad = landing.read_landed(spark, out, "quarantine")
    assert bad.filter(F.col("message").isNull()).count() == 0
    assert bad.select("event_id").distinct().count() == bad.count()


def test_settlement_stream_equals_batch_and_restarts(spark, tmp_path):
    folder = sample_dir("sf0.001")
    src = str(tmp_path / "src")
    files = _split_by_time(os.path.join(folder, "taps.parquet"), "ts", src, 3)
    customers, readers = load(spark, folder, "customers"), _readers(spark, folder)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    settlement.start_tap_settlement(spark, src, customers, readers, out, cp,
                                    max_files_per_trigger=1).awaitTermination()
    settlement.start_tap_settlement(spark, src, customers, readers, out, cp).awaitTermination()
    cols = ["event_id", "decision", "price", "balance_before", "main_after", "bonus_after",
            "response"]
    got = sorted(map(tuple, settlement.read_decisions(spark, out).select(*cols).collect()))
    batch = settle_taps(spark.read.parquet(*files), customers, readers)
    assert got == sorted(map(tuple, batch.select(*cols).collect()))
    billing = spark.read.parquet(f"{out}/billing/batch_id=*")
    assert billing.count() == billing.select("id").distinct().count()


def test_settlement_wallets_survive_another_partition_setting(spark, tmp_path):
    folder = sample_dir("sf0.001")
    src, table = str(tmp_path / "src"), os.path.join(folder, "taps.parquet")
    customers, readers = load(spark, folder, "customers"), _readers(spark, folder)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for part, partitions in ((0, "4"), (1, "7")):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            _split_by_time(table, "ts", src, 2, order=[part])
            settlement.start_tap_settlement(spark, src, customers, readers, out, cp).awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    cols = ["event_id", "decision", "main_after", "bonus_after"]
    got = sorted(map(tuple, settlement.read_decisions(spark, out).select(*cols).collect()), key=str)
    batch = settle_taps(spark.read.parquet(table), customers, readers).select(*cols)
    assert got == sorted(map(tuple, batch.collect()), key=str)


def test_late_tap_goes_to_rejected_output(spark, tmp_path):
    folder = sample_dir("sf0.001")
    src = str(tmp_path / "src")
    customers, readers = load(spark, folder, "customers"), _readers(spark, folder)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    # The newer half of the taps arrives first, the older half afterwards.
    _split_by_time(os.path.join(folder, "taps.parquet"), "ts", src, 2, order=[1])
    settlement.start_tap_settlement(spark, src, customers, readers, out, cp).awaitTermination()
    _split_by_time(os.path.join(folder, "taps.parquet"), "ts", src, 2, order=[0])
    settlement.start_tap_settlement(spark, src, customers, readers, out, cp).awaitTermination()
    rejected = spark.read.parquet(f"{out}/rejected/batch_id=*")
    decided = settlement.read_decisions(spark, out)
    assert rejected.count() > 0
    assert rejected.join(decided, "event_id", "left_semi").count() == 0


def test_old_resends_are_neither_settled_nor_reported(spark, tmp_path):
    """The first half of all taps arrives again after the second half."""
    folder = sample_dir("sf0.001")
    src, table = str(tmp_path / "src"), os.path.join(folder, "taps.parquet")
    customers, readers = load(spark, folder, "customers"), _readers(spark, folder)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    _split_by_time(table, "ts", src, 2)
    settlement.start_tap_settlement(spark, src, customers, readers, out, cp, max_files_per_trigger=1).awaitTermination()
    before = sorted(map(tuple, settlement.read_decisions(spark, out).collect()), key=str)
    os.rename(_split_by_time(table, "ts", str(tmp_path / "again"), 2)[0], f"{src}/again.parquet")
    settlement.start_tap_settlement(spark, src, customers, readers, out, cp).awaitTermination()
    assert sorted(map(tuple, settlement.read_decisions(spark, out).collect()), key=str) == before
    rejected = spark.read.parquet(f"{out}/rejected/batch_id=*")
    assert rejected.select("event_id").distinct().count() == rejected.count() == 0


def test_a_card_is_settled_in_order():
    """Prices below zero add money; resends and earlier taps leave the wallet alone."""
    decided = []
    taps = [("{A}", 50, 20, at, event, price) for at, event, price in ((1, 1, 60), (1, 2, 40), (2, 1, -10), (3, 1, 15))]
    wallet = settlement.settle_card(taps, None, decided)
    assert wallet == (-1, 6, 3, 1)
    assert [d[0] for d in decided] == ["APPROVED", "DECLINED", "APPROVED", "APPROVED"]
    again = []
    assert settlement.settle_card([taps[1], taps[3]], wallet, again) == wallet
    assert [d[-1] for d in again] == ["EARLIER", None]


def test_daily_sales_stream_equals_batch(spark, tmp_path):
    folder = sample_dir("sf0.001")
    src = str(tmp_path / "src")
    table = os.path.join(folder, "payments.parquet")
    _split_by_time(table, "created_at", src, 3, order=[0, 1])
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    sales.start_daily_sales(spark, src, out, cp, processing_time=None,
                            max_files_per_trigger=1).awaitTermination()
    assert sales.compact_daily_sales(spark, out) is not None
    _split_by_time(table, "created_at", src, 3, order=[2])      # arrives after compaction
    sales.start_daily_sales(spark, src, out, cp, processing_time=None).awaitTermination()
    sales.start_daily_sales(spark, src, out, cp, processing_time=None).awaitTermination()
    got = sorted(map(tuple, sales.current_daily_sales(spark, out).collect()))
    want = (load(spark, folder, "payments").filter(is_live())
            .groupBy(local_day("created_at").alias("local_day"), "customer_id")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum("recharge_amount").alias("sales")))
    assert got == sorted(map(tuple, want.collect()))


def test_wrongly_dated_payment_hides_no_other(spark, tmp_path):
    folder, src = sample_dir("sf0.001"), tmp_path / "src"
    src.mkdir()
    live = pq.read_table(os.path.join(folder, "payments.parquet"))
    live = live.filter(pc.equal(live["is_deleted"], "NO")).slice(0, 3)
    at = live.schema.get_field_index("created_at")
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    # Made-up times: the second payment is dated years ahead, the third is on time.
    for i, day in enumerate(("2024-03-01", "2031-01-01", "2024-03-02")):
        time_of = pc.cast(pc.strptime([day], format="%Y-%m-%d", unit="us"), live.schema.field(at).type)
        pq.write_table(live.slice(i, 1).set_column(at, live.schema.field(at), time_of), src / f"{i}.parquet")
        sales.start_daily_sales(spark, str(src), out, cp, processing_time=None).awaitTermination()
        if i == 1:
            sales.compact_daily_sales(spark, out)
    got = sales.current_daily_sales(spark, out).agg(F.sum("transactions"), F.sum("sales")).first()
    assert tuple(got) == (3, pc.sum(live["recharge_amount"]).as_py())
