"""Reader taps: parsing, reader mapping, authorisation and reader health.

A tap is one datagram ``{RFID}<MAC>`` from a card reader.  Resends carry the
same ``event_id`` and are identical, so they are dropped by event id (a hash
shuffle on a near-unique key).  The reader map (devices, setups, games) is a
small dimension and is broadcast after a size check; the customer snapshot is
joined by a shuffle, where adaptive execution splits the partition of a very
busy card.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcwallet.functions.cards import mac_of, reader_reply, rfid_of
from arcwallet.functions.joins import broadcast_bounded, lowest_id_per_key
from arcwallet.functions.periods import VENUE_TZ, local_day


def distinct_events(df: DataFrame, key: str = "event_id") -> DataFrame:
    """Keep one row per event id (resends and double submissions are copies)."""
    return df.dropDuplicates([key])


def parse_taps(taps: DataFrame) -> DataFrame:
    """Card id, reader MAC and a validity flag for each tap message."""
    return (taps.withColumn("rfid", rfid_of(F.col("message")))
            .withColumn("device_mac", mac_of(F.col("message")))
            .withColumn("valid", F.col("rfid").isNotNull() & F.col("device_mac").isNotNull()))


def resolve_devices(devices: DataFrame, setups: DataFrame, games: DataFrame) -> DataFrame:
    """Each ACTIVE reader with its setup, price per play and game.

    Lookups give null when the key is null or absent.
    """
    s = broadcast_bounded(setups.select(F.col("id").alias("s_id"),
                                        F.col("amount").alias("price"),
                                        "device_type", "game_id"))
    g = broadcast_bounded(games.select(F.col("id").alias("g_id"), "game_name"))
    return (devices.filter(F.col("status") == "ACTIVE")
            .select("id", "device_mac", "setup_id")
            .join(s, F.col("setup_id") == F.col("s_id"), "left")
            .join(g, F.col("game_id") == F.col("g_id"), "left")
            .select("id", "device_mac", "setup_id", "price", "device_type", "game_id",
                    "game_name"))


def reader_map(devices: DataFrame, setups: DataFrame, games: DataFrame) -> DataFrame:
    """One row per reader MAC that can charge a play.

    The lowest-id ACTIVE device with that MAC decides; it is usable only if
    its setup (lowest id) exists and names a game that exists.  Columns:
    ``device_mac, setup_id, price, game_id, game_name, device_ok``.
    """
    dev = lowest_id_per_key(devices.filter(F.col("status") == "ACTIVE")
                            .select("id", "device_mac", "setup_id"), "device_mac")
    setup = lowest_id_per_key(setups.select("id", "amount", "game_id")
                              .withColumn("s_id", F.col("id")), "s_id")
    game = lowest_id_per_key(games.select("id", "game_name").withColumn("g_id", F.col("id")),
                             "g_id")
    m = (dev.join(setup.select("s_id", F.col("amount").alias("price"), "game_id"),
                  F.col("setup_id") == F.col("s_id"), "left")
         .join(game.select("g_id", "game_name"), F.col("game_id") == F.col("g_id"), "left"))
    ok = F.col("s_id").isNotNull() & F.col("g_id").isNotNull()
    return m.select("device_mac", "setup_id", "price", "game_id", "game_name",
                    ok.alias("device_ok"))


def opening_wallets(customers: DataFrame) -> DataFrame:
    """Wallet of each card: the lowest-id customer with exactly that rfid."""
    first = lowest_id_per_key(customers.select("id", "rfid", "balance_main", "balance_bonus"),
                              "rfid")
    return first.select("rfid", F.col("id").alias("customer_id"),
                        F.col("balance_main").alias("main0"),
                        F.coalesce("balance_bonus", F.lit(0)).cast("bigint").alias("bonus0"))


def screen_taps(taps: DataFrame, customers: DataFrame | None, readers: DataFrame,
                dedupe: bool = True, wallets: DataFrame | None = None) -> DataFrame:
    """Parse taps once per event and attach the wallet and the reader.

    Adds ``rfid, device_mac, customer_id, main0, bonus0, setup_id, price,
    game_name`` and ``error`` (malformed, unknown card, unusable reader).
    ``dedupe=False`` leaves resends in (streams drop them in their state
    instead of keeping every event id seen).  ``wallets`` may pass opening
    wallets computed once (see ``opening_wallets``) instead of ``customers``.
    """
    parsed = parse_taps(distinct_events(taps) if dedupe else taps)
    if wallets is None:
        wallets = opening_wallets(customers)
    readers = broadcast_bounded(readers)
    joined = (parsed.join(wallets, "rfid", "left")
              .join(readers, "device_mac", "left"))
    error = (~F.col("valid") | F.col("customer_id").isNull()
             | ~F.coalesce(F.col("device_ok"), F.lit(False)))
    return joined.withColumn("error", error)


def authorize_taps(taps: DataFrame, customers: DataFrame, readers: DataFrame) -> DataFrame:
    """Decide each tap against the opening wallet alone.

    ERROR when malformed, the card is unknown or the reader cannot charge;
    APPROVED when main + bonus covers the price; DECLINED otherwise.  Earlier
    taps do not change the wallet here (see ``settle_taps`` for that).
    """
    j = screen_taps(taps, customers, readers)
    balance = (F.col("main0") + F.col("bonus0")).cast("bigint")
    decision = (F.when(F.col("error"), F.lit("ERROR"))
                .when(balance >= F.col("price"), F.lit("APPROVED"))
                .otherwise(F.lit("DECLINED")))
    return j.select("event_id", decision.alias("decision"),
                    F.when(~F.col("error"), F.col("price")).cast("bigint").alias("price"),
                    balance.alias("balance"))


def tap_responses(decisions: DataFrame, balance_col: str = "balance") -> DataFrame:
    """Add the reader reply for each decision."""
    return decisions.withColumn("response", reader_reply(F.col("decision"), F.col(balance_col)))


def known_cards(taps: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct cards seen in taps, split into registered and unregistered."""
    cards = (parse_taps(taps).select("rfid").filter(F.col("rfid").isNotNull()).distinct())
    registered = (customers.select("rfid").filter(F.col("rfid").isNotNull()).distinct()
                  .withColumn("registered", F.lit(True)))
    return (cards.join(registered, "rfid", "left")
            .select("rfid", F.coalesce("registered", F.lit(False)).alias("registered")))


def device_tap_counts(taps: DataFrame, customers: DataFrame, devices: DataFrame) -> DataFrame:
    """Reader health per parsed MAC: taps, distinct cards, unknown-card taps and
    the registered device status.

    Taps are first reduced to one row per (MAC, card), so the join with the
    card list runs on that small pre-aggregate instead of on every tap.
    """
    valid = parse_taps(distinct_events(taps)).filter(F.col("valid"))
    pairs = valid.groupBy("device_mac", "rfid").agg(F.count(F.lit(1)).alias("n"))
    registered = (customers.select("rfid").filter(F.col("rfid").isNotNull()).distinct()
                  .withColumn("known", F.lit(True)))
    flagged = pairs.join(registered, "rfid", "left")
    per_mac = flagged.groupBy("device_mac").agg(
        F.sum("n").cast("bigint").alias("taps"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_cards"),
        F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint").alias("unknown_card_taps"))
    status = broadcast_bounded(lowest_id_per_key(devices.select("id", "device_mac", "status"),
                                                 "device_mac")
                               .select("device_mac", F.col("status").alias("device_status")))
    return per_mac.join(status, "device_mac", "left")


def landed_taps(taps: DataFrame, tz: str = VENUE_TZ) -> DataFrame:
    """Parsed taps with their local day (resends must be dropped beforehand)."""
    return (parse_taps(taps)
            .withColumn("local_day", local_day("ts", tz)))
