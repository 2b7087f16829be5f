"""Master-data changes applied to snapshots: customers, balances, games, packages.

Each function takes a snapshot and a table of changes and returns new
DataFrames; inputs are never modified.  "Latest change wins" is a hash
aggregate (``max_by`` over ``(ts, change_id)``), and inserts are the
changes whose key is absent from the snapshot (an anti join).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arcwallet.functions.joins import latest_per_key
from arcwallet.session import ship_package
from arcwallet.sources.schemas import model_defaults

GAME_STATUSES = ("ACTIVE", "INACTIVE")
MAX_GAME_NAME = 100

CUSTOMER_FIELDS = ["name", "dob", "email", "phone", "payment_mode", "balance_bonus", "status"]


def upsert_customers(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply staff edits and creations; the latest change per customer wins.

    Existing customers take the change's name, birth date, email, phone,
    payment mode, bonus balance and status (nulls included), its main
    balance unless null, its author and time; the card id stays.  New ids are
    inserted with the change's card id and values (null main balance is 0).
    Returns the full customer snapshot.
    """
    latest = latest_per_key(
        changes.select("customer_id", "change_id", "ts", "rfid", *CUSTOMER_FIELDS,
                       "balance_main", "updated_by"),
        "customer_id", ["ts", "change_id"])
    ch = latest.select(*[F.col(c).alias(f"ch_{c}") for c in latest.columns])
    joined = customers.join(ch, customers["id"] == ch["ch_customer_id"], "left")
    hit = F.col("ch_customer_id").isNotNull()
    stamped = {
        "balance_main": F.coalesce(F.col("ch_balance_main"), F.col("balance_main")),
        "updated_by": F.col("ch_updated_by"),
        "updated_at_dt": F.col("ch_ts"),
        "updated_at": F.col("ch_ts"),
        "updated_at_unixtime": F.unix_seconds(F.col("ch_ts")),
    }
    stamped.update({c: F.col(f"ch_{c}") for c in CUSTOMER_FIELDS})

    def pick(c: str):
        if c not in stamped:
            return F.col(c)
        return F.when(hit, stamped[c]).otherwise(F.col(c)).alias(c)
    updated = joined.select(*[pick(c) for c in customers.columns])
    ids = customers.select(F.col("id").alias("ch_customer_id")).distinct()
    new = ch.join(ids, "ch_customer_id", "left_anti")
    model = model_defaults("customers")
    defaults = {f.name: F.lit(model.get(f.name)).cast(f.dataType) for f in customers.schema.fields}
    defaults.update({
        "id": F.col("ch_customer_id"), "rfid": F.col("ch_rfid"),
        "balance_main": F.coalesce(F.col("ch_balance_main"), F.lit(0)).cast("bigint"),
        "updated_by": F.col("ch_updated_by"), "created_at": F.col("ch_ts"),
        "updated_at_dt": F.col("ch_ts"), "updated_at": F.col("ch_ts"),
        "updated_at_unixtime": F.unix_seconds(F.col("ch_ts")),
        "is_sync": F.lit(0), "is_vip": F.lit(0), "card_sno": F.lit(0),
        "is_first_punch_done": F.lit(0), "restrict_single_punch_for_free_time": F.lit(0),
    })
    for c in CUSTOMER_FIELDS:
        defaults[c] = F.col(f"ch_{c}")
    inserted = new.select(*[defaults[f.name].cast(f.dataType).alias(f.name)
                            for f in customers.schema.fields])
    return updated.unionByName(inserted)


def set_balances(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Overwrite wallet balances from balance changes and stamp the time.

    Changes with a non-null main balance for a known customer apply; the
    latest per customer wins.  The bonus is replaced only when the change
    gives one.
    """
    bal = changes.filter(F.col("balance_main").isNotNull()).select(
        "customer_id", "change_id", "ts", "balance_main", "balance_bonus")
    latest = latest_per_key(bal, "customer_id", ["ts", "change_id"])
    ch = latest.select(F.col("customer_id").alias("_cid"), F.col("ts").alias("_ts"),
                       F.col("balance_main").alias("_main"),
                       F.col("balance_bonus").alias("_bonus"))
    j = customers.join(ch, customers["id"] == ch["_cid"], "left")
    hit = F.col("_cid").isNotNull()
    out = (j.withColumn("balance_main", F.when(hit, F.col("_main")).otherwise(F.col("balance_main")))
           .withColumn("balance_bonus", F.when(hit & F.col("_bonus").isNotNull(), F.col("_bonus"))
                       .otherwise(F.col("balance_bonus")))
           .withColumn("updated_at_dt", F.when(hit, F.col("_ts")).otherwise(F.col("updated_at_dt")))
           .withColumn("updated_at_unixtime",
                       F.when(hit, F.unix_seconds(F.col("_ts")))
                       .otherwise(F.col("updated_at_unixtime"))))
    return out.drop("_cid", "_ts", "_main", "_bonus")


def stripped(name: Column) -> Column:
    """Without white space of any kind at both ends."""
    return F.regexp_replace(name, r"^[\s\x0B\p{Z}]+|[\s\x0B\p{Z}]+$", "")


def game_change_checks(changes: DataFrame) -> DataFrame:
    """Name and status checks of game CREATE and UPDATE changes.

    The name without white space around it must have 1 to 100 characters; the
    status must be exactly ACTIVE or INACTIVE.  Adds ``name_error`` and
    ``status_error`` (null if fine), ``name_ok``, ``status_ok`` and ``valid``.
    """
    name, status = (F.coalesce(stripped(F.col(c)), F.lit("")) for c in ("game_name", "status"))
    name_error = (F.when(name == "", "Game name is required")
                  .when(F.length(name) > MAX_GAME_NAME, f"Game name must be less than {MAX_GAME_NAME} characters"))
    status_error = (F.when(status == "", "Status is required")
                    .when(~F.col("status").isin(*GAME_STATUSES), "Status must be either ACTIVE or INACTIVE"))
    return (changes.filter(F.col("action").isin("CREATE", "UPDATE"))
            .withColumn("name_error", name_error).withColumn("status_error", status_error)
            .withColumn("name_ok", F.col("name_error").isNull()).withColumn("status_ok", F.col("status_error").isNull())
            .withColumn("valid", F.col("name_ok") & F.col("status_ok")))


_GAME_STATE = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("game_name", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("updated_by", T.StringType()),
    T.StructField("_created", T.TimestampType()), T.StructField("_changed", T.TimestampType()),
])


class _Game:
    """One game while its changes are applied.

    ``created`` is set if a change created it, ``changed`` if one changed it since.
    """

    def __init__(self, row=None):
        self.exists = row is not None
        self.name, self.status, self.by = (row.game_name, row.status, row.updated_by) if self.exists else (None, None, None)
        self.created = self.changed = None

    def apply(self, c) -> None:
        if c.action == "CREATE":
            if c.valid and not self.exists:
                self.__init__(c)
                self.created = c.ts
        elif not self.exists or c.action == "UPDATE" and not c.valid:
            return
        elif c.action == "UPDATE":
            self.name, self.status, self.by, self.changed = c.game_name, c.status, c.updated_by, c.ts
        elif c.action == "TOGGLE":
            self.status, self.by, self.changed = "INACTIVE" if self.status == "ACTIVE" else "ACTIVE", c.updated_by, c.ts
        elif c.action == "DELETE":
            self.__init__()


def _fold_games(batches):
    """Apply each game's changes in order, streaming games sorted by id.

    Rows arrive sorted by ``(gid, kind, ts, change_id)``: the current game row
    (kind 0, the first of repeated rows by name, status and author) and then its
    changes (kind 1).  Only the current game is held.
    """
    names = [f.name for f in _GAME_STATE.fields]
    out: list[tuple] = []
    gid, game = None, _Game()

    def emit():
        if game.exists:
            out.append((gid, game.name, game.status, game.by, game.created, game.changed))

    for pdf in batches:
        for r in pdf.itertuples(index=False):
            if r.gid != gid:
                emit()
                gid, game = r.gid, _Game(r if r.kind == 0 else None)
            if r.kind == 1:
                game.apply(r)
        if len(out) >= 10_000:
            yield pd.DataFrame(out, columns=names)
            out = []
    emit()
    yield pd.DataFrame(out, columns=names)


def merge_games(games: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply admin game changes in ``(ts, change_id)`` order per game id.

    CREATE and UPDATE must pass ``game_change_checks``; CREATE inserts an id
    that does not exist, UPDATE renames and sets the status, TOGGLE flips
    ACTIVE to INACTIVE (anything else to ACTIVE), DELETE removes the row.
    Changes to absent ids do nothing.  Games are hash-partitioned by id and
    each partition is folded in one sorted pass, holding one game's state at a
    time.  Returns the new games snapshot and the rejected changes with their
    errors.

    Only games that a change was applied to get new audit stamps.  A created
    game, also one that was deleted before, starts with the model's defaults.
    """
    ship_package(changes.sparkSession)
    checked = game_change_checks(changes)
    ch = (changes.filter(F.col("game_id").isNotNull())
          .join(checked.select("change_id", "valid"), "change_id", "left")
          .select(F.col("game_id").alias("gid"), F.lit(1).alias("kind"), "change_id", "ts",
                  "action", stripped(F.col("game_name")).alias("game_name"), "status", "updated_by",
                  F.coalesce("valid", F.lit(False)).alias("valid")))
    base = games.select(F.col("id").alias("gid"), F.lit(0).alias("kind"),
                        F.lit(None).cast("bigint").alias("change_id"),
                        F.lit(None).cast("timestamp").alias("ts"),
                        F.lit(None).cast("string").alias("action"), "game_name", "status",
                        "updated_by", F.lit(True).alias("valid"))
    n_parts = int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    folded = (base.unionByName(ch).repartition(n_parts, "gid")
              .sortWithinPartitions("gid", "kind", "ts", "change_id", "game_name", "status", "updated_by")
              .mapInPandas(_fold_games, _GAME_STATE))
    # A created game keeps nothing of an older row with its id.
    old = games.drop("game_name", "status", "updated_by")
    made, changed = F.col("_created").isNotNull(), F.col("_changed").isNotNull()
    stamps = {"created_at": F.col("_created"), "updated_at_dt": F.col("_created")}
    model = model_defaults("games")
    fresh = {f.name: stamps.get(f.name, F.lit(model.get(f.name))).cast(f.dataType) for f in old.schema.fields if f.name != "id"}
    snapshot = folded.join(old, "id", "left").withColumns({c: F.when(made, v).otherwise(F.col(c)) for c, v in fresh.items()})
    snapshot = snapshot.withColumns({
        "updated_at": F.when(changed, F.col("_changed")).otherwise(F.col("updated_at")),
        "updated_at_dt": F.when(changed, F.col("_changed")).otherwise(F.col("updated_at_dt")),
        "updated_at_unixtime": F.when(changed, F.unix_seconds("_changed")).otherwise(F.col("updated_at_unixtime"))}).select(*games.columns)
    rejected = checked.filter(~F.col("valid")).select("change_id", "action", "game_id", "game_name", "status", "updated_by",
                                                      "name_error", "status_error")
    return snapshot, rejected


def merge_packages(packages: DataFrame, changes: DataFrame, at=None,
                   by: str = "-") -> DataFrame:
    """Add packages and update bonuses, keyed by package amount.

    A change whose amount matches existing packages sets the bonus of every
    such row; a change with a new amount adds one package, with an id
    derived from its amount.  Changed and added rows are stamped with the
    merge time ``at`` (a UTC datetime) and author ``by``.  Adds ``is_new``.
    """
    ch = (changes.groupBy("amount").agg(F.max("bonus_amount").alias("_bonus"))
          .withColumnRenamed("amount", "_amt"))
    j = packages.join(ch, packages["amount"] == ch["_amt"], "left")
    hit = F.col("_amt").isNotNull()
    stamp = F.lit(at).cast("timestamp")
    updated = (j.withColumn("bonus_amount", F.when(hit, F.col("_bonus"))
                            .otherwise(F.col("bonus_amount")))
               .withColumn("updated_at_dt", F.when(hit, stamp).otherwise(F.col("updated_at_dt")))
               .withColumn("updated_at", F.when(hit, stamp).otherwise(F.col("updated_at")))
               .withColumn("updated_at_unixtime",
                           F.when(hit, F.coalesce(F.unix_seconds(stamp), F.lit(0)))
                           .otherwise(F.col("updated_at_unixtime")))
               .withColumn("updated_by", F.when(hit, F.lit(by)).otherwise(F.col("updated_by")))
               .drop("_amt", "_bonus").withColumn("is_new", F.lit(False)))
    amounts = packages.select(F.col("amount").alias("_amt")).distinct()
    new = ch.join(amounts, "_amt", "left_anti")
    cols = {f.name: F.lit(None).cast(f.dataType) for f in packages.schema.fields}
    cols.update({"id": F.abs(F.xxhash64(F.lit("package"), F.col("_amt"))),
                 "amount": F.col("_amt"), "bonus_amount": F.col("_bonus"),
                 "is_sync": F.lit(0), "center_key": F.lit(""), "updated_by": F.lit(by),
                 "created_at": stamp, "updated_at": stamp, "updated_at_dt": stamp,
                 "updated_at_unixtime": F.coalesce(F.unix_seconds(stamp), F.lit(0)),
                 "center_code": F.lit("CENTER_1")})
    added = new.select(*[cols[f.name].cast(f.dataType).alias(f.name)
                         for f in packages.schema.fields]).withColumn("is_new", F.lit(True))
    return updated.unionByName(added)
