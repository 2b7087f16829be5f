"""Game report, game lookups and the game and package catalogues.

Games, setups, devices and packages are small dimensions whose size does not
grow with the ledgers; they are broadcast after a size check.  The ledgers
are never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arcwallet.functions.joins import broadcast_bounded, lowest_id_per_key
from arcwallet.functions.periods import VENUE_TZ, on_days
from arcwallet.functions.plays import is_live, report_play


def game_catalog(games: DataFrame) -> DataFrame:
    """All games by name, inactive ones included."""
    return games.select("id", "game_name", "status").orderBy("game_name", "id")


def package_catalog(packages: DataFrame) -> DataFrame:
    """All top-up packages by amount; repeated amounts stay separate rows."""
    return packages.select("id", "amount", "bonus_amount").orderBy("amount", "id")


def lookup_games(keys: DataFrame, games: DataFrame, on: str = "name",
                 key_col: str = "key") -> DataFrame:
    """Attach the lowest-id game whose name (or id) equals each key exactly."""
    if on == "name":
        first = lowest_id_per_key(games.select("id", "game_name", "status"), "game_name")
        dim = first.select(F.col("game_name").alias("_k"), F.col("id").alias("game_id"),
                           "status")
    elif on == "id":
        first = lowest_id_per_key(games.select("id", "game_name", "status")
                                  .withColumn("_k", F.col("id")), "_k")
        dim = first.select("_k", F.col("id").alias("game_id"), "game_name", "status")
    else:
        raise ValueError("on must be 'name' or 'id'")
    dim = broadcast_bounded(dim)
    return (keys.join(dim, keys[key_col] == dim["_k"], "left").drop("_k"))


def game_names_in_billing(billing: DataFrame) -> DataFrame:
    """Distinct non-null ``log_game`` values of the billing ledger."""
    return (billing.select("log_game").filter(F.col("log_game").isNotNull())
            .distinct())


def game_revenue_report(billing: DataFrame, setups: DataFrame, games: DataFrame,
                        start, end, tz: str = VENUE_TZ) -> DataFrame:
    """Sessions and revenue of report plays per (game, device type, price).

    Plays join their setup and the setup's game (both broadcast, unmatched
    plays kept); groups use the raw values, and missing parts are shown as
    ``Unknown Game``, ``Unknown Device`` and 0 after grouping.
    """
    plays = billing.filter(on_days("created_at", start, end, tz) & is_live() & report_play())
    s = broadcast_bounded(setups.select(F.col("id").alias("s_id"),
                                        F.col("amount").alias("price"),
                                        "device_type", F.col("game_id").alias("s_game")))
    g = broadcast_bounded(games.select(F.col("id").alias("g_id"), "game_name"))
    joined = (plays.select("setup_id", "amount")
              .join(s, F.col("setup_id") == F.col("s_id"), "left")
              .join(g, F.col("s_game") == F.col("g_id"), "left"))
    grouped = (joined.groupBy("game_name", "device_type", "price")
               .agg(F.count(F.lit(1)).cast("bigint").alias("sessions"),
                    F.sum("amount").cast("bigint").alias("revenue")))
    return grouped.select(
        F.coalesce("game_name", F.lit("Unknown Game")).alias("game_name"),
        F.coalesce("device_type", F.lit("Unknown Device")).alias("device_type"),
        F.coalesce("price", F.lit(0)).cast("bigint").alias("price"),
        "sessions", "revenue")


def game_performance(report: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Revenue per session, share of the total and performance tier.

    The total is a window over the aggregated report (one row per game
    group), never over the ledger.  Tiers, first match: share >= 80
    ``Top Performer``, >= 50 ``Good``, <= 20 ``Needs Attention``, else
    ``Average``; with a non-positive total the share is null and the tier
    ``Average``.
    """
    w = Window.partitionBy(*(by or []))
    total = F.sum("revenue").over(w)
    share = F.when(total > 0, F.col("revenue").cast("double") / total.cast("double") * 100.0)
    out = (report
           .withColumn("revenue_per_session",
                       F.when(F.col("sessions") > 0,
                              F.col("revenue").cast("double") / F.col("sessions").cast("double")))
           .withColumn("share", share))
    tier = (F.when(F.col("share").isNull(), F.lit("Average"))
            .when(F.col("share") >= 80, F.lit("Top Performer"))
            .when(F.col("share") >= 50, F.lit("Good"))
            .when(F.col("share") <= 20, F.lit("Needs Attention"))
            .otherwise(F.lit("Average")))
    return out.withColumn("tier", tier)


def game_totals(report: DataFrame) -> DataFrame:
    """Footer of the game report: rows, sessions, revenue, mean per row."""
    games = F.count(F.lit(1)).cast("bigint")
    revenue = F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint")
    return report.agg(
        games.alias("games"),
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        revenue.alias("revenue"),
        F.when(games > 0, revenue.cast("double") / games.cast("double"))
        .otherwise(F.lit(0.0)).alias("mean_revenue"))
