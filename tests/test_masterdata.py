"""Master-data merges against plain-Python replays of the changes."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from arcwallet.operators import masterdata as md
from arcwallet.sources.tables import load
from tests.conftest import sample_dir


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


STAMPS = ("created_at", "updated_at", "updated_at_dt", "updated_at_unixtime", "is_sync", "center_code")


def _merge_games_by_hand(games, changes):
    state = {}
    def first(g):
        return (g["id"],) + tuple((g[k] is not None, g[k] or "")
                                  for k in ("game_name", "status", "updated_by"))
    for g in sorted(games, key=first):
        state.setdefault(g["id"], {k: g[k] for k in ("game_name", "status", "updated_by", *STAMPS)})
    for c in sorted(changes, key=lambda c: (c["ts"], c["change_id"])):
        gid, act = c["game_id"], c["action"]
        if gid is None:
            continue
        name = (c["game_name"] or "").strip()
        valid = (c["game_name"] is not None and 0 < len(name) <= 100
                 and c["status"] in ("ACTIVE", "INACTIVE"))
        if act == "CREATE":
            if valid and gid not in state:
                state[gid] = {"game_name": name, "status": c["status"], "updated_by": c["updated_by"],
                              "created_at": c["ts"], "updated_at": None, "updated_at_dt": c["ts"],
                              "updated_at_unixtime": 0, "is_sync": 0, "center_code": "CENTER_1"}
        elif gid not in state:
            continue
        elif act == "UPDATE":
            if valid:
                state[gid] |= {"game_name": name, "status": c["status"], "updated_by": c["updated_by"], **_stamped(c)}
        elif act == "TOGGLE":
            g = state[gid]
            g["status"] = "INACTIVE" if g["status"] == "ACTIVE" else "ACTIVE"
            g |= {"updated_by": c["updated_by"], **_stamped(c)}
        elif act == "DELETE":
            del state[gid]
    return {k: tuple(v.values()) for k, v in state.items()}


def _stamped(change):
    return {"updated_at": change["ts"], "updated_at_dt": change["ts"], "updated_at_unixtime": int(change["ts"].timestamp())}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_game_merge_matches_replay_by_hand(spark, scale):
    folder = sample_dir(scale)
    snap, rejected = md.merge_games(load(spark, folder, "games"),
                                    load(spark, folder, "game_changes"))
    assert snap.columns == load(spark, folder, "games").columns
    columns = ["game_name", "status", "updated_by", *STAMPS]
    table = snap.select("id", *columns).toArrow().to_pylist()
    got = {r["id"]: tuple(r[c] for c in columns) for r in table}
    assert got == _merge_games_by_hand(_rows(folder, "games"), _rows(folder, "game_changes"))
    for r in rejected.collect():
        assert r.name_error or r.status_error


def test_merging_no_changes_leaves_all_columns(spark):
    games = load(spark, sample_dir("sf0.01"), "games")
    snap, rejected = md.merge_games(games, load(spark, sample_dir("sf0.01"), "game_changes").limit(0))
    assert rejected.isEmpty() and sorted(map(tuple, snap.collect())) == sorted(map(tuple, games.collect()))


def test_names_of_white_space_are_refused(spark):
    """Made-up changes, each with one fault or none."""
    long = "x" * 100
    changes = spark.createDataFrame(
        [(1, "CREATE", "\t\n", "ACTIVE"), (2, "UPDATE", f" {long}\t", "ACTIVE"), (3, "UPDATE", long + "x", "active"), (4, "CREATE", "Dino", " "),
         (5, "CREATE", None, None), (6, "TOGGLE", None, None)], "change_id long, action string, game_name string, status string")
    got = {r.change_id: (r.name_error, r.status_error) for r in md.game_change_checks(changes).collect()}
    assert got == {1: ("Game name is required", None), 2: (None, None), 4: (None, "Status is required"),
                   3: ("Game name must be less than 100 characters", "Status must be either ACTIVE or INACTIVE"),
                   5: ("Game name is required", "Status is required")}


def test_created_rows_take_model_defaults(spark):
    folder = sample_dir("sf0.001")
    games, _ = md.merge_games(load(spark, folder, "games"), load(spark, folder, "game_changes"))
    customers = md.upsert_customers(load(spark, folder, "customers"),
                                    load(spark, folder, "customer_updates"))
    for snapshot in (games, customers):
        assert snapshot.filter("center_code is null or is_sync is null or center_key is null").isEmpty()
