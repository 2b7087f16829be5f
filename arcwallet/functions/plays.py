"""What counts as a game play, and other row predicates on the ledgers.

The venue software uses three different definitions of a play:

* ranking (top and lowest games, play revenue): the game name contains none
  of ``recharge``, ``package``, ``vip`` in any case;
* the game report: a non-empty name without ``recharge`` or ``package`` in any
  case, not refunded (VIP rooms are plays here);
* customer history: a name without ``Recharge`` or ``Package``, matched
  case-sensitively.

A null name is never a play.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that mark a billing row as a top-up or lounge entry rather than a play.
RANK_EXCLUDED = ("recharge", "package", "vip")
REPORT_EXCLUDED = ("recharge", "package")
HISTORY_EXCLUDED = ("Recharge", "Package")


def _contains_none(col: Column, words, ignore_case: bool) -> Column:
    text = F.lower(col) if ignore_case else col
    hit = F.lit(False)
    for w in words:
        hit = hit | text.contains(w)
    return ~hit


def is_live(col: str = "is_deleted") -> Column:
    """A ledger row that has not been soft-deleted (``'NO'`` exactly).

    Null for a null flag, which a filter drops; kept as a bare comparison so
    that Parquet scans can skip row groups on it.
    """
    return F.col(col) == F.lit("NO")


def rank_play(log_game: str = "log_game") -> Column:
    c = F.col(log_game)
    return F.coalesce(c.isNotNull() & _contains_none(c, RANK_EXCLUDED, True),
                      F.lit(False))


def game_play(log_game: str = "log_game") -> Column:
    """A non-empty game name without ``recharge`` or ``package`` in any case,
    whether or not the play was refunded."""
    c = F.col(log_game)
    return F.coalesce(c.isNotNull() & (c != F.lit("")) & _contains_none(c, REPORT_EXCLUDED, True),
                      F.lit(False))


def report_play(log_game: str = "log_game", is_refund: str = "is_refund") -> Column:
    c = F.col(log_game)
    return F.coalesce(
        c.isNotNull() & (c != F.lit(""))
        & _contains_none(c, REPORT_EXCLUDED, True)
        & (F.col(is_refund) == F.lit("NO")),
        F.lit(False))


def history_play(log_game: str = "log_game") -> Column:
    c = F.col(log_game)
    return F.coalesce(c.isNotNull() & _contains_none(c, HISTORY_EXCLUDED, False),
                      F.lit(False))


def refundable_play(log_game: str = "log_game") -> Column:
    """A play a refund may apply to: non-empty name, no top-up words (exact case)."""
    c = F.col(log_game)
    return F.coalesce(c.isNotNull() & (c != F.lit(""))
                      & _contains_none(c, HISTORY_EXCLUDED, False), F.lit(False))
