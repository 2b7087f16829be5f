"""The reporting window used by the bundled report runners.

Report functions in ``arcwallet.operators`` take explicit dates; the runners
in ``arcwallet.plans`` fill them from a ``ReportWindow``.  The default window
covers February and March 2024, reported as of Tuesday 2024-03-12, which is
the period of the sample venue ledgers; pass another window for other dates.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from arcwallet.functions.periods import VENUE_TZ


@dataclass(frozen=True)
class ReportWindow:
    start: date
    end: date
    as_of: date
    tz: str = VENUE_TZ


DEFAULT_WINDOW = ReportWindow(start=date(2024, 2, 1), end=date(2024, 3, 31),
                              as_of=date(2024, 3, 12))
