"""Parameters of a detection run, with the production defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

FAITHFUL = "faithful"
DEDUP = "dedup"


@dataclass(frozen=True)
class DetectionConfig:
    """Everything a detection run depends on; operators never read the clock.

    ``mode="faithful"`` counts a transaction once per matching lookup row, as
    the production rule does (duplicate sites, order headers, profile rows and
    tied latest costs all multiply).  ``mode="dedup"`` counts each transaction
    once and resolves tied latest costs to the highest.
    """

    as_of: dt.datetime = dt.datetime(2025, 7, 1, 0, 0, 0)
    lookback: dt.timedelta = dt.timedelta(hours=24)
    threshold: float = 1000.0
    reconcile_floor: dt.datetime = dt.datetime(2024, 1, 1)
    tran_type: str = "183"
    order_marker: str = "RS"
    site_type: str = "FC"
    reason_type: str = "RECEIPT DAMAGED"
    mode: str = FAITHFUL
    notify_threshold: float = 1000.0
    recent_window: dt.timedelta = dt.timedelta(minutes=5)
    legacy_cutover: dt.date = dt.date(2021, 1, 4)
    extra: dict = field(default_factory=dict)

    @property
    def since(self) -> dt.datetime:
        """Lower bound of the look-back window (inclusive; no upper bound)."""
        return self.as_of - self.lookback

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of.date()

    def with_(self, **changes) -> "DetectionConfig":
        return replace(self, **changes)


DEFAULT = DetectionConfig()
