"""Run settings shared by every model."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    """Parameters of a build. Defaults reproduce the standard project behaviour."""

    # Baseline method preferred when a retailer and product have several.
    preferred_baseline_method: str = "prior_8_weeks"
    # Attribution window used for weekly spend and headline comparisons.
    standard_attribution_window: str = "7d_click"
    # Upper-cased retailer ids that are suspected duplicates of another retailer.
    duplicate_retailer_watchlist: tuple[str, ...] = ("R00000002",)
    # First and last day of the calendar dimension.
    spine_start: _dt.date = field(default=_dt.date(2021, 1, 1))
    spine_end: _dt.date = field(default=_dt.date(2024, 12, 31))
    # Lookup tables at or below this many rows are broadcast to every task.
    broadcast_row_limit: int = 200_000
    # Salts for the campaign-exposure join: a best-selling product's week is joined
    # by this many tasks, each with a copy of that week's campaigns.
    exposure_salt_buckets: int = 4
    # When several calendar promotions match one point-of-sale week, keep only the one
    # with the latest start (then the lowest promo id) instead of repeating the row.
    one_promo_per_week: bool = False
