"""Bounds, defaults and run settings shared by the operators."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    """Thresholds and constants of the valuation data work.

    All range bounds are inclusive unless the name says otherwise.
    """

    # Valuations outside this range are dropped in staging.
    woz_min: int = 50_000
    woz_max: int = 10_000_000
    # Floor area kept in staging, otherwise set to null.
    area_min: float = 15.0
    area_max: float = 500.0
    # Year built kept in staging, otherwise set to null.
    year_min: int = 1600
    year_max: int = 2024
    # Reference date; building age is year(as_of) minus year built.
    as_of: _dt.date = _dt.date(2024, 6, 1)
    # District measures kept when inside these ranges.
    district_value_range: tuple[float, float] = (50_000.0, 5_000_000.0)
    district_income_range: tuple[float, float] = (10_000.0, 200_000.0)
    district_owner_range: tuple[float, float] = (0.0, 100.0)
    district_density_range: tuple[float, float] = (0.0, 30_000.0)
    seed: int = 42
    test_share_pct: int = 20
    # Request rules: house number inclusive, area exclusive, year inclusive.
    request_number_range: tuple[int, int] = (1, 9999)
    request_area_exclusive: tuple[float, float] = (10.0, 600.0)
    rate_limit_per_minute: int = 60
    # Monthly quota by plan; any other plan text gets `quota_default`.
    quota_by_plan: dict = field(
        default_factory=lambda: {"free": 10, "pro": 500, "enterprise": 999_999}
    )
    quota_default: int = 10
    # Rule-based valuation: euros per square metre at score 6.
    rule_rate_per_m2: float = 3800.0
    band_low: float = 0.88
    band_high: float = 1.12
    confidence_level_pct: int = 80


DEFAULT = Settings()
