"""Tunable parameters of the cleaning, matching and analysis steps."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Params:
    """One frozen parameter set shared by every operator.

    The defaults are the values the price analysis was calibrated with.
    """

    max_missing_share: float = 0.30
    price_min: float = 1.0
    price_max: float = 500_000.0
    z_threshold: float = 3.0
    iqr_multiplier: float = 1.5
    min_outlier_group: int = 5
    unit_price_min: float = 0.0
    unit_price_max: float = 50_000.0
    litre_min_quantity: float = 0.01
    max_outlier_share: float = 0.05
    fuzzy_threshold: float = 85.0
    brand_bonus: float = 10.0
    block_cap: int = 400
    min_corr_rows: int = 11
    premium_quantile: float = 0.75
    dedup_keys: tuple[str, ...] = ("store", "product_id")
    exact_keys: tuple[str, ...] = ("brand_clean", "quantity", "unit")
    quantiles: tuple[float, ...] = field(default=(0.25, 0.5, 0.75, 0.95, 0.97, 0.99))


DEFAULT = Params()
