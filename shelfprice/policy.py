"""The business parameters of pricing: every weight, threshold and default in one place.

All policies are frozen. Derive a variant with ``dataclasses.replace`` and pass it to the job.
"""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

# Default pricing date for reports that run over a data folder.
PRICING_DATE = date(2026, 4, 1)

# Cluster ID for unassigned stores. It is scored like any other cluster.
NO_CLUSTER = -1
CLUSTER_COUNT = 5
CLUSTER_SEED = 42

# Fallback price elasticity for items without a coefficient.
DEFAULT_ELASTICITY = -1.2

# Item tiers, from least to most noticeable to shoppers.
LONG_TAIL = "Long-tail"
BACKGROUND = "Background"
TRAFFIC_DRIVER = "Traffic Driver"
SUPER_KVI = "Super KVI"
TIERS = (LONG_TAIL, BACKGROUND, TRAFFIC_DRIVER, SUPER_KVI)
KVI_TIERS = (TRAFFIC_DRIVER, SUPER_KVI)

# Inventory flags.
OK = "ok"
HOLD = "hold"
MARKDOWN = "markdown"


@dataclass(frozen=True)
class ScoringPolicy:
    """Parameters for combining an item's signals into its 0-100 key value item (KVI) score."""

    # Sales velocity is a weighted sum of the 13-week and 365-day averages.
    recent_velocity_share: float = 0.6
    yearly_velocity_share: float = 0.4

    # Weights of the four scaled signals.
    velocity_weight: float = 0.35
    breadth_weight: float = 0.25
    frequency_weight: float = 0.20
    full_price_weight: float = 0.20

    # Bonus for items on the manually curated list, and the discount rate for items without sales.
    listed_bonus: float = 10.0
    unsold_discount_rate: float = 0.5

    # Maximum score of each tier. Anything above the last one is a Super KVI.
    tier_ceilings: tuple[tuple[str, float], ...] = (
        (LONG_TAIL, 20.0),
        (BACKGROUND, 50.0),
        (TRAFFIC_DRIVER, 80.0),
    )


@dataclass(frozen=True)
class InventoryPolicy:
    """Stock thresholds that trigger a markdown or a hold, and the markdown depths."""

    # Values that the stock system uses for its two flags.
    discontinued_statuses: tuple[str, ...] = ("discontinue", "discontinued")
    perishable_flags: tuple[str, ...] = ("1", "Y", "True", "true")

    # Rule thresholds.
    clearance_cover_ratio: float = 1.5
    shelf_life_share: float = 0.6
    seasonal_cover_days: float = 45.0
    seasonal_trend: float = -0.15
    replenish_cover_days: float = 7.0

    # Markdown depths, as fractions of the price.
    clearance_depth: float = 0.30
    zero_sales_depth: float = 0.20
    perishable_depth: float = 0.15
    seasonal_depth: float = 0.10

    # A full-price sibling within this relative price tolerance limits a markdown to capped_depth.
    sibling_tolerance: float = 0.15
    capped_depth: float = 0.10

    def __post_init__(self) -> None:
        if not 0 < self.sibling_tolerance <= 0.5:
            raise ValueError("sibling_tolerance must be above 0 and at most 0.5")


class BlendWeights(NamedTuple):
    """The weights of the three candidate prices in a recommendation."""

    demand: float
    economics: float
    category: float


@dataclass(frozen=True)
class PricingPolicy:
    """Parameters for computing, blending and bounding candidate prices."""

    # Blend weights per tier. Unknown tiers fall back to the background weights.
    blends: tuple[tuple[str, BlendWeights], ...] = (
        (SUPER_KVI, BlendWeights(0.50, 0.31, 0.19)),
        (TRAFFIC_DRIVER, BlendWeights(0.45, 0.37, 0.18)),
        (BACKGROUND, BlendWeights(0.24, 0.53, 0.23)),
        (LONG_TAIL, BlendWeights(0.20, 0.58, 0.22)),
    )

    # Maximum price change for an item with score 0. The bounds narrow as the score approaches 100.
    max_cut: float = 0.30
    max_rise: float = 0.15

    # Demand: the price cut per unit of elasticity, and the price multiplier for low stock.
    cut_per_elasticity: float = 0.15
    hold_factor: float = 1.02

    # Economics: the lowest acceptable price as a multiple of cost.
    margin_floor: float = 1.20

    # Category: stock cover above this multiple of planned cover scales the price by the factor.
    overstock_ratio: float = 1.2
    overstock_factor: float = 0.98


@dataclass(frozen=True)
class Policy:
    """The policies for all stages of a pricing run."""

    scoring: ScoringPolicy = ScoringPolicy()
    inventory: InventoryPolicy = InventoryPolicy()
    pricing: PricingPolicy = PricingPolicy()
