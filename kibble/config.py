"""Parameters of the order build, frozen so that a run is fully described by them.

Defaults reproduce the shop's published generator: its taxonomy, weights, rates and
date span. Every value can be overridden with ``dataclasses.replace``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

# Product taxonomy: category name and its whole-word keywords, in priority order.
# The first category with a keyword hit wins.
TAXONOMY: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("food", ("food", "feed")),
    ("treats", ("treats",)),
    ("toys", ("toys", "games")),
    ("health", ("health", "vitamins", "supplements", "pharmacy", "pill", "dental",
                "healthcare", "pills", "flea")),
    ("accessories", ("accessories", "lighting")),
    ("beds", ("beds", "blankets")),
    ("scratchers", ("scratchers",)),
    ("cages & enclosures", ("cages", "enclosures", "habitat", "crates")),
    ("grooming", ("grooming",)),
    ("bowls & feeding", ("bowls", "feeding", "feeder", "feeders")),
    ("heaters & thermometers", ("heaters", "thermometers")),
    ("collars & harnesses", ("collars", "harnesses")),
    ("gift", ("gift", "gifts")),
    ("litter", ("litter", "potty")),
    ("fish", ("fish",)),
    ("farm animal", ("farm animal",)),
    ("horse", ("horse",)),
    ("bird", ("bird",)),
    ("reptiles", ("reptile", "reptiles")),
)
DEFAULT_CATEGORY = "other"

# Payment types and their weights.
PAYMENT_WEIGHTS: tuple[tuple[str, float], ...] = (
    ("Card", 0.4), ("Internet Banking", 0.1), ("UPI", 0.4), ("Wallet", 0.1),
)

# Reasons given to a failed payment, equally likely.
FAILURE_REASONS: tuple[str, ...] = (
    "Insufficient Funds", "Invalid Payment Details", "Transaction Timedout",
)

# Canonical spellings of the buyer countries.
COUNTRIES: tuple[str, ...] = ("USA", "Canada", "Australia", "United Kingdom", "Mexico")

# Hour-of-day weights on Monday to Friday: hours 18-21 weigh 5, the others 1.
WEEKDAY_HOUR_WEIGHTS: tuple[int, ...] = (1,) * 18 + (5,) * 4 + (1,) * 2
# Hour-of-day weights on Saturday and Sunday: uniform.
WEEKEND_HOUR_WEIGHTS: tuple[int, ...] = (1,) * 24

# Category sets that make up the product pools.
POOL_CATEGORIES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("favourites", ("food", "treats", "health")),
    ("canada", ("gift", "toys", "accessories")),
    ("mexico", ("grooming", "fish", "treats")),
)
ALL_POOL = "all"


@dataclass(frozen=True)
class AffinityRule:
    """Send a row to ``pool`` with ``probability`` when its country equals ``country``.

    ``country=None`` applies to every row, NULL country included.
    """

    country: str | None
    probability: float
    pool: str


# Ordered pool rules; the first that fires wins, the rest fall back to the whole catalog.
AFFINITY_RULES: tuple[AffinityRule, ...] = (
    AffinityRule("Canada", 0.6, "canada"),
    AffinityRule("Mexico", 0.6, "mexico"),
    AffinityRule(None, 0.25, "favourites"),
)


@dataclass(frozen=True)
class LocationConfig:
    """How many places each city source contributes, and which ones qualify."""

    us_k: int = 1400
    ca_k: int = 100
    world_k: int = 200
    postal_letters: tuple[str, ...] = ("L", "M", "K", "N")
    world_countries: tuple[str, ...] = ("Australia", "United Kingdom", "Mexico")


@dataclass(frozen=True)
class OrderConfig:
    """Parameters of the customer, order and fault draws."""

    seed: int = 1
    start: datetime = datetime(2022, 1, 1)
    end: datetime = datetime(2024, 12, 31)
    site: str = "shop.example.com"
    customer_cap: int = 4000
    orders_per_customer: float = 2.5
    recurring_fraction: float = 0.2
    repeat_every_days: int = 14
    repeats: int = 4
    qty_low: int = 1
    qty_high: int = 5
    payment_weights: tuple[tuple[str, float], ...] = PAYMENT_WEIGHTS
    fail_probability: float = 0.2
    failure_reasons: tuple[str, ...] = FAILURE_REASONS
    weekday_hour_weights: tuple[int, ...] = WEEKDAY_HOUR_WEIGHTS
    weekend_hour_weights: tuple[int, ...] = WEEKEND_HOUR_WEIGHTS
    affinity_rules: tuple[AffinityRule, ...] = AFFINITY_RULES
    fault_fraction: float = 0.05
    fault_probability: float = 0.33
    fault_qty_low: int = 0
    fault_qty_high: int = 99
    markdown_months: tuple[int, ...] = (10, 11, 12)
    markdown_factor: float = 0.75


@dataclass(frozen=True)
class BuildConfig:
    """Everything a full dataset build needs."""

    orders: OrderConfig = field(default_factory=OrderConfig)
    locations: LocationConfig = field(default_factory=LocationConfig)
