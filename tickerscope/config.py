"""Metric sets and default settings of the screening jobs."""

from __future__ import annotations

from dataclasses import dataclass

# Score metrics where a higher value is better.
MAXIMIZE = (
    "market_cap",
    "avg_earnings_growth",
    "revenue_trend",
    "earnings_growth",
    "revenue_growth",
    "gross_margins",
    "ebitda_margins",
    "operating_margins",
)
# Score metrics where a lower value is better.
MINIMIZE = ("pe_ratio", "price_to_book", "price_to_sales", "audit_risk", "volatility")
METRICS = MAXIMIZE + MINIMIZE
# Inputs of the winner forecaster.
FEATURES = METRICS + ("ma_50", "ma_200")
# Columns that describe a stock's trend, used to find similar stocks.
TREND = (
    "ma_50",
    "ma_200",
    "revenue_trend",
    "earnings_growth",
    "revenue_growth",
    "gross_margins",
    "ebitda_margins",
    "operating_margins",
)
# Columns shown for each recommended stock.
DETAIL = ("market_cap", "earnings_growth", "revenue_growth", "volatility", "pe_ratio")

CRORE = 1e7
EXCHANGE_SUFFIX = ".NS"
DEFAULT_INDEX = "^SMX40"

# Objective coefficients: score variance, raw volatility, ticker diversity and
# (for the peer fit only) affinity to the leaders.
VARIANCE_PENALTY = 0.5
VOLATILITY_PENALTY = 0.5
DIVERSITY_BONUS = 0.1
AFFINITY_BONUS = 0.2
# Bounds of every fitted metric weight; the weights sum to one.
WEIGHT_MIN = 0.05
WEIGHT_MAX = 0.5

PERIODICITIES = ("M", "Q", "Y")


@dataclass(frozen=True)
class Settings:
    """One set of screening settings."""

    band_min: float = 500.0
    band_max: float = 1000.0
    periodicity: str = "M"
    index_symbol: str = DEFAULT_INDEX
    universe_size: int | None = None
    leaders: int = 10
    peers_per_leader: int = 5
    recommendations: int = 10
    test_share: float = 0.2
    seed: int = 42
    trees: int = 100
    max_depth: int = 10

    def __post_init__(self) -> None:
        if self.periodicity not in PERIODICITIES:
            raise ValueError(f"periodicity must be one of {PERIODICITIES}, got {self.periodicity!r}")
        if self.band_min > self.band_max:
            raise ValueError("band_min must not exceed band_max")

    @property
    def label_lead(self) -> int:
        """Panel rows between a row and the row whose winner labels it."""
        return 2 if self.periodicity == "Q" else 6

    @property
    def forecast_months(self) -> int:
        """Months from the latest period to the forecast date."""
        return 12 if self.periodicity == "Y" else 6


DEFAULT = Settings()
