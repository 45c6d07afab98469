"""Frozen defaults shared by every job.

All periods count rows (trading days), never calendar days.
"""

from __future__ import annotations

from dataclasses import dataclass

# Train/test boundary: train is date <= SPLIT_DATE, test is date > SPLIT_DATE.
SPLIT_DATE = "2015-01-01"

# Listings with an IPO on or after this day are not usable.
IPO_CUTOFF = "2021-01-01"

# Price-change thresholds in percent, in the order the ensemble scores them;
# 0 is the plain direction model.
THRESHOLDS = (0.0, 1.0, -1.0, 3.0, -3.0, 5.0, -5.0, 10.0, -10.0)

# Label horizons in rows.
LOOKAHEADS = (30, 60, 120)

# Wider thresholds whose accuracy is reported too; within 30 rows such changes are too rare to learn.
WIDE_THRESHOLDS = (15.0, -15.0, 20.0, -20.0)
WIDE_LOOKAHEADS = (60, 120)
DEFAULT_LOOKAHEAD = 30

# Window length in rows.
DEFAULT_TIMESTEP = 30

# Feature order is part of the model contract.
STANDARD_FEATURES = ("open", "high", "low", "adjusted_close", "volume")
MINMAX_FEATURES = (
    "rsi", "sma", "vwma", "bb_lower", "bb_middle", "bb_upper",
    "macd", "macd_signal", "macd_hist", "high_52w", "low_52w",
)
FEATURES = STANDARD_FEATURES + MINMAX_FEATURES

# Vendor endpoints a symbol request expects to find landed.
ENDPOINTS = (
    "TIME_SERIES_DAILY_ADJUSTED", "EARNINGS", "OVERVIEW",
    "INCOME_STATEMENT", "BALANCE_SHEET",
)
DAILY_ENDPOINT = "TIME_SERIES_DAILY_ADJUSTED"


@dataclass(frozen=True)
class IndicatorSettings:
    """Indicator periods and smoothing factors."""

    rsi_period: int = 14
    sma_period: int = 30
    vwma_period: int = 30
    bb_period: int = 5
    bb_width: float = 2.0
    # The MACD (12, 26, 9) averages use these rounded smoothing factors.
    macd_fast_alpha: float = 0.15
    macd_slow_alpha: float = 0.075
    macd_signal_alpha: float = 0.2
    macd_start: int = 26
    range_period: int = 252
    trailing_period: int = 30


INDICATORS = IndicatorSettings()


@dataclass(frozen=True)
class EligibilityRule:
    """A symbol qualifies with more than min_rows rows and a mean volume above min_mean_volume."""

    min_rows: int = 1000
    min_mean_volume: int = 100


ELIGIBILITY = EligibilityRule()


@dataclass(frozen=True)
class ModelSettings:
    """Sequence classifier settings.

    Model copies train side by side, each on its own range of at most batches_per_copy
    batches, and are averaged after every epoch. So more data means more copies, never
    longer tasks.
    """

    timestep: int = DEFAULT_TIMESTEP
    num_layers: int = 4
    hidden_size: int = 100
    dropout: float = 0.2
    learning_rate: float = 0.001
    epochs: int = 1
    batch_size: int = 60
    seed: int = 7
    batches_per_copy: int = 8
