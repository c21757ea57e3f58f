"""Column names and modelling defaults shared by all operators.

A :class:`GridSpec` names the entity, time and count columns of a demand grid
and carries the bucket width, lag set and rolling windows.  Operators take a
spec so that the same code serves any keyed event table.
"""

from __future__ import annotations

from dataclasses import dataclass

# Lags in buckets: the previous four intervals, the same time yesterday and a week ago.
DEFAULT_LAGS = (1, 2, 4, 8, 96, 672)
# Trailing windows (in buckets) for rolling mean and sample deviation.
DEFAULT_ROLLING = (4, 8)
# Hours counted as peak demand (morning and evening rush).
PEAK_HOURS = (7, 8, 9, 17, 18, 19, 20)

# Thresholds used by monitoring, drift and the promotion gate.
DEGRADATION_PCT = 0.15          # alert when rolling error exceeds baseline by 15%
DEGRADATION_RUN = 4             # ... for this many consecutive timestamps
MONITOR_WINDOW = 96             # rolling window in timestamps (24 hours of 15-minute buckets)
MONITOR_MIN_OBS = 4             # rolling value needs at least this many timestamps
PSI_BINS = 10
PSI_EPSILON = 1e-4
PSI_MODERATE = 0.10
PSI_SIGNIFICANT = 0.25
KS_P_VALUE = 0.05
KS_STATISTIC = 0.10
MIN_IMPROVEMENT = 0.03          # challenger must beat champion MAE by 3%
MAX_HIGH_ZONE_REGRESSION = 0.02 # ... and lose at most 2% on high-demand zones
HIGH_DEMAND_K = 52              # top fifth of 262 zones


@dataclass(frozen=True)
class GridSpec:
    """Names and shape of a demand grid.

    ``entity`` is the key of one series (a pickup zone), ``time`` the bucket
    start, ``value`` the count.  ``bucket_minutes`` must divide a day.
    """

    entity: str = "PULocationID"
    time: str = "timestamp"
    value: str = "demand"
    bucket_minutes: int = 15
    lags: tuple = DEFAULT_LAGS
    rolling: tuple = DEFAULT_ROLLING

    @property
    def buckets_per_day(self) -> int:
        return 24 * 60 // self.bucket_minutes

    @property
    def interval(self) -> str:
        return f"{self.bucket_minutes} minutes"

    def feature_columns(self) -> list[str]:
        """Model inputs in their fixed order; the entity id is the first input."""
        cols = [self.entity, "hour", "minute", "dayofweek", "is_weekend", "time_slot_of_day"]
        cols += [f"lag_{k}" for k in self.lags]
        if 1 in self.lags and 2 in self.lags:
            cols.append("demand_trend_15m")
        for n in self.rolling:
            cols += [f"rolling_mean_{n}", f"rolling_std_{n}"]
        return cols

    @property
    def longest_lag(self) -> str:
        return f"lag_{max(self.lags)}"


DEFAULT_SPEC = GridSpec()


@dataclass(frozen=True)
class GbtParams:
    """Boosted-tree settings: small forests of shallow trees on sampled rows and inputs, one each round.

    Training ends after ``patience`` rounds that haven't lowered the validation error by the share ``least_gain``; ``max_iter`` only
    bounds a training whose error keeps falling.  Without validation rows a training has ``fixed_rounds``.
    """

    max_iter: int = 100
    fixed_rounds: int = 10
    patience: int = 3
    least_gain: float = 0.0005
    trees_per_round: int = 2
    max_depth: int = 6
    step_size: float = 0.5
    max_bins: int = 128
    subsampling_rate: float = 0.8
    feature_subset: str = "0.8"
    seed: int = 42
