"""Frozen configuration objects. Defaults are the production constants."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class RuleConfig:
    """Thresholds of the streaming rule alerts and the additive rule score."""

    high_amount: float = 2000.0
    burst_window: str = "5 seconds"
    burst_min_count: int = 3
    burst_high_count: int = 5
    repeat_lookback: int = 100
    repeat_min_count: int = 3


@dataclass(frozen=True)
class RiskConfig:
    """Weights and thresholds of the five-factor risk score.

    Factors are scored in integer hundredths and weights are integer
    percentages, so scores and level cut-offs are exact.
    """

    amount_history: int = 100
    device_history: int = 20
    weights: tuple[int, int, int, int, int] = (30, 25, 20, 15, 10)
    alert_threshold: float = 0.4
    reason_cutoff: float = 0.7
    # Rows per user history chunk; a hot user is split into chunks of this
    # many rows, each carrying the last ``amount_history`` rows of the
    # previous chunk as context.
    chunk_rows: int = 1_000_000
    # Time bucket (seconds) used to number a user's rows in parallel; must
    # divide a day so that daily counters can be assembled from buckets.
    bucket_seconds: int = 3600


@dataclass(frozen=True)
class WindowConfig:
    """Window analytics sizes."""

    window_seconds: int = 60
    live_window: str = "1 minute"
    live_slide: str = "30 seconds"
    top_n: int = 5


@dataclass(frozen=True)
class MonitoringConfig:
    """Look-backs and breach limits of the monitoring checks."""

    health_lookback_minutes: int = 15
    max_critical: int = 10
    max_avg_score: float = 0.8
    max_avg_latency_s: float = 60.0
    max_latency_s: int = 300
    escalate_above: int = 5
    low_volume_below: int = 10
    storage_warning_gb: float = 100.0
    retention_days: int = 90
    raw_file_days: int = 30


@dataclass(frozen=True)
class Settings:
    rules: RuleConfig = field(default_factory=RuleConfig)
    risk: RiskConfig = field(default_factory=RiskConfig)
    windows: WindowConfig = field(default_factory=WindowConfig)
    monitoring: MonitoringConfig = field(default_factory=MonitoringConfig)


DEFAULT = Settings()
