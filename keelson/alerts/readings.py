"""Alert levels and fleet-wide statistics for the monitor feed."""

import json
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.calendar import DAY_MICROS, month_of
from keelson.functions.cells import finite_or_null

LEVELS = ("normal", "warning", "critical")

# 2^14 HyperLogLog registers estimate the distinct ship count with about 1% error.
_SHIP_SKETCH_BITS = 14


@dataclass(frozen=True)
class AlertPolicy:
    """Alert thresholds and per-ship notification rate limits."""

    warning_pct: float = 8.0
    critical_pct: float = 12.0
    resend_after: timedelta = timedelta(hours=24)
    daily_cap: int = 3

    def __post_init__(self):
        if self.warning_pct > self.critical_pct:
            raise ValueError("the warning threshold must not exceed the critical one")
        if self.resend_after < timedelta(0) or self.daily_cap < 0:
            raise ValueError("the resend window and the daily cap must not be negative")

    @classmethod
    def from_file(cls, path: str) -> "AlertPolicy":
        """Read a JSON object with any of `warning_pct`, `critical_pct`, `resend_after_hours` and `daily_cap`."""
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        if "resend_after_hours" in settings:
            settings["resend_after"] = timedelta(
                hours=settings.pop("resend_after_hours")
            )
        return cls(**settings)

    @property
    def resend_micros(self) -> int:
        """The resend window in microseconds."""
        return self.resend_after // timedelta(microseconds=1)

    @property
    def period_micros(self) -> int:
        """The time bucket size used to partition the work: the resend window, or one day if the window is zero."""
        return self.resend_micros or DAY_MICROS

    def level(self, loss_pct: Column) -> Column:
        """Return the index into `LEVELS` for a speed-loss percentage."""
        return (
            F.when(loss_pct >= self.critical_pct, 2)
            .when(loss_pct >= self.warning_pct, 1)
            .otherwise(0)
        )


def level_name(level: Column) -> Column:
    """Return the level name for an index into `LEVELS`."""
    return F.get(F.lit(list(LEVELS)), level)


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return the readings with a finite `reported_loss_pct`."""
    return readings.filter(finite_or_null(F.col("reported_loss_pct")).isNotNull())


def compute_monthly_percentiles(
    readings: DataFrame, policy: AlertPolicy = AlertPolicy()
) -> DataFrame:
    """Approximate the fleet's monthly p50 and p97 speed loss, and the counts of reporting and alert-level ships."""
    loss = F.col("reported_loss_pct")
    ship_hash = F.xxhash64("ship_id")

    def estimate_distinct_count(column: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, _SHIP_SKETCH_BITS))

    deduplicated = (
        filter_valid_readings(readings)
        .select("reading_id", "ship_id", "read_at", loss)
        .distinct()
    )
    quantiles = F.percentile_approx(loss, [0.5, 0.97])
    return deduplicated.groupBy(month_of(F.col("read_at")).alias("month_start")).agg(
        F.count("*").alias("n_readings"),
        estimate_distinct_count(ship_hash).alias("n_ships"),
        estimate_distinct_count(F.when(loss >= policy.warning_pct, ship_hash)).alias(
            "n_ships_alerting"
        ),
        quantiles[0].alias("p50_pct"),
        quantiles[1].alias("p97_pct"),
    )
