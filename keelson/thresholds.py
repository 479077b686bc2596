"""Per-fleet threshold overrides, stored next to the fleet's tables in `thresholds.json`. All settings are optional:

{"speed_loss": {"warning_pct": 8, "critical_pct": 12},
 "etl_filters": {"max_wind_scale": 4, "min_hours_full_speed": 22},
 "alert": {"dedup_window_hours": 24, "max_alerts_per_day_per_ship": 3}}
"""

import json
import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import SparkSession

from keelson.alerts.readings import AlertPolicy
from keelson.cleaning.features import SteadyStateLimits
from keelson.sources.files import Folder

THRESHOLDS_FILE = "thresholds.json"

# Map each config key to the field it sets.
_STEADY_SETTINGS = {
    "etl_filters.min_hours_full_speed": "min_hours",
    "etl_filters.max_wind_scale": "max_beaufort",
}
_ALERT_SETTINGS = {
    "speed_loss.warning_pct": "warning_pct",
    "speed_loss.critical_pct": "critical_pct",
    "alert.dedup_window_hours": "resend_after",
    "alert.max_alerts_per_day_per_ship": "daily_cap",
}


@dataclass(frozen=True)
class Thresholds:
    """Steady-state limits and alert policy for a fleet."""

    steady: SteadyStateLimits = SteadyStateLimits()
    alerts: AlertPolicy = AlertPolicy()

    @classmethod
    def from_json(cls, text: str) -> "Thresholds":
        """Parse JSON. Unknown keys and non-numeric or non-finite values raise ValueError instead of using defaults."""
        config = json.loads(text)
        if not isinstance(config, dict) or not all(
            isinstance(section, dict) for section in config.values()
        ):
            raise ValueError(f"{THRESHOLDS_FILE} must hold an object of sections")
        overrides = {
            f"{prefix}.{name}": value
            for prefix, section in config.items()
            for name, value in section.items()
        }
        for name, value in overrides.items():
            if name not in _STEADY_SETTINGS | _ALERT_SETTINGS:
                raise ValueError(f"{THRESHOLDS_FILE} has the unknown setting {name}")
            if type(value) not in (int, float) or not math.isfinite(value):
                raise ValueError(f"{name} must be a number")
        steady_kwargs, alert_kwargs = (
            {
                field: overrides[name]
                for name, field in settings.items()
                if name in overrides
            }
            for settings in (_STEADY_SETTINGS, _ALERT_SETTINGS)
        )
        if "resend_after" in alert_kwargs:
            alert_kwargs["resend_after"] = timedelta(hours=alert_kwargs["resend_after"])
        return cls(SteadyStateLimits(**steady_kwargs), AlertPolicy(**alert_kwargs))


def read_thresholds(spark: SparkSession, data_dir: str) -> Thresholds:
    """Read the thresholds file in `data_dir`, or return the defaults if it does not exist."""
    folder = Folder(spark, data_dir)
    return (
        Thresholds.from_json(folder.read_text(THRESHOLDS_FILE))
        if folder.exists(THRESHOLDS_FILE)
        else Thresholds()
    )
