"""Physics-based features derived from cleaned daily measurements."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.cleaning.reports import DAY_KEY
from keelson.functions.cells import null_as_false, lookup
from keelson.maintenance.events import FOULING_WEIGHTS

# Directions are reported in compass points from the bow.
COMPASS_POINTS = 16
WEATHER_COLUMNS = {
    "wind": ("wind_speed", "wind_direction"),
    "sea": ("sea_height", "sea_direction"),
    "swell": ("swell_height", "swell_direction"),
}

# In the Admiralty formula, power is proportional to speed cubed times displacement raised to this exponent.
DISPLACEMENT_EXPONENT = 2 / 3

# Ordinal encoding of propeller condition; higher means rougher.
PROPELLER_SCORES = {"Good": 1, "Fair": 2, "Poor": 3}


@dataclass(frozen=True)
class SteadyStateLimits:
    """Thresholds for a steady-state day: nearly all hours at full speed, in light wind."""

    min_hours: float = 22
    max_beaufort: float = 4

    def are_met(self) -> Column:
        """Return whether the day is steady. Used as a flag, not a filter: the fuel model also trains on unsteady days."""
        return null_as_false(
            (F.col("hours_full_speed") >= self.min_hours)
            & (F.col("wind_scale") <= self.max_beaufort)
        )

    def in_words(self) -> str:
        """Return a human-readable description of the thresholds for use in reports."""
        return f"at least {self.min_hours:g} hours at full speed in winds up to force {self.max_beaufort:g}"


def admiralty_term(speed: Column, displacement: Column) -> Column:
    """Compute the Admiralty term, which is proportional to propulsion power; null unless both inputs are positive."""
    return F.when(
        (speed > 0) & (displacement > 0),
        F.pow(speed, 3) * F.pow(displacement, DISPLACEMENT_EXPONENT),
    )


def weather_components(element: str) -> dict[str, Column]:
    """Resolve wind, sea or swell into longitudinal (`<element>_head`) and transverse (`<element>_beam`) components."""
    magnitude, direction = map(F.col, WEATHER_COLUMNS[element])
    angle = direction * (math.tau / COMPASS_POINTS)
    return {
        f"{element}_head": magnitude * F.cos(angle),
        f"{element}_beam": magnitude * F.sin(angle),
    }


def compute_weather_vectors(days: DataFrame) -> DataFrame:
    """Compute the head and beam components of wind, sea and swell for each day."""
    components = [
        expr.alias(name)
        for element in WEATHER_COLUMNS
        for name, expr in weather_components(element).items()
    ]
    return days.select(*DAY_KEY, *components)


def with_physics(
    days: DataFrame, steady: SteadyStateLimits = SteadyStateLimits()
) -> DataFrame:
    """Add `trim_m`, `v3d23`, `log_v3d23` and `steady`, and fill nulls in `mid_draft`."""
    fore = F.col("fore_draft")
    aft = F.col("after_draft")
    power_term = admiralty_term(F.col("speed_through_water"), F.col("displacement"))
    return days.withColumns(
        {
            "trim_m": aft - fore,
            "mid_draft": F.coalesce("mid_draft", (fore + aft) / 2),
            "v3d23": power_term,
            "log_v3d23": F.log(power_term),
            "steady": steady.are_met(),
        }
    )


def with_ship_type(df: DataFrame, ships: DataFrame) -> DataFrame:
    """Add `ship_type`: W1 for ships registered as W1, and W2 for all others, including unregistered ships."""
    # Grouping tells the optimizer that the join key is unique, so it can eliminate the join when the type is unused.
    ship_types_df = ships.groupBy("ship_id").agg(
        F.max(F.col("ship_type") == "W1").alias("_is_w1")
    )
    ship_type = F.when(F.col("_is_w1"), "W1").otherwise("W2")
    return (
        df.join(ship_types_df, "ship_id", "left")
        .withColumn("ship_type", ship_type)
        .drop("_is_w1")
    )


def build_steady_state_features(days: DataFrame) -> DataFrame:
    """Build features from the steady rows of `enrich_days`, with an indicator per fouling type and a propeller score."""
    indicators = [
        null_as_false(F.array_contains("last_event_fouling", kind))
        .cast("int")
        .alias(f"has_{kind}")
        for kind in FOULING_WEIGHTS
    ]
    return days.filter("steady").select(
        *DAY_KEY,
        F.col("main_fuel").alias("active_fuel"),
        "days_since_hull",
        "days_since_prop",
        "trim_m",
        "fouling_severity_score",
        (F.col("horse_power") / F.col("speed_through_water")).alias(
            "power_speed_ratio"
        ),
        lookup(F.col("last_event_prop_cond"), PROPELLER_SCORES).alias(
            "propeller_condition_score"
        ),
        *indicators,
    )
