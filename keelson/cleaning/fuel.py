"""Normalization of daily fuel consumption across fuel types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.cells import finite_or_null
from keelson.sources.schemas import FUEL_COLUMNS, HEATING_VALUES

# Consumption is expressed in energy-equivalent tonnes of this fuel.
BASE_FUEL = "VLSFO"
BASE_HEATING_VALUE = HEATING_VALUES[BASE_FUEL]

# Minimum full-speed hours needed to extrapolate consumption reliably to a full day.
MIN_SCALABLE_HOURS = 4


def equivalent_fuel() -> Column:
    """Sum a parsed report's five fuels in energy-equivalent tonnes of the base fuel, treating nulls as 0."""
    return sum(
        amount * HEATING_VALUES[fuel] / BASE_HEATING_VALUE
        for fuel, amount in _fuel_amounts().items()
    )


def tonnes_of_fuel(base_fuel_tonnes: Column, heating_value: Column) -> Column:
    """Convert tonnes of the base fuel back to tonnes of a fuel with the given heating value."""
    return base_fuel_tonnes * BASE_HEATING_VALUE / heating_value


def with_fuel_target(parsed_df: DataFrame) -> DataFrame:
    """Add `foc_eq`, `foc_eq24` (`foc_eq` scaled to 24 full-speed hours), `n_fuels` and `main_fuel`.

    A ship under way always consumes fuel, so non-positive totals are treated as missing, as are masked totals.
    """
    amounts = _fuel_amounts()
    is_visible = ~F.col("is_hidden")
    hours = F.col("hours_full_speed")
    total = F.col("foc_eq")
    is_valid = is_visible & (total > 0)
    max_amount = F.greatest(*amounts.values())
    main_fuel = F.coalesce(
        *[F.when(amount == max_amount, fuel) for fuel, amount in amounts.items()]
    )
    return parsed_df.withColumn(
        "foc_eq", finite_or_null(equivalent_fuel())
    ).withColumns(
        {
            "foc_eq": F.when(is_valid, total),
            "foc_eq24": F.when(
                is_valid & (hours >= MIN_SCALABLE_HOURS), total / hours * 24
            ),
            "n_fuels": F.when(
                is_visible, sum((amount > 0).cast("int") for amount in amounts.values())
            ),
            "main_fuel": F.when(max_amount > 0, main_fuel),
        }
    )


def _fuel_amounts() -> dict[str, Column]:
    return {
        fuel: F.coalesce(column, F.lit(0.0)) for fuel, column in FUEL_COLUMNS.items()
    }
