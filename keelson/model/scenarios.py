"""Parse and batch-score what-if requests: JSON objects that specify any subset of the model's features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.cleaning.features import DISPLACEMENT_EXPONENT
from keelson.cleaning.fuel import BASE_FUEL, BASE_HEATING_VALUE, tonnes_of_fuel
from keelson.functions.cells import lookup, to_number
from keelson.functions.strict_json import as_string, parse_object
from keelson.model.fuel_model import FuelModel
from keelson.model.training import NUMERIC_FEATURES
from keelson.operators.shaping import with_costly_column
from keelson.scratch import materialize
from keelson.sources.schemas import HEATING_VALUES, MEASUREMENT_COLUMNS

# A request's string fields and their default values.
TEXT_DEFAULTS = {
    "ship_id": None,
    "ship_type": "W1",
    "last_event_type": "NONE",
    "last_event_prop_cond": "Good",
}

# Column name to JSON key. Measurements are upper case, as in report files, and two features have short aliases.
_REQUEST_KEYS = {
    **{name: name.upper() for name in MEASUREMENT_COLUMNS},
    "ship_id": "ship",
    "trim_m": "trim",
}


def parse_scenarios(scenarios_df: DataFrame) -> DataFrame:
    """Parse each request into a `status` and, if that is 'ok', all model features, `fuel_type` and `heating_value`."""
    json_keys = {
        name: _REQUEST_KEYS.get(name, name)
        for name in (*TEXT_DEFAULTS, *NUMERIC_FEATURES, "fuel_type")
    }
    fields = {name: F.col("request")[key] for name, key in json_keys.items()}
    is_valid = F.isnotnull("request")
    text_cols = {
        name: F.coalesce(as_string(fields[name]), F.lit(default))
        for name, default in TEXT_DEFAULTS.items()
    }
    text_cols["fuel_type"] = F.coalesce(
        F.nullif(F.upper(as_string(fields["fuel_type"])), F.lit("")), F.lit(BASE_FUEL)
    )
    speed = F.col("speed_through_water")
    displacement = F.col("displacement")
    # Summing logarithms avoids overflow, and the result is null unless both inputs are positive.
    power_term = 3 * F.log(speed) + DISPLACEMENT_EXPONENT * F.log(displacement)
    heating_value = F.when(
        F.isnotnull("fuel_type"),
        lookup(F.col("fuel_type"), HEATING_VALUES, BASE_HEATING_VALUE),
    )
    return (
        with_costly_column(
            scenarios_df,
            "request",
            parse_object(_request_text(), list(json_keys.values())),
        )
        .select(
            "scenario_id",
            F.when(is_valid, "ok").otherwise("bad_request").alias("status"),
            *[
                F.when(is_valid, text_col).alias(name)
                for name, text_col in text_cols.items()
            ],
            *[
                _parse_numeric_field(fields[name]).alias(name)
                for name in NUMERIC_FEATURES
            ],
        )
        .withColumns(
            {
                "log_v3d23": F.coalesce(power_term, "log_v3d23"),
                "heating_value": heating_value,
            }
        )
    )


def score_scenarios(scenarios_df: DataFrame, model: FuelModel) -> DataFrame:
    """Predict consumption for each valid request, in base fuel and in tonnes per day of the requested fuel."""
    prediction = F.when(F.col("status") == "ok", F.col("predicted_foc"))
    return model.predict(
        materialize(parse_scenarios(scenarios_df)), row_id="scenario_id"
    ).select(
        "scenario_id",
        "status",
        "fuel_type",
        F.round(prediction, 2).alias("foc_eq24_vlsfo"),
        F.round(tonnes_of_fuel(prediction, F.col("heating_value")), 2).alias(
            "predicted_mt_per_day"
        ),
    )


def _request_text() -> Column:
    """Decode the payload to text, or null if decoding fails. A null or empty payload becomes `{}`, so defaults apply."""
    payload = F.col("payload")
    is_valid_base64 = payload.rlike(r"\A[A-Za-z0-9+/]*+={0,2}\z") & (
        F.length(payload) % 4 == 0
    )
    decoded = F.when(
        is_valid_base64,
        F.try_validate_utf8(F.try_to_binary(payload, F.lit("base64")).cast("string")),
    )
    return (
        F.when(payload.isNull() | (payload == ""), "{}")
        .when(F.col("is_base64"), decoded)
        .otherwise(payload)
    )


def _parse_numeric_field(field: Column) -> Column:
    return to_number(F.coalesce(as_string(field), field))
