"""Schemas of the fleet's raw tables. Timestamps are UTC, stored without a time zone."""

# Lower heating values of the five fuels in MJ/kg, in report column order.
HEATING_VALUES = {
    "HSHFO": 40.2,
    "ULSFO": 41.2,
    "VLSFO": 40.2,
    "LSMGO": 42.7,
    "BIO_HSFO": 39.4,
}
FUEL_COLUMNS = {fuel: f"me_fullspeed_consump_{fuel.lower()}" for fuel in HEATING_VALUES}

# Noon-report measurement columns, in the order of the report form.
MEASUREMENT_COLUMNS = (
    "avg_speed",
    "speed_through_water",
    "me_avg_rpm",
    "propeller_speed",
    "fore_draft",
    "after_draft",
    "displacement",
    "cargo_on_board",
    "wind_scale",
    "sea_height",
    "sea_water_temp",
    "wind_speed",
    "wind_direction",
    "swell_height",
    "swell_direction",
    "sea_direction",
    "water_depth",
    "mid_draft",
    "total_distance",
    "sea_speed_distance",
    "diff_stw_sog_slip",
    "full_spd_stw_slip",
    "horse_power",
    "load_pct",
    "sfoc",
    "me_slip",
    "thrust",
    "thrust_quotient",
    "total_consump",
    "me_consumption",
    *FUEL_COLUMNS.values(),
    "hours_full_speed",
    "hours_total",
)
RAW_REPORT_COLUMNS = ("ship_id", "voyage", "noon_utc", *MEASUREMENT_COLUMNS)

# Header of a noon-report file. Maps to RAW_REPORT_COLUMNS by position.
REPORT_HEADER = (
    "De-identification Name",
    *(name.upper() for name in RAW_REPORT_COLUMNS[1:]),
)

# Sentinel values in numeric fields: a masked reading, and a fuel value to be predicted.
HIDDEN, PREDICT = "HIDDEN", "PREDICT"

RAW_MAINTENANCE_COLUMNS = (
    "ship_id",
    "event_type",
    "event_day",
    "event_date",
    "propeller_condition",
    "hull_fouling_type",
    "hull_coating_condition",
    "cavitation_found",
    "draft_fwd_m",
    "draft_aft_m",
)


def _string_columns_ddl(column_names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} string" for name in column_names)


SCHEMAS = {
    "noon_reports": f"report_id bigint, source_file string, received_at timestamp_ntz, {_string_columns_ddl(RAW_REPORT_COLUMNS)}",
    "noon_files": "file_id bigint, object_key string, arrived_at timestamp_ntz, csv_text string",
    "maintenance_events": f"event_id bigint, {_string_columns_ddl(RAW_MAINTENANCE_COLUMNS)}",
    "ships": (
        "ship_id string, ship_type string, model_role string, vessel_class string, age_years int, threshold_pct double"
    ),
    "ship_edits": (
        "edit_id bigint, edited_at timestamp_ntz, edit_kind string, ship_name string, ship_type string, "
        "threshold_pct double"
    ),
    "loss_readings": (
        "reading_id bigint, ship_id string, read_at timestamp_ntz, received_at timestamp_ntz, reported_loss_pct double"
    ),
    "fuel_checks": (
        "check_id bigint, ship_id string, checked_at timestamp_ntz, consumption_t double, run_hours double, "
        "speed_kn double, manual_foc double, tolerance_pct double"
    ),
    "pasted_checks": "batch_id bigint, pasted_at timestamp_ntz, tolerance_pct double, pasted_text string",
    "submission_files": "submission_id bigint, baseline_id bigint, submitted_at timestamp_ntz, csv_text string",
    "scenarios": "scenario_id bigint, received_at timestamp_ntz, is_base64 boolean, payload string",
    "consults": (
        "consult_id bigint, asked_at timestamp_ntz, view_name string, question string, want_detailed boolean, "
        "ship_context struct<ship_id: string, current_pct: double, thr: double, clean_count: int, "
        "recent_trend_pct: array<double>>, reply string"
    ),
    "report_requests": "request_id bigint, ship_id string, date_from date, date_to date",
}
