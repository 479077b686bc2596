"""Standard-library reference parsers for numbers, CSV lines and JSON objects, used to verify the Spark readers."""

import csv
import json
import math


def number(cell: str | None) -> float | None:
    """Parse a finite ASCII decimal with optional surrounding spaces, or return None if the cell is invalid."""
    try:
        value = (
            float(cell) if cell and set(cell) <= set("0123456789+-.eE ") else math.nan
        )
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def parse_csv_line(line: str) -> list[str]:
    """Split a CSV line into cells. Carriage returns are masked so `csv.reader` does not treat them as line endings."""
    return [
        cell.replace("\0", "\r")
        for cell in next(csv.reader([line.replace("\r", "\0")]))
    ]


def has_unclosed_quote(line: str) -> bool:
    return parse_csv_line(line + ",end")[-1] != "end"


def parse_strict_json_object(text: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(text, parse_constant=reject_constant, parse_int=float)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def get_typed_field(parsed: dict | None, key: str, expected_type: type, default=None):
    value = (parsed or {}).get(key)
    return (
        value
        if isinstance(value, expected_type) and value not in (math.inf, -math.inf)
        else default
    )
