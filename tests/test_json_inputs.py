"""Test parsing of what-if scenario requests and advisor replies against Python's JSON parser."""

import base64
import math
import re

from keelson.overview.advisor import DETAIL_KEYS
from keelson.plans.model import scenario_parse
from keelson.plans.overview import advisor_reply_parse
from tests.plain_readers import get_typed_field, number, parse_strict_json_object
from tests.support import assert_same_rows, read_raw_rows


def parse_request(scenario: dict) -> dict | None:
    payload = scenario["payload"]
    if not payload:
        return {}
    try:
        return parse_strict_json_object(
            base64.b64decode(payload, validate=True).decode()
            if scenario["is_base64"]
            else payload
        )
    except ValueError:
        return None


def expected_scenario(request: dict | None) -> dict:
    def get_numeric(key: str) -> float | None:
        return get_typed_field(
            request, key, float, number(get_typed_field(request, key, str))
        )

    speed = get_numeric("SPEED_THROUGH_WATER")
    displacement = get_numeric("DISPLACEMENT")
    fuel = (get_typed_field(request, "fuel_type", str) or "VLSFO").upper()
    fields = {
        "ship_id": get_typed_field(request, "ship", str),
        "ship_type": get_typed_field(request, "ship_type", str, "W1"),
        "last_event_type": get_typed_field(request, "last_event_type", str, "NONE"),
        "last_event_prop_cond": get_typed_field(
            request, "last_event_prop_cond", str, "Good"
        ),
        "speed_through_water": speed,
        "displacement": displacement,
        "me_avg_rpm": get_numeric("ME_AVG_RPM"),
        "days_since_hull": get_numeric("days_since_hull"),
        "log_v3d23": (
            math.log(speed**3 * displacement ** (2 / 3))
            if min(speed or 0, displacement or 0) > 0
            else get_numeric("log_v3d23")
        ),
        "fuel_type": fuel,
        "heating_value": {"ULSFO": 41.2, "LSMGO": 42.7, "BIO_HSFO": 39.4}.get(
            fuel, 40.2
        ),
    }
    return (
        {"status": "bad_request", **dict.fromkeys(fields)}
        if request is None
        else {"status": "ok", **fields}
    )


def expected_reply(reply: str | None, details_requested: bool | None) -> dict:
    json_block = (
        re.search(r"(?s)```json\s*(\{.*?\})\s*```", reply)
        if reply and details_requested
        else None
    )
    parsed = parse_strict_json_object(json_block[1]) if json_block else None
    outcomes = {
        "no_reply": reply is None,
        "not_asked": not details_requested,
        "no_block": not json_block,
        "bad_json": parsed is None,
    }
    answer_text = reply.replace(json_block[0], "", 1).strip() if json_block else None
    return {
        "status": next(
            (status for status, applies in outcomes.items() if applies), "parsed"
        ),
        "answer": answer_text or (reply and reply.strip()),
        "recommendation": get_typed_field(parsed, "recommendation", str),
        "confidence": get_typed_field(parsed, "confidence", float),
        **{
            key: get_typed_field(get_typed_field(parsed, "details", dict), key, str)
            for key in DETAIL_KEYS
        },
    }


def test_scenarios_are_parsed_strictly(spark, data_dir):
    scenarios = read_raw_rows(data_dir, "scenarios")
    expected = [
        {"scenario_id": row["scenario_id"], **expected_scenario(parse_request(row))}
        for row in scenarios
    ]
    assert_same_rows(scenario_parse(spark, data_dir), expected)


def test_replies_are_split_into_fields_and_answer_text(spark, data_dir):
    consults = read_raw_rows(data_dir, "consults")
    expected = [
        {
            "consult_id": c["consult_id"],
            **expected_reply(c["reply"], c["want_detailed"]),
        }
        for c in consults
    ]
    assert_same_rows(advisor_reply_parse(spark, data_dir), expected)
