"""Edge-case rows to append to the sample tables. All data, including the corrupted text, is synthetic."""

import base64
import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from keelson.sources.schemas import RAW_REPORT_COLUMNS, REPORT_HEADER
from tests.support import NOON, make_event, report

FIRST_ID = 10**15
SUBMISSION_HEADER = "ship_id,day,fuel_type,predicted_value"
VLSFO = "ME_FULLSPEED_CONSUMP_VLSFO"

EDGE_CASE_NUMBERS = [" 12.5 ", "1.2e1", "+.5", "7.", "-0"]
EDGE_CASE_NUMBERS += [
    "1e999",
    "NaN",
    "inf",
    "12d",
    "12,5",
    "0x1p3",
    "\t9",
    "9\n",
    "٣",
    "",
]


def make_steady_day(ship_id: str, day: int, rng: random.Random, **cells) -> dict:
    """Build a realistic steady-state noon report for a ship with gradual hull fouling."""
    speed = round(rng.uniform(13, 17), 1)
    displacement = rng.randrange(60_000, 90_000, 100)
    drag = 1 + (day % 200) / 1000
    defaults = {
        "speed_through_water": speed,
        "avg_speed": speed,
        "displacement": displacement,
        "cargo_on_board": displacement - rng.randrange(20_000, 30_000, 10),
        "me_avg_rpm": round(speed * 4 + rng.uniform(-1, 1), 1),
        "thrust": round(5 * speed**2 * drag),
        "wind_scale": 3,
        "wind_speed": rng.randrange(4, 16),
        "wind_direction": rng.randrange(16),
        "sea_height": round(rng.uniform(0.3, 2), 1),
        "hours_full_speed": 24,
        "me_fullspeed_consump_vlsfo": round(
            8e-6 * speed**3 * displacement ** (2 / 3) * drag * rng.gauss(1, 0.02), 2
        ),
    }
    return report(ship_id, day, **{**defaults, **cells})


def to_csv_line(row: dict) -> str:
    """Format a raw noon report as a CSV line."""
    return ",".join(row.get(name) or "" for name in RAW_REPORT_COLUMNS)


def make_submission_csv(
    ship_id: str = "MASKED", first_value: float = 20.0, n_rows: int = 102
) -> str:
    """Build a well-formed submission CSV of fuel predictions."""
    return "\n".join(
        [
            SUBMISSION_HEADER,
            *[f"{ship_id},{day},{VLSFO},{first_value + day}" for day in range(n_rows)],
        ]
    )


def write_with_edge_cases(sample_dir: Path, output_dir: Path) -> None:
    """Copy the sample tables to `output_dir` with the edge-case rows appended."""
    for name, rows in _make_edge_case_rows(random.Random(7)).items():
        table = pq.read_table(sample_dir / f"{name}.parquet")
        rows_with_ids = [
            {table.column_names[0]: FIRST_ID + i, **row} for i, row in enumerate(rows)
        ]
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(rows_with_ids, table.schema)]
        )
        pq.write_table(combined, output_dir / f"{name}.parquet")


def _make_edge_case_rows(rng: random.Random) -> dict[str, list[dict]]:
    return {
        "noon_reports": _make_reports(rng),
        "noon_files": _make_files(rng),
        "maintenance_events": _make_events(),
        "ships": [
            {
                "ship_id": "EDGES",
                "ship_type": "w1",
                "model_role": "train",
                "threshold_pct": math.nan,
                "age_years": 16,
            },
            {"ship_id": "ALL", "vessel_class": "TANKER", "age_years": 30},
            {
                "ship_id": "MASKED",
                "model_role": "predict",
                "vessel_class": " container",
            },
        ],
        "ship_edits": _make_edits(),
        "loss_readings": _make_readings(rng),
        "fuel_checks": _make_checks(rng),
        "pasted_checks": _make_pasted_batches(),
        "submission_files": _make_submissions(),
        "scenarios": _make_scenarios(),
        "consults": _make_consults(),
        "report_requests": [
            {
                "ship_id": ship_id,
                "date_from": datetime.date(1999, 1, 1),
                "date_to": datetime.date(2099, 1, 1),
            }
            for ship_id in ("EDGES", "LOG ONLY", "NOWHERE", "", None)
        ],
    }


def _make_reports(rng: random.Random) -> list[dict]:
    rows = [
        make_steady_day("EDGES", day, rng)
        for day in [*range(-30, 60), *range(1790, 1860)]
    ]
    rows += [
        make_steady_day(f"FEW{n_days}", day, rng)
        for n_days in (1, 2, 3, 4, 5, 19, 20)
        for day in range(n_days)
    ]
    rows += [
        make_steady_day("BEAM WIND", day, rng, wind_direction=4, sea_height=1.2)
        for day in range(60)
    ]
    rows += [
        make_steady_day("ONE LOAD", day, rng, displacement=70_000, me_avg_rpm=60)
        for day in range(60)
    ]
    rows += [
        make_steady_day("NO SCALES", day, rng, displacement=None, thrust=0)
        for day in range(30)
    ]
    rows += [make_steady_day("FUTURE", day, rng) for day in range(2000, 2030)]
    rows += [
        make_steady_day(name, day, rng)
        for name in ("a/b=c", "A/B=C", '<船&"%">|', "007")
        for day in range(25)
    ]
    rows += [
        make_steady_day("DIRTY", day, rng, sea_water_temp=text, me_slip=text)
        for day, text in enumerate(EDGE_CASE_NUMBERS)
    ]
    rows += [
        report("DAYS", text)
        for text in [
            *EDGE_CASE_NUMBERS,
            "12",
            "012",
            "2147483647",
            "2147483648",
            "-2147483648",
        ]
    ]
    rows += [report(ship_id, 1) for ship_id in (None, "", "  ", "\t")]
    masked_cells = {"horse_power": "HIDDEN", "me_fullspeed_consump_vlsfo": "PREDICT"}
    rows += [
        make_steady_day("MASKED", 1, rng),
        make_steady_day("MASKED", 1, rng, **masked_cells),
        report("MASKED", 2, **masked_cells),
    ]
    rows += [
        make_steady_day(
            "MASKED",
            3,
            rng,
            me_fullspeed_consump_lsmgo="PREDICT",
            voyage='a,"b"\nc ',
            **masked_cells,
        )
    ]
    rows += [{**report(None, 1), "source_file": "noon-reports/all rejected.csv"}]
    return rows


def _make_events() -> list[dict]:
    rows = [
        make_event("EDGES", day, event_type)
        for day, event_type in ((-20, "DD"), (30, "UWI"), (1825, "PP"))
    ]
    rows += [make_event("LOG ONLY", 5, "DD")]
    rows += [
        make_event("EDGES", 1800, event_type, propeller_condition="Poor")
        for event_type in ("UWC", None, "uwc", "UWC", "UWI")
    ]
    rows += [
        make_event(
            "FEW20",
            5,
            "PP",
            propeller_condition="Good",
            hull_fouling_type=" Slime ,,\tBARNACLES,slime\u3000",
        )
    ]
    rows += [
        make_event(
            "FEW20",
            900,
            "UWI+PP",
            propeller_condition="Fair",
            hull_fouling_type="calcium," * 7,
        )
    ]
    rows += [
        make_event("DIRTY", text, "UWI", event_date="2021-02-01", draft_fwd_m=text)
        for text in [*EDGE_CASE_NUMBERS, "3e9"]
    ]
    dates = (
        "2020-02-29",
        "2021-02-29",
        "2021-2-3",
        " 2021-02-03",
        "2021-02-03T00:00",
        "2021-13-01",
    )
    return rows + [make_event("DIRTY", None, "UWI", event_date=date) for date in dates]


def _make_files(rng: random.Random) -> list[dict]:
    header = ",".join(REPORT_HEADER)
    line = to_csv_line(make_steady_day("EDGES", 500, rng))
    masked_line = to_csv_line(report("EDGES", 1, me_fullspeed_consump_hshfo="PREDICT"))
    voyages = ['"a,""b"""', '""', '"open', 'mid"dle', '"x"y', '""""', '"""', "a\rb"]
    lines = [
        to_csv_line(report("QUOTES", day, voyage=voyage))
        for day, voyage in enumerate(voyages)
    ]
    lines += [
        to_csv_line(report("QUOTES", 50, hours_total='"open')),
        line + ",",
        " ",
        "," * 39,
        line,
        masked_line,
        masked_line,
    ]
    reversed_columns_csv = "\r\n".join(
        ",".join(f'"{cell}"' for cell in text.split(",")[::-1])
        for text in (header, line, masked_line)
    )
    texts = [
        None,
        "",
        "\ufeff",
        "\n\r\n",
        header,
        "\ufeff\n\n" + "\n".join([header, "", *lines]),
        reversed_columns_csv,
    ]
    texts += [
        header + ",VOYAGE,zz,,zz,É",
        header.lower(),
        header.replace(",", ";"),
        "\ufeff\ufeff" + header,
    ]
    rows = [
        {"object_key": "noon-reports/x.csv", "arrived_at": NOON, "csv_text": text}
        for text in texts
    ]
    keys = ("Noon-reports/x.csv", "noon-reports/x.CSV", "x/noon-reports/x.csv")
    return rows + [
        {"object_key": key, "arrived_at": NOON, "csv_text": header} for key in keys
    ]


def _make_edits() -> list[dict]:
    edits = [
        ("set_threshold", "new", None, 3.0),
        ("add", "\tnew ", "W3", math.inf),
        ("add", "NEW", "W2", 4.0),
        ("set_threshold", "New", None, math.nan),
        ("remove", "EDGES", None, 5.0),
        ("set_threshold", "all", None, -2.0),
        ("add", "\n", None, None),
    ]
    columns = ("edit_kind", "ship_name", "ship_type", "threshold_pct")
    return [{"edited_at": NOON, **dict(zip(columns, edit))} for edit in edits]


def _make_readings(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(400):
        read_at = NOON + datetime.timedelta(hours=2 * rng.randrange(300))
        received_at = read_at + datetime.timedelta(hours=rng.choice([0, 0, 0, 4, 100]))
        loss = rng.choice(
            [7.999, 8.0, 8.0, 9.0, 11.999, 12.0, 12.0, math.nan, math.inf, None]
        )
        rows.append(
            {
                "ship_id": "FEW3",
                "read_at": read_at,
                "received_at": received_at,
                "reported_loss_pct": loss,
            }
        )
    return rows


def _make_checks(rng: random.Random) -> list[dict]:
    defaults = {
        "checked_at": NOON,
        "consumption_t": 50.1,
        "run_hours": 23.0,
        "speed_kn": 14.0,
        "manual_foc": 52.3,
    }
    rows = [{**defaults, "ship_id": "CONSTANT"} for _ in range(13)]
    rows += [
        {**defaults, "ship_id": "ALL", "consumption_t": rng.uniform(48, 52)}
        for _ in range(40)
    ]
    columns = ("consumption_t", "run_hours", "speed_kn", "manual_foc", "tolerance_pct")
    edge_case_values = (None, math.nan, math.inf, 0.0, -1.625)
    return rows + [
        {**defaults, "ship_id": "WILD", name: value}
        for name in columns
        for value in edge_case_values
    ]


def _make_pasted_batches() -> list[dict]:
    text = "船 ,\t58.2 t, 2.4e1h,14,58\r\n,,,\nA,1,0,14,1\nB,0,1,-1.625,1,x\nC,1e999,1,1\nD,1e,.5.,+3,-2\nshort,1,2\n"
    batches = [(text, None), (text, math.nan), (text, 0.1), ("", 2.0), (None, 2.0)]
    return [
        {"pasted_at": NOON, "pasted_text": pasted, "tolerance_pct": tolerance}
        for pasted, tolerance in batches
    ]


def _make_submissions() -> list[dict]:
    invalid_lines = [
        " ,1.5,x,0",
        ",,,",
        "MASKED",
        f'"MASKED","1e1",{VLSFO}," 500 ",extra',
        f"MASKED,1.0,{VLSFO},9",
        "MASKED",
    ]
    texts = [
        make_submission_csv(),
        "\r\n" + make_submission_csv().replace("\n", "\r\n\r\n"),
        make_submission_csv(first_value=20.1),
        make_submission_csv(first_value=30),
        make_submission_csv(n_rows=50),
        make_submission_csv(n_rows=110),
        make_submission_csv("EDGES"),
        "\n".join([make_submission_csv(), *invalid_lines, "COST in USD,€,油價,5 $"]),
        SUBMISSION_HEADER,
        SUBMISSION_HEADER + ",price\nMASKED,1,x,1",
        "",
        None,
    ]
    rows = [
        {"submitted_at": NOON, "csv_text": text, "baseline_id": FIRST_ID}
        for text in texts
    ]
    return rows + [
        {"submitted_at": NOON, "csv_text": make_submission_csv(), "baseline_id": -1}
    ]


_MALFORMED_JSON = [
    "{} {}",
    "{}, {}",
    '{}], "x": [{}',
    '{}, {"end": true}]} {}',
    "{'a': 1}",
    '{"a": 1,}',
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": "\\x"}',
    '{"a": [1}',
    '{"ship": "a\nb", "recommendation": "a\nb"}',
    '{"ship": "\\q", "recommendation": "\\q"}',
    '{"a": 1 /* note */}',
    "{a: 1}",
    '{"a": "open}',
]


def _make_scenarios() -> list[dict]:
    texts = [
        *_MALFORMED_JSON,
        *(
            " ",
            "null",
            "[]",
            "[{}]",
            '"text"',
            "12",
            " {\n} ",
            '{"end": true, "corrupt": "x"}',
        ),
        '{"ship": 12, "ship_type": true, "last_event_type": {"a": "b"}, "last_event_prop_cond": ["Poor"]}',
        '{"ship": "12", "ship_type": "", "fuel_type": " lsmgo", "last_event_type": "\\"\\u8239\\\\"}',
        '{"ME_AVG_RPM": 1, "ME_AVG_RPM": " 6e1 ", "ship": "a", "ship": null, "me_avg_rpm": 3, "\\u0044ISPLACEMENT": 5}',
        '{"SPEED_THROUGH_WATER": 1e999, "DISPLACEMENT": true, "days_since_hull": [1], "log_v3d23": "15.5"}',
        '{"SPEED_THROUGH_WATER": 0, "DISPLACEMENT": 123456789012345678901234567890, "log_v3d23": 1e6}',
    ]
    encoded = [base64.b64encode(text.encode()).decode() for text in texts]
    encoded += [
        base64.b64encode(b'{"ship": "\xff"}').decode(),
        "e30",
        "e3 0=",
        "====",
        "{}",
        "",
        None,
    ]
    payloads = [*[(text, False) for text in texts], *[(text, True) for text in encoded]]
    return [
        {"received_at": NOON, "payload": payload, "is_base64": is_base64}
        for payload, is_base64 in payloads
    ]


def _make_consults() -> list[dict]:
    json_blocks = [
        *_MALFORMED_JSON,
        "{}",
        '{"recommendation": 1, "confidence": "0.5", "details": "none"}',
        '{"recommendation": "A", "recommendation": "B", "confidence": 1, "details": [{"roi_analysis": "x"}]}',
        '{"confidence": true, "details": {"roi_analysis": "x"}, "details": {"risk_if_deferred": "\\"y\\"", "z": {}}}',
        '{"details": "{\\"roi_analysis\\": \\"x\\"}"}',
    ]
    replies = [
        f"\n Before.\n```json\n{block}\n```\nAfter.\u3000" for block in json_blocks
    ]
    replies += [
        "```json{}```",
        "```JSON {} ```",
        '```json {"a": 1} ``` and ```json {"b": 2} ```',
        "```json {",
    ]
    replies += [" ", None]
    rows = [
        {"asked_at": NOON, "reply": reply, "want_detailed": detailed}
        for reply in replies
        for detailed in (True, None)
    ]
    context_values = [
        (math.nan, 6.0, 1),
        (6.0, math.inf, 1),
        (6.0, 6.0, None),
        (3.0, 6.0, 5),
        (-1.0, -1.5, 3),
        (None, 6.0, 0),
    ]
    contexts = [
        dict(zip(("current_pct", "thr", "clean_count"), values))
        for values in context_values
    ]
    return rows + [
        {"asked_at": NOON, "view_name": " ", "question": " ", "ship_context": context}
        for context in contexts
    ]
