"""Small test versions of the school's tables, covering edge-case values. All rows are synthetic."""

import math
import random
from collections.abc import Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from segscore.sources.schemas import SCHEMAS
from segscore.sources.students import FEATURES

Tables = dict[str, list[dict]]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}
_SCHEMAS = SCHEMAS | {
    "lineitem": (
        "l_returnflag string, l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
        "l_linenumber int, l_linestatus string"
    ),
    "model_nodes": (
        "node_path string, feature string, cut_point double, category string, null_side string, probability double"
    ),
    "model_bins": "segment string, feature string, cut_points array<double>",
    "model_weights": "segment string, variable_name string, coefficient double",
    "model_thresholds": "segment string, threshold_type string, threshold double",
}

# Covers case, trailing whitespace, NFC and NFD forms, and two characters that sort differently in UTF-8 and UTF-16.
MARKETS = ["Hub"] * 6 + [
    "hub",
    "Hub ",
    "Île",
    "Île",
    "a,b",
    "O'x \\ ${y}",
    "～",
    "\U0001f600",
    None,
]
STATUSES = ["Complete", "Quit", "Quit", "complete", "Quit ", "Active", None]
START = datetime(2026, 1, 31, tzinfo=UTC)


def schema(table_name: str) -> pa.Schema:
    return pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, _SCHEMAS[table_name].split(", "))
        ]
    )


def records(table_name: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(schema(table_name).names, row, strict=True)) for row in rows]


def write_file(table_name: str, rows: list[dict], path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema(table_name)), path)


def write(tables: Mapping[str, list[dict]], data_dir: Path) -> str:
    for table_name, rows in tables.items():
        write_file(table_name, rows, data_dir / f"{table_name}.parquet")
    return str(data_dir)


def _features(rng: random.Random) -> dict:
    return {
        "service_type": rng.choice(
            ["Core", "Core", "core", "Fast_Track", "Bin_1", "", None]
        ),
        "credit": rng.choice(
            [0, 0, 500, None, *[rng.randrange(1000) for _ in range(4)]]
        ),
        "age": rng.choice([None, 999, *range(18, 60)]),
        "government": "N",
        "market": rng.choice(MARKETS),
        "new_customer": rng.choice("YN"),
        "payment_method": rng.choice(
            ["Card", 'Voucher "A"', "Other", "note " * 400, None]
        ),
        "gender": rng.choice(["F", "M", "f", None]),
        "dependents": None,
        "marital_status": rng.choice(["", "Married", " "]),
        "classification1": rng.choice([-1, 2, 10, None] * 20 + [2**53, 2**53 + 1]),
        "classification2": rng.choice([None, *range(11)]),
        "annual_income": rng.choice(
            [None, -5, 10**12, *[rng.randrange(90) * 1000 for _ in range(9)]]
        ),
    }


def _sample_completion(rng: random.Random, row: dict) -> bool:
    probability = (
        0.1
        + 0.35 * ((row["credit"] or 0) > 450)
        + 0.2 * (row["service_type"] == "Core")
    )
    probability += 0.15 * (row["classification1"] == 2) + 0.1 * (
        row["new_customer"] == "N"
    )
    return row["market"] != "a,b" and rng.random() < probability


def _random_timestamp(rng: random.Random) -> datetime | None:
    return rng.choice(
        [None, *[START + timedelta(hours=6 * step) for step in range(12)]]
    )


def _generate_enrolments(rng: random.Random) -> list[dict]:
    rows = []
    for enrolment_id in rng.sample(range(-50, 1450), 1500):
        row = _features(rng)
        completed = _sample_completion(rng, row)
        rows.append(
            row
            | {
                "enrolment_id": enrolment_id,
                "cust_id": rng.choice([7, None, rng.randrange(-300, 300)]),
                "service_start_date": rng.choice([None, date(2024, 3, 1)]),
                "weeks_with_service": rng.choice(
                    [None, rng.randrange(10) + 5 * completed]
                ),
                "start_year": rng.choice([2023, 2024, 2024, 2025, None]),
                "start_month": rng.choice([1, 12, -3, None]),
                "service_status": (
                    rng.choice(STATUSES)
                    if rng.random() < 0.05
                    else ["Quit", "Complete"][completed]
                ),
            }
        )
    return rows


def _duplicate_and_shuffle(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate 10% of the rows, repeat the first as a hot key (about a third of the output), and shuffle."""
    with_duplicates = (
        rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
    )
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_applicants(rng: random.Random, enrolments: list[dict]) -> list[dict]:
    rows = []
    for enrolment_id in range(1400, 1640):
        unseen_categories = rng.choice(
            [{}, {}, {"market": "New"}, {"classification1": 77}, {"dependents": "Yes"}]
        )
        rows.append(
            _features(rng)
            | unseen_categories
            | {
                "enrolment_id": enrolment_id,
                "cust_id": rng.choice([7, None, rng.randrange(60)]),
                "submitted_at": _random_timestamp(rng),
                "received_at": START + timedelta(minutes=rng.randrange(9000)),
                "service_start_date": rng.choice([None, date(2026, 4, 2)]),
            }
        )
    resubmitted_unchanged = min(enrolments, key=lambda row: row["enrolment_id"]) | {
        "received_at": START
    }
    return _duplicate_and_shuffle(rng, [*rows, resubmitted_unchanged])


def _generate_status_updates(rng: random.Random) -> list[dict]:
    rows = []
    for update_id in range(500):
        enrolment_id = rng.choice([None, 1500, *rng.sample(range(1350, 1700), 4)])
        rows.append(
            (
                update_id,
                enrolment_id,
                rng.choice(STATUSES),
                _random_timestamp(rng),
                START,
            )
        )
    return _duplicate_and_shuffle(rng, records("status_updates", rows))


def _generate_cohort(rng: random.Random) -> list[dict]:
    rows = []
    for member_id in range(1200):
        row = _features(rng) | {
            "member_id": member_id,
            "segment": rng.choice(["High", "Low"] * 15 + ["high"]),
        }
        if row["segment"] == "High" and row["classification2"] in (9, 10):
            row["classification2"] = 0
        if row["segment"] == "High" and row["service_type"] == "":
            row["service_type"] = "Core"
        rows.append(
            row
            | {
                "completed": (
                    2 if member_id % 97 == 0 else int(_sample_completion(rng, row))
                )
            }
        )
    return rows


def _generate_past_scores(rng: random.Random) -> list[dict]:
    def sample_probability(mean: float) -> float | None:
        if rng.random() < 0.1:
            return rng.choice([None, math.nan, -0.5, 1.5, 0.0, -0.0, 1.0, 0.29, 0.57])
        return round(min(1.0, abs(rng.gauss(mean, 0.2))), rng.choice([2, 9]))

    rows = []
    for score_id in range(900):
        completed = rng.choice([0, 0, 0, 1, 1, None, 2])
        mean = 0.55 if completed else 0.3
        segment = rng.choice(["High", "Low", "Low", "low", None])
        scored_at = _random_timestamp(rng)
        market = rng.choice(MARKETS)
        rows.append(
            (
                score_id,
                scored_at,
                market,
                segment,
                sample_probability(mean),
                sample_probability(mean),
                completed,
            )
        )
    return records("past_scores", [*rows, (900, START, "Lone", "High", 0.4, 0.4, 0)])


def csv_line(values: list, quote_all: bool = False) -> str:
    def format_field(text: str) -> str:
        return (
            '"' + text.replace('"', '""') + '"'
            if quote_all or set(text) & set('",')
            else text
        )

    return ",".join(
        format_field("" if value is None else str(value)) for value in values
    )


def _generate_upload_lines(rng: random.Random) -> list[dict]:
    headers = [
        list(FEATURES),
        ["remarks", *reversed(FEATURES), "", "remarks", "age"],
        [*FEATURES[1:], "Service_Type"],
        rng.sample(FEATURES, len(FEATURES)),
    ]
    rows = []
    for upload_id, header in enumerate(headers):
        lines = [csv_line(header, quote_all=upload_id == 3)]
        for overrides in [{}] * 20 + [
            {"age": text}
            for text in ("+4", " 4", "4.0", "-", "٤", "4\n", "1" * 19, "-007")
        ]:
            values = _features(rng) | {"remarks": 'long, "quoted" ' * 2000} | overrides
            lines.append(
                csv_line(
                    [values.get(name) for name in header], quote_all=upload_id == 3
                )
            )
        # Deliberately malformed lines.
        lines += [
            None,
            "",
            lines[0],
            lines[1],
            lines[1] + ",",
            lines[1][:-9],
            lines[1] + '"',
            '"a"b' + lines[1],
        ]
        rows += [
            (upload_id, line_no, "same name.csv", text)
            for line_no, text in enumerate(lines, start=1)
        ]
    invalid_header_rows = [
        (4, 2, "x"),
        (5, 1, None),
        (5, 2, "x"),
        (6, 1, '"age,credit'),
        (6, 2, "x"),
        (7, 1, ""),
    ]
    rows += [
        (upload_id, line_no, "bad.csv", text)
        for upload_id, line_no, text in invalid_header_rows
    ]
    return records("upload_lines", rng.sample(rows, len(rows)))


def _generate_line_items(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(700):
        quantity = float(rng.randrange(50))
        return_flag = rng.choice(["R" if quantity > 30 else "A", "R", "N", "r", None])
        price = rng.choice(
            [
                math.nan,
                math.inf,
                -math.inf,
                None,
                *[rng.random() * 1e4 for _ in range(6)],
            ]
        )
        discount = rng.choice([0.0] * 300 + [step / 100 for step in range(15)])
        rows.append(
            (
                return_flag,
                quantity,
                price,
                discount,
                rng.choice([0.0, 0.5, math.nan]),
                None,
                rng.choice("FO"),
            )
        )
    return records("lineitem", rows)


def model() -> Tables:
    nodes = [
        ("T", "credit", 500.0, None, "R", 0.3),
        ("TL", "market", None, "O'x \\ ${y}", "L", 0.2),
        ("TLL", "gender", None, "F", "L", 0.2),
        ("TLLL", None, None, None, None, 0.1),
        ("TLLR", None, None, None, None, 0.25),
        ("TLR", None, None, None, None, 0.3),
        ("TR", "classification1", None, "2", "R", 0.5),
        ("TRL", "age", 5000.0, None, "L", 0.2),
        ("TRLL", None, None, None, None, 0.2),
        ("TRLR", None, None, None, None, 0.9),
        ("TRR", None, None, None, None, 0.6),
    ]
    bins = [
        ("High", "credit", [500.0, 750.5]),
        ("Low", "credit", [0.0]),
        ("Low", "classification2", [2.5, 8.0]),
    ]
    variable_names = [
        *(
            "Intercept",
            "credit_Bin_1",
            "credit_Bin_2",
            "classification1_2",
            "classification1_-1",
        ),
        *(
            "classification2_3",
            "classification2_Bin_2",
            "service_type_Bin_1",
            "service_type_",
            "gender_F",
        ),
        *(
            "payment_method_Other",
            "retired_feature_1",
            *{f"market_{name}": 0 for name in MARKETS[5:-1]},
        ),
    ]
    rng = random.Random(5)
    weights = [
        (segment, name, rng.randrange(-6, 7) / 8)
        for segment in ("High", "Low")
        for name in variable_names
    ]
    thresholds = {"High": (0.5, 0.41, 0.2), "Low": (0.5, 0.33, 0.12)}
    return {
        "model_nodes": records("model_nodes", nodes),
        "model_bins": records("model_bins", bins),
        "model_weights": records("model_weights", weights),
        "model_thresholds": [
            {"segment": segment, "threshold_type": name, "threshold": value}
            for segment, values in thresholds.items()
            for name, value in zip(("default", "best_f1", "best_f2"), values)
        ],
    }


def build(seed: int = 1) -> Tables:
    rng = random.Random(seed)
    enrolments = _generate_enrolments(rng)
    return model() | {
        "enrolments": enrolments,
        "applicants": _generate_applicants(rng, enrolments),
        "status_updates": _generate_status_updates(rng),
        "split_cohort": _generate_cohort(rng),
        "past_scores": _generate_past_scores(rng),
        "upload_lines": _generate_upload_lines(rng),
        "lineitem": _generate_line_items(rng),
    }
