"""Small edge-case tables. All names, values and malformed lines are synthetic test data."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stationcast.functions.lookback import feature_names
from stationcast.schemas import FEED_FIELDS, MEASUREMENTS
from stationcast.settings import Panel

START = datetime(2024, 2, 20)
NAN = float("nan")

# Location names and the number of days that each one's readings span.
DAYS_PER_LOCATION = {
    "Hub": 60,
    "hub": 22,
    "Hub ": 9,
    "Café": 17,
    "Café": 8,
    "": 12,
    "nan": 1,
    "a/b, \"c\" 100% \\ 'd'": 30,
    "Ａ" * 240: 18,
    "\U0001f327": 2,
    "No thermometer": 20,
    "No hygrometer": 25,
    "Stuck": 26,
    None: 40,
}

TIMESTAMP_STRINGS = [
    "2024-3-5 7:05",
    "2024-03-05 07:05",
    "2024-03-10 02:30",
    "2024-02-29 23:59",
    "2023-02-29 10:00",
    "2024-03-05 24:00",
    "2024-03-05 07:60",
    "2024-00-05 07:00",
    "2024-03-05 07:05:00",
    "2024-03-05T07:05",
    "2024-03-05",
    " 2024-03-05 07:05",
    "2024-03-05 07:05\n",
    "2024-03-05  7:05",
    "٢٠٢٤-03-05 07:05",
    "1677-12-31 23:59",
    "2262-01-01 00:00",
    "",
    None,
]
EPOCHS = [None, 1709622301, 1709622300000, -9214560001, 9214646400]


def _make_measurements(rng: random.Random, location_name: str | None) -> dict:
    values = {column: round(rng.gauss(20, 4), 1) for column in MEASUREMENTS}
    values |= {"precip_mm": rng.choice([0.0] * 9 + [3.5]), "visibility_km": 9.7}
    for column in MEASUREMENTS:
        if rng.random() < 0.1 and column != "visibility_km":
            values[column] = rng.choice([None, None, NAN, -99.0])
    location_overrides = {
        "No thermometer": {"temperature_celsius": None},
        "No hygrometer": {"humidity": NAN, "country": None, "condition_text": None},
        "Stuck": {
            "temperature_celsius": 12.25,
            "humidity": 0.0,
            "pressure_mb": 13.0,
            "wind_kph": 0.0,
            "precip_mm": 0.0,
        },
    }
    string_fields = {
        "location_name": location_name,
        "country": rng.choice(["A", "a", "", None]),
        "condition_text": rng.choice(["Fog", "Sun", "nan", "x" * 3000, None]),
        "wind_direction": rng.choice(["N", "S", None]),
    }
    return (
        values
        | string_fields
        | {"uv_index": None}
        | location_overrides.get(location_name, {})
    )


def _make_timestamped_rows(rng: random.Random, shift: int = 0) -> list[dict]:
    rows = []
    for name, num_days in DAYS_PER_LOCATION.items():
        days = [
            0,
            num_days - 1,
            *(
                rng.randrange(num_days)
                for _ in range(num_days * (4 if name == "Hub" else 1))
            ),
        ]
        for day in days:
            timestamp = START + timedelta(
                days=day + shift, hours=rng.choice([0, 6, 23])
            )
            rows.append(_make_measurements(rng, name) | {"last_updated": timestamp})
    rows += rng.sample(rows, 30)
    rng.shuffle(rows)
    return rows


def _make_raw_rows(rng: random.Random, shift: int = 0) -> list[dict]:
    rows = []
    for row in _make_timestamped_rows(rng, shift):
        epoch = int((row["last_updated"] - datetime(1970, 1, 1)).total_seconds())
        rows.append(
            row
            | {
                "last_updated": f"{row['last_updated']:%Y-%m-%d %H:%M}",
                "last_updated_epoch": epoch,
            }
        )
    for timestamp_str in TIMESTAMP_STRINGS:
        for epoch in EPOCHS:
            name = rng.choice(["Hub", "hub", f"Newcomer {shift}", None])
            rows.append(
                _make_measurements(rng, name)
                | {"last_updated": timestamp_str, "last_updated_epoch": epoch}
            )
    rng.shuffle(rows)
    return _with_row_ids(rows, "row_no")


def _with_row_ids(rows: list[dict], id_column: str) -> list[dict]:
    return [row | {id_column: 3 * index - 10} for index, row in enumerate(rows)][::-1]


def _make_csv_lines() -> list[dict]:
    header = 'location_name,"Last_Updated",last_updated_epoch,air_quality_PM2.5,extra,LOCATION_NAME'
    numbers = [
        "1",
        " -1.5e+3 ",
        "+.5",
        "5.",
        ".",
        "1e999",
        "Infinity",
        "nan",
        "NaN",
        '"NA"',
        '"2.5"',
        "1d",
        "0x1F",
        " ",
        "1\t",
    ]
    epochs = [
        "+7",
        " 8 ",
        "1.0",
        "1e3",
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "null",
    ]
    names = [
        '"a,b"',
        '"say ""hi"""',
        '""',
        '""""',
        " NA",
        'a"b',
        '"a"b',
        '"open',
        ' "a"',
        f'"{"x," * 20000}"',
    ]
    lines_by_file = {
        "odd.csv": [
            header,
            *(f"a,t,1,{number},x,b" for number in numbers),
            *(f"a,t,{epoch},1,x,b" for epoch in epochs),
            *(f"{name},t,1,1,x,b" for name in names),
            *["a,t,1,1,x", "a,t,1,1,x,b,", ",,,,,", '"a",,,,,', "", None, " ", header],
        ],
        "complete.csv": [
            ",".join(reversed(FEED_FIELDS)),
            *[",".join(map(str, range(len(FEED_FIELDS))))] * 2,
        ],
        "header only.csv": ["location_name, country,,zone,zone"],
        "broken header.csv": ['location_name,"country', "a,b"],
        "empty header.csv": ["", "a"],
        "null header.csv": [None, 'a"'],
    }
    rows = [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for file_name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return _with_row_ids(
        [*rows, {"file_name": "no header.csv", "line_no": 2, "line_text": "a"}],
        "line_id",
    )


def _make_external_forecasts(rng: random.Random) -> list[dict]:
    rows = [
        {
            "location_name": rng.choice(
                [name for name in DAYS_PER_LOCATION if name is not None] + ["Nowhere"]
            ),
            "model": rng.choice(["north", "North", "ensemble"]),
            "target_day": date(2024, 2, 18) + timedelta(days=rng.randrange(16)),
            "predicted_celsius": rng.choice(
                [None, NAN, *(round(rng.gauss(20, 4), 1) for _ in range(10))]
            ),
        }
        for _ in range(900)
    ]
    perfect_forecast = {
        "location_name": "Stuck",
        "model": "perfect",
        "predicted_celsius": 12.25,
    }
    rows += [
        perfect_forecast | {"target_day": START.date() + timedelta(days=day)}
        for day in range(9)
    ]
    rows = _with_row_ids(rows, "forecast_id")
    return rows + rng.sample(rows, 40)


def _make_requests(rng: random.Random) -> list[dict]:
    rows = [
        {
            "requested_at": START + timedelta(hours=rng.randrange(12)),
            "endpoint": rng.choice(
                ["forecast"] * 5 + ["explainability"] * 4 + ["Forecast"]
            ),
            "location_name": rng.choice([*DAYS_PER_LOCATION, "Hub", "Hub", "HUB"]),
            "horizon": rng.choice([None, 30, 6, 7, 90, 91, -1]),
            "model": rng.choice([None, "depthwise_boosting", "extra_trees", "30", ""]),
        }
        for _ in range(300)
    ]
    return _with_row_ids(rows, "request_id")


def _make_tree(rng: random.Random, features: list[str], max_depth: int) -> list[dict]:
    """Return a random tree's nodes in depth-first order. Pass few features so that they repeat along a path."""
    nodes: list[dict] = []

    def add_subtree(remaining_depth: int) -> int:
        node_index = len(nodes)
        node = {"leaf_value": rng.gauss(20, 6), "cover": rng.randint(1, 50)}
        nodes.append(node)
        if remaining_depth and (remaining_depth == max_depth or rng.random() < 0.8):
            feature = rng.choice(features)
            left = add_subtree(remaining_depth - 1)
            right = add_subtree(remaining_depth - 1)
            threshold_mean = 3 if "std" in feature or feature == "day_of_week" else 20
            cover = nodes[left]["cover"] + nodes[right]["cover"]
            node.update(
                feature=feature,
                threshold=rng.gauss(threshold_mean, 2),
                left_child=left,
                right_child=right,
            )
            node.update(leaf_value=None, cover=cover)
        return node_index

    add_subtree(max_depth)
    return nodes


def _make_model_trees(rng: random.Random) -> list[dict]:
    feature_pool = [
        name
        for name in feature_names(Panel())
        if name.startswith(("temperature", "humidity", "day_of_week"))
    ]
    rows = [
        {
            "model": model,
            "tree_weight": 0.2,
            "nodes": _make_tree(
                rng,
                [
                    "temperature_celsius_lag_1",
                    *rng.sample(feature_pool, 3),
                    *extra_features,
                ],
                depth,
            ),
        }
        for model, extra_features in {
            "depthwise_boosting": [],
            "it's odd": ["temperature_celsius"],
        }.items()
        for depth in (0, 1, 4, 5, 7)
    ]
    return _with_row_ids([*rows, rows[2]], "tree_id")


def write(output_dir: Path, like: Path) -> None:
    """Write the edge-case tables as Parquet, using the schemas of the tables in the directory ``like``."""
    rng = random.Random(7)
    new_readings = _make_raw_rows(rng, shift=-5)
    events = [
        {
            "user_id": rng.choice([1, 2, None]),
            "ts": rng.choice([START + timedelta(days=day % 20)] * 9 + [None]),
            "value": value,
        }
        for day in range(40)
        for value in (
            rng.random(),
            rng.choice([NAN, float("inf"), float("-inf"), None]),
        )
    ]
    tables = {
        "readings": _make_raw_rows(rng),
        "new_readings": new_readings + rng.sample(new_readings, 60),
        "observations": _with_row_ids(_make_timestamped_rows(rng), "obs_id"),
        "dump_lines": _make_csv_lines(),
        "outside_forecasts": _make_external_forecasts(rng),
        "service_requests": _make_requests(rng),
        "model_trees": _make_model_trees(rng),
        "events": _with_row_ids(events, "event_id"),
    }
    for name, rows in tables.items():
        schema = pq.read_schema(like / f"{name}.parquet").remove_metadata()
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
