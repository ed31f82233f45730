"""Test CSV field, number and timestamp parsing against Python's parsers, using random synthetic inputs."""

import csv
import math
import random
from datetime import datetime, timedelta
from itertools import product
from stationcast.functions.times import epoch_to_timestamp, parse_timestamp
from tests.support import create_df


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(1, max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def parse_fields_strictly(line: str) -> list[str] | None:
    """Return the CSV fields if some valid quoting of them reproduces the line, otherwise None."""
    (fields,) = csv.reader([line])
    quoting_variants = [
        [
            '"' + field.replace('"', '""') + '"',
            *([] if {'"', ","} & set(field) else [field]),
        ]
        for field in fields
    ]
    return fields if line in map(",".join, product(*quoting_variants)) else None


def number(text: str, numeric_type: type) -> float | None:
    try:
        value = numeric_type(text)
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def test_parse_timestamp_matches_strptime(spark):
    rng = random.Random(0)

    def random_field(max_valid: int) -> str:
        return str(rng.randint(0, max_valid + 1)).zfill(rng.choice([1, 1, 2, 2, 2, 3]))

    def parse_with_strptime(text: str) -> datetime | None:
        try:
            timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M")
        except ValueError:
            return None
        return timestamp if 1678 <= timestamp.year <= 2261 else None

    years = [
        "0999",
        "999",
        "1677",
        "1678",
        "1900",
        "2000",
        "2023",
        "2024",
        "2261",
        "2262",
        "20240",
    ]
    texts = [
        f"{rng.choice(years)}-{random_field(12)}-{random_field(31)} {random_field(23)}:{random_field(59)}"
        for _ in range(30_000)
    ]
    parsed_df = create_df(spark, "text string", [(text,) for text in texts]).selectExpr(
        "text", parse_timestamp("text")
    )
    assert dict(parsed_df.collect()) == {
        text: parse_with_strptime(text) for text in texts
    }


def test_epoch_to_timestamp_converts_only_within_supported_year_range(spark):
    edge_cases = [
        datetime(1678, 1, 1),
        datetime(1970, 1, 1),
        datetime(2024, 3, 10, 2, 30),
        datetime(2261, 12, 31, 23, 59, 59),
    ]
    expected = {
        (timestamp - datetime(1970, 1, 1)) // timedelta(seconds=1): timestamp
        for timestamp in edge_cases
    }
    expected |= dict.fromkeys(
        [min(expected) - 1, max(expected) + 1, -(2**63), 2**63 - 1, None]
    )
    epochs_df = create_df(spark, "epoch bigint", [(epoch,) for epoch in expected])
    assert (
        dict(epochs_df.selectExpr("epoch", epoch_to_timestamp("epoch")).collect())
        == expected
    )
