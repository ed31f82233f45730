"""Tests that cleaning shuffles only the required rows and columns."""

from stationcast.operators import cleaning
from stationcast.settings import Panel
from tests.support import create_df

PANEL = Panel(key="place", time="time", row_id="id", target="value", drivers=())
READINGS_SCHEMA = "id bigint, place string, time string, value double, note string"


def test_version_count_considers_dropped_columns(spark):
    rows = [(1, "a", "t", 1.0, "x"), (2, "a", "t", 1.0, "y"), (3, "a", "t", 1.0, "x")]
    rows += [
        (4, None, None, 2.0, None),
        (5, None, None, 2.0, None),
        (6, "b", "t", 3.0, "x"),
    ]
    deduplicated_df = cleaning.deduplicate_with_counts(
        create_df(spark, READINGS_SCHEMA, rows), PANEL, keep=["value"]
    )
    assert deduplicated_df.columns == [
        "id",
        "place",
        "time",
        "value",
        "copies",
        "versions",
    ]
    assert sorted(deduplicated_df.collect()) == [
        (1, "a", "t", 1.0, 3, 2),
        (4, None, None, 2.0, 2, 1),
        (6, "b", "t", 3.0, 1, 1),
    ]
