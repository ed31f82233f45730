"""Test that an upsert shuffles only the incoming rows, not the existing data in the affected partitions."""

from unittest.mock import patch

from stationcast.sources.keyed import KeyedTable
from tests.support import with_spark_conf


def test_upsert_copies_large_partitions_without_repartitioning(spark, out_dir):
    table = KeyedTable(spark, out_dir, ["id"], "id % 3")
    table.upsert(spark.range(300_000).selectExpr("id", "0 AS value"))
    updates_df = spark.range(299_990, 300_010).selectExpr("id", "1 AS value")
    df_class = type(updates_df)
    with patch.object(
        df_class,
        "repartitionByRange",
        autospec=True,
        side_effect=df_class.repartitionByRange,
    ) as spy:
        table.upsert(updates_df)
    assert not any(
        out_dir in path
        for call in spy.call_args_list
        for path in call.args[0].inputFiles()
    )
    counts = (
        table.read()
        .selectExpr(
            "count(*)", "count(DISTINCT id)", "count_if(value = int(id >= 299990))"
        )
        .first()
    )
    assert counts == (300_010, 300_010, 300_010)
    assert table.read([1]).selectExpr("count(*)", "every(id % 3 = 1)").first() == (
        100_003,
        True,
    )


def test_upsert_too_large_to_broadcast_avoids_small_files(spark, out_dir):
    table = KeyedTable(spark, out_dir, ["id"], "id % 30")
    table.upsert(spark.range(90_000).selectExpr("id", "0 AS value"))
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    initial_file_count = len(table.read().inputFiles())
    with with_spark_conf(spark, conf):
        table.upsert(spark.range(80_000, 100_000).selectExpr("id", "1 AS value"))
    counts = (
        table.read()
        .selectExpr(
            "count(*)", "count(DISTINCT id)", "count_if(value = int(id >= 80000))"
        )
        .first()
    )
    assert counts == (100_000, 100_000, 100_000)
    assert len(table.read().inputFiles()) < 2 * initial_file_count
