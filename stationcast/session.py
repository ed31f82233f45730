"""Spark session creation and configuration helpers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Active ``temporary_conf`` overrides: (session, config key) -> (original value, reference count).
_conf_overrides: dict[tuple[SparkSession, str], tuple[str, int]] = {}
_lock = Lock()


def start_session(app_name: str = "stationcast") -> SparkSession:
    """Get or create the CLI's Spark session. The master, memory and shared directory come from ``spark-submit``."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE_PROVIDER
    }
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if switched off."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)


@contextmanager
def temporary_conf(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Override a session config within a ``with`` block. If threads overlap, the last to exit restores the original."""
    with _lock:
        original_value, ref_count = _conf_overrides.get(
            (spark, key), (spark.conf.get(key), 0)
        )
        _conf_overrides[spark, key] = original_value, ref_count + 1
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        with _lock:
            original_value, ref_count = _conf_overrides.pop((spark, key))
            if ref_count > 1:
                _conf_overrides[spark, key] = original_value, ref_count - 1
            else:
                spark.conf.set(key, original_value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
