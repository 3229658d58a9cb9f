"""SparkSession creation and utilities. The library works with any session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_DEFAULT_SPARK_CONF = {
    # Optimize skewed joins even if it introduces an extra shuffle in the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_Result = TypeVar("_Result")


def create_session(
    app_name: str = "cadre", changes: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and cluster size are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_DEFAULT_SPARK_CONF, **(changes or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config value, such as "128m", in bytes."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL config values, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], _Result]
) -> list[_Result]:
    """Run independent Spark actions concurrently so small jobs do not leave executors idle.

    Each action inherits the caller's job group and context, so it uses the same staging directory.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
