"""Spark session setup with recommended configuration for these jobs.

These settings only affect performance; the library returns the same results on any session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that cannot change once the session is created.
_STARTUP_CONFIG = {
    # Recording the Python call site of every column makes building a plan ten times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These jobs add no custom classes, and isolation slows down code compilation for every stage.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Defaults, applied only if the cluster configuration does not set them.
_DEFAULT_CONFIG = {
    # Optimize skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so they run far slower than split code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Parquet expands about tenfold when decoded, so this gives each task a few hundred MB.
_INPUT_BYTES_PER_TASK = 32 * 1024 * 1024
_MAX_TASKS = 50_000


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; `settings` override the recommended ones."""
    builder = SparkSession.builder.appName("dosewatch")
    spark = builder.config(map={**_STARTUP_CONFIG, **(settings or {})}).getOrCreate()
    for key, value in _DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the number of shuffle partitions from the input size, unless it is already configured.

    Adaptive query execution coalesces small partitions, but never raises the default of 200.
    """
    if spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None:
        cores = spark.sparkContext.defaultParallelism
        target_partitions = input_bytes // _INPUT_BYTES_PER_TASK
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING, max(cores, min(target_partitions, _MAX_TASKS))
        )
