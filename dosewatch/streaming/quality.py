"""Streaming data quality checks for readings and visits."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dosewatch.functions.sql import exprs, percent
from dosewatch.operators.joins import union_all
from dosewatch.quality.rules import IS_MEASUREMENT, RULES, Rule, find_violations
from dosewatch.sources.folder import Folder
from dosewatch.sources.releases import Releases
from dosewatch.streaming.runner import AVAILABLE_NOW, MicroBatchConfig, publish_batches

_LOG_TABLE = "validation_log"
_LOG_SCHEMA = (
    "check_name string, table_name string, record_id string, issue_description string, "
    "detected_at timestamp_ntz"
)
_SCORECARD_TABLE = "daily_reading_quality"
_SCORECARD_SCHEMA = (
    "day date, readings bigint, duplicate_readings bigint, measurements bigint, "
    "missing_units bigint, missing_rate double"
)
_DAILY_COUNT_COLUMNS = [
    "readings",
    "duplicate_readings",
    "measurements",
    "missing_units",
]
_READING_KEY = ["patient_id", "encounter_id", "code", "date"]
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def log_violations(
    streams: Mapping[str, DataFrame],
    patients: DataFrame,
    target: Folder,
    batch_config: MicroBatchConfig = AVAILABLE_NOW,
    rules: Sequence[Rule] = RULES,
) -> StreamingQuery:
    """Validate each stream against its table's rules and append the violations to the log."""
    applicable_rules = [rule for rule in rules if rule.table in streams]
    violations = find_violations({"patients": patients, **streams}, applicable_rules)
    log_df = violations.selectExpr(
        "*", "convert_timezone('UTC', localtimestamp()) AS detected_at"
    )
    writer = log_df.writeStream.format("parquet").option(
        "path", target.table_path(_LOG_TABLE)
    )
    return batch_config.start(writer, target)


def logged_violations(target: Folder) -> DataFrame:
    """Return all logged violations, with `detected_at` in UTC."""
    return target.spark.read.schema(_LOG_SCHEMA).parquet(target.table_path(_LOG_TABLE))


def score_daily_readings(
    observations: DataFrame,
    target: Releases,
    batch_config: MicroBatchConfig = AVAILABLE_NOW,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Publish daily counts of readings, duplicates and missing units after each batch.

    A duplicate may arrive arbitrarily late, so the state retains every key ever seen. State is kept
    on disk and partitioned by the full key, which avoids skew from high-volume patients. Each batch
    emits only incremental counts, which are added to the previous scorecard.

    `state_partitions` cannot change after the first run, so choose it for the eventual state size.
    It defaults to the session's shuffle partition count.
    """
    reading_counts = observations.selectExpr(
        "date",
        "1 AS readings",
        "1 AS duplicate_readings",
        f"IF({IS_MEASUREMENT}, 1, 0) AS measurements",
        f"IF({IS_MEASUREMENT} AND units IS NULL, 1, 0) AS missing_units",
    )
    # Count every reading as a duplicate, then subtract one per new key. Unlike `dropDuplicates`,
    # an aggregation combines duplicates before the shuffle. Batch timestamps are unique and stable
    # across replays, so a key is new if it has been seen with only one timestamp.
    duplicate_adjustments = (
        observations.selectExpr(*_READING_KEY, "current_timestamp() AS batch_time")
        .groupBy(*_READING_KEY)
        .agg(*exprs("min(batch_time) = max(batch_time) AS is_new"))
        .selectExpr("date", "IF(is_new, -1, 0) AS duplicate_readings")
    )
    count_deltas = union_all([reading_counts, duplicate_adjustments]).selectExpr(
        "date(date) AS day", *_DAILY_COUNT_COLUMNS
    )

    def update_scorecard(batch_df: DataFrame, release: Folder) -> None:
        grouped_by_day = union_all([batch_df, daily_scorecard(target)]).groupBy("day")
        totals = grouped_by_day.agg(
            *exprs(*(f"sum({column}) AS {column}" for column in _DAILY_COUNT_COLUMNS))
        )
        missing_rate_sql = (
            f"zeroifnull({percent('missing_units', 'measurements')}) AS missing_rate"
        )
        release.write(_SCORECARD_TABLE, totals.selectExpr("*", missing_rate_sql))

    with _configure_state_store(observations.sparkSession, state_partitions):
        return publish_batches(
            count_deltas, target, update_scorecard, batch_config, output_mode="update"
        )


def daily_scorecard(target: Releases) -> DataFrame:
    """Return the scorecard as of the latest batch. Empty if nothing has been published."""
    return target.union(
        _SCORECARD_TABLE, _SCORECARD_SCHEMA, since=max(target.published(), default=0)
    )


@contextmanager
def _configure_state_store(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Use RocksDB for queries started in the block, unless a state store is already configured."""
    original_conf = {
        key: spark.conf.get(key, None)
        for key in (_STATE_STORE_SETTING, _PARTITIONS_SETTING)
    }
    spark.conf.set(
        _STATE_STORE_SETTING, original_conf[_STATE_STORE_SETTING] or _ROCKSDB_PROVIDER
    )
    if partitions:
        spark.conf.set(_PARTITIONS_SETTING, partitions)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
