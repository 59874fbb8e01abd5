"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These take effect only at session startup.
START_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site adds several JVM calls per expression in every batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Block bodies can be megabytes each, so the default of 4,096 rows overflows a batch.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # The tables are mostly hex text, which the default codec compresses poorly.
    "spark.sql.parquet.compression.codec": "zstd",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def open_session(app_name: str, settings: Mapping[str, str]) -> SparkSession:
    """Get or create a session with `settings`, plus defaults for options the cluster leaves unset.

    The web UI is disabled unless enabled in `settings`.
    """
    config = {**START_DEFAULTS, **settings}
    spark = SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
    cluster_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if key not in config and not cluster_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
