"""SparkSession setup for the CLI, and temporary session config overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static configs, which Spark only reads at session startup. Both reduce planning time without changing any plan.
STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike legacy INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Per-user aggregation state for open windows is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

PARQUET_CODEC = "spark.sql.parquet.compression.codec"


def get_or_create_session(app_name: str, ui_enabled: bool = False) -> SparkSession:
    """Return the active session, or create one with defaults for any config that ``spark-submit`` left unset."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    spark = builder.config("spark.ui.enabled", ui_enabled).getOrCreate()
    submitted_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SETTINGS.items():
        if not submitted_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def get_compression_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec or zstd, which halves the size of ids that Spark's default cannot compress."""
    return spark.conf.get(PARQUET_CODEC, None) or "zstd"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL configs for the duration of the block, and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
