"""Context managers for temporarily overriding Spark session configuration."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


@contextmanager
def configured(spark: SparkSession, settings: dict) -> Iterator[None]:
    """Apply ``settings`` until context exit. Streaming queries started inside keep their own copy."""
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


def concurrent_output_writers(
    spark: SparkSession, open_files: int
) -> AbstractContextManager[None]:
    """Let each task write up to ``open_files`` partitions concurrently, avoiding a sort by partition column."""
    return configured(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": open_files + 1}
    )
