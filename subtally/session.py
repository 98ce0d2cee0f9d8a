"""Spark session setup for the CLI. Library functions work with any session."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    # Adaptive query execution splits skewed join partitions, which is cheaper than salting hot keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # With over 2,000 shuffle partitions, block sizes are otherwise averaged and skew goes undetected.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression nearly doubles the calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let jobs with many stages and streaming micro-batches reuse generated code from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "subtally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session configured with :data:`DEFAULTS` and any overrides in ``settings``."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll([*DEFAULTS.items(), *(settings or {}).items()])
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()
