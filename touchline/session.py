"""Spark session defaults tuned for these jobs. Results do not depend on any of them."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing a megabyte of JSON costs far more than opening a file, so split small tables across tasks too.
    "spark.sql.files.openCostInBytes": "256k",
    # Recording Python call sites takes about ten JVM calls for each column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A build runs more distinct plans than fit in the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("touchline").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
