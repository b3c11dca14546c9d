"""SparkSession builder with recommended settings. The jobs also run on any other session."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single recommender generates more classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # No job adds classes to its session, and isolation adds class lookups to every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "filmkin", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; ``settings`` override the recommended defaults."""
    config = RECOMMENDED_SETTINGS | (settings or {})
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
