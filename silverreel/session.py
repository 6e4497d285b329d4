"""SparkSession setup for the CLI and scripts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and incremental jobs rerun the same generated code. Per-session class loaders (a new one
    # on every stream start) and the small default codegen cache both force Spark to recompile it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Settings that enable Delta Lake. The Delta jars must be on the classpath.
DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


def object_store_settings(endpoint: str) -> dict[str, str]:
    """Return the settings for ``s3a://`` paths on a self-hosted object store.

    Access keys are not included: Hadoop's credential providers resolve them from the environment or the
    instance profile, so they never pass through this library or its logs.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``settings`` override the defaults; the launcher sets the master."""
    return (
        SparkSession.builder.appName("silverreel")
        .config(map={**_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session and apply ``settings`` without affecting jobs running in the original."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
