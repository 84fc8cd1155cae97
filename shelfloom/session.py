"""SparkSession builders tuned for these jobs. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

SETTINGS = {
    # Joins on hot keys are written so that AQE can split their skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # The default suits small rows. With long text, the JVM and the Python worker would each
    # buffer hundreds of megabytes.
    ARROW_BATCH_BYTES_KEY: str(1 << 21),
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and micro-batches reuse more generated classes than Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "shelfloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster size and master are left to ``spark-submit``."""
    conf = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def local_session(
    cores: int = 8, memory: str = "6g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local session with minimal logging, tuned for many short jobs on small tables."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session(settings={**local_conf, **(settings or {})})


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"
