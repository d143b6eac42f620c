"""SparkSession factories for applications that don't create their own. The jobs themselves run on any session."""

import os

from pyspark.sql import SparkSession

LOCAL_SETTINGS = {
    # Streaming queries and graph traversals repeat the same plans. These two settings let them hit the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_local_session(cores: int | None = None, memory: str = "4g") -> SparkSession:
    """Return a local-mode session with one shuffle partition per core instead of Spark's default 200."""
    cores = cores or os.cpu_count()
    resource_settings = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": cores,
    }
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .config(map=LOCAL_SETTINGS | resource_settings)
        .getOrCreate()
    )


def get_application_session(name: str) -> SparkSession:
    """Return the session as configured by ``spark-submit``, falling back to the active session or a local one."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.appName(name).getOrCreate()
    return SparkSession.getActiveSession() or get_local_session()
