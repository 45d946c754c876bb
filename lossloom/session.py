"""SparkSession creation and default configuration."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# In local mode, Spark's defaults give too little memory and far too many shuffle partitions.
_LOCAL_MODE_CONF = {
    "spark.driver.memory": "8g",
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 1),
    "spark.log.level": "ERROR",
}


def open_session(
    app_name: str, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Under ``spark-submit``, the submitted master and resources apply."""
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    conf = {
        **_SPARK_CONF,
        **({} if is_spark_submit else _LOCAL_MODE_CONF),
        **(extra_conf or {}),
    }
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
