"""SparkSession setup for the command-line jobs."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, per-batch checkpoints accumulate for the lifetime of a streaming query.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
}


def get_session(app_name: str = "emberline") -> SparkSession:
    """Get or create the SparkSession. Master, memory and shuffle partitions are left to spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SPARK_CONF)
        .getOrCreate()
    )


def clone_session(spark: SparkSession, conf_overrides: dict[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``conf_overrides``, leaving the original unchanged."""
    new_session = spark.newSession()
    defaults = new_session.conf.getAll
    for key, value in (spark.conf.getAll | conf_overrides).items():
        if defaults.get(key) != value:
            new_session.conf.set(key, value)
    return new_session
