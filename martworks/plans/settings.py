"""Model build settings.

Valid keys are ``format``, the aliases in ``SPARK_CONFIG_KEYS``, and any ``spark.sql`` config key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

Settings = Mapping[str, str | int | bool]

FORMAT = "format"
SPARK_CONFIG_KEYS = {
    "time_zone": "spark.sql.session.timeZone",
    "adaptive": "spark.sql.adaptive.enabled",
    "shuffle_partitions": "spark.sql.shuffle.partitions",
}


def file_format(settings: Settings) -> str:
    return str(settings.get(FORMAT, "parquet"))


def to_spark_settings(settings: Settings) -> Settings:
    """Return the session settings, with aliases resolved to Spark config keys."""
    resolved = {
        SPARK_CONFIG_KEYS.get(key, key): settings[key]
        for key in settings
        if key != FORMAT
    }
    if unknown_keys := [key for key in resolved if not key.startswith("spark.sql.")]:
        raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
    return resolved


def get_active_settings(spark: SparkSession) -> Settings:
    """Return the session's current value for each alias in ``SPARK_CONFIG_KEYS``."""
    time_zone, adaptive, num_partitions = map(
        spark.conf.get, SPARK_CONFIG_KEYS.values()
    )
    return dict(
        zip(
            SPARK_CONFIG_KEYS,
            (time_zone, adaptive.lower() == "true", int(num_partitions)),
        )
    )
