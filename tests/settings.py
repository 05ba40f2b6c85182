"""Spark session config overrides applied for the duration of a test."""

from martworks.operators.skew import MIN_SLICE_ROWS_SETTING
from martworks.session import TASK_BYTES_SETTING

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_SLICE_ROWS_SETTING: "1",
}
# Small enough that a few thousand rows exceed the target size of the session's shuffle partitions.
SMALL_TASK_SETTINGS = {TASK_BYTES_SETTING: "2000"}
# Some synthetic timestamps fall in this time zone's DST gap (02:00-03:00 on 2025-03-09).
DAYLIGHT_SAVING_SETTINGS = {"spark.sql.session.timeZone": "America/Los_Angeles"}
