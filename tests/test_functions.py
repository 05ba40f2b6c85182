from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, unix_seconds

from martworks.functions import text, time
from martworks.operators.combine import create_literal_df
from martworks.session import using
from tests.compare import assert_same_rows
from tests.settings import DAYLIGHT_SAVING_SETTINGS


def assert_maps(spark, function, data_type, cases):
    input_df = create_literal_df(
        spark, [(value,) for value in cases], f"value {data_type}"
    )
    with using(spark, DAYLIGHT_SAVING_SETTINGS):
        assert_same_rows(
            input_df.select("value", function(col("value"))), cases.items()
        )


def test_half_millisecond_rounds_up(spark):
    cases = {
        datetime(2025, 12, 31, 23, 59, 59, 999_500): datetime(2026, 1, 1),
        datetime(2025, 3, 9, 2, 30, 0, 499): datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 998_500): datetime(
            1969, 12, 31, 23, 59, 59, 999_000
        ),
        None: None,
    }
    assert_maps(spark, time.to_nearest_millisecond, "timestamp_ntz", cases)


def test_start_of_hour_ignores_session_time_zone_dst_gap(spark):
    cases = {
        datetime(2025, 3, 9, 2, 59, 59, 999_999): datetime(2025, 3, 9, 2),
        None: None,
    }
    assert_maps(spark, time.start_of_hour, "timestamp_ntz", cases)


def test_local_start_of_day_uses_historical_utc_offset(spark):
    def to_day_start_seconds(day):
        return unix_seconds(time.local_start_of_day(day, "Asia/Ho_Chi_Minh"))

    cases = {date(2024, 1, 1): 1_704_042_000, date(1970, 1, 1): -8 * 3600, None: None}
    assert_maps(spark, to_day_start_seconds, "date", cases)


def test_naive_and_aware_datetimes_are_not_interchangeable(spark):
    with pytest.raises(ValueError, match="without a zone"):
        time.timestamp_ntz_literal(datetime(2026, 1, 1, tzinfo=UTC))
    with pytest.raises(ValueError, match="needs a time zone"):
        time.get_load_timestamp(datetime(2026, 1, 1))


def test_usable_email_normalizes_valid_and_nulls_invalid_addresses(spark):
    # These addresses are synthetic test data.
    cases = {
        " Ann@Example.COM ": "ann@example.com",
        "É@example.com": "É@example.com",
        "unknown@none.INVALID": None,
        "no-at-sign": None,
        None: None,
    }
    assert_maps(spark, text.usable_email, "string", cases)


def test_sql_literal_round_trips_special_characters(spark):
    value = "it's a \\' \"{quote}\" \\"
    assert spark.sql(f"SELECT {text.sql_literal(value)}").first()[0] == value
