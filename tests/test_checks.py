import pytest

from martworks.operators import checks
from martworks.operators.combine import create_literal_df
from tests.compare import assert_same_rows
from tests.plans import get_physical_plan

CHECKS = (
    checks.not_null("id"),
    checks.unique("id"),
    checks.unique("amount"),
    checks.accepted_values("status", ["open", "won't do"], "WARN"),
    checks.satisfies("amount", "amount >= 0"),
)


@pytest.fixture
def rows(spark):
    data = [("a", "open", 1), ("a", "open", 1), ("A", "Open", -1), ("", "won't do", 2)]
    data += [(None, None, None)] * 2
    return create_literal_df(spark, data, "id string, status string, amount int")


def test_report_counts_failures_per_check(rows):
    assert_same_rows(
        checks.build_check_report(rows, "t", CHECKS),
        [
            ("not_null_t_id", 2, False, "ERROR"),
            ("unique_t_id", 1, False, "ERROR"),
            ("unique_t_amount", 1, False, "ERROR"),
            ("accepted_values_t_status", 1, False, "WARN"),
            ("satisfies_t_amount", 1, False, "ERROR"),
        ],
    )


def test_empty_table_passes_all_checks(rows):
    assert all(
        row.passed
        for row in checks.build_check_report(rows.limit(0), "t", CHECKS).collect()
    )


def test_check_sql_returns_one_row_per_failure(spark, rows):
    counts = checks.count_failures(rows, CHECKS).first()
    for check in CHECKS:
        assert spark.sql(check.sql("{rows}"), rows=rows).count() == counts[check.label]


def test_rows_are_annotated_with_failed_checks(rows):
    assert_same_rows(
        checks.with_failed_tests(rows, CHECKS).select("id", "failed_tests").distinct(),
        [
            ("a", "unique_id,unique_amount"),
            ("A", "accepted_values_status,satisfies_amount"),
            ("", None),
            (None, "not_null_id"),
        ],
    )


def test_table_with_one_unique_key_is_scanned_once(warehouse, rows):
    published_df = warehouse.publish("staging.checked", rows)
    assert (
        get_physical_plan(
            checks.count_failures(published_df, CHECKS[:2] + CHECKS[3:])
        ).count("FileScan")
        == 1
    )


def test_invalid_check_definitions_are_rejected(rows):
    with pytest.raises(ValueError, match="severity"):
        checks.not_null("id", "FATAL")
    with pytest.raises(ValueError, match="share a name"):
        checks.count_failures(rows, CHECKS[:1] * 2)


def test_null_and_duplicate_keys_are_rejected_with_counts(rows):
    with pytest.raises(ValueError, match="2 null and 1 repeated keys"):
        checks.require_sound_keys(rows, ["id", "status"])
    checks.require_sound_keys(rows.dropna().distinct(), ["id"])
