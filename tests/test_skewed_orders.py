from datetime import datetime, timedelta

from martworks.jobs.builds import build_stg_skewed_orders
from martworks.models import marts
from martworks.models.synthetic import skewed_orders
from tests.compare import assert_same_rows, run_sql
from tests.plans import get_physical_plan


def test_stored_skewed_orders_match_generation_rules(spark, sample_dir, warehouse):
    def build_expected_order(index: int) -> tuple:
        customer_id = "C000-HOT" if index % 20 else f"C{index % 1000}"
        midnight = datetime(2024, 1, 1) + timedelta(index % 365)
        status = ("completed", "pending", "cancelled")[index % 3]
        return (f"O{index:012d}", customer_id, midnight.date(), status, "USD", midnight)

    stored_df = build_stg_skewed_orders(spark, sample_dir, warehouse)
    row_count = run_sql(sample_dir, "FROM raw_orders").num_rows
    assert_same_rows(
        stored_df.drop("amount"), map(build_expected_order, range(row_count))
    )
    amounts = stored_df.toArrow()["amount"].to_pylist()
    assert all(
        0 <= amount <= 500 and amount == float(f"{amount:.2f}") for amount in amounts
    )
    assert 230 < sum(amounts) / row_count < 270
    assert_same_rows(warehouse.read("staging.stg_raw_orders").drop("etl_at"), stored_df)


def test_skewed_customer_totals_are_aggregated_without_window(spark):
    totals_df = marts.orders(skewed_orders(spark, 20_000))
    assert "Window" not in get_physical_plan(totals_df)
    order_counts = {row.customer_id: row.max_order_seq for row in totals_df.collect()}
    assert len(order_counts) == 51 and order_counts["C000-HOT"] == 19_000
