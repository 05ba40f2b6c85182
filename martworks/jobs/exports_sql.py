"""DuckDB reference queries over the source tables for the jobs in ``exports``."""

from martworks.jobs.builds_sql import ENRICHED_ORDERS, ORDER_TOTALS

EXTRACT_MANIFEST = f"""
SELECT 'orders' AS mart, 'orders_20260101_063000.csv' AS file_name, count(*) AS row_count,
       sum(total_amount) AS amount_sum
FROM ({ORDER_TOTALS})
UNION ALL
SELECT 'customer_orders', 'customer_orders_20260101_063000.csv', count(*), sum(amount)
FROM ({ENRICHED_ORDERS})
"""
