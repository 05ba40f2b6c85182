"""DuckDB reference queries over the source tables for the jobs in ``builds``."""

STAGED_CUSTOMERS = "SELECT * FROM raw_customers"

STAGED_ORDERS = "SELECT * FROM raw_orders"

STAGED_SALES = """
SELECT * EXCLUDE (micros)
       REPLACE (make_timestamp(micros - (micros % 1000 + 1000) % 1000) AS updated_at)
FROM (SELECT *, epoch_us(updated_at) + 500 AS micros FROM raw_sales)
"""

ENRICHED_ORDERS = """
SELECT o.order_id, o.customer_id, c.customer_name, c.email AS customer_email,
       c.region AS customer_region, o.order_date, o.status, o.amount, o.currency, o.updated_at
FROM raw_orders o LEFT JOIN raw_customers c ON o.customer_id = c.customer_id
"""

ORDER_TOTALS = """
SELECT customer_id, count(*) AS order_count, sum(amount) AS total_amount,
       avg(amount) AS avg_amount, max(place) AS max_order_seq
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, amount) AS place
    FROM raw_orders
)
GROUP BY customer_id
"""

SALES_VALIDATION = f"""
SELECT true AS schema_exists, true AS table_registered, true AS columns_match,
       count(*) AS row_count,
       max(updated_at) FILTER (updated_at <= TIMESTAMP '2026-01-02') AS latest_updated_at,
       coalesce(latest_updated_at >= TIMESTAMP '2025-12-31', false) AS is_fresh,
       5 AS validation_checks, row_count > 0 AND is_fresh AS all_passed
FROM ({STAGED_SALES})
"""

SALES_WITH_FAILED_TESTS = """
SELECT *, failed_tests IS NOT NULL AS quarantined
FROM (
    SELECT *, nullif(concat_ws(',',
        CASE WHEN sale_id IS NULL THEN 'not_null_sale_id' END,
        CASE WHEN product_id IS NULL THEN 'not_null_product_id' END,
        CASE WHEN customer_id IS NULL THEN 'not_null_customer_id' END,
        CASE WHEN count(sale_id) OVER (PARTITION BY sale_id) > 1 THEN 'unique_sale_id' END
    ), '') AS failed_tests
    FROM raw_sales
)
"""

MART_RECONCILIATION = f"""
SELECT t.customer_id, order_count, total_amount, enriched_rows, enriched_amount,
       order_count = enriched_rows AND (
           total_amount IS NOT DISTINCT FROM enriched_amount
           OR abs(total_amount - enriched_amount) <= 0.005 + 1e-9 * abs(total_amount)
       ) AS agrees
FROM ({ORDER_TOTALS}) t
JOIN (
    SELECT customer_id, count(*) AS enriched_rows, sum(amount) AS enriched_amount
    FROM ({ENRICHED_ORDERS}) GROUP BY customer_id
) e ON t.customer_id IS NOT DISTINCT FROM e.customer_id
"""

LOCAL_LOAD_TIMES = """
SELECT order_id, order_date,
       epoch(order_date::TIMESTAMP AT TIME ZONE 'Asia/Ho_Chi_Minh')::BIGINT AS order_start_epoch,
       1769880600::BIGINT AS etl_epoch, TIMESTAMP '2026-02-01 00:30:00' AS etl_local
FROM raw_orders
"""

CUSTOMER_COHORTS = """
WITH months AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS activity_month,
           min(activity_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM raw_orders WHERE customer_id IS NOT NULL AND order_date <> DATE '1970-01-01'
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM months GROUP BY 1
)
SELECT cohort_month, activity_month,
       date_diff('month', cohort_month, activity_month)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention
FROM months JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3, 4
"""
