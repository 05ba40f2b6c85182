"""DuckDB reference queries that compute the expected output of the ``reports`` jobs."""

_REGIONS = """
SELECT customer_id, region FROM raw_customers WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, region DESC NULLS LAST
) = 1
"""

REGION_MONTHLY_ORDERS = f"""
SELECT region AS customer_region, date_trunc('month', order_date)::DATE AS order_month, currency,
       count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       count(*) FILTER (status = 'cancelled') AS cancelled_count,
       sum(amount) FILTER (status = 'completed') AS completed_amount
FROM raw_orders LEFT JOIN ({_REGIONS}) USING (customer_id)
GROUP BY ALL
"""

TOP_PRODUCTS = """
SELECT region, sale_month,
       (row_number() OVER (PARTITION BY region, sale_month ORDER BY units DESC, product_id))::INT
           AS product_rank,
       product_id, units, sale_count, revenue
FROM (
    SELECT region, date_trunc('month', sale_date)::DATE AS sale_month, product_id,
           sum(quantity)::BIGINT AS units, count(*) AS sale_count, sum(total_amount) AS revenue
    FROM raw_sales WHERE product_id IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
)
WHERE units > 0
QUALIFY product_rank <= 10
"""

CUSTOMER_OVERVIEW = f"""
WITH ids AS (
    SELECT customer_id FROM raw_customers
    UNION SELECT customer_id FROM raw_orders
    UNION SELECT customer_id FROM raw_sales
), ordered AS (
    SELECT customer_id, count(*) AS n, min(order_date) AS first_order_date,
           max(order_date) AS last_order_date
    FROM raw_orders GROUP BY customer_id
), bought AS (
    SELECT customer_id, count(*) AS n, sum(quantity)::BIGINT AS units,
           sum(total_amount) AS sales_amount
    FROM raw_sales GROUP BY customer_id
)
SELECT customer_id, listed.customer_id IS NOT NULL AS is_listed, region,
       coalesce(ordered.n, 0) AS order_count, first_order_date, last_order_date,
       coalesce(bought.n, 0) AS sale_count, units, sales_amount
FROM ids LEFT JOIN ({_REGIONS}) listed USING (customer_id)
LEFT JOIN ordered USING (customer_id) LEFT JOIN bought USING (customer_id)
WHERE customer_id IS NOT NULL
"""
