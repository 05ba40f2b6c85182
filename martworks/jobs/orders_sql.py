"""DuckDB reference queries that compute the expected output of the ``orders`` jobs."""

_ORDER_SEQUENCE_WINDOW = """
WINDOW in_sequence AS (
    PARTITION BY customer_id
    ORDER BY order_date NULLS FIRST, amount NULLS FIRST, order_id NULLS FIRST
    ROWS UNBOUNDED PRECEDING
)
"""

ORDER_SEQUENCE = f"""
SELECT customer_id, row_number() OVER in_sequence AS order_seq, order_id, order_date, amount
FROM raw_orders {_ORDER_SEQUENCE_WINDOW}
"""

RUNNING_TOTALS = f"""
SELECT customer_id, row_number() OVER in_sequence AS order_seq, order_id, order_date, amount,
       sum(amount) OVER in_sequence AS running_amount,
       (order_date - lag(order_date) OVER in_sequence)::INT AS days_since_previous
FROM raw_orders {_ORDER_SEQUENCE_WINDOW}
"""

AMOUNT_MEDIANS = """
SELECT customer_id, currency, n AS amount_count,
       (amounts[(n + 1) // 2] + amounts[n // 2 + 1]) / 2 AS median_amount,
       amounts[(9 * n + 9) // 10] AS p90_amount
FROM (
    SELECT customer_id, currency, count(*) AS n, list(amount ORDER BY amount) AS amounts
    FROM raw_orders WHERE amount IS NOT NULL GROUP BY customer_id, currency
)
"""

STATUS_TRANSITIONS = """
SELECT from_status, status AS to_status, count(*) AS transitions,
       count(DISTINCT order_id) AS order_count,
       avg((epoch_us(updated_at) - epoch_us(since)) / 3600e6) AS avg_hours
FROM (
    SELECT *, lag(status) OVER life AS from_status, lag(updated_at) OVER life AS since
    FROM (SELECT DISTINCT * FROM raw_order_updates)
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    WINDOW life AS (PARTITION BY order_id ORDER BY updated_at, change_id)
)
WHERE since IS NOT NULL AND from_status IS DISTINCT FROM status
GROUP BY from_status, status
"""
