"""DuckDB reference queries over the source tables for the jobs in ``loads``."""

from martworks.sources.raw import RAW_KEYS, SCHEMAS

RAW_COLUMN_INVENTORY = "\nUNION ALL\n".join(
    f"""SELECT 'raw.{name}' AS table_name, '{column}' AS column_name, {position} AS column_no,
               CASE typeof(min({column})) WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                    ELSE lower(typeof(min({column}))) END AS data_type,
               count(*) AS row_count, count(*) - count({column}) AS null_count
        FROM {name}"""
    for name in RAW_KEYS
    for position, column in enumerate(SCHEMAS[name].names, start=1)
)

APPENDED_ORDERS = """
SELECT * FROM raw_orders
UNION ALL
SELECT * EXCLUDE (change_id, batch_no, received_at) FROM raw_order_updates
"""

BOTH_MART_VERSIONS = f"""
SELECT 1 AS version_no, customer_id, count(*) AS order_count, sum(amount) AS total_amount
FROM raw_orders GROUP BY customer_id
UNION ALL
SELECT 2, customer_id, count(*), sum(amount) FROM ({APPENDED_ORDERS}) GROUP BY customer_id
"""

PUBLISHING_REPORT = """
WITH candidates AS (
    SELECT batch_no, count(*) AS candidate_rows, count(*) - count(order_id) AS null_order_ids,
           count(*) - count(customer_id) AS null_customer_ids,
           count(DISTINCT order_id) FILTER (copies > 1) AS repeated_order_ids,
           null_order_ids + null_customer_ids + repeated_order_ids = 0 AS published
    FROM (
        SELECT *, count(*) OVER (PARTITION BY batch_no, order_id) AS copies FROM raw_order_updates
    )
    GROUP BY batch_no
)
SELECT *, max(batch_no) FILTER (published) OVER so_far AS live_batch_no,
       arg_max(candidate_rows, batch_no) FILTER (published) OVER so_far AS live_rows
FROM candidates WINDOW so_far AS (ORDER BY batch_no)
"""

ALL_ORDER_CHANGES = "SELECT * FROM raw_order_updates"
