"""DuckDB reference queries that compute the expected output of the ``runs`` jobs."""

from martworks.jobs.source_checks_sql import MODEL_ROW_COUNTS, TEST_FAILURES

_OUTCOMES = f"""
SELECT model_name, row_count, count(*)::INT AS test_count,
       (count(*) FILTER (failures = 0))::INT AS tests_passed, max(failures) = 0 AS succeeded,
       string_agg(check_name || ': ' || failures, '; ' ORDER BY check_name)
           FILTER (failures > 0) AS error_detail
FROM ({TEST_FAILURES}) JOIN ({MODEL_ROW_COUNTS}) USING (model_name)
GROUP BY model_name, row_count
"""

ONE_MODEL_SUMMARY = f"""
SELECT model_name, 'build' AS command, * EXCLUDE (model_name)
FROM ({_OUTCOMES}) WHERE model_name = 'customer_orders'
"""

ALL_MODELS_SUMMARY = f"""
WITH outcomes AS ({_OUTCOMES}),
needs (reader, model_name) AS (
    VALUES ('customer_orders', 'stg_raw_orders'), ('customer_orders', 'stg_raw_customers'),
           ('orders', 'stg_raw_orders')
),
skipped AS (SELECT DISTINCT reader FROM needs JOIN outcomes USING (model_name) WHERE NOT succeeded)
SELECT model_name, if(succeeded, 'success', 'failed') AS status, row_count, test_count, tests_passed
FROM outcomes WHERE model_name NOT IN (FROM skipped)
UNION ALL
SELECT reader, 'skipped', NULL, NULL, NULL FROM skipped
"""

QUARANTINED_RUN_SUMMARY = """
WITH kept_orders AS (
    FROM raw_orders
    QUALIFY count(order_id) OVER (PARTITION BY order_id) = 1 AND customer_id IS NOT NULL
), kept_customers AS (
    FROM raw_customers
    QUALIFY count(customer_id) OVER (PARTITION BY customer_id) = 1 AND customer_name IS NOT NULL
), kept_sales AS (
    FROM raw_sales
    QUALIFY count(sale_id) OVER (PARTITION BY sale_id) = 1
        AND product_id IS NOT NULL AND customer_id IS NOT NULL
)
SELECT 'stg_raw_orders' AS model_name, count(*) AS row_count,
       (SELECT count(*) FROM raw_orders) - count(*) AS quarantined_rows, 3 AS tests_passed
FROM kept_orders
UNION ALL
SELECT 'stg_raw_customers', count(*), (SELECT count(*) FROM raw_customers) - count(*), 3
FROM kept_customers
UNION ALL
SELECT 'stg_sales', count(*), (SELECT count(*) FROM raw_sales) - count(*), 4 FROM kept_sales
UNION ALL
SELECT 'customer_orders', count(*), 0, 3 FROM kept_orders
UNION ALL
SELECT 'orders', count(DISTINCT customer_id), 0, 2 FROM kept_orders
"""

RESUMED_RUN_SUMMARY = f"""
SELECT model_name, if(starts_with(model_name, 'stg_'), 1, 2) AS attempt, row_count
FROM ({MODEL_ROW_COUNTS})
"""

CONFIGURED_MODELS = """
SELECT model_name, file_format, 'Asia/Ho_Chi_Minh' AS time_zone, adaptive, shuffle_partitions,
       row_count
FROM (
    VALUES ('stg_raw_orders', 'orc', true, 64, (SELECT count(*) FROM raw_orders)),
           ('stg_raw_customers', 'orc', true, 16, (SELECT count(*) FROM raw_customers)),
           ('stg_sales', 'parquet', true, 64, (SELECT count(*) FROM raw_sales)),
           ('customer_orders', 'orc', true, 64,
            (SELECT count(*) FROM raw_orders LEFT JOIN raw_customers USING (customer_id))),
           ('orders', 'orc', false, 64,
            (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM raw_orders)))
) AS models (model_name, file_format, adaptive, shuffle_partitions, row_count)
"""

LOGGED_TEST_OUTCOMES = f"""
SELECT check_name, failures = 0 AS passed,
       if(passed, '', failures || ' failures') AS message, 'ERROR' AS severity
FROM ({TEST_FAILURES})
"""
