"""DuckDB reference queries for the jobs in ``source_checks``, run against the source tables."""

from martworks.jobs.builds_sql import ENRICHED_ORDERS, ORDER_TOTALS
from martworks.sources.raw import RAW_KEYS, SCHEMAS, column_types

_UNION = "\nUNION ALL\n"

# (model name, relation, primary key, other non-nullable columns)
_MODELS = (
    ("stg_raw_orders", "raw_orders", "order_id", ["customer_id"]),
    ("stg_raw_customers", "raw_customers", "customer_id", ["customer_name"]),
    ("stg_sales", "raw_sales", "sale_id", ["product_id", "customer_id"]),
    ("customer_orders", f"({ENRICHED_ORDERS})", "order_id", ["customer_id"]),
    ("orders", f"({ORDER_TOTALS})", "customer_id", []),
)

MODEL_ROW_COUNTS = _UNION.join(
    f"SELECT '{model}' AS model_name, count(*) AS row_count FROM {relation}"
    for model, relation, _, _ in _MODELS
)

_NOT_NULL_FAILURES = _UNION.join(
    f"""SELECT '{model}' AS model_name, 'not_null_{model}_{column}' AS check_name,
               count(*) AS failures
        FROM {relation} WHERE {column} IS NULL"""
    for model, relation, key, required_columns in _MODELS
    for column in (key, *required_columns)
)
_UNIQUE_FAILURES = _UNION.join(
    f"""SELECT '{model}', 'unique_{model}_{key}', count({key})
        FROM (SELECT {key} FROM {relation} GROUP BY {key} HAVING count(*) > 1)"""
    for model, relation, key, _ in _MODELS
)
TEST_FAILURES = _NOT_NULL_FAILURES + _UNION + _UNIQUE_FAILURES

TEST_REPORT = f"""
SELECT check_name, failures, failures = 0 AS passed, 'ERROR' AS severity FROM ({TEST_FAILURES})
"""

DUPLICATE_KEYS = _UNION.join(
    f"""SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS n_records,
               count(DISTINCT t) AS n_variants, n_variants > 1 AS conflicting
        FROM {table} t WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""
    for table, key in RAW_KEYS.items()
)


def _build_profile_sql(table: str, column: str, data_type: str) -> str:
    is_string = data_type == "string"
    blank_count = (
        f"count(*) FILTER (regexp_full_match({column}, ' *'))" if is_string else "NULL"
    )
    max_length = f"max(length({column}))" if is_string else "NULL"
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
               ({blank_count})::BIGINT AS blank_count, ({max_length})::INT AS max_length,
               null_count = 0 AND distinct_count = row_count AS is_key
        FROM {table}"""


COLUMN_PROFILES = _UNION.join(
    _build_profile_sql(table, *column)
    for table in RAW_KEYS
    for column in column_types(SCHEMAS[table])
)

UNACCEPTED_STATUSES = _UNION.join(
    f"""SELECT '{table}' AS table_name, status, count(*) AS n_records,
               count(*) / (SELECT count(*) FROM {table}) AS share,
               min(order_date) AS first_order_date, max(order_date) AS last_order_date
        FROM {table} WHERE status NOT IN ('pending', 'completed', 'cancelled') GROUP BY status"""
    for table in ("raw_orders", "raw_order_updates")
)

SALES_TOTAL_MISMATCHES = """
SELECT sale_id, quantity, unit_price, total_amount, quantity * unit_price AS expected_amount
FROM raw_sales WHERE abs(total_amount - quantity * unit_price) > 0.005
"""

_NOW = "TIMESTAMP '2026-02-12 06:00:00'"
SOURCE_FRESHNESS = _UNION.join(
    f"""SELECT *, CASE WHEN age_seconds IS NULL OR age_seconds > 172800 THEN 'error'
                       WHEN age_seconds > 43200 THEN 'warn' ELSE 'pass' END AS status
        FROM (
            SELECT '{table}' AS table_name, count(*) AS row_count,
                   count(*) - count(updated_at) AS null_times,
                   count(*) FILTER (updated_at > {_NOW}) AS future_rows,
                   max(updated_at) FILTER (updated_at <= {_NOW}) AS latest_updated_at,
                   (epoch_us({_NOW}) - epoch_us(latest_updated_at)) // 1000000 AS age_seconds
            FROM {table}
        )""" for table in (*RAW_KEYS, "raw_order_updates", "raw_customer_updates")
)

ORPHAN_CUSTOMERS = """
SELECT customer_id, count(*) FILTER (is_order) AS order_rows,
       count(*) FILTER (NOT is_order) AS sale_rows,
       (SELECT min(batch_no) FROM raw_customer_updates u WHERE u.customer_id = b.customer_id)
           AS first_batch_no
FROM (
    SELECT customer_id, true AS is_order FROM raw_orders
    UNION ALL SELECT customer_id, false FROM raw_sales
) b ANTI JOIN raw_customers USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

JOIN_FANOUT = """
SELECT matches, count(*) AS order_rows, count(*) - count(customer_id) AS null_id_rows,
       count(DISTINCT customer_id) AS customer_ids, count(*) * greatest(matches, 1) AS mart_rows
FROM (
    SELECT customer_id,
           (SELECT count(*) FROM raw_customers c WHERE c.customer_id = o.customer_id) AS matches
    FROM raw_orders o
)
GROUP BY matches
"""

DAILY_VOLUME = """
WITH calendar AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS day
    FROM raw_sales
), counts AS (
    SELECT day, count(sale_date) AS row_count
    FROM calendar LEFT JOIN raw_sales ON sale_date = day GROUP BY day
), compared AS (
    SELECT day AS sale_date, row_count,
           CASE WHEN count(*) OVER earlier = 28 THEN median(row_count) OVER earlier END AS baseline
    FROM counts WINDOW earlier AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN baseline IS NULL THEN 'unknown' WHEN row_count < baseline / 2 THEN 'low'
               WHEN row_count > baseline * 2 THEN 'high' ELSE 'ok' END AS verdict
FROM compared
"""

DELIVERY_LATENESS = """
SELECT batch_no, count(*) AS delivered_rows, count(DISTINCT change_id) AS changes,
       count(DISTINCT change_id) FILTER (lag > 24 * 3600 * 1e6) AS late_changes,
       count(DISTINCT change_id) FILTER (lag < 0) AS early_changes,
       max(lag) AS max_lag_micros,
       count(DISTINCT change_id) FILTER (is_overtaken) AS overtaken_changes
FROM (
    SELECT *, epoch_us(received_at) - epoch_us(updated_at) AS lag,
           EXISTS (
               FROM raw_order_updates earlier
               WHERE earlier.order_id = u.order_id AND earlier.change_id < u.change_id
                 AND earlier.updated_at > u.updated_at
           ) AS is_overtaken
    FROM raw_order_updates u
)
GROUP BY batch_no
"""

KEY_SKEW = """
SELECT customer_id, row_count, row_count / total AS share, row_count / middle AS times_median,
       share >= 0.5 OR row_count >= 10 * middle AS is_hot
FROM (
    SELECT customer_id, count(*) AS row_count, sum(count(*)) OVER () AS total,
           median(count(*)) OVER () AS middle
    FROM raw_orders GROUP BY customer_id
)
"""
