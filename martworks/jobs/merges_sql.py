"""DuckDB reference queries that compute the expected output of the ``merges`` jobs."""

_ORDER_COLUMNS = (
    "order_id, customer_id, order_date, status, amount, currency, updated_at"
)

_INITIAL_ORDERS = """
SELECT * FROM raw_orders WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST,
             status DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST
) = 1
"""


def _merged(columns: str, taken: str = "true", first_by: str = "batch_no") -> str:
    return f"""
    SELECT {columns}
    FROM (
        ({_INITIAL_ORDERS}) UNION ALL BY NAME
        (FROM raw_order_updates WHERE order_id IS NOT NULL AND {taken})
    )
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY {first_by} DESC NULLS LAST, change_id DESC NULLS LAST
    ) = 1
    """


MERGED_ORDERS = _merged(_ORDER_COLUMNS)

LAST_DELIVERED_ORDERS = _merged(f"{_ORDER_COLUMNS}, change_id")

ORDERS_AFTER_THIRD_BATCH = _merged(_ORDER_COLUMNS, taken="batch_no <= 3")

NEWEST_ORDERS = _merged(f"{_ORDER_COLUMNS}, change_id", first_by="updated_at")

STRICTLY_MERGED_ORDERS = _merged(
    f"{_ORDER_COLUMNS}, batch_no AS last_batch_no",
    taken="""batch_no IN (
        SELECT batch_no FROM raw_order_updates GROUP BY 1 HAVING count(DISTINCT order_id) = count(*)
    )""",
)

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN a.{column} IS DISTINCT FROM b.{column} THEN '{column}' END"
    for column in _ORDER_COLUMNS.split(", ")
)
ORDER_DIFFERENCES = f"""
SELECT b.order_id, if(a.order_id IS NULL, 'inserted', 'updated') AS change_kind,
       if(a.order_id IS NULL, NULL, concat_ws(',', {_CHANGED_COLUMN_EXPRS})) AS changed_columns,
       a.status AS old_status, b.status AS new_status,
       a.amount AS old_amount, b.amount AS new_amount
FROM ({MERGED_ORDERS}) b LEFT JOIN ({_INITIAL_ORDERS}) a ON a.order_id = b.order_id
WHERE concat_ws(',', {_CHANGED_COLUMN_EXPRS}) <> ''
"""

MERGE_METRICS = """
WITH standing AS (
    SELECT batch_no, order_id,
           (customer_id, order_date, status, amount, currency, updated_at) AS now
    FROM raw_order_updates WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_no, order_id ORDER BY change_id DESC) = 1
), effects AS (
    SELECT batch_no,
           CASE WHEN lag(batch_no) OVER history IS NULL THEN 'inserted'
                WHEN lag(now) OVER history IS DISTINCT FROM now THEN 'changed'
                ELSE 'unchanged' END AS effect
    FROM standing WINDOW history AS (PARTITION BY order_id ORDER BY batch_no)
    UNION ALL
    SELECT batch_no, 'set aside' FROM raw_order_updates WHERE order_id IS NULL
), counts AS (
    SELECT batch_no, count(*) FILTER (effect = 'inserted') AS inserted,
           count(*) FILTER (effect = 'changed') AS changed,
           count(*) FILTER (effect = 'unchanged') AS unchanged,
           count(*) FILTER (effect = 'set aside') AS null_key_rows
    FROM effects GROUP BY batch_no
)
SELECT batch_no, if(batch_no = min(batch_no) OVER (), 'create', 'merge') AS run_kind,
       * EXCLUDE (batch_no), (sum(inserted) OVER (ORDER BY batch_no))::BIGINT AS table_rows
FROM counts
"""

ORDERS_WITH_MERGE_COUNT = f"""
SELECT {_ORDER_COLUMNS}, batch_no AS last_batch_no,
       (count(DISTINCT batch_no) OVER (PARTITION BY order_id))::INT AS merge_count
FROM raw_order_updates WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_no DESC, change_id DESC) = 1
"""

# Missed changes never exceed the high-water mark, so the mark equals max(updated_at) over all
# changes in earlier batches.
HIGH_WATER_MARK_LOADS = """
WITH changes AS (
    SELECT DISTINCT * FROM raw_order_updates WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
), marks AS (
    SELECT batch_no, (SELECT max(updated_at) FROM changes c WHERE c.batch_no < b.batch_no) AS mark
    FROM (SELECT DISTINCT batch_no FROM raw_order_updates) b
), judged AS (
    SELECT *, mark IS NULL OR updated_at > mark - INTERVAL 24 HOUR AS is_taken
    FROM changes JOIN marks USING (batch_no)
)
SELECT batch_no, mark,
       (SELECT count(*) FROM judged j WHERE j.batch_no = m.batch_no AND is_taken) AS taken,
       (SELECT count(*) FROM judged j WHERE j.batch_no = m.batch_no AND NOT is_taken) AS missed,
       (SELECT count(DISTINCT order_id) FROM judged j WHERE j.batch_no <= m.batch_no AND is_taken)
           AS table_rows
FROM marks m
"""

MERGED_ORDER_TOTALS = f"""
SELECT customer_id, count(*) AS order_count, sum(amount) AS total_amount, avg(amount) AS avg_amount
FROM ({MERGED_ORDERS}) GROUP BY customer_id
"""

ORDERS_WITH_MERGED_CUSTOMERS = """
SELECT o.order_id, o.customer_id, c.customer_name, c.email AS customer_email,
       c.region AS customer_region, o.order_date, o.status, o.amount, o.currency, o.updated_at
FROM raw_orders o LEFT JOIN (
    FROM (FROM raw_customers UNION ALL BY NAME FROM raw_customer_updates)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY batch_no DESC NULLS LAST, change_id DESC NULLS LAST, updated_at DESC NULLS LAST,
                 customer_name DESC NULLS LAST, email DESC NULLS LAST, region DESC NULLS LAST
    ) = 1
) c ON o.customer_id = c.customer_id
"""

MARTS_AFTER_DELETIONS = f"""
WITH remaining AS (
    FROM (({_INITIAL_ORDERS}) UNION ALL BY NAME FROM raw_order_changelog)
    WHERE order_id IS NOT NULL
    QUALIFY is_deleted IS NOT TRUE AND row_number() OVER (
        PARTITION BY order_id ORDER BY batch_no DESC NULLS LAST, change_id DESC NULLS LAST
    ) = 1
)
SELECT 'customer_orders' AS mart, o.order_id, o.customer_id, c.customer_name,
       c.email AS customer_email, c.region AS customer_region, o.order_date, o.status, o.amount,
       o.currency, o.updated_at
FROM remaining o LEFT JOIN raw_customers c ON o.customer_id = c.customer_id
UNION ALL BY NAME
SELECT 'orders' AS mart, customer_id, count(*) AS order_count, sum(amount) AS total_amount,
       avg(amount) AS avg_amount
FROM remaining GROUP BY customer_id
"""
