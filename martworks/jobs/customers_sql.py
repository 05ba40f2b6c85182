"""DuckDB reference queries over the source tables for the jobs in ``customers``."""

CURRENT_CUSTOMERS = """
SELECT *, count(*) OVER (PARTITION BY customer_id) AS source_rows
FROM raw_customers WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY updated_at DESC NULLS LAST, customer_name DESC NULLS LAST, email DESC NULLS LAST,
             region DESC NULLS LAST, created_at DESC NULLS LAST
) = 1
"""

_CUSTOMER_HISTORY = """
FROM (FROM raw_customers UNION ALL BY NAME FROM raw_customer_updates) WHERE customer_id IS NOT NULL
"""

_VERSIONS = f"""
{_CUSTOMER_HISTORY} AND updated_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id, updated_at
    ORDER BY change_id DESC NULLS LAST, customer_name DESC NULLS LAST, email DESC NULLS LAST,
             region DESC NULLS LAST
) = 1
"""

VALIDITY_PERIODS = f"""
SELECT customer_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
       customer_name, email, region, valid_to IS NULL AS is_current
FROM (
    FROM ({_VERSIONS})
    QUALIFY [customer_name, email, region] IS DISTINCT FROM
        lag([customer_name, email, region]) OVER (PARTITION BY customer_id ORDER BY updated_at)
)
"""

CHANGES_WITH_CUSTOMER_AS_OF = f"""
SELECT u.change_id, u.order_id, u.customer_id, u.updated_at, v.customer_name,
       v.region AS customer_region, v.updated_at AS customer_updated_at
FROM raw_order_updates u
LEFT JOIN ({_VERSIONS}) v ON u.customer_id = v.customer_id AND v.updated_at <= u.updated_at
QUALIFY row_number() OVER (PARTITION BY u.change_id ORDER BY v.updated_at DESC) = 1
"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE holders AS (
    SELECT DISTINCT customer_id, translate(
        trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS address
    {_CUSTOMER_HISTORY}
), links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other
    FROM holders a JOIN holders b USING (address)
    WHERE contains(address, '@') AND NOT ends_with(address, '.invalid')
), reached AS (
    SELECT customer_id, customer_id AS other FROM holders
    UNION
    SELECT r.customer_id, l.other FROM reached r JOIN links l ON r.other = l.customer_id
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id
"""
