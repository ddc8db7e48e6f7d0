"""DuckDB reference queries that compute the expected skew diagnostics from the input tables."""

TOTAL_ROW_COUNT = "(SELECT count(*) FROM raw_transactions)"

ROWS_PER_CUSTOMER = "SELECT customer_id, count(*) AS row_count FROM raw_transactions GROUP BY customer_id"

TOP_CUSTOMERS = (
    f"{ROWS_PER_CUSTOMER} ORDER BY row_count DESC, customer_id NULLS LAST LIMIT 10"
)

CUSTOMER_PREVIEW = """
SELECT customer_id, segment, signup_date FROM raw_customers
ORDER BY customer_id NULLS LAST, segment NULLS LAST, signup_date NULLS LAST
LIMIT 5
"""

FACT_OVERVIEW = f"""
SELECT *, coalesce(row_count / nullif({TOTAL_ROW_COUNT}, 0) * 100, 0) AS pct
FROM (
    SELECT 'total' AS section, NULL::BIGINT AS customer_id, NULL::DATE AS day, {TOTAL_ROW_COUNT} AS row_count
    UNION ALL SELECT 'hot_key', 0, NULL, count(*) FROM raw_transactions WHERE customer_id = 0
    UNION ALL SELECT 'top_key', customer_id, NULL, row_count FROM ({TOP_CUSTOMERS})
    UNION ALL SELECT 'day', NULL, day, count(*) FROM raw_transactions GROUP BY day
)
"""

TOP_KEY_SHARES = f"""
SELECT customer_id, row_count AS "count", ((row_count * 100000 // {TOTAL_ROW_COUNT} + 5) // 10) / 100 AS pct
FROM ({TOP_CUSTOMERS})
"""

HOT_KEYS = f"""
SELECT customer_id, row_count, row_count / {TOTAL_ROW_COUNT} * 100 AS pct,
       row_count / (SELECT count(customer_id) / count(DISTINCT customer_id) FROM raw_transactions) AS times_mean,
       least(greatest(ceil(row_count * 200 / {TOTAL_ROW_COUNT}), 8), 32)::INTEGER AS salts
FROM ({ROWS_PER_CUSTOMER})
WHERE customer_id IS NOT NULL AND row_count * 100 >= {TOTAL_ROW_COUNT}
"""

HOTTEST_KEY_PER_DAY = """
SELECT day, first(customer_id ORDER BY n DESC, customer_id NULLS LAST) AS customer_id, max(n) AS row_count,
       sum(n)::BIGINT AS day_rows, max(n) / sum(n) * 100 AS pct, count(*) AS day_keys,
       median(n)::DOUBLE AS median_key_rows
FROM (SELECT day, customer_id, count(*) AS n FROM raw_transactions GROUP BY ALL)
GROUP BY day
"""

SALTED_CUSTOMERS = """
SELECT customer_id, segment, signup_date, salt::INTEGER AS salt, customer_id || '_' || salt AS customer_salted
FROM (SELECT *, unnest(range(if(customer_id = 0, 16, 1))) AS salt FROM raw_customers)
"""

MODULO_PARTITION_LOAD = f"""
WITH placed AS (
    SELECT coalesce((customer_id % 200 + 200) % 200, 0) AS plain,
           if(customer_id = 0, (id % 16 + 16) % 16, plain) AS salted
    FROM raw_transactions
), loads AS (
    SELECT 'plain' AS scheme, slot, count(plain) AS row_count
    FROM range(200) AS slots(slot) LEFT JOIN placed ON plain = slot GROUP BY slot
    UNION ALL
    SELECT 'salted', slot, count(salted)
    FROM range(200) AS slots(slot) LEFT JOIN placed ON salted = slot GROUP BY slot
)
SELECT scheme, slot::INTEGER AS slot, row_count, row_count / (nullif({TOTAL_ROW_COUNT}, 0) / 200) AS times_mean,
       row_count = max(row_count) OVER (PARTITION BY scheme) AS heaviest
FROM loads
"""

JOIN_FANOUT = f"""
WITH listed AS (
    SELECT customer_id, count(*) AS row_count FROM raw_customers GROUP BY customer_id
), per_key AS (
    SELECT coalesce(t.customer_id, c.customer_id) AS id,
           coalesce(t.row_count, 0) AS sales, coalesce(c.row_count, 0) AS listings
    FROM ({ROWS_PER_CUSTOMER}) t FULL JOIN listed c ON t.customer_id IS NOT DISTINCT FROM c.customer_id
)
SELECT CASE WHEN id IS NULL THEN 'null_key' WHEN sales = 0 THEN 'unused' WHEN listings = 0 THEN 'unmatched'
            WHEN listings = 1 THEN 'single' ELSE 'multiple' END AS kind,
       count(*) AS key_count, sum(sales)::BIGINT AS tx_rows, sum(listings)::BIGINT AS customer_rows,
       sum(if(id IS NULL OR listings = 0, sales, sales * listings))::BIGINT AS joined_rows
FROM per_key
GROUP BY kind
"""
