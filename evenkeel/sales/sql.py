"""Reference DuckDB SQL that computes the expected results of the sales queries from the input tables."""

AMOUNT_BUCKET = """
CASE WHEN amount IS NULL THEN 'unknown' WHEN amount < 20 THEN 'low' WHEN amount < 100 THEN 'mid' ELSE 'high' END
"""

CORRECTED_TRANSACTIONS = """
SELECT * FROM raw_transactions WHERE day NOT IN (SELECT day FROM resent_transactions)
UNION ALL BY NAME
SELECT * FROM resent_transactions
"""

ROLLUP_TEMPLATE = """
SELECT event_ts::DATE AS event_date, segment, {bucket} AS bucket, count(*) AS tx_count, sum(amount) AS revenue
FROM {transactions} LEFT JOIN raw_customers USING (customer_id)
GROUP BY ALL
"""

DAILY_SALES = ROLLUP_TEMPLATE.format(
    transactions="raw_transactions", bucket=AMOUNT_BUCKET
)

CORRECTED_DAILY_SALES = ROLLUP_TEMPLATE.format(
    transactions=f"({CORRECTED_TRANSACTIONS})", bucket=AMOUNT_BUCKET
)

REPROCESSED_DAILY_SALES = f"""
SELECT * FROM ({DAILY_SALES}) WHERE (event_date BETWEEN '2025-02-10' AND '2025-02-16') IS NOT TRUE
UNION ALL
SELECT * FROM ({CORRECTED_DAILY_SALES}) WHERE event_date BETWEEN '2025-02-10' AND '2025-02-16'
"""

AFFECTED_DATE_RANGES = f"""
WITH before AS (
    SELECT customer_id, amount, event_ts::DATE AS happened FROM raw_transactions
), after AS (
    SELECT customer_id, amount, event_ts::DATE AS happened FROM ({CORRECTED_TRANSACTIONS})
), changes AS (
    SELECT happened, false AS added FROM (FROM before EXCEPT ALL FROM after)
    UNION ALL
    SELECT happened, true FROM (FROM after EXCEPT ALL FROM before)
)
SELECT min(happened) AS first_date, max(happened) AS last_date,
       count(*) FILTER (NOT added) AS rows_removed, count(*) FILTER (added) AS rows_added
FROM (SELECT *, happened - (dense_rank() OVER (ORDER BY happened))::INTEGER AS stretch FROM changes)
GROUP BY stretch
"""

RAW_ZONE_TOTALS = """
SELECT 'transactions' AS table_name, day, count(*) AS row_count,
       count(DISTINCT customer_id) AS distinct_customers, sum(amount) AS amount_sum
FROM raw_transactions
GROUP BY day
UNION ALL
SELECT 'customers', NULL, count(*), count(DISTINCT customer_id), NULL FROM raw_customers
"""

CORRECTED_DAY_TOTALS = f"""
SELECT day, if(day IN (SELECT day FROM resent_transactions), 'resent', 'original') AS source,
       count(*) AS row_count, count(DISTINCT customer_id) AS distinct_customers, sum(amount) AS amount_sum
FROM ({CORRECTED_TRANSACTIONS})
GROUP BY day
"""

ONE_EVENT_DATE = """
SELECT id, customer_id, amount, event_ts, day, event_ts::DATE AS event_date
FROM raw_transactions
WHERE event_ts::DATE = '2025-02-14'
"""

ENRICHED_TRANSACTIONS = f"""
SELECT id, customer_id, amount, event_ts, day, event_ts::DATE AS event_date, {AMOUNT_BUCKET} AS bucket,
       segment, signup_date
FROM raw_transactions LEFT JOIN raw_customers USING (customer_id)
"""

TRANSACTIONS_WITH_TOTALS = """
WITH overall AS (
    SELECT customer_id, count(*) AS customer_tx_count, sum(amount) AS customer_revenue
    FROM raw_transactions GROUP BY ALL
), daily AS (
    SELECT customer_id, day, count(*) AS day_tx_count, sum(amount) AS day_revenue
    FROM raw_transactions GROUP BY ALL
)
SELECT id, customer_id, amount, event_ts, day, customer_tx_count, customer_revenue, day_tx_count, day_revenue
FROM raw_transactions LEFT JOIN overall USING (customer_id) LEFT JOIN daily USING (customer_id, day)
"""

CUSTOMER_DAY_TOTALS = f"""
SELECT customer_id, event_date, segment, bucket, count(*) AS tx_count, sum(amount) AS revenue
FROM ({ENRICHED_TRANSACTIONS})
GROUP BY ALL
"""

CUSTOMER_DIMENSION = """
WITH ids AS (
    SELECT customer_id FROM raw_customers UNION SELECT customer_id FROM raw_transactions
), chosen AS (
    SELECT *, true AS listed FROM raw_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY signup_date DESC NULLS LAST, segment NULLS LAST) = 1
)
SELECT customer_id, coalesce(segment, if(customer_id % 10 < 2, 'VIP', 'STD')) AS segment, signup_date,
       (DATE '2025-03-04' - signup_date)::INTEGER AS tenure_days, listed IS NULL AS inferred
FROM ids LEFT JOIN chosen USING (customer_id)
WHERE customer_id IS NOT NULL
"""

CUSTOMER_JOIN_SUMMARIES = """
SELECT CASE grouping(segment, signup_year) WHEN 3 THEN 'total' WHEN 1 THEN 'segment' ELSE 'signup_year' END AS summary,
       segment, signup_year, count(*) AS tx_count, count(DISTINCT customer_id) AS customers, sum(amount) AS revenue
FROM (
    SELECT *, year(signup_date)::INTEGER AS signup_year FROM raw_transactions JOIN raw_customers USING (customer_id)
)
GROUP BY GROUPING SETS ((), (segment), (signup_year))
"""

FETCHED_DAY_PARTITIONS = f"""
SELECT state, day, count(*) AS folder_rows, count(*) FILTER (wanted) > 0 AS opened,
       count(*) FILTER (wanted) AS range_rows, count(DISTINCT event_ts::DATE) FILTER (wanted) AS range_dates,
       sum(amount) FILTER (wanted) AS amount_sum
FROM (
    SELECT *, event_ts::DATE BETWEEN '2025-02-10' AND '2025-02-16' AS wanted
    FROM (SELECT 'landed' AS state, * FROM raw_transactions
          UNION ALL SELECT 'corrected', * FROM ({CORRECTED_TRANSACTIONS}))
)
GROUP BY state, day
"""
