"""DuckDB reference SQL for the expected results of the data quality checks."""

from evenkeel.sales.sql import (
    AMOUNT_BUCKET,
    CORRECTED_DAILY_SALES,
    DAILY_SALES,
    ROLLUP_TEMPLATE,
)

NULLS_HIGH_BUCKET = (
    "CASE WHEN amount < 20 THEN 'low' WHEN amount < 100 THEN 'mid' ELSE 'high' END"
)

NULLS_HIGH_DAILY_SALES = ROLLUP_TEMPLATE.format(
    transactions="raw_transactions", bucket=NULLS_HIGH_BUCKET
)

NULL_COUNTS = f"""
SELECT table_name, unnest(names) AS column_name, row_count, row_count - unnest(filled) AS null_count
FROM (
    SELECT 'raw_transactions' AS table_name, count(*) AS row_count,
           ['id', 'customer_id', 'amount', 'event_ts', 'day'] AS names,
           [count(id), count(customer_id), count(amount), count(event_ts), count(day)] AS filled
    FROM raw_transactions
    UNION ALL
    SELECT 'raw_customers', count(*), ['customer_id', 'segment', 'signup_date'],
           [count(customer_id), count(segment), count(signup_date)]
    FROM raw_customers
    UNION ALL
    SELECT 'daily_sales', count(*), ['event_date', 'segment', 'bucket', 'tx_count', 'revenue'],
           [count(event_date), count(segment), count(bucket), count(tx_count), count(revenue)]
    FROM ({DAILY_SALES})
)
"""

UNIQUENESS_TEMPLATE = """
SELECT '{table}' AS table_name, '{key}' AS key_columns, (SELECT count(*) FROM {table}) AS row_count,
       (SELECT count(*) FROM {table}) - count(*) AS null_key_rows, count(DISTINCT ({key})) AS distinct_keys,
       distinct_keys = (SELECT count(*) FROM {table}) AS is_unique
FROM (SELECT {key} FROM {table})
WHERE COLUMNS(*) IS NOT NULL
"""

KEY_UNIQUENESS = "UNION ALL".join(
    UNIQUENESS_TEMPLATE.format(table=table, key=key)
    for table, key in [
        ("raw_customers", "customer_id"),
        ("raw_transactions", "id"),
        ("raw_transactions", "day,customer_id,id"),
        ("job_runs", "run_id"),
        ("job_runs", "model_name,start_ts"),
        ("models_registry", "model_name"),
    ]
)

DUPLICATE_KEYS = """
SELECT day, customer_id, id, count(*) AS copies, count(DISTINCT (amount, event_ts)) AS versions,
       versions > 1 AS conflicting
FROM raw_transactions
GROUP BY day, customer_id, id
HAVING copies > 1
"""

VERDICT_TOTALS = """
SELECT day,
       CASE WHEN customer_id IS NULL THEN 'missing_customer'
            WHEN (customer_id IN (SELECT customer_id FROM raw_customers)) IS NOT TRUE THEN 'unknown_customer'
            WHEN amount IS NULL OR isnan(amount) THEN 'missing_amount'
            WHEN event_ts IS NULL THEN 'missing_time'
            WHEN event_ts::DATE > day THEN 'future_time'
            ELSE 'valid' END AS verdict,
       count(*) AS row_count, sum(amount) AS amount_sum
FROM raw_transactions
GROUP BY day, verdict
"""

PARITY_TEMPLATE = """
SELECT '{name}' AS candidate, coalesce(b.event_date, c.event_date) AS event_date,
       count(b.bucket) AS baseline_rows, count(c.bucket) AS candidate_rows, 0::BIGINT AS duplicate_keys,
       count(*) FILTER (b.tx_count IS DISTINCT FROM c.tx_count) AS differing_keys,
       sum(b.revenue) AS baseline_revenue, sum(c.revenue) AS candidate_revenue,
       differing_keys = 0 AND (baseline_revenue IS NOT DISTINCT FROM candidate_revenue
                               OR abs(baseline_revenue - candidate_revenue) <= 1e-9 * abs(baseline_revenue)) AS passed
FROM ({baseline}) b
FULL JOIN ({candidate}) c
    ON b.event_date IS NOT DISTINCT FROM c.event_date AND b.segment IS NOT DISTINCT FROM c.segment
    AND b.bucket = c.bucket
GROUP BY 2
"""

ROLLUP_PARITY = "UNION ALL".join(
    PARITY_TEMPLATE.format(name=name, baseline=DAILY_SALES, candidate=candidate)
    for name, candidate in [
        ("optimized", DAILY_SALES),
        ("nulls_high", NULLS_HIGH_DAILY_SALES),
    ]
)

CONTROL_TOTALS_TEMPLATE = """
SELECT if(grouping(segment) = 0, 'segment', 'date') AS level, event_date, segment,
       sum(tx_count)::BIGINT AS tx_count, sum(revenue) AS revenue
FROM ({})
GROUP BY GROUPING SETS ((event_date, segment), (event_date))
"""

CONTROL_TOTAL_CHANGES = f"""
SELECT coalesce(b.level, a.level) AS level, coalesce(b.event_date, a.event_date) AS event_date,
       coalesce(b.segment, a.segment) AS segment,
       coalesce(b.tx_count, 0) AS before_count, coalesce(a.tx_count, 0) AS after_count,
       b.revenue AS before_revenue, a.revenue AS after_revenue,
       CASE WHEN before_count = 0 THEN 'added'
            WHEN after_count = 0 THEN 'removed'
            WHEN before_count = after_count
                 AND (b.revenue IS NOT DISTINCT FROM a.revenue OR abs(b.revenue - a.revenue) <= 0.005) THEN 'same'
            ELSE 'changed' END AS verdict
FROM ({CONTROL_TOTALS_TEMPLATE.format(DAILY_SALES)}) b
FULL JOIN ({CONTROL_TOTALS_TEMPLATE.format(CORRECTED_DAILY_SALES)}) a
    ON b.level = a.level AND b.event_date IS NOT DISTINCT FROM a.event_date AND b.segment IS NOT DISTINCT FROM a.segment
"""

RESENT_ROW_DIFFERENCES = """
SELECT id, customer_id, amount, event_ts, day,
       count(*) FILTER (delivery = 1) AS raw_copies, count(*) FILTER (delivery = 2) AS resent_copies
FROM (SELECT *, 1 AS delivery FROM raw_transactions UNION ALL BY NAME SELECT *, 2 AS delivery FROM resent_transactions)
WHERE day IN (SELECT day FROM resent_transactions)
GROUP BY ALL
HAVING raw_copies <> resent_copies
"""

BUCKET_RULE_DIFFERENCES = f"""
SELECT old_bucket, new_bucket, count(*) AS row_count,
       min(amount) FILTER (NOT isnan(amount)) AS min_amount, max(amount) FILTER (NOT isnan(amount)) AS max_amount,
       old_bucket = new_bucket AS agrees
FROM (SELECT amount, {AMOUNT_BUCKET} AS old_bucket, {NULLS_HIGH_BUCKET} AS new_bucket FROM raw_transactions)
GROUP BY old_bucket, new_bucket
"""

ARRIVAL_LAGS = """
SELECT *,
       if(lag_days IS NULL, NULL, sum(row_count) OVER (ORDER BY lag_days NULLS LAST))
           / (SELECT count(event_ts) FROM raw_transactions) * 100 AS cumulative_pct
FROM (
    SELECT (day - event_ts::DATE)::INTEGER AS lag_days, count(*) AS row_count, sum(amount) AS amount_sum,
           count(DISTINCT day) AS folders
    FROM raw_transactions
    GROUP BY lag_days
)
"""

TABLE_FRESHNESS = """
SELECT *, date_diff('microsecond', latest_ts, TIMESTAMP '2025-03-04') / 6e7 AS age_minutes,
       coalesce(age_minutes <= 60, false) AS fresh
FROM (
    SELECT 'raw_transactions' AS table_name, max(event_ts) AS latest_ts FROM raw_transactions
    UNION ALL SELECT 'resent_transactions', max(event_ts) FROM resent_transactions
    UNION ALL SELECT 'job_runs', max(end_ts) FROM job_runs
    UNION ALL SELECT 'model_lineage', max(logged_ts) FROM model_lineage
    UNION ALL SELECT 'storage_files', max(modified_ts) FROM storage_files
)
"""

UNUSUAL_DAYS = """
WITH counts AS (
    SELECT day, count(*) AS size, count(*) AS "rows",
           count(*) - count(customer_id) AS missing_customer,
           count(*) FILTER (amount IS NULL OR isnan(amount)) AS missing_amount,
           count(*) - count(event_ts) AS missing_time,
           count(*) FILTER (event_ts::DATE <> day) AS other_date
    FROM raw_transactions GROUP BY day
), rates AS (
    SELECT *, if(measure = 'rows', 1, size) AS base, found / base AS rate
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (day, size)) INTO NAME measure VALUE found)
), usual AS (
    SELECT measure, median(rate) AS level, mad(rate) * 1.4826 AS spread FROM rates GROUP BY measure
), absent AS (
    SELECT day::DATE AS day, 'rows' AS measure, 0 AS found, 1 AS base, true AS never_arrived
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM counts)
    WHERE day NOT IN (SELECT day FROM counts)
)
SELECT day, measure, found, level * base AS expected,
       (found - expected) / greatest(spread * base, sqrt(expected + 1)) AS sigmas
FROM (FROM rates UNION ALL BY NAME FROM absent) JOIN usual USING (measure)
WHERE never_arrived OR abs(sigmas) >= 6
"""
