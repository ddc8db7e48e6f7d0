"""Reference DuckDB queries for the results of the streaming jobs once all input has been processed."""

from evenkeel.runs.sql import RUN_FACTS

HOT_KEY_ALERTS = """
SELECT window_start, customer_id, count(*) AS row_count,
       (sum(count(*)) OVER (PARTITION BY window_start))::BIGINT AS window_rows, row_count / window_rows * 100 AS pct
FROM (SELECT time_bucket(INTERVAL 6 HOUR, event_ts) AS window_start, customer_id FROM raw_transactions)
WHERE window_start IS NOT NULL
GROUP BY window_start, customer_id
QUALIFY customer_id IS NOT NULL AND row_count >= 5 AND row_count * 20 >= window_rows
"""

MODEL_HEALTH = f"""
SELECT model_name, count(*) AS runs, count(*) FILTER (failed) AS failures,
       last(status ORDER BY end_ts, run_id) AS last_status, max(end_ts) AS last_end_ts,
       max(end_ts) FILTER (succeeded) AS last_success_ts, count(*) FILTER (failed AND NOT repaired) AS failure_streak
FROM (
    SELECT *, bool_or(succeeded) OVER (PARTITION BY model_name ORDER BY end_ts DESC, run_id DESC) AS repaired
    FROM ({RUN_FACTS})
)
GROUP BY model_name
"""

DATASET_FRESHNESS = """
SELECT path, max(logged_ts) FILTER (action = 'write') AS last_write_ts,
       first(model_name ORDER BY logged_ts DESC, model_name NULLS LAST) FILTER (action = 'write') AS last_writer,
       max(logged_ts) FILTER (action = 'read') AS last_read_ts,
       date_diff('microsecond', last_write_ts, max(newest_ts)) / 6e7 AS age_minutes, age_minutes <= 60 AS fresh
FROM (SELECT *, max(logged_ts) OVER () AS newest_ts FROM model_lineage WHERE action IN ('read', 'write'))
GROUP BY path
HAVING last_write_ts IS NOT NULL
"""
