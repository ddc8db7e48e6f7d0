"""Reference DuckDB SQL that defines the expected results of the run-log queries over the input tables."""

RUN_FACTS = """
SELECT *, starts_with(status, 'SUCCESS') AS succeeded, starts_with(status, 'FAIL') AS failed,
       if(succeeded AND NOT isnan(duration_seconds), duration_seconds, NULL) AS timed_s,
       if(isnan(cost_eur), NULL, cost_eur) AS price,
       date_diff('microsecond', start_ts, end_ts) AS span_us,
       replace(replace(model_name, '_optimized', ''), '_baseline', '') AS family,
       if(ends_with(model_name, '_optimized'), 'optimized', 'baseline') AS type
FROM job_runs
"""

NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
TIME_OF_DAY_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
OLD_TIME_PATTERN = rf"\d\d\d\d-\d\d-\d\d {TIME_OF_DAY_PATTERN}"
OFFSET_TIME_PATTERN = (
    rf"\d\d\d\d-\d\d-\d\dT{TIME_OF_DAY_PATTERN}[+-]([01]\d|2[0-3]):[0-5]\d"
)

UTC_TEMPLATE = """
try_cast({0}[:-7] AS TIMESTAMP)
    - to_minutes(if({0}[-6] = '-', -1, 1) * (try_cast({0}[-5:-4] AS INTEGER) * 60 + try_cast({0}[-2:] AS INTEGER)))
"""

CURRENT_LINES = f"""
SELECT log_file, line_no, f[1] AS model_name, f[2] AS run_id,
       {UTC_TEMPLATE.format("f[3]")} AS start_ts, {UTC_TEMPLATE.format("f[4]")} AS end_ts,
       try_cast(f[5] AS DOUBLE) AS duration_seconds, f[6] AS status, try_cast(f[7] AS DOUBLE) AS cost_eur
FROM (SELECT *, string_split(line_text, ',') AS f FROM run_log_lines)
WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND regexp_full_match(
    line_text, '[^,]+,[^,]+,{OFFSET_TIME_PATTERN},{OFFSET_TIME_PATTERN},{NUMBER_PATTERN},[^,]+,({NUMBER_PATTERN})?'
)
"""

OLD_LINES = f"""
SELECT log_file, line_no, f[1] AS model_name, NULL AS run_id,
       try_cast(f[2] AS TIMESTAMP) AS start_ts, try_cast(f[3] AS TIMESTAMP) AS end_ts,
       try_cast(f[4] AS DOUBLE) AS duration_seconds, upper(f[5]) AS status, duration_seconds / 3600 * 2.5 AS cost_eur
FROM (SELECT *, string_split(line_text, ',') AS f FROM run_log_lines)
WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
    AND regexp_full_match(line_text, '[^,]+,{OLD_TIME_PATTERN},{OLD_TIME_PATTERN},{NUMBER_PATTERN},[^,]+')
"""

LINE_OUTCOMES = f"""
SELECT log_file, line_no,
       CASE WHEN run_id IS NOT NULL THEN 'loaded'
            WHEN coalesce(line_text, '') = '' OR starts_with(line_text, 'model_name,') THEN 'skipped'
            ELSE 'rejected' END AS outcome,
       model_name, run_id, start_ts, end_ts, duration_seconds, status, cost_eur
FROM run_log_lines LEFT JOIN ({CURRENT_LINES}) USING (log_file, line_no)
"""

UNIFIED_LINES = f"""
SELECT log_file, line_no, 'current' AS layout, * EXCLUDE (log_file, line_no) FROM ({CURRENT_LINES})
UNION ALL
SELECT log_file, line_no, 'old', * EXCLUDE (log_file, line_no) FROM ({OLD_LINES})
"""

MERGED_HISTORY = f"""
WITH logged AS (
    SELECT * FROM ({CURRENT_LINES})
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY log_file DESC, line_no DESC) = 1
)
SELECT run_id, model_name, start_ts, end_ts, duration_seconds, status, cost_eur,
       if(run_id IN (SELECT run_id FROM job_runs), 'replaced', 'inserted') AS origin
FROM logged
UNION ALL
SELECT run_id, model_name, start_ts, end_ts, duration_seconds, status, cost_eur, 'kept'
FROM job_runs ANTI JOIN logged USING (run_id)
"""

RUNTIME_SUMMARY = f"""
SELECT model_name, count(timed_s) AS runs, avg(timed_s) AS avg_s,
       quantile_cont(timed_s, 0.5) AS p50_s, quantile_cont(timed_s, 0.95) AS p95_s, family, type
FROM ({RUN_FACTS})
WHERE succeeded
GROUP BY model_name, family, type
"""

P95_BEFORE_AFTER = f"""
SELECT family AS model,
       first(p95_s ORDER BY model_name) FILTER (type = 'baseline') AS baseline,
       first(p95_s ORDER BY model_name) FILTER (type = 'optimized') AS optimized,
       if(baseline > 0 AND optimized IS NOT NULL, greatest((1 - optimized / baseline) * 100, 0), NULL)
           AS improvement_pct
FROM ({RUNTIME_SUMMARY})
WHERE runs > 0
GROUP BY family
"""

IMPUTED_COSTS = f"""
SELECT run_id, model_name, seconds AS duration_seconds, seconds / 3600 * 2.5 AS estimated_cost_eur,
       coalesce(price, estimated_cost_eur) AS cost_eur,
       logged_s IS NULL AS duration_filled, price IS NULL AS cost_filled
FROM (
    SELECT *, if(isnan(duration_seconds), NULL, duration_seconds) AS logged_s,
           coalesce(logged_s, span_us / 1e6) AS seconds
    FROM ({RUN_FACTS})
)
"""

MODEL_COSTS = f"""
SELECT model_name, count(*) AS runs, count(price) AS priced_runs, avg(price) AS avg_cost_eur,
       sum(price) AS total_cost_eur, coalesce(sum(price) FILTER (NOT succeeded), 0) AS wasted_cost_eur
FROM ({RUN_FACTS})
GROUP BY model_name
"""

COST_BEFORE_AFTER = f"""
SELECT family,
       count(*) FILTER (type = 'baseline') AS baseline_runs, count(*) FILTER (type = 'optimized') AS optimized_runs,
       avg(price) FILTER (type = 'baseline') AS baseline_cost_eur,
       avg(price) FILTER (type = 'optimized') AS optimized_cost_eur,
       if(baseline_cost_eur > 0, (1 - optimized_cost_eur / baseline_cost_eur) * 100, NULL) AS reduction_pct
FROM ({RUN_FACTS})
WHERE succeeded AND price IS NOT NULL
GROUP BY family
"""

WEEKLY_TREND = f"""
WITH weeks AS (
    SELECT model_name, date_trunc('week', start_ts)::DATE AS week_start, count(*) AS runs,
           count(*) FILTER (succeeded) / count(*) * 100 AS success_pct,
           quantile_cont(timed_s, 0.5) AS p50_s, quantile_cont(timed_s, 0.95) AS p95_s, sum(price) AS cost_eur
    FROM ({RUN_FACTS})
    GROUP BY 1, 2
)
SELECT this.*, if(earlier.p95_s > 0, this.p95_s / earlier.p95_s, NULL) AS p95_ratio
FROM weeks this
LEFT JOIN weeks earlier ON earlier.model_name = this.model_name AND earlier.week_start = this.week_start - 7
"""

SLOW_RUNS = f"""
SELECT run_id, model_name, start_ts, duration_seconds, median(timed_s) OVER recent AS usual_s,
       duration_seconds / usual_s AS slowdown
FROM ({RUN_FACTS})
WHERE timed_s IS NOT NULL
WINDOW recent AS (PARTITION BY model_name ORDER BY start_ts, run_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 5 AND usual_s > 0 AND duration_seconds > 2 * usual_s
"""

CHANGE_POINTS = f"""
WITH splits AS (
    SELECT model_name, count(*) OVER earlier + count(*) OVER later AS runs,
           run_id AS change_run_id, start_ts AS change_ts,
           exp(avg(y) OVER earlier) AS before_s, exp(avg(y) OVER later) AS after_s,
           var_pop(y) OVER earlier * count(*) OVER earlier + var_pop(y) OVER later * count(*) OVER later AS misfit
    FROM (SELECT *, ln(timed_s) AS y FROM ({RUN_FACTS}) WHERE timed_s > 0 AND isfinite(timed_s))
    WINDOW history AS (PARTITION BY model_name ORDER BY start_ts, run_id),
           earlier AS (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (history ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY runs >= 20 AND count(*) OVER earlier >= 5 AND count(*) OVER later >= 5
), best AS (
    SELECT * FROM splits QUALIFY misfit <= min(misfit) OVER (PARTITION BY model_name) + 1e-9
)
SELECT * EXCLUDE (misfit), after_s / before_s AS ratio
FROM best
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY change_ts, change_run_id) = 1
"""

REPORT_ENTRIES = f"""
SELECT 'runs' AS section, row_number() OVER (ORDER BY model_name, start_ts, run_id) AS position, model_name AS name,
       run_id, start_ts, end_ts, duration_seconds, status, cost_eur
FROM job_runs
UNION ALL BY NAME
SELECT 'cost' AS section, row_number() OVER (ORDER BY family) AS position, family AS name,
       baseline_cost_eur AS before_eur, optimized_cost_eur AS after_eur, reduction_pct
FROM (SELECT DISTINCT family FROM ({RUN_FACTS})) LEFT JOIN ({COST_BEFORE_AFTER}) USING (family)
"""
