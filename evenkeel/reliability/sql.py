"""DuckDB reference SQL for the expected results of the reliability queries."""

from evenkeel.catalog.sql import CONSOLIDATED_REGISTRY
from evenkeel.layout.sql import DATA_FILES
from evenkeel.lineage.sql import WITH_DEPENDENCIES
from evenkeel.runs.sql import RUN_FACTS

SUCCESS_RATES = f"""
SELECT model_name, count(*) AS runs, count(*) FILTER (succeeded) AS successes, successes / runs * 100 AS success_pct,
       successes * 100 >= runs * 99 AS meets_slo
FROM ({RUN_FACTS})
GROUP BY model_name
"""

RUNTIME_COMPLIANCE = f"""
SELECT model_name, count(*) AS runs, count(*) FILTER (timed_s > 2400) AS breaches,
       (runs - breaches) / runs * 100 AS compliance_pct, max(timed_s) AS worst_s,
       max(start_ts) FILTER (timed_s > 2400) AS last_breach_ts,
       if(ends_with(model_name, '_baseline'), NULL, breaches * 100 <= runs) AS meets_slo
FROM ({RUN_FACTS})
WHERE timed_s IS NOT NULL
GROUP BY model_name
"""

INCIDENTS = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (succeeded) OVER (
        PARTITION BY model_name ORDER BY start_ts, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS successes_before
    FROM ({RUN_FACTS})
    WHERE succeeded OR failed
)
SELECT first(run_id ORDER BY start_ts, run_id) AS first_run_id, model_name,
       first(status ORDER BY start_ts, run_id) AS first_status, min(start_ts) AS opened_ts,
       count(*) FILTER (failed) AS failed_runs,
       min(run_id) FILTER (succeeded) AS repair_run_id, min(end_ts) FILTER (succeeded) AS closed_ts,
       date_diff('microsecond', opened_ts, closed_ts) / 6e7 AS repair_minutes
FROM numbered
GROUP BY model_name, successes_before
HAVING failed_runs > 0
"""

REPAIR_TIMES = f"""
SELECT model_name, count(first_run_id) AS incidents, count(closed_ts) AS repaired, incidents - repaired AS still_open,
       coalesce(sum(repair_minutes), 0) AS downtime_minutes, avg(repair_minutes) AS mttr_minutes,
       mttr_minutes < 60 AS meets_slo
FROM (SELECT DISTINCT model_name FROM job_runs) LEFT JOIN ({INCIDENTS}) USING (model_name)
GROUP BY model_name
"""

TIER_SCORECARD = f"""
WITH tiers AS (
    SELECT model_name, tier FROM ({CONSOLIDATED_REGISTRY})
), repairs AS (
    SELECT first_run_id AS run_id, repair_minutes FROM ({INCIDENTS})
)
SELECT tier, count(DISTINCT model_name) AS models, count(*) AS runs,
       count(*) FILTER (succeeded) * 100 / runs AS success_pct,
       count(*) FILTER (timed_s <= 2400) * 100 / nullif(count(timed_s), 0) AS runtime_pct,
       avg(repair_minutes) AS mttr_minutes,
       success_pct >= 99 AS success_met, runtime_pct >= 99 AS runtime_met, mttr_minutes < 60 AS mttr_met
FROM ({RUN_FACTS}) LEFT JOIN tiers USING (model_name) LEFT JOIN repairs USING (run_id)
GROUP BY tier
"""

PARTITION_TIMELINESS = rf"""
WITH dates AS (
    SELECT dataset, max(modified_ts) AS ready_ts,
           try_cast(regexp_extract(folders[first_partition], '^(?:day|event_date)=(\d\d\d\d-\d\d-\d\d)$', 1) AS DATE)
               AS day
    FROM ({DATA_FILES})
    GROUP BY dataset, day
)
SELECT dataset, max(day) - min(day) + 1 AS expected_days,
       count(*) FILTER (ready_ts <= day + INTERVAL 25 HOUR) AS on_time_days, count(*) - on_time_days AS late_days,
       expected_days - count(*) AS missing_days, on_time_days / expected_days * 100 AS on_time_pct,
       on_time_days * 100 >= expected_days * 99 AS meets_slo
FROM dates
WHERE day IS NOT NULL
GROUP BY dataset
"""

ERROR_CLASSES = f"""
SELECT error_class, count(*) AS failures, count(DISTINCT model_name) AS models,
       sum(greatest(span_us, 0)) / 1e6 AS lost_seconds, min(start_ts) AS first_ts, max(start_ts) AS last_ts,
       first(model_name ORDER BY model_failures DESC, model_name) AS top_model
FROM (
    SELECT *, if(contains(status, ':'), status[instr(status, ':') + 1:], NULL) AS error_class,
           count(*) OVER (PARTITION BY error_class, model_name) AS model_failures
    FROM ({RUN_FACTS})
    WHERE failed
)
GROUP BY error_class
"""

MISSED_DAYS = f"""
WITH dates AS (
    SELECT model_name, start_ts::DATE AS day, count(*) AS attempts, bool_or(succeeded) AS delivered
    FROM ({RUN_FACTS})
    WHERE model_name IN (SELECT model_name FROM models_registry WHERE lower(trim(schedule, ' ')) = 'daily')
    GROUP BY ALL
), due AS (
    SELECT model_name, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM dates
    GROUP BY model_name
), missed AS (
    SELECT *, day - (row_number() OVER (PARTITION BY model_name ORDER BY day))::INTEGER AS stretch
    FROM due LEFT JOIN dates USING (model_name, day)
    WHERE delivered IS NOT TRUE
)
SELECT model_name, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS missed_days,
       coalesce(sum(attempts), 0)::BIGINT AS attempts
FROM missed
GROUP BY model_name, stretch
"""

UPSTREAM_FAILURES = f"""
{WITH_DEPENDENCIES}, probes AS (
    SELECT run_id, model_name, start_ts, upstream
    FROM job_runs LEFT JOIN dependencies USING (model_name)
    WHERE starts_with(status, 'FAIL')
), states AS (
    SELECT model_name AS upstream, end_ts, starts_with(arg_max(status, run_id), 'FAIL') AS broken
    FROM job_runs
    GROUP BY 1, 2
)
SELECT run_id, model_name, count(probes.upstream) AS upstream_models, count(*) FILTER (broken) AS broken_upstreams,
       first(probes.upstream ORDER BY end_ts DESC, probes.upstream) FILTER (broken) AS suspect_model
FROM probes ASOF LEFT JOIN states ON probes.upstream = states.upstream AND start_ts >= end_ts
GROUP BY run_id, model_name
"""

UPTIMES = f"""
WITH spells AS (
    SELECT model_name, failed, lead(end_ts) OVER (PARTITION BY model_name ORDER BY end_ts, run_id) AS next_ts,
           date_diff('microsecond', end_ts, coalesce(next_ts, max(end_ts) OVER ())) / 3.6e9 AS hours
    FROM ({RUN_FACTS})
)
SELECT model_name, bool_or(failed AND next_ts IS NULL) AS broken_now, sum(hours) AS observed_hours,
       sum(if(failed, hours, 0)) AS broken_hours, 100 - broken_hours / nullif(observed_hours, 0) * 100 AS uptime_pct
FROM spells
GROUP BY model_name
"""
