"""Reference implementations of the catalog queries in DuckDB SQL over the input tables."""

from evenkeel.runs.sql import RUN_FACTS

DECLARED_PATHS = """
SELECT DISTINCT model_name, action, trim(entry, ' ') AS path
FROM (
    SELECT model_name, 'read' AS action, unnest(string_split(inputs, ';')) AS entry FROM models_registry
    UNION ALL
    SELECT model_name, 'write', unnest(string_split(outputs, ';')) FROM models_registry
)
WHERE model_name IS NOT NULL AND path <> ''
"""

CONSOLIDATED_REGISTRY = f"""
WITH cleaned AS (
    SELECT model_name, nullif(trim(owner, ' '), '') AS owner, nullif(trim(description, ' '), '') AS description,
           nullif(trim(schedule, ' '), '') AS schedule, nullif(upper(trim(tier, ' ')), '') AS tier
    FROM models_registry
    WHERE model_name IS NOT NULL
), lists AS (
    SELECT model_name, string_agg(path, ';' ORDER BY path) FILTER (action = 'read') AS inputs,
           string_agg(path, ';' ORDER BY path) FILTER (action = 'write') AS outputs
    FROM ({DECLARED_PATHS})
    GROUP BY model_name
)
SELECT model_name, min(owner) AS owner, min(description) AS description,
       coalesce(min(inputs), '') AS inputs, coalesce(min(outputs), '') AS outputs,
       min(schedule) AS schedule, min(tier) AS tier, count(*) AS registry_rows,
       greatest(count(DISTINCT owner), count(DISTINCT schedule), count(DISTINCT tier)) > 1 AS conflicting
FROM cleaned LEFT JOIN lists USING (model_name)
GROUP BY model_name
"""

MODEL_CATALOG = f"""
SELECT model_name, registry_rows IS NOT NULL AS registered, owner, tier, count(run_id) AS runs,
       count(*) FILTER (NOT succeeded) / nullif(runs, 0) * 100 AS fail_pct, quantile_cont(timed_s, 0.95) AS p95_s,
       avg(price) AS avg_cost_eur, max(end_ts) FILTER (succeeded) AS last_success_ts
FROM ({CONSOLIDATED_REGISTRY}) FULL JOIN ({RUN_FACTS}) USING (model_name)
GROUP BY 1, 2, 3, 4
"""

ORPHAN_FINDINGS = """
WITH findings AS (
    SELECT model_name, 'unregistered' AS finding
    FROM (SELECT model_name FROM job_runs UNION SELECT model_name FROM model_lineage)
    ANTI JOIN models_registry USING (model_name)
    UNION
    SELECT model_name, 'unowned' FROM models_registry GROUP BY 1 HAVING bool_and(trim(coalesce(owner, ''), ' ') = '')
    UNION
    SELECT model_name, 'never_run' FROM models_registry ANTI JOIN job_runs USING (model_name)
    UNION
    SELECT model_name, 'untracked' FROM job_runs ANTI JOIN model_lineage USING (model_name)
)
SELECT model_name, finding, count(run_id) AS runs, max(start_ts) AS last_start_ts
FROM findings LEFT JOIN job_runs USING (model_name)
WHERE model_name IS NOT NULL
GROUP BY model_name, finding
"""

CLUSTER_TIME_RANKING = f"""
WITH usage AS (
    SELECT model_name, tier, sum(greatest(span_us, 0)) AS used
    FROM ({RUN_FACTS}) JOIN ({CONSOLIDATED_REGISTRY}) USING (model_name)
    WHERE tier IN ('T1', 'T2')
    GROUP BY model_name, tier
)
SELECT model_name, tier, used / 1e6 AS total_seconds, row_number() OVER ranking AS position,
       used / nullif(sum(used) OVER (), 0) * 100 AS share_pct,
       sum(used) OVER ranking / nullif(sum(used) OVER (), 0) * 100 AS cumulative_pct,
       (sum(used) OVER ranking - used) * 5 < sum(used) OVER () * 4 AS offender
FROM usage
WINDOW ranking AS (ORDER BY used DESC, model_name)
"""
