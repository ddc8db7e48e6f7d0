"""Reference implementations of the lineage queries in plain DuckDB SQL over the input tables."""

from evenkeel.catalog.sql import DECLARED_PATHS
from evenkeel.runs.sql import RUNTIME_SUMMARY

WITH_DEPENDENCIES = """
WITH RECURSIVE events AS (
    SELECT * FROM model_lineage WHERE action IN ('read', 'write') AND model_name IS NOT NULL
), models AS (
    SELECT DISTINCT model_name FROM events
), reads AS (
    SELECT model_name, path, max(logged_ts) AS last_ts FROM events WHERE action = 'read' GROUP BY ALL
), writes AS (
    SELECT model_name, path, max(logged_ts) AS last_ts FROM events WHERE action = 'write' GROUP BY ALL
), dependencies AS (
    SELECT DISTINCT w.model_name AS upstream, r.model_name
    FROM writes w JOIN reads r USING (path)
    WHERE w.model_name <> r.model_name
)
"""

WITH_ANCESTORS = f"""
{WITH_DEPENDENCIES}, ancestors AS (
    SELECT upstream AS ancestor, model_name FROM dependencies
    UNION
    SELECT a.ancestor, d.model_name FROM ancestors a JOIN dependencies d ON d.upstream = a.model_name
), unblocked AS (
    SELECT model_name FROM models
    EXCEPT
    SELECT model_name FROM ancestors WHERE ancestor IN (SELECT ancestor FROM ancestors WHERE ancestor = model_name)
)
"""

DATASET_EDGES = f"""
{WITH_DEPENDENCIES}
SELECT model_name, r.path AS source_path, w.path AS target_path, r.last_ts AS last_read_ts, w.last_ts AS last_write_ts
FROM reads r JOIN writes w USING (model_name)
"""

DECLARED_PATH_RECONCILIATION = f"""
{WITH_DEPENDENCIES}
SELECT model_name, action, path,
       CASE WHEN count(logged_ts) = 0 THEN 'declared_only' WHEN count(declared.path) = 0 THEN 'observed_only'
            ELSE 'confirmed' END AS verdict,
       max(logged_ts) AS last_seen_ts
FROM events FULL JOIN ({DECLARED_PATHS}) declared USING (model_name, action, path)
GROUP BY 1, 2, 3
"""

READ_PROVENANCE = f"""
{WITH_DEPENDENCIES}, sources AS (
    SELECT path, logged_ts AS write_ts, model_name AS writer_model, version AS writer_version
    FROM events
    WHERE action = 'write'
    QUALIFY row_number() OVER (PARTITION BY path, logged_ts ORDER BY model_name, version NULLS LAST) = 1
)
SELECT model_name, r.path, read_ts, write_ts, writer_model, writer_version,
       date_diff('microsecond', write_ts, read_ts) / 6e7 AS age_minutes
FROM (SELECT DISTINCT model_name, path, logged_ts AS read_ts FROM events WHERE action = 'read') r
ASOF LEFT JOIN sources ON r.path = sources.path AND read_ts >= write_ts
"""

STALE_OUTPUTS = f"""
{WITH_DEPENDENCIES}, inputs AS (
    SELECT model_name, path FROM reads EXCEPT SELECT model_name, path FROM writes
)
SELECT built.model_name, built.path, built.last_ts AS built_ts, count(DISTINCT inputs.path) AS newer_inputs,
       max(rewrite.last_ts) AS newest_input_ts,
       date_diff('microsecond', built.last_ts, newest_input_ts) / 6e7 AS behind_minutes
FROM writes built
JOIN inputs ON inputs.model_name = built.model_name
JOIN writes rewrite ON rewrite.path = inputs.path AND rewrite.last_ts > built.last_ts
GROUP BY 1, 2, 3
"""

AFFECTED_DATASETS = f"""
{WITH_DEPENDENCIES}, feeds AS (
    SELECT DISTINCT r.path AS source_path, w.path AS affected_path FROM reads r JOIN writes w USING (model_name)
), reached(source_path, affected_path, hops) USING KEY (source_path, affected_path) AS (
    SELECT source_path, affected_path, 1 FROM feeds
    UNION ALL
    SELECT DISTINCT r.source_path, f.affected_path, r.hops + 1
    FROM reached r
    JOIN feeds f ON f.source_path = r.affected_path
    ANTI JOIN recurring.reached known ON known.source_path = r.source_path AND known.affected_path = f.affected_path
)
SELECT * FROM reached WHERE source_path <> affected_path
"""

REBUILD_WAVES = f"""
{WITH_ANCESTORS}, depths AS (
    SELECT model_name, 0 AS depth FROM unblocked
    UNION
    SELECT d.model_name, depth + 1
    FROM depths JOIN dependencies d ON d.upstream = depths.model_name JOIN unblocked u ON u.model_name = d.model_name
)
SELECT model_name, count(DISTINCT upstream) AS upstream_models, max(depth) AS wave, wave IS NULL AS blocked
FROM models LEFT JOIN dependencies USING (model_name) LEFT JOIN depths USING (model_name)
GROUP BY model_name
"""

P95_FINISH_TIMES = f"""
{WITH_ANCESTORS}, own AS (
    SELECT model_name, greatest(coalesce(p95_s, 0), 0) AS own_s
    FROM models LEFT JOIN ({RUNTIME_SUMMARY}) USING (model_name)
), chains AS (
    SELECT model_name, own_s AS seconds FROM own JOIN unblocked USING (model_name)
    UNION
    SELECT d.model_name, chains.seconds + own_s
    FROM chains
    JOIN dependencies d ON d.upstream = chains.model_name
    JOIN unblocked u ON u.model_name = d.model_name
    JOIN own ON own.model_name = d.model_name
)
SELECT model_name, own_s, max(seconds) AS finish_s FROM own LEFT JOIN chains USING (model_name) GROUP BY ALL
"""

MODEL_COMPONENTS = f"""
{WITH_DEPENDENCIES}, links AS (
    SELECT upstream AS near, model_name AS far FROM dependencies UNION SELECT model_name, upstream FROM dependencies
), joined AS (
    SELECT model_name, model_name AS member FROM models
    UNION
    SELECT model_name, far FROM joined JOIN links ON near = member
)
SELECT model_name, min(member) AS group_name, count(*) AS group_size FROM joined GROUP BY model_name
"""

DEPENDENCY_CYCLES = f"""
{WITH_ANCESTORS}
SELECT a.model_name, min(a.ancestor) AS cycle_name, count(*) AS cycle_size
FROM ancestors a JOIN ancestors b ON a.model_name = b.ancestor AND a.ancestor = b.model_name
GROUP BY a.model_name
"""

LOAD_DELIVERY = """
WITH events AS (
    SELECT DISTINCT model_name, action, path, logged_ts
    FROM model_lineage WHERE action IN ('read', 'write') AND model_name IS NOT NULL
), reads AS (FROM events WHERE action = 'read'), writes AS (FROM events WHERE action = 'write'), loads AS (
    SELECT DISTINCT path, logged_ts AS load_ts FROM writes
    WHERE logged_ts + INTERVAL 60 MINUTE <= (SELECT max(logged_ts) FROM events)
), offered AS (
    FROM (SELECT model_name, path FROM reads EXCEPT SELECT model_name, path FROM writes) JOIN loads USING (path)
    WHERE model_name IN (SELECT model_name FROM writes)
), picked AS (
    SELECT *, (SELECT min(logged_ts) FROM reads
               WHERE (model_name, path) = (offered.model_name, offered.path) AND logged_ts >= load_ts) AS read_ts
    FROM offered
), delivered AS (
    SELECT *, (SELECT epoch_us(min(logged_ts)) FROM writes
               WHERE model_name = picked.model_name AND logged_ts >= read_ts) - epoch_us(load_ts) AS micros
    FROM picked
)
SELECT model_name, path, count(*) AS loads, count(*) FILTER (micros <= 3600000000) AS on_time,
       count(*) FILTER (micros > 3600000000) AS late, count(*) FILTER (micros IS NULL) AS undelivered,
       max(micros) / 60000000 AS worst_minutes, on_time * 100 >= count(*) * 99 AS meets_slo
FROM delivered
GROUP BY model_name, path
"""
