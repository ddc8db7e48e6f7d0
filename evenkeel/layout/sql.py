"""Reference implementations of the storage audits in DuckDB SQL over the input tables."""

from evenkeel.sales.sql import AMOUNT_BUCKET

LISTED_FILES = "SELECT *, string_split(path, '/')[:-2] AS folders FROM storage_files"

DATA_FILES = rf"""
SELECT *, regexp_extract(path, '\.([a-z]+)$', 1) AS format,
       coalesce(array_to_string(folders, '/'), '') AS folder,
       coalesce(array_to_string(folders[:coalesce(first_partition - 1, len(folders))], '/'), '') AS dataset
FROM (SELECT *, list_position([contains(name, '=') FOR name IN folders], true) AS first_partition FROM ({LISTED_FILES}))
WHERE regexp_matches(path, '\.(parquet|orc|csv|json)$') AND NOT regexp_matches(path, '(^|/)[_.]')
"""

SIZE_TEXT_TEMPLATE = """
CASE WHEN {0} < 2 ** 10 THEN printf('%.1f B', {0}::DOUBLE)
     WHEN {0} < 2 ** 20 THEN printf('%.1f KB', {0} / 2 ** 10)
     WHEN {0} < 2 ** 30 THEN printf('%.1f MB', {0} / 2 ** 20)
     WHEN {0} < 2 ** 40 THEN printf('%.1f GB', {0} / 2 ** 30)
     WHEN {0} < 2 ** 50 THEN printf('%.1f TB', {0} / 2 ** 40)
     ELSE printf('%.1f PB', {0} / 2 ** 50) END
"""

DAY_FOLDER_SIZES = f"""
WITH placed AS (
    SELECT *, list_position([starts_with(name, 'day=') FOR name IN folders], true) AS place FROM ({LISTED_FILES})
), sizes AS (
    SELECT coalesce(array_to_string(folders[:place - 1], '/'), '') AS dataset, folders[place][5:] AS day,
           count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes, sum(size_bytes)::DOUBLE / count(*) AS avg_bytes
    FROM placed
    WHERE place IS NOT NULL AND ends_with(path, '.parquet')
    GROUP BY 1, 2
)
SELECT *, avg_bytes < 8388608 AS tiny,
       {SIZE_TEXT_TEMPLATE.format("total_bytes")} AS total_text, {SIZE_TEXT_TEMPLATE.format("avg_bytes")} AS avg_text
FROM sizes
"""

FOLDER_RECOMMENDATIONS = f"""
SELECT folder, count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes, max(size_bytes) AS largest_bytes,
       greatest((total_bytes + 134217727) // 134217728, 1) AS target_files,
       CASE WHEN largest_bytes > 1073741824 THEN 'split'
            WHEN files > 1 AND avg(size_bytes) < 8388608 THEN 'merge' ELSE 'keep' END AS advice
FROM ({DATA_FILES})
WHERE format = 'parquet'
GROUP BY folder
"""

FILE_SIZE_DISTRIBUTION = f"""
SELECT dataset, format, count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (mb = 0) AS empty_files,
       count(*) FILTER (mb < 8) AS tiny_files,
       count(*) FILTER (if(format IN ('parquet', 'orc'), mb BETWEEN 128 AND 512, mb BETWEEN 32 AND 128)) AS ideal_files,
       count(*) FILTER (mb > 1024) AS huge_files
FROM (SELECT *, size_bytes / 1048576 AS mb FROM ({DATA_FILES}))
GROUP BY dataset, format
"""

PARTITION_CARDINALITY = f"""
WITH names AS (
    SELECT path, dataset, size_bytes, unnest(folders) AS name, generate_subscripts(folders, 1) AS depth
    FROM ({DATA_FILES})
), partitions AS (
    SELECT *, split_part(name, '=', 1) AS partition_column FROM names
    WHERE contains(name, '=')
    QUALIFY row_number() OVER (PARTITION BY path, partition_column ORDER BY depth) = 1
)
SELECT dataset, partition_column, count(DISTINCT name) AS distinct_values, count(*) AS files,
       sum(size_bytes)::BIGINT AS total_bytes, total_bytes / distinct_values AS bytes_per_value,
       distinct_values > 1 AND bytes_per_value < 8388608 AS over_partitioned
FROM partitions
GROUP BY dataset, partition_column
"""

PARTITION_KEY_BALANCE = f"""
WITH keyed AS (
    SELECT unnest(['day', 'event_date', 'event_hour', 'customer_id', 'bucket']) AS candidate,
           unnest([day::TEXT, event_ts::DATE::TEXT, date_trunc('hour', event_ts)::TEXT, customer_id::TEXT,
                   {AMOUNT_BUCKET}]) AS value
    FROM raw_transactions
)
SELECT candidate, count(*) AS partition_count, sum(if(value IS NULL, n, 0))::BIGINT AS null_rows,
       min(n) AS min_rows, max(n) AS max_rows, avg(n) AS mean_rows, max(n) / avg(n) AS skew
FROM (SELECT candidate, value, count(*) AS n FROM keyed GROUP BY ALL)
GROUP BY candidate
"""

HOURLY_ROW_COUNTS = """
SELECT hour_start, epoch(hour_start)::BIGINT AS epoch_seconds, strftime(hour_start, '%Y-%m-%d %H:00:00') AS hour_text,
       count(*) AS row_count, count(*) FILTER (customer_id = 0) AS hot_rows, hot_rows / row_count * 100 AS hot_pct
FROM (SELECT date_trunc('hour', event_ts) AS hour_start, customer_id FROM raw_transactions WHERE event_ts IS NOT NULL)
GROUP BY hour_start
"""

COMPACTION_SAVINGS = f"""
WITH surplus AS (
    SELECT regexp_replace(folder, '(^|/)[^/]*=.*', '', 's') AS dataset, count(*) AS folders,
           sum(files - target_files)::BIGINT AS surplus_files
    FROM ({FOLDER_RECOMMENDATIONS}) WHERE advice = 'merge' GROUP BY ALL
), uses AS (
    SELECT DISTINCT path, model_name, logged_ts FROM model_lineage WHERE action = 'read' AND model_name IS NOT NULL
)
SELECT dataset, folders, surplus_files, count(path) AS reads, surplus_files * count(path) AS opens_saved
FROM surplus LEFT JOIN uses ON path = dataset
GROUP BY dataset, folders, surplus_files
"""

MODEL_RECOMMENDATIONS = r"""
WITH uses AS (
    SELECT DISTINCT model_name, path, action = 'read' AS is_read
    FROM model_lineage WHERE action IN ('read', 'write') AND model_name IS NOT NULL
), datasets AS (
    SELECT used.path, sum(size_bytes)::BIGINT AS bytes, count(*) > 1 AND avg(size_bytes) < 8388608 AS fragmented,
           bool_or(regexp_matches(file.path, '(?s)=.*/')) AS partitioned
    FROM (SELECT DISTINCT path FROM uses) AS used JOIN storage_files AS file ON starts_with(file.path, used.path || '/')
    WHERE regexp_matches(file.path, '\.(parquet|orc|csv|json)$') AND NOT regexp_matches(file.path, '(^|/)[_.]')
    GROUP BY 1
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model_name, is_read ORDER BY bytes DESC NULLS LAST, path) AS place
    FROM uses LEFT JOIN datasets USING (path)
)
SELECT model_name, count(bytes) FILTER (is_read) AS inputs,
       coalesce(sum(bytes) FILTER (is_read), 0)::BIGINT AS input_bytes,
       min(path) FILTER (is_read AND place = 1 AND bytes IS NOT NULL) AS largest_input,
       count(*) FILTER (is_read AND place > 1 AND bytes < 209715200) AS small_inputs,
       count(*) FILTER (is_read AND fragmented) AS fragmented_inputs,
       count(*) FILTER (NOT is_read AND fragmented) AS fragmented_outputs,
       count(*) FILTER (NOT is_read AND NOT partitioned) AS unpartitioned_outputs,
       small_inputs + fragmented_inputs + fragmented_outputs + unpartitioned_outputs > 0 AS has_advice
FROM ranked
GROUP BY model_name
"""
