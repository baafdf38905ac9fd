"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each constant is written over the raw tables registered as views under
their own names and serves as an independent test of the Spark job of the
same name.  Jobs whose inputs need the lenient payload decoder have no SQL
form here.
"""

# Latest commit per group, topic and partition; distinct commit rows counted.
CONSUMER_RESUME_POSITIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM offset_commits),
r AS (
  SELECT *,
         row_number() OVER (PARTITION BY group_id, topic, log_partition
                            ORDER BY commit_time DESC, committed_offset DESC) AS rn,
         count(*) OVER (PARTITION BY group_id, topic, log_partition) AS commits
  FROM d)
SELECT group_id, topic, log_partition, committed_offset, commit_time, CAST(commits AS BIGINT) AS commits
FROM r WHERE rn = 1
"""

# Records left after each resume position, per topic table and partition.
CONSUMER_LAG_SQL = """
WITH d AS (SELECT DISTINCT * FROM offset_commits),
r AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, log_partition
                               ORDER BY commit_time DESC, committed_offset DESC) AS rn
  FROM d),
ends AS (
  SELECT 'fixations' AS topic, log_partition, max(log_offset) + 1 AS end_offset FROM fixation_events GROUP BY 2
  UNION ALL
  SELECT 'clicks', log_partition, max(log_offset) + 1 FROM click_events GROUP BY 2
  UNION ALL
  SELECT 'fixations-out', log_partition, max(log_offset) + 1 FROM routed_fixations GROUP BY 2)
SELECT r.group_id, r.topic, r.log_partition, r.committed_offset,
       CAST(e.end_offset AS BIGINT) AS end_offset,
       CAST(e.end_offset - r.committed_offset AS BIGINT) AS lag
FROM r LEFT JOIN ends e ON e.topic = r.topic AND e.log_partition = r.log_partition
WHERE r.rn = 1
"""

# The three per-area tables as their changelogs leave them.
STORE_CHANGELOG_RESTORE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic, log_partition, record_key ORDER BY log_offset DESC) AS rn
  FROM (SELECT DISTINCT topic, log_partition, log_offset, record_key, payload FROM store_changelog)),
latest AS (SELECT topic, log_partition, record_key, payload FROM ranked WHERE rn = 1),
live AS (
  SELECT regexp_extract(topic, '^[^-]+-(.*)-changelog$', 1) AS store,
         decode(record_key) AS aoi, payload
  FROM latest WHERE payload IS NOT NULL)
SELECT store, aoi,
  CASE store WHEN 'fixationStats' THEN CAST(json_extract(decode(payload), '$.FixationCount') AS BIGINT)
             WHEN 'FixationClickStats' THEN CAST(json_extract(decode(payload), '$.FixationStats.FixationCount') AS BIGINT) END
    AS fixation_count,
  CASE store WHEN 'fixationStats' THEN CAST(json_extract(decode(payload), '$.TotalFixationDuration') AS DOUBLE)
             WHEN 'FixationClickStats' THEN CAST(json_extract(decode(payload), '$.FixationStats.TotalFixationDuration') AS DOUBLE) END
    AS total_duration_ms,
  CASE store WHEN 'fixationStats' THEN CAST(json_extract(decode(payload), '$.AverageFixationDuration') AS DOUBLE)
             WHEN 'FixationClickStats' THEN CAST(json_extract(decode(payload), '$.FixationStats.AverageFixationDuration') AS DOUBLE) END
    AS avg_duration_ms,
  CASE store WHEN 'clickCount' THEN CASE WHEN octet_length(payload) = 8 THEN CAST(('0x' || hex(payload)) AS BIGINT) END
             WHEN 'FixationClickStats' THEN CAST(json_extract(decode(payload), '$.ClickCount') AS BIGINT) END
    AS click_count
FROM live
"""
