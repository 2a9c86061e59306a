"""Reference SQL (DuckDB dialect) for the audit jobs."""

from qtally.plans.usage_sql import LINES_CTES, REGISTRY_CTES, ROSTER_CTES

SILENT_CTE = r"""
poll_set AS (SELECT DISTINCT polled_at FROM polls),
answered AS (SELECT DISTINCT polled_at, cluster FROM listings WHERE polled_at IN (SELECT polled_at FROM poll_set)),
silent AS (
  SELECT p.polled_at, c.cluster FROM poll_set p CROSS JOIN clusters c
  WHERE NOT EXISTS (SELECT 1 FROM answered a WHERE a.polled_at = p.polled_at AND a.cluster = c.cluster)),
silent_flagged AS (
  SELECT polled_at, cluster,
         count(*) OVER (PARTITION BY polled_at) = (SELECT count(*) FROM clusters) AS all_silent
  FROM silent)
"""

SILENT_CLUSTERS_SQL = f"WITH {REGISTRY_CTES}, {SILENT_CTE} SELECT polled_at, cluster, all_silent FROM silent_flagged"

DUPLICATE_DELIVERIES_SQL = r"""
WITH per_line AS (
  SELECT polled_at, cluster, chunk, pos, count(*) AS n, min(landed_at) AS lo, max(landed_at) AS hi
  FROM listings GROUP BY polled_at, cluster, chunk, pos)
SELECT polled_at, cluster, chunk, CAST(max(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS lines,
       min(lo) AS first_landed, max(hi) AS last_landed
FROM per_line GROUP BY polled_at, cluster, chunk HAVING max(n) > 1
"""

LATE_LISTINGS_SQL = r"""
WITH markers AS (SELECT polled_at, min(landed_at) AS marked_at FROM polls GROUP BY polled_at),
files AS (SELECT polled_at, cluster, chunk, min(landed_at) AS arrived, count(DISTINCT pos) AS lines
          FROM listings GROUP BY polled_at, cluster, chunk)
SELECT f.polled_at, f.cluster, f.chunk, CAST(f.lines AS BIGINT) AS lines, f.arrived,
       CAST(date_diff('second', m.marked_at, f.arrived) AS BIGINT) AS delay_s
FROM files f JOIN markers m ON f.polled_at = m.polled_at WHERE f.arrived > m.marked_at
"""

UNTRACKED_USAGE_SQL = f"""WITH {REGISTRY_CTES}, {ROSTER_CTES}, {LINES_CTES}
SELECT cluster, username, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE running) AS BIGINT) AS running_lines,
       CAST(coalesce(sum(cores) FILTER (WHERE running), 0) AS BIGINT) AS running_cores,
       min(polled_at) AS first_seen, max(polled_at) AS last_seen
FROM classified
WHERE n_tokens >= 4 AND regexp_full_match(username, '[a-z][a-z0-9]*')
  AND username NOT IN (SELECT username FROM roster)
GROUP BY cluster, username
"""

STATE_CENSUS_SQL = f"""WITH {REGISTRY_CTES}, {ROSTER_CTES}, {LINES_CTES},
labelled AS (
  SELECT *, CASE WHEN NOT running AND NOT queued AND NOT held THEN 'uncounted'
    ELSE array_to_string(list_filter([CASE WHEN running THEN 'running' END, CASE WHEN queued THEN 'queued' END,
                                      CASE WHEN held THEN 'held' END], lambda x: x IS NOT NULL), '+') END AS class
  FROM jobs)
SELECT cluster, state, class, CAST(count(*) AS BIGINT) AS jobs, CAST(sum(cores) AS BIGINT) AS cores,
       CAST(count(*) FILTER (WHERE units = 0) AS BIGINT) AS zero_size
FROM labelled GROUP BY cluster, state, class
"""

POLL_GAPS_SQL = r"""
WITH t AS (SELECT DISTINCT polled_at FROM polls),
pairs AS (SELECT lag(polled_at) OVER (ORDER BY polled_at) AS prev_at, polled_at AS next_at FROM t)
SELECT prev_at, next_at, CAST(floor(date_diff('second', prev_at, next_at) / 60) AS BIGINT) AS gap_min
FROM pairs WHERE prev_at IS NOT NULL AND date_diff('second', prev_at, next_at) > 60 * 60
"""

ROSTER_COVERAGE_MONTHLY_SQL = f"""WITH {REGISTRY_CTES}, {ROSTER_CTES}, {LINES_CTES},
marked AS (SELECT *, coalesce(username IN (SELECT username FROM roster), false) AS tracked
           FROM classified WHERE n_tokens >= 4),
kept AS (SELECT * FROM marked WHERE tracked OR regexp_full_match(username, '[a-z][a-z0-9]*')),
sums AS (SELECT cluster, CAST(date_trunc('month', polled_at) AS DATE) AS month,
                CAST(count(*) AS BIGINT) AS lines,
                CAST(count(*) FILTER (WHERE tracked) AS BIGINT) AS tracked_lines,
                CAST(coalesce(sum(CASE WHEN running THEN cores ELSE 0 END), 0) AS BIGINT) AS running_cores,
                CAST(coalesce(sum(CASE WHEN running AND tracked THEN cores ELSE 0 END), 0) AS BIGINT)
                  AS tracked_running_cores
         FROM kept GROUP BY 1, 2)
SELECT *, tracked_lines / lines AS line_share,
       CASE WHEN running_cores = 0 THEN NULL ELSE tracked_running_cores / running_cores END AS core_share
FROM sums
"""
