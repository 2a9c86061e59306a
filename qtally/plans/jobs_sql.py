"""Reference SQL (DuckDB dialect) for the jobs over listings with job ids."""

from qtally.plans.usage_sql import LINES_CTES, REGISTRY_CTES

# Slurm has the job id first here; the other dialects have it first everywhere
JOB_LINES_CTES = (
    LINES_CTES[:LINES_CTES.index("jobs AS (")].rstrip(", \n")
    .replace("FROM listings", "FROM job_listings").replace("THEN t[1] ELSE t[2]", "THEN t[2] ELSE t[2]")
    .replace("coalesce(t[3], '') AS state", "coalesce(CASE WHEN dialect = 'Slurm' THEN t[4] ELSE t[3] END, '') AS state, coalesce(t[1], '') AS job_id")
    .replace("coalesce(t[4], '') ELSE ''", "coalesce(t[5], '') ELSE ''").replace("THEN t[2] ELSE t[4]", "THEN t[3] ELSE t[4]"))

_HISTORY = f"""{REGISTRY_CTES}, {JOB_LINES_CTES},
answered AS (SELECT cluster, polled_at, lead(polled_at) OVER w AS next_at, first_value(polled_at) OVER w AS first_poll
             FROM (SELECT DISTINCT cluster, polled_at FROM lines) WINDOW w AS (PARTITION BY cluster ORDER BY polled_at)),
seen AS (SELECT cluster, job_id, min(username ORDER BY username) AS username, polled_at, max(cores) AS cores, bool_or(running) AS running
         FROM classified WHERE regexp_matches(job_id, '^[0-9]') GROUP BY cluster, job_id, polled_at),
spans AS (SELECT cluster, job_id, arg_min(username, polled_at) AS username, max(cores) AS cores, min(polled_at) AS first_seen,
            min(polled_at) FILTER (running) AS started_at, max(polled_at) FILTER (running) AS ran_until, max(polled_at) AS last_seen
          FROM seen GROUP BY cluster, job_id),
history AS (SELECT s.*, a.next_at AS gone_at, a.first_poll,
    epoch(timezone('America/Toronto', started_at)) - epoch(timezone('America/Toronto', first_seen)) AS wait,
    epoch(timezone('America/Toronto', ran_until)) - epoch(timezone('America/Toronto', started_at)) AS run,
    epoch(timezone('America/Toronto', last_seen)) - epoch(timezone('America/Toronto', first_seen)) AS watched
  FROM spans s JOIN answered a ON a.cluster = s.cluster AND a.polled_at = s.last_seen)"""

JOB_HISTORY_SQL = f"""WITH {_HISTORY}
SELECT cluster, job_id, username, cores, first_seen, started_at, last_seen, gone_at, CAST(wait AS BIGINT) AS wait_s,
  CAST(run AS BIGINT) AS run_s, first_seen = first_poll AS cut FROM history
"""

JOB_WAITS_MONTHLY_SQL = f"""WITH {_HISTORY},
times AS (SELECT cluster, CAST(date_trunc('month', first_seen) AS DATE) AS d, wait IS NOT NULL AS started, CAST(coalesce(wait, watched) AS BIGINT) AS t
          FROM history WHERE first_seen <> first_poll),
waits AS (SELECT DISTINCT cluster, d, t FROM times WHERE started),
steps AS (SELECT w.cluster, w.d, w.t, 1 - count(*) FILTER (x.started AND x.t = w.t) / count(*) AS stay
          FROM waits w JOIN times x ON x.cluster = w.cluster AND x.d = w.d AND x.t >= w.t GROUP BY ALL),
curve AS (SELECT a.cluster, a.d, a.t, product(b.stay) AS s FROM steps a JOIN steps b ON b.cluster = a.cluster AND b.d = a.d AND b.t <= a.t GROUP BY ALL),
quantiles AS (SELECT cluster, d, min(t) FILTER (s <= 0.5 + 1e-9) AS p50_s, min(t) FILTER (s <= 0.1 + 1e-9) AS p90_s FROM curve GROUP BY ALL)
SELECT n.*, p50_s, p90_s FROM (SELECT cluster, d, count(*) AS jobs, count(*) FILTER (started) AS started FROM times GROUP BY ALL) n
LEFT JOIN quantiles q ON q.cluster = n.cluster AND q.d = n.d
"""
