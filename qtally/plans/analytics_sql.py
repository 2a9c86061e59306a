"""Reference SQL (DuckDB dialect) for the analytics jobs, over the dense samples."""

from qtally.plans.audits_sql import SILENT_CTE
from qtally.plans.usage_sql import LINES_CTES, MAIN_CTES, REGISTRY_CTES, ROSTER_CTES, USER_USAGE_CTE

_USER = f"{REGISTRY_CTES}, {ROSTER_CTES}, {LINES_CTES}, {USER_USAGE_CTE}"

CLUSTER_DAILY_LOAD_SQL = f"""WITH {_USER}, {SILENT_CTE},
days AS (SELECT CAST(polled_at AS DATE) AS d, count(*) AS polls FROM poll_times GROUP BY 1),
sums AS (SELECT cluster, CAST(polled_at AS DATE) AS d, sum(rc) AS rc, sum(qc) AS qc, sum(hc) AS hc
         FROM user_usage GROUP BY 1, 2),
quiet AS (SELECT cluster, CAST(polled_at AS DATE) AS d, count(*) AS n FROM silent GROUP BY 1, 2)
SELECT c.cluster, days.d, CAST(days.polls AS BIGINT) AS polls, CAST(coalesce(q.n, 0) AS BIGINT) AS silent_polls,
       coalesce(s.rc, 0) / days.polls AS mean_rc, coalesce(s.qc, 0) / days.polls AS mean_qc,
       coalesce(s.hc, 0) / days.polls AS mean_hc
FROM days CROSS JOIN clusters c
LEFT JOIN sums s ON s.cluster = c.cluster AND s.d = days.d
LEFT JOIN quiet q ON q.cluster = c.cluster AND q.d = days.d
"""

HOURLY_PROFILE_SQL = f"""WITH {_USER},
hours AS (SELECT hour(polled_at) AS h, count(*) AS polls FROM poll_times GROUP BY 1),
sums AS (SELECT cluster, hour(polled_at) AS h, sum(rc) AS rc, sum(rj) AS rj, sum(qc) AS qc FROM user_usage GROUP BY 1, 2)
SELECT c.cluster, CAST(hours.h AS INTEGER) AS h, CAST(hours.polls AS BIGINT) AS polls,
       coalesce(s.rc, 0) / hours.polls AS mean_rc, coalesce(s.rj, 0) / hours.polls AS mean_rj,
       coalesce(s.qc, 0) / hours.polls AS mean_qc
FROM hours CROSS JOIN clusters c LEFT JOIN sums s ON s.cluster = c.cluster AND s.h = hours.h
"""

OUTAGE_SUMMARY_SQL = f"""WITH {REGISTRY_CTES}, {SILENT_CTE},
months AS (SELECT date_trunc('month', polled_at)::DATE AS d, count(*) AS polls FROM poll_set GROUP BY 1),
quiet AS (SELECT cluster, date_trunc('month', polled_at)::DATE AS d, count(*) AS n FROM silent GROUP BY 1, 2),
dark AS (SELECT date_trunc('month', polled_at)::DATE AS d, count(DISTINCT polled_at) AS n
         FROM silent_flagged WHERE all_silent GROUP BY 1)
SELECT c.cluster, m.d, CAST(m.polls AS BIGINT) AS polls, CAST(coalesce(q.n, 0) AS BIGINT) AS silent,
       coalesce(q.n, 0) / m.polls AS silent_share, CAST(coalesce(k.n, 0) AS BIGINT) AS dark_polls
FROM months m CROSS JOIN clusters c
LEFT JOIN quiet q ON q.cluster = c.cluster AND q.d = m.d LEFT JOIN dark k ON k.d = m.d
"""

_MONTHLY_RC = f"""WITH {MAIN_CTES},
monthly AS (SELECT cluster, date_trunc('month', polled_at)::DATE AS d, login, CAST(sum(rc) AS BIGINT) AS rc_sum
            FROM samples GROUP BY 1, 2, 3 HAVING sum(rc) > 0)
"""

TOP_PEOPLE_MONTHLY_SQL = _MONTHLY_RC + r"""
SELECT cluster, d, rank, login, rc_sum FROM (
  SELECT cluster, d, CAST(row_number() OVER (PARTITION BY cluster, d ORDER BY rc_sum DESC, login COLLATE "C") AS INTEGER)
         AS rank, login, rc_sum FROM monthly) WHERE rank <= 5
"""

USAGE_SHARE_MONTHLY_SQL = _MONTHLY_RC + r"""
SELECT cluster, d, login, rc_sum, rc_sum / sum(rc_sum) OVER (PARTITION BY cluster, d) AS share FROM monthly
"""

ACTIVITY_EPISODES_SQL = f"""WITH {MAIN_CTES},
seq AS (SELECT polled_at, row_number() OVER (ORDER BY polled_at) AS s FROM poll_times),
active AS (SELECT x.*, seq.s, seq.s - row_number() OVER (PARTITION BY login, cluster ORDER BY seq.s) AS island
           FROM samples x JOIN seq ON x.polled_at = seq.polled_at WHERE x.rj > 0)
SELECT login, cluster, min(polled_at) AS start_at, max(polled_at) AS end_at, CAST(count(*) AS BIGINT) AS polls,
       CAST(max(rc) AS BIGINT) AS peak_rc, CAST(sum(rc) AS BIGINT) AS rc_sum
FROM active GROUP BY login, cluster, island
"""

PEAK_USAGE_DAILY_SQL = f"""WITH {MAIN_CTES},
ranked AS (SELECT login, cluster, CAST(polled_at AS DATE) AS d, rc, rj, polled_at,
                  row_number() OVER (PARTITION BY login, cluster, CAST(polled_at AS DATE)
                                     ORDER BY rc DESC, polled_at) AS r
           FROM samples)
SELECT login, cluster, d, rc AS peak_rc, polled_at AS peak_at, rj AS peak_rj FROM ranked WHERE r = 1 AND rc > 0
"""

PERSON_USAGE_BETWEEN_SQL = f"""WITH {MAIN_CTES},
bounds AS (SELECT min(polled_at) AS lo, max(polled_at) + INTERVAL 1 SECOND AS hi FROM polls),
k AS (SELECT count(*) AS k FROM poll_times, bounds WHERE polled_at >= lo AND polled_at < hi)
SELECT login, cluster, CAST(max(k.k) AS BIGINT) AS polls,
       sum(rc) / max(k.k) AS mean_rc, sum(rj) / max(k.k) AS mean_rj, sum(qc) / max(k.k) AS mean_qc,
       sum(qj) / max(k.k) AS mean_qj, sum(hc) / max(k.k) AS mean_hc, sum(hj) / max(k.k) AS mean_hj
FROM samples, bounds, k WHERE polled_at >= lo AND polled_at < hi AND k.k > 0 GROUP BY login, cluster
"""

CORE_HOURS_MONTHLY_SQL = f"""WITH {MAIN_CTES},
ordered AS (SELECT polled_at, lead(polled_at) OVER (ORDER BY polled_at) AS next_at FROM poll_times),
spans AS (SELECT polled_at,
                 CASE WHEN next_at IS NULL THEN 0
                      ELSE least(epoch(timezone('America/Toronto', next_at))
                                 - epoch(timezone('America/Toronto', polled_at)), 3600) END AS secs
          FROM ordered)
SELECT login, cluster, CAST(date_trunc('month', s.polled_at) AS DATE) AS month,
       sum(rc * secs / 3600.0) AS rc_hours, sum(qc * secs / 3600.0) AS qc_hours, sum(hc * secs / 3600.0) AS hc_hours
FROM samples s JOIN spans USING (polled_at)
WHERE rj + qj + hj > 0
GROUP BY 1, 2, 3
"""

QUEUE_PRESSURE_HOURLY_SQL = f"""WITH {REGISTRY_CTES}, {ROSTER_CTES}, {LINES_CTES},
hours AS (SELECT date_trunc('hour', polled_at) AS hour, count(*) AS polls FROM poll_times GROUP BY 1),
load AS (SELECT cluster, date_trunc('hour', polled_at) AS hour, count(DISTINCT polled_at) AS answered,
           sum(CASE WHEN queued THEN cores ELSE 0 END) AS queued, sum(CASE WHEN running THEN cores ELSE 0 END) AS running
         FROM classified GROUP BY 1, 2)
SELECT c.cluster, h.hour, h.polls, coalesce(answered, 0) AS answered, CAST(coalesce(queued, 0) AS BIGINT) AS queued_cores,
  CAST(coalesce(running, 0) AS BIGINT) AS running_cores, queued / nullif(running, 0) AS pressure
FROM hours h CROSS JOIN clusters c LEFT JOIN load l ON l.cluster = c.cluster AND l.hour = h.hour
"""

UNUSUAL_HOURS_SQL = f"""WITH loads AS (
  SELECT cluster, hour, running_cores / answered AS load, dayofweek(hour) AS day, hour(hour) AS h
  FROM ({QUEUE_PRESSURE_HOURLY_SQL}) WHERE answered > 0),
usual AS (SELECT cluster, day, h, count(*) AS weeks, median(load) AS typical FROM loads GROUP BY ALL),
spreads AS (SELECT cluster, day, h, median(abs(load - typical)) AS spread FROM loads JOIN usual USING (cluster, day, h) GROUP BY ALL)
SELECT cluster, hour, load, weeks, typical, spread, weeks >= 5 AND abs(load - typical) > 5 * spread AS unusual
FROM loads JOIN usual USING (cluster, day, h) JOIN spreads USING (cluster, day, h)
"""

SUGGEST_OWNERS_SQL = f"""WITH {REGISTRY_CTES}, {ROSTER_CTES}, {LINES_CTES},
unknown AS (SELECT username, CAST(coalesce(sum(cores) FILTER (running), 0) AS BIGINT) AS running_cores FROM classified
  WHERE n_tokens >= 4 AND regexp_full_match(username, '[a-z][a-z0-9]*') AND username NOT IN (SELECT username FROM roster) GROUP BY 1),
names AS (SELECT username FROM unknown UNION SELECT username FROM roster),
groups AS (SELECT DISTINCT username, substr(username, i, 3) AS g FROM (SELECT username, unnest(range(1, length(username) - 1)) AS i FROM names)),
sizes AS (SELECT username, count(*) AS n FROM groups GROUP BY 1),
common AS (SELECT a.username, b.username AS match, count(*) AS n FROM groups a JOIN groups b USING (g) GROUP BY ALL)
SELECT u.username, r.username AS match, r.person, c.n / (x.n + y.n - c.n) AS likeness, u.running_cores
FROM common c JOIN unknown u ON u.username = c.username JOIN roster r ON r.username = c.match
JOIN sizes x ON x.username = c.username JOIN sizes y ON y.username = c.match WHERE 2 * c.n >= x.n + y.n - c.n
"""
