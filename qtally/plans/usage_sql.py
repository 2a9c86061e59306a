"""Reference SQL (DuckDB dialect) for the main-path jobs, run over views named after
the input tables. Tests compare each job with its statement. The common table
expressions below are shared by the statements; each statement is self-contained."""

REGISTRY_CTES = r"""
reg_rows AS (SELECT DISTINCT cluster, account, address, dialect FROM registry),
reg_checked AS (
  SELECT *, CASE
    WHEN dialect IS NULL OR dialect NOT IN ('Slurm', 'Torque', 'BQTools', 'SunGridEngine') THEN 'unknown_dialect'
    WHEN count(*) OVER (PARTITION BY cluster) > 1 THEN 'conflicting_alias'
    WHEN cluster IS NULL OR account IS NULL OR address IS NULL THEN 'missing_field'
  END AS problem
  FROM reg_rows),
clusters AS (SELECT cluster, account, address, dialect FROM reg_checked WHERE problem IS NULL)
"""

ROSTER_CTES = r"""
roster_text AS (
  SELECT line_no, regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS text FROM roster_lines),
roster_marked AS (
  SELECT line_no, text,
    CASE WHEN length(text) >= 3 AND starts_with(text, '=') AND ends_with(text, '=')
         THEN substr(text, 2, length(text) - 2) END AS header
  FROM roster_text WHERE text <> ''),
roster_owned AS (
  SELECT line_no, text, header,
    last_value(CASE WHEN header = 'end' THEN '' ELSE header END IGNORE NULLS)
      OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS owner
  FROM roster_marked),
roster_pairs AS (
  SELECT owner AS person, text AS username FROM roster_owned WHERE header IS NULL AND owner <> ''),
roster_counts AS (SELECT person, username, count(*) AS times FROM roster_pairs GROUP BY person, username),
roster AS (
  SELECT min(person) AS person, username FROM roster_counts GROUP BY username HAVING count(*) = 1)
"""

LINES_CTES = r"""
poll_times AS (SELECT DISTINCT polled_at FROM polls),
lines AS (
  SELECT DISTINCT ON (l.polled_at, l.cluster, l.chunk, l.pos)
         l.polled_at, l.cluster, l.chunk, l.pos, l.line, c.dialect
  FROM listings l JOIN clusters c ON l.cluster = c.cluster
  WHERE l.polled_at IN (SELECT polled_at FROM poll_times)
  ORDER BY l.landed_at),
toks AS (SELECT *, regexp_extract_all(line, '\S+') AS t FROM lines),
fields AS (
  SELECT polled_at, cluster, chunk, pos, dialect, line, len(t) AS n_tokens,
    coalesce(CASE WHEN dialect = 'Slurm' THEN t[1] ELSE t[2] END, '') AS username,
    coalesce(t[3], '') AS state,
    CASE WHEN dialect = 'Slurm' THEN coalesce(t[4], '') ELSE '' END AS reason,
    coalesce(TRY_CAST(regexp_extract(coalesce(CASE WHEN dialect = 'Slurm' THEN t[2] ELSE t[4] END, ''),
                                     '^[+-]?[0-9]+') AS BIGINT), 0) AS units
  FROM toks),
classified AS (
  SELECT f.*, units * CASE WHEN dialect = 'BQTools' THEN 24 ELSE 1 END AS cores,
    CASE dialect WHEN 'Slurm' THEN state = 'R' WHEN 'SunGridEngine' THEN state = 'r'
                 ELSE contains(state, 'Running') END AS running,
    CASE dialect WHEN 'Slurm' THEN state = 'PD' AND NOT contains(reason, 'Depend')
                 WHEN 'SunGridEngine' THEN state = 'qw' ELSE contains(state, 'Idle') END AS queued,
    CASE dialect WHEN 'Slurm' THEN state = 'PD' AND contains(reason, 'Depend')
                 WHEN 'SunGridEngine' THEN state = 'hqw' ELSE contains(state, 'Hold') END AS held
  FROM fields f),
jobs AS (SELECT * FROM classified WHERE username IN (SELECT username FROM roster))
"""

MEASURE_SUMS = r"""
  CAST(coalesce(sum(CASE WHEN j.running THEN j.cores ELSE 0 END), 0) AS BIGINT) AS rc,
  CAST(coalesce(sum(CASE WHEN j.running THEN 1 ELSE 0 END), 0) AS BIGINT) AS rj,
  CAST(coalesce(sum(CASE WHEN j.queued THEN j.cores ELSE 0 END), 0) AS BIGINT) AS qc,
  CAST(coalesce(sum(CASE WHEN j.queued THEN 1 ELSE 0 END), 0) AS BIGINT) AS qj,
  CAST(coalesce(sum(CASE WHEN j.held THEN j.cores ELSE 0 END), 0) AS BIGINT) AS hc,
  CAST(coalesce(sum(CASE WHEN j.held THEN 1 ELSE 0 END), 0) AS BIGINT) AS hj
"""

USER_USAGE_CTE = rf"""
user_usage AS (
  SELECT p.polled_at, c.cluster, r.username, {MEASURE_SUMS}
  FROM poll_times p CROSS JOIN clusters c CROSS JOIN roster r
  LEFT JOIN jobs j ON j.polled_at = p.polled_at AND j.cluster = c.cluster AND j.username = r.username
  GROUP BY p.polled_at, c.cluster, r.username)
"""

SAMPLES_CTE = r"""
person_rows AS (
  SELECT replace(r.person, '_', ' ') AS login, replace(u.cluster, '_', ' ') AS cluster, u.polled_at,
         u.rc, u.rj, u.qc, u.qj, u.hc, u.hj
  FROM user_usage u JOIN roster r ON u.username = r.username),
samples AS (
  SELECT login, CAST(sum(rc) AS BIGINT) AS rc, CAST(sum(rj) AS BIGINT) AS rj, CAST(sum(qc) AS BIGINT) AS qc,
         CAST(sum(qj) AS BIGINT) AS qj, CAST(sum(hc) AS BIGINT) AS hc, CAST(sum(hj) AS BIGINT) AS hj,
         cluster, polled_at
  FROM person_rows GROUP BY login, cluster, polled_at)
"""

MAIN_CTES = ",".join([REGISTRY_CTES, ROSTER_CTES, LINES_CTES, USER_USAGE_CTE, SAMPLES_CTE])

READ_REGISTRY_SQL = f"WITH {REGISTRY_CTES} SELECT cluster, account, address, dialect FROM clusters"

REGISTRY_ISSUES_SQL = (
    f"WITH {REGISTRY_CTES} SELECT cluster, account, address, dialect, problem FROM reg_checked "
    "WHERE problem IS NOT NULL"
)

READ_ROSTER_SQL = f"WITH {ROSTER_CTES} SELECT person, username FROM roster"

ROSTER_ISSUES_SQL = f"""WITH {ROSTER_CTES},
people AS (SELECT DISTINCT header AS person FROM roster_marked WHERE header IS NOT NULL AND header <> 'end'),
multi AS (SELECT username FROM roster_counts GROUP BY username HAVING count(*) > 1)
SELECT 'two_owners' AS problem, person, username, times FROM roster_counts WHERE username IN (SELECT username FROM multi)
UNION ALL
SELECT 'repeated_pair', person, username, times FROM roster_counts WHERE times > 1
UNION ALL
SELECT 'no_usernames', person, CAST(NULL AS VARCHAR), CAST(0 AS BIGINT) FROM people
WHERE person NOT IN (SELECT person FROM roster_counts)
"""

PARSE_LISTINGS_SQL = f"""WITH {REGISTRY_CTES}, {ROSTER_CTES}, {LINES_CTES}
SELECT polled_at, cluster, chunk, pos, username, state, reason, units, cores, running, queued, held FROM jobs
"""

USAGE_BY_USER_SQL = f"""WITH {REGISTRY_CTES}, {ROSTER_CTES}, {LINES_CTES}, {USER_USAGE_CTE}
SELECT polled_at, cluster, username, rc, rj, qc, qj, hc, hj FROM user_usage
"""

USAGE_SAMPLES_SQL = f"WITH {MAIN_CTES} SELECT login, rc, rj, qc, qj, hc, hj, cluster, polled_at FROM samples"

CLUSTER_TOTALS_SQL = f"""WITH {REGISTRY_CTES}, {ROSTER_CTES}, {LINES_CTES}, {USER_USAGE_CTE}
SELECT polled_at, cluster, CAST(sum(rc) AS BIGINT) AS rc, CAST(sum(rj) AS BIGINT) AS rj,
       CAST(sum(qc) AS BIGINT) AS qc, CAST(sum(qj) AS BIGINT) AS qj,
       CAST(sum(hc) AS BIGINT) AS hc, CAST(sum(hj) AS BIGINT) AS hj
FROM user_usage GROUP BY polled_at, cluster
"""

CLUSTER_REPORT_SQL = f"""WITH {REGISTRY_CTES}, {ROSTER_CTES}, {LINES_CTES}, {USER_USAGE_CTE},
report_rows AS (
  SELECT polled_at, cluster, username, rc, rj, qc, qj, hc, hj, false AS is_total FROM user_usage
  UNION ALL
  SELECT polled_at, cluster, 'TOTAL', CAST(sum(rc) AS BIGINT), CAST(sum(rj) AS BIGINT), CAST(sum(qc) AS BIGINT),
         CAST(sum(qj) AS BIGINT), CAST(sum(hc) AS BIGINT), CAST(sum(hj) AS BIGINT), true
  FROM user_usage GROUP BY polled_at, cluster)
SELECT r.polled_at,
       CAST(row_number() OVER (PARTITION BY r.polled_at
            ORDER BY c.address, r.cluster, r.is_total, r.username COLLATE "C") AS BIGINT) AS seq,
       r.cluster, c.address, r.username, r.rc, r.rj, r.qc, r.qj, r.hc, r.hj, r.is_total
FROM report_rows r JOIN clusters c ON r.cluster = c.cluster
"""

LEGACY_CTES = r"""
legacy_jobs AS (
  SELECT f.polled_at, f.cluster, r.username, f.units * CASE WHEN f.dialect = 'BQTools' THEN 24 ELSE 1 END AS cores,
    CASE f.dialect WHEN 'Slurm' THEN contains(f.line, 'R') OR contains(f.line, 'None')
                   WHEN 'SunGridEngine' THEN f.state = 'r' ELSE contains(f.line, 'Running') END AS running,
    CASE f.dialect WHEN 'Slurm' THEN contains(f.line, 'PD') OR contains(f.line, 'Priority')
                   WHEN 'SunGridEngine' THEN f.state = 'qw' ELSE contains(f.line, 'Idle') END AS queued,
    CASE f.dialect WHEN 'Slurm' THEN contains(f.line, 'PD') OR contains(f.line, 'Depend')
                   WHEN 'SunGridEngine' THEN f.state = 'hqw' ELSE contains(f.line, 'Hold') END AS held
  FROM fields f JOIN roster r ON contains(f.line, r.username)),
legacy_user AS (
  SELECT p.polled_at, c.cluster, r.username, """ + MEASURE_SUMS + r"""
  FROM poll_times p CROSS JOIN clusters c CROSS JOIN roster r
  LEFT JOIN legacy_jobs j ON j.polled_at = p.polled_at AND j.cluster = c.cluster AND j.username = r.username
  GROUP BY p.polled_at, c.cluster, r.username),
legacy_text AS (
  SELECT *, concat_ws(' ', username, rc, rj, qc, qj, hc, hj, cluster) AS txt FROM legacy_user),
owners AS (SELECT person, list(username) AS names FROM roster GROUP BY person),
legacy_credit AS (
  SELECT replace(o.person, '_', ' ') AS login, replace(t.cluster, '_', ' ') AS cluster, t.polled_at,
         t.rc, t.rj, t.qc, t.qj, t.hc, t.hj
  FROM legacy_text t JOIN owners o ON len(list_filter(o.names, lambda u: contains(t.txt, u))) > 0),
grid_people AS (
  SELECT DISTINCT replace(r.person, '_', ' ') AS login, replace(c.cluster, '_', ' ') AS cluster, p.polled_at
  FROM roster r CROSS JOIN clusters c CROSS JOIN poll_times p),
legacy_samples AS (
  SELECT g.login, CAST(coalesce(sum(x.rc), 0) AS BIGINT) AS rc, CAST(coalesce(sum(x.rj), 0) AS BIGINT) AS rj,
         CAST(coalesce(sum(x.qc), 0) AS BIGINT) AS qc, CAST(coalesce(sum(x.qj), 0) AS BIGINT) AS qj,
         CAST(coalesce(sum(x.hc), 0) AS BIGINT) AS hc, CAST(coalesce(sum(x.hj), 0) AS BIGINT) AS hj,
         g.cluster, g.polled_at
  FROM grid_people g LEFT JOIN legacy_credit x
    ON x.login = g.login AND x.cluster = g.cluster AND x.polled_at = g.polled_at
  GROUP BY g.login, g.cluster, g.polled_at)
"""

USAGE_BY_USER_LEGACY_SQL = f"""WITH {REGISTRY_CTES}, {ROSTER_CTES}, {LINES_CTES}, {LEGACY_CTES}
SELECT polled_at, cluster, username, rc, rj, qc, qj, hc, hj FROM legacy_user"""

USAGE_SAMPLES_LEGACY_SQL = f"""WITH {REGISTRY_CTES}, {ROSTER_CTES}, {LINES_CTES}, {LEGACY_CTES}
SELECT login, rc, rj, qc, qj, hc, hj, cluster, polled_at FROM legacy_samples"""

MODE_DIFFERENCES_SQL = f"""WITH {MAIN_CTES}, {LEGACY_CTES},
pairs AS (SELECT e.login, e.cluster, e.polled_at,
    [{{'m': 'rc', 'e': e.rc, 'l': l.rc}}, {{'m': 'rj', 'e': e.rj, 'l': l.rj}}, {{'m': 'qc', 'e': e.qc, 'l': l.qc}},
     {{'m': 'qj', 'e': e.qj, 'l': l.qj}}, {{'m': 'hc', 'e': e.hc, 'l': l.hc}}, {{'m': 'hj', 'e': e.hj, 'l': l.hj}}] AS v
  FROM samples e JOIN legacy_samples l ON e.login = l.login AND e.cluster = l.cluster AND e.polled_at = l.polled_at),
flat AS (SELECT login, cluster, polled_at, unnest(v) AS x FROM pairs)
SELECT login, cluster, polled_at, x.m AS measure, x.e AS exact, x.l AS legacy FROM flat WHERE x.e <> x.l"""
