"""Reference SQL (DuckDB dialect) for the archive jobs."""

from qtally.plans.usage_sql import MAIN_CTES, ROSTER_CTES

_M = ("rc", "rj", "qc", "qj", "hc", "hj")


def _uint(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def _ts(d: str, t: str) -> str:
    return (f"CASE WHEN regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND regexp_full_match({t}, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN TRY_CAST({d} || ' ' || {t} AS TIMESTAMP) END")


_OK = " AND ".join(f"{m} IS NOT NULL" for m in _M)

SAMPLE_LOG_CTE = f"""
sl_tok AS (SELECT line_id, file, line, regexp_extract_all(line, '\\S+') AS k FROM sample_log),
sl_parsed AS (
  SELECT line_id, file, line, len(k) = 10 AS wide, replace(k[1], '_', ' ') AS login,
    {", ".join(f"{_uint(f'k[{i + 2}]')} AS {m}" for i, m in enumerate(_M))},
    replace(k[8], '_', ' ') AS cluster, {_ts('k[9]', 'k[10]')} AS polled_at
  FROM sl_tok),
sl_ok AS (SELECT *, coalesce(wide AND polled_at IS NOT NULL AND {_OK}, false) AS ok FROM sl_parsed)
"""

READ_SAMPLE_LOG_SQL = f"""WITH {SAMPLE_LOG_CTE}
SELECT line_id, login, rc, rj, qc, qj, hc, hj, cluster, polled_at FROM sl_ok WHERE ok"""

SAMPLE_LOG_REJECTS_SQL = f"WITH {SAMPLE_LOG_CTE} SELECT line_id, file, line FROM sl_ok WHERE NOT ok"

_VALUE = "'(?:[^']|'')*'"
_TUPLE = r"\(" + _VALUE + "(?:," + _VALUE + "){9}\\)"

TUPLE_LOG_CTE = f"""
tl_found AS (
  SELECT line_id, file, unnest(regexp_extract_all(line, '{_TUPLE.replace("'", "''")}')) AS tuple,
         unnest(range(1, len(regexp_extract_all(line, '{_TUPLE.replace("'", "''")}')) + 1)) AS seq
  FROM tuple_log),
tl_vals AS (
  SELECT line_id, CAST(seq AS BIGINT) AS seq, file, tuple,
         list_transform(regexp_extract_all(tuple, '''((?:[^'']|'''')*)''', 1), lambda v: replace(v, '''''', '''')) AS v
  FROM tl_found),
tl_parsed AS (
  SELECT line_id, seq, file, tuple, v[1] AS login,
    {", ".join(f"{_uint(f'v[{i + 2}]')} AS {m}" for i, m in enumerate(_M))},
    v[8] AS cluster, {_ts('v[9]', 'v[10]')} AS polled_at
  FROM tl_vals),
tl_ok AS (SELECT *, coalesce(polled_at IS NOT NULL AND {_OK}, false) AS ok FROM tl_parsed)
"""

READ_TUPLE_LOG_SQL = f"""WITH {TUPLE_LOG_CTE}
SELECT line_id, seq, login, rc, rj, qc, qj, hc, hj, cluster, polled_at FROM tl_ok WHERE ok"""

TUPLE_LOG_REJECTS_SQL = f"WITH {TUPLE_LOG_CTE} SELECT line_id, seq, file, tuple FROM tl_ok WHERE NOT ok"

REPORT_CTE = f"""
rp_lines AS (
  SELECT report_id, polled_at, cluster,
    list_transform(string_split(CASE WHEN ends_with(body, chr(10)) THEN body[1:-2] ELSE body END, chr(10)),
                   lambda l: CASE WHEN ends_with(l, chr(13)) THEN l[1:-2] ELSE l END) AS ls
  FROM reports),
rp_bounds AS (
  SELECT *, len(ls) AS n,
    coalesce(list_position(list_transform(ls, lambda l: regexp_full_match(l, '=+')), true), 0) AS rule
  FROM rp_lines),
rp_rows AS (
  SELECT report_id, polled_at, cluster, ls, n, rule,
    unnest(CASE WHEN rule > 0 AND n - rule - 6 > 0 THEN ls[rule + 5 : n - 2] ELSE [] END) AS row_text,
    unnest(CASE WHEN rule > 0 AND n - rule - 6 > 0 THEN range(1, n - rule - 5) ELSE [] END) AS row
  FROM rp_bounds),
rp_tok AS (SELECT *, regexp_extract_all(row_text, '\\S+') AS k FROM rp_rows),
rp_parsed AS (
  SELECT report_id, CAST(row AS BIGINT) AS row, polled_at, cluster, k[1] AS username,
    {", ".join(f"CASE WHEN regexp_full_match(k[{i + 2}], '[+-]?[0-9]+') THEN TRY_CAST(k[{i + 2}] AS BIGINT) END AS {m}" for i, m in enumerate(_M))},
    len(k) = 8 AS wide
  FROM rp_tok),
rp_valid AS (SELECT * FROM rp_parsed WHERE wide AND {_OK})
"""

BACKFILL_REPORTS_SQL = f"""WITH {REPORT_CTE}
SELECT report_id, row, polled_at, cluster, username, rc, rj, qc, qj, hc, hj FROM rp_valid"""

REPORT_TOTAL_CHECK_SQL = f"""WITH {REPORT_CTE},
sums AS (SELECT report_id, count(*) AS users, {", ".join(f"sum({m}) AS s_{m}" for m in _M)}
         FROM rp_valid GROUP BY report_id),
totals AS (SELECT report_id, polled_at, cluster, regexp_extract_all(coalesce(ls[n - 1], ''), '\\S+') AS k FROM rp_bounds)
SELECT t.report_id, t.polled_at, t.cluster, CAST(coalesce(s.users, 0) AS BIGINT) AS users,
  coalesce(len(t.k) = 8 AND t.k[1] = 'TOTAL' AND t.k[8] = t.cluster AND
    {" AND ".join(f"(CASE WHEN regexp_full_match(t.k[{i + 2}], '[+-]?[0-9]+') THEN TRY_CAST(t.k[{i + 2}] AS BIGINT) END) = coalesce(s.s_{m}, 0)" for i, m in enumerate(_M))},
    false) AS total_ok
FROM totals t LEFT JOIN sums s ON s.report_id = t.report_id"""

_REPORT_SAMPLES = f"""
rp_unique AS (SELECT DISTINCT ON (polled_at, cluster, body) * FROM reports),
{REPORT_CTE.replace("FROM reports)", "FROM rp_unique)")},
report_samples AS (
  SELECT replace(r.person, '_', ' ') AS login, {", ".join(f"CAST(sum(v.{m}) AS BIGINT) AS {m}" for m in _M)},
         replace(v.cluster, '_', ' ') AS cluster, v.polled_at
  FROM rp_valid v JOIN roster r ON v.username = r.username GROUP BY 1, 8, 9)
"""

REPORTS_TO_SAMPLES_SQL = f"""WITH {ROSTER_CTES}, {_REPORT_SAMPLES}
SELECT login, rc, rj, qc, qj, hc, hj, cluster, polled_at FROM report_samples"""

_COLS = "login, rc, rj, qc, qj, hc, hj, cluster, polled_at"
_ARCHIVE = f"""{ROSTER_CTES}, {SAMPLE_LOG_CTE}, {TUPLE_LOG_CTE}, {_REPORT_SAMPLES},
archive AS (
  SELECT {_COLS} FROM sl_ok WHERE ok UNION ALL SELECT {_COLS} FROM tl_ok WHERE ok
  UNION ALL SELECT {_COLS} FROM report_samples)
"""

DEPARTED_PEOPLE_SQL = f"""WITH {ROSTER_CTES}, {SAMPLE_LOG_CTE}, {TUPLE_LOG_CTE},
logged AS (SELECT login, polled_at FROM sl_ok WHERE ok UNION ALL SELECT login, polled_at FROM tl_ok WHERE ok)
SELECT login, CAST(count(*) AS BIGINT) AS samples, min(polled_at) AS first_seen, max(polled_at) AS last_seen
FROM logged WHERE login NOT IN (SELECT replace(person, '_', ' ') FROM roster) GROUP BY login"""

_TIER_SELECT = f"""SELECT login, {", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in _M)}, cluster, {{d}} AS d,
  CAST(count(*) AS BIGINT) AS pts FROM {{src}} GROUP BY login, cluster, {{d}}"""

HISTORY_DAILY_SQL = f"WITH {_ARCHIVE} " + _TIER_SELECT.format(d="CAST(polled_at AS DATE)", src="archive")

HISTORY_MONTHLY_REBUILD_SQL = (
    f"WITH {MAIN_CTES}, {_ARCHIVE.replace(ROSTER_CTES + ',', '', 1)}, "
    f"everything AS (SELECT {_COLS} FROM archive UNION ALL SELECT {_COLS} FROM samples), "
    "tier AS (" + _TIER_SELECT.format(d="CAST(date_trunc('month', polled_at) AS DATE)", src="everything") + ") "
    "SELECT * FROM tier WHERE CAST(d AS TIMESTAMP) >= (SELECT max(polled_at) FROM polls) - INTERVAL 5 YEAR"
)

UNIFIED_SAMPLES_SQL = (
    f"WITH {MAIN_CTES}, {_ARCHIVE.replace(ROSTER_CTES + ',', '', 1)} "
    f"SELECT {_COLS}, 'sample_log' AS source FROM sl_ok WHERE ok "
    f"UNION ALL SELECT {_COLS}, 'tuple_log' FROM tl_ok WHERE ok "
    f"UNION ALL SELECT {_COLS}, 'reports' FROM report_samples "
    f"UNION ALL SELECT {_COLS}, 'listings' FROM samples"
)

_BUCKET_SUMS = ", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in _M)

STORED_TIER_AUDIT_SQL = f"""WITH {MAIN_CTES}, {_ARCHIVE.replace(ROSTER_CTES + ',', '', 1)},
everything AS (SELECT {_COLS} FROM archive UNION SELECT {_COLS} FROM samples),
raw_sums AS (
  SELECT 'day' AS grain, login, cluster, CAST(polled_at AS DATE) AS d, count(*) AS pts, {_BUCKET_SUMS}
  FROM everything GROUP BY ALL
  UNION ALL
  SELECT 'month', login, cluster, CAST(date_trunc('month', polled_at) AS DATE) AS d, count(*) AS pts, {_BUCKET_SUMS}
  FROM everything GROUP BY ALL),
tiers AS (SELECT 'day' AS grain, * FROM stored_daily UNION ALL SELECT 'month', * FROM stored_monthly),
spans AS (SELECT grain, min(d) AS lo, max(d) AS hi FROM tiers GROUP BY grain),
kept AS (SELECT grain, login, cluster, d, CAST(sum(coalesce(pts, 0)) AS BIGINT) AS pts,
  {", ".join(f"CAST(sum(coalesce({m}, 0)) AS BIGINT) AS {m}" for m in _M)} FROM tiers GROUP BY ALL)
SELECT coalesce(k.grain, r.grain) AS grain, coalesce(k.login, r.login) AS login, coalesce(k.cluster, r.cluster) AS cluster,
  coalesce(k.d, r.d) AS d, coalesce(k.pts, 0) AS stored_pts, coalesce(r.pts, 0) AS raw_pts,
  {", ".join(f"coalesce(k.{m}, 0) - coalesce(r.{m}, 0) AS {m}" for m in _M)},
  coalesce(k.pts = r.pts AND {" AND ".join(f"k.{m} = r.{m}" for m in _M)}, false) AS matches
FROM kept k FULL JOIN (SELECT r.* FROM raw_sums r JOIN spans s ON r.grain = s.grain AND r.d BETWEEN s.lo AND s.hi) r
  ON k.grain = r.grain AND k.login = r.login AND k.cluster = r.cluster AND k.d = r.d"""

EXPORT_SAMPLE_LOG_SQL = f"""WITH {MAIN_CTES}
SELECT polled_at, concat_ws(' ', replace(login, ' ', '_'), rc, rj, qc, qj, hc, hj, replace(cluster, ' ', '_'),
  strftime(polled_at, '%Y-%m-%d'), strftime(polled_at, '%H:%M:%S')) AS line FROM samples"""

EXPORT_TUPLE_LOG_SQL = f"""WITH {MAIN_CTES},
tuples AS (
  SELECT polled_at, '(' || concat_ws(',', {", ".join(f"'''' || replace(CAST({c} AS VARCHAR), '''', '''''') || ''''" for c in ("login", *_M, "cluster"))},
    '''' || strftime(polled_at, '%Y-%m-%d') || '''', '''' || strftime(polled_at, '%H:%M:%S') || '''') || ')' AS t
  FROM samples)
SELECT polled_at, string_agg(t, ', ' ORDER BY t COLLATE "C") AS line FROM tuples GROUP BY polled_at"""
