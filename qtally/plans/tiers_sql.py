"""Reference SQL (DuckDB dialect) for the tier jobs; as_of is the newest poll unless a
statement says otherwise."""

from qtally.plans.usage_sql import MAIN_CTES

_M = ("rc", "rj", "qc", "qj", "hc", "hj")
_COLS = "login, rc, rj, qc, qj, hc, hj, cluster, polled_at"
_SUMS = ", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in _M)
_AS_OF = "(SELECT max(polled_at) FROM polls)"

LATEST_SNAPSHOT_SQL = f"WITH {MAIN_CTES} SELECT {_COLS} FROM samples WHERE polled_at = {_AS_OF}"

RECENT_WINDOW_SQL = f"WITH {MAIN_CTES} SELECT {_COLS} FROM samples WHERE polled_at >= {_AS_OF} - INTERVAL 24 HOUR"

ROLLUP_DAILY_SQL = f"""WITH {MAIN_CTES}
SELECT login, {_SUMS}, cluster, CAST(polled_at AS DATE) AS d, CAST(count(*) AS BIGINT) AS pts
FROM samples GROUP BY login, cluster, CAST(polled_at AS DATE)"""

ROLLUP_MONTHLY_SQL = f"""WITH {MAIN_CTES}
SELECT login, {_SUMS}, cluster, CAST(date_trunc('month', polled_at) AS DATE) AS d, CAST(count(*) AS BIGINT) AS pts
FROM samples GROUP BY login, cluster, CAST(date_trunc('month', polled_at) AS DATE)"""


def _merge(stored: str, bucket: str, keep: str) -> str:
    zeroed = ", ".join(f"coalesce({m}, 0) AS {m}" for m in _M)
    return f"""WITH {MAIN_CTES},
both_sides AS (
  SELECT login, {zeroed}, cluster, d, coalesce(pts, 0) AS pts FROM {stored}
  UNION ALL
  SELECT login, {", ".join(_M)}, cluster, {bucket} AS d, 1 AS pts FROM samples),
merged AS (SELECT login, {_SUMS}, cluster, d, CAST(sum(pts) AS BIGINT) AS pts FROM both_sides GROUP BY login, cluster, d)
SELECT * FROM merged WHERE CAST(d AS TIMESTAMP) >= {_AS_OF} - {keep}"""


MERGE_DAILY_SQL = _merge("stored_daily", "CAST(polled_at AS DATE)", "INTERVAL 31 DAY")
MERGE_MONTHLY_SQL = _merge("stored_monthly", "CAST(date_trunc('month', polled_at) AS DATE)", "INTERVAL 5 YEAR")
REPLAY_DAILY_TIER_SQL = MERGE_DAILY_SQL


def _means(table: str, grain: str) -> str:
    zeroed = ", ".join(f"sum(coalesce({m}, 0)) AS {m}" for m in _M)
    means = ", ".join(f"CASE WHEN pts = 0 THEN NULL ELSE {m} / pts END AS mean_{m}" for m in _M)
    return (f"SELECT '{grain}' AS grain, login, cluster, d, CAST(pts AS BIGINT) AS pts, {means} FROM "
            f"(SELECT login, cluster, d, {zeroed}, sum(coalesce(pts, 0)) AS pts FROM {table} GROUP BY login, cluster, d)")


BUCKET_MEANS_SQL = _means("stored_daily", "day") + " UNION ALL " + _means("stored_monthly", "month")

_STORED_END = "(SELECT CAST(max(d) AS TIMESTAMP) + INTERVAL 1 DAY FROM stored_daily)"

EXPIRE_STORED_TIERS_SQL = f"""
SELECT 'day' AS grain, login, rc, rj, qc, qj, hc, hj, cluster, d, pts FROM stored_daily
WHERE CAST(d AS TIMESTAMP) >= {_STORED_END} - INTERVAL 31 DAY
UNION ALL
SELECT 'month', login, rc, rj, qc, qj, hc, hj, cluster, d, pts FROM stored_monthly
WHERE CAST(d AS TIMESTAMP) >= {_STORED_END} - INTERVAL 5 YEAR"""
