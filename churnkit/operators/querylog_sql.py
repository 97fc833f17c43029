"""Reference SQL (DuckDB dialect) for the query-log jobs, over a ``query_log`` view.

Latencies are handled in integer units of 1e-9 ms and percentiles are
interpolated exactly; decimal results are turned into doubles through their
exact text so the conversion is correctly rounded, as Spark's casts are.
"""

from __future__ import annotations


def units_to_double(expr: str, scale: int) -> str:
    """SQL turning an integer count of ``10**-scale`` units into a correctly rounded double."""
    unit = 10**scale
    return (
        f"CAST((CASE WHEN ({expr}) < 0 THEN '-' ELSE '' END) || CAST(abs({expr}) // {unit} AS VARCHAR)"
        f" || '.' || lpad(CAST(abs({expr}) % {unit} AS VARCHAR), {scale}, '0') AS DOUBLE)"
    )


def decimal_to_double(expr: str) -> str:
    return f"CAST(CAST({expr} AS VARCHAR) AS DOUBLE)"


_UNIQUE = """
q AS (SELECT DISTINCT * FROM query_log),
qu AS (SELECT *, CAST(CAST(latency_ms AS DECIMAL(38,9)) * 1000000000 AS HUGEINT) AS lat_units FROM q)"""


def _percentile_ctes(name: str, source: str, group: str, p_units: int) -> str:
    """CTE ``{name}`` with columns (group, b13): the exact percentile in 1e-13 units."""
    return f"""
{name}_r AS (
  SELECT {group} AS g, lat_units AS v, row_number() OVER (PARTITION BY {group} ORDER BY lat_units) - 1 AS i,
         count(*) OVER (PARTITION BY {group}) AS n
  FROM {source} WHERE lat_units IS NOT NULL),
{name}_p AS (
  SELECT DISTINCT g, ({p_units} * (n - 1)) // 10000 AS lo, ({p_units} * (n - 1)) % 10000 AS rem FROM {name}_r),
{name} AS (
  SELECT p.g,
         max(CASE WHEN r.i = p.lo THEN r.v END) * 10000
           + p.rem * (max(CASE WHEN r.i = p.lo + (CASE WHEN p.rem > 0 THEN 1 ELSE 0 END) THEN r.v END)
                      - max(CASE WHEN r.i = p.lo THEN r.v END)) AS b13
  FROM {name}_p p JOIN {name}_r r USING (g) GROUP BY p.g, p.rem)"""


_DAYS = """
qd AS (SELECT *, CAST(date_trunc('day', ts) AS TIMESTAMP) AS bucket_start FROM qu)"""

QUERY_LOG_METRICS_SQL = (
    "WITH "
    + _UNIQUE
    + ","
    + _DAYS
    + ","
    + _percentile_ctes("p50", "qd", "bucket_start", 5000)
    + ","
    + _percentile_ctes("p95", "qd", "bucket_start", 9500)
    + f"""
SELECT d.bucket_start, count(*) AS query_count, count(*) FILTER (WHERE d.is_error) AS error_count,
       CAST(count(*) FILTER (WHERE d.is_error) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS error_rate,
       {decimal_to_double('sum(CAST(d.latency_ms AS DECIMAL(38,9)))')} / CAST(count(d.latency_ms) AS DOUBLE)
         AS avg_latency_ms,
       {units_to_double('any_value(a.b13)', 13)} AS p50_latency_ms,
       {units_to_double('any_value(b.b13)', 13)} AS p95_latency_ms
FROM qd d LEFT JOIN p50 a ON a.g = d.bucket_start LEFT JOIN p95 b ON b.g = d.bucket_start
GROUP BY d.bucket_start"""
)

SLOW_QUERIES_SQL = (
    "WITH "
    + _UNIQUE
    + """,
qs AS (SELECT * FROM qu WHERE pattern IS NOT NULL AND latency_ms IS NOT NULL),"""
    + _percentile_ctes("pp", "qs", "pattern", 9500)
    + f"""
SELECT s.query_id, s.ts, s.pattern, s.latency_ms, {units_to_double('pp.b13', 13)} AS pattern_p95_ms, s.is_error
FROM qs s JOIN pp ON pp.g = s.pattern
WHERE s.lat_units * 10000 > pp.b13
ORDER BY s.latency_ms DESC, s.query_id LIMIT 100"""
)

QUERY_BOTTLENECKS_SQL = (
    "WITH "
    + _UNIQUE
    + """,
per AS (
  SELECT pattern, count(*) AS query_count, coalesce(sum(lat_units), 0) AS total_units,
         count(latency_ms) AS n_lat
  FROM qu WHERE pattern IS NOT NULL GROUP BY pattern),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY total_units DESC, pattern) AS rank,
         sum(total_units) OVER (ORDER BY total_units DESC, pattern ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS cum_units,
         sum(total_units) OVER () AS grand_units
  FROM per)"""
    + f"""
SELECT pattern, query_count, {units_to_double('total_units', 9)} AS total_latency_ms,
       CASE WHEN n_lat > 0 THEN {units_to_double('total_units', 9)} / CAST(n_lat AS DOUBLE) END AS avg_latency_ms,
       CASE WHEN grand_units <> 0 THEN {units_to_double('total_units', 9)} / {units_to_double('grand_units', 9)} END
         AS share,
       rank,
       CASE WHEN grand_units <> 0 THEN {units_to_double('cum_units', 9)} / {units_to_double('grand_units', 9)} END
         AS cumulative_share
FROM ranked"""
)

QUERY_ANOMALIES_SQL = (
    "WITH "
    + _UNIQUE
    + """,
days AS (SELECT pattern, CAST(ts AS DATE) AS day FROM q),
last_day AS (SELECT max(day) AS last_day FROM days),
named AS (SELECT * FROM days WHERE pattern IS NOT NULL),
daily AS (SELECT pattern, day, count(*) AS volume FROM named GROUP BY pattern, day),
cal AS (
  SELECT f.pattern, CAST(unnest(generate_series(f.first_day, l.last_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT pattern, min(day) AS first_day FROM named GROUP BY pattern) f CROSS JOIN last_day l),
dense AS (SELECT c.pattern, c.day, coalesce(d.volume, 0) AS volume FROM cal c LEFT JOIN daily d USING (pattern, day)),
hist AS (
  SELECT *,
    count(volume) OVER w AS n, sum(volume) OVER w AS s, sum(volume * volume) OVER w AS ss
  FROM dense
  WINDOW w AS (PARTITION BY pattern ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
stats AS (
  SELECT pattern, day, volume, n,
    CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / CAST(n AS DOUBLE) END AS history_mean,
    sqrt(CASE WHEN n > 1 THEN CAST(n * ss - s * s AS DOUBLE) / CAST(n * (n - 1) AS DOUBLE) END) AS history_stddev
  FROM hist)
SELECT pattern, day, volume, history_mean, history_stddev,
  CASE WHEN n = 7 AND history_stddev > 0 THEN (CAST(volume AS DOUBLE) - history_mean) / history_stddev END AS z_score,
  coalesce(abs(CASE WHEN n = 7 AND history_stddev > 0
                    THEN (CAST(volume AS DOUBLE) - history_mean) / history_stddev END) >= 3, false) AS is_anomaly
FROM stats"""
)

QUERY_PATTERN_STATS_SQL = (
    "WITH "
    + _UNIQUE
    + """,
qn AS (SELECT * FROM qu WHERE pattern IS NOT NULL),"""
    + _percentile_ctes("p50", "qn", "pattern", 5000)
    + ","
    + _percentile_ctes("p95", "qn", "pattern", 9500)
    + ","
    + _percentile_ctes("p99", "qn", "pattern", 9900)
    + f"""
SELECT d.pattern, count(*) AS query_count, count(*) FILTER (WHERE d.is_error) AS error_count,
       CAST(count(*) FILTER (WHERE d.is_error) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS error_rate,
       {decimal_to_double('sum(CAST(d.latency_ms AS DECIMAL(38,9)))')} / CAST(count(d.latency_ms) AS DOUBLE)
         AS avg_latency_ms,
       {units_to_double('any_value(a.b13)', 13)} AS p50_latency_ms,
       {units_to_double('any_value(b.b13)', 13)} AS p95_latency_ms,
       {units_to_double('any_value(c.b13)', 13)} AS p99_latency_ms,
       max(d.latency_ms) AS max_latency_ms, min(d.ts) AS first_seen, max(d.ts) AS last_seen
FROM qn d LEFT JOIN p50 a ON a.g = d.pattern LEFT JOIN p95 b ON b.g = d.pattern LEFT JOIN p99 c ON c.g = d.pattern
GROUP BY d.pattern"""
)

# Counts the running queries anew at every start and every midnight.
QUERY_CONCURRENCY_SQL = """
WITH q AS (SELECT DISTINCT query_id, ts, latency_ms FROM query_log WHERE isfinite(latency_ms)),
r AS (
  SELECT epoch_us(ts) AS s, epoch_us(ts) + CAST(floor(latency_ms * 1000 + 0.5) AS BIGINT) AS e
  FROM q WHERE floor(latency_ms * 1000 + 0.5) > 0),
touched AS (
  SELECT s, e, unnest(generate_series(s // 86400000000, (e - 1) // 86400000000)) AS d FROM r),
cut AS (SELECT d, greatest(s, d * 86400000000) AS s, least(e, (d + 1) * 86400000000) AS e FROM touched),
counted AS (
  SELECT a.d, a.s AS moment, count(*) AS n
  FROM (SELECT DISTINCT d, s FROM cut) a JOIN cut b ON a.d = b.d AND b.s <= a.s AND a.s < b.e
  GROUP BY a.d, a.s),
peaks AS (SELECT d, n, moment FROM counted QUALIFY row_number() OVER (PARTITION BY d ORDER BY n DESC, moment) = 1),
reached AS (
  SELECT d, s, e, max(e) OVER (PARTITION BY d ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM cut),
busy AS (SELECT d, sum(greatest(e - greatest(s, coalesce(before, s)), 0)) AS us FROM reached GROUP BY d)
SELECT DATE '1970-01-01' + CAST(d AS INTEGER) AS day, n AS peak_concurrency, make_timestamp(moment) AS peak_at,
       CAST(us AS DOUBLE) / 1000000 AS busy_seconds
FROM peaks JOIN busy USING (d)
"""
