WITH {cohorts},
cal AS (
  SELECT CAST(d AS DATE) AS dt FROM generate_series(DATE '2023-01-01', DATE '2026-07-31', INTERVAL 3 MONTH) AS g(d)
),
done AS (
  SELECT simid, userid, logid, coalesce(CAST(end_ts AS DATE), CAST(start_ts AS DATE)) AS d
  FROM ac WHERE complete = 1
),
inwin AS (SELECT * FROM done WHERE d BETWEEN DATE '2023-01-01' AND DATE '2026-07-31'),
facts AS (
  SELECT simid, CAST(date_trunc('quarter', d) AS DATE) AS dt, count(DISTINCT userid) AS n FROM inwin GROUP BY ALL
),
tot AS (SELECT simid, count(DISTINCT userid) AS total FROM inwin GROUP BY simid),
spine AS (
  SELECT s.simid, s.simname, c.dt, CAST(coalesce(f.n, 0) AS BIGINT) AS n, CAST(coalesce(t.total, 0) AS BIGINT) AS total
  FROM sims s CROSS JOIN cal c LEFT JOIN facts f ON f.simid = s.simid AND f.dt = c.dt
  LEFT JOIN tot t ON t.simid = s.simid
)
SELECT simid, simname, 'q' AS time_freq, dt,
       'Q' || CAST(quarter(dt) AS VARCHAR) || ' ' || strftime(dt, '%Y') AS dt_char,
       n, total, CASE WHEN total > 0 THEN 100.0 * n / total ELSE 0.0 END AS pct,
       CAST(sum(n) OVER (PARTITION BY simid ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS n_cum
FROM spine
