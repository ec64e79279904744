WITH {cohorts},
cal AS (
  SELECT CAST(d AS DATE) AS dt FROM generate_series(DATE '2023-01-01', DATE '2026-07-31', INTERVAL 3 MONTH) AS g(d)
),
first_done AS (
  SELECT simid, userid, min(coalesce(CAST(end_ts AS DATE), CAST(start_ts AS DATE))) AS d FROM cc GROUP BY simid, userid
),
facts AS (
  SELECT simid, CAST(date_trunc('quarter', d) AS DATE) AS dt, count(*) AS n
  FROM first_done WHERE d BETWEEN DATE '2023-01-01' AND DATE '2026-07-31' GROUP BY ALL
),
spine AS (
  SELECT s.simid, s.simname, c.dt, CAST(coalesce(f.n, 0) AS BIGINT) AS n
  FROM sims s CROSS JOIN cal c LEFT JOIN facts f ON f.simid = s.simid AND f.dt = c.dt
)
SELECT simid, simname, 'q' AS time_freq, dt,
       'Q' || CAST(quarter(dt) AS VARCHAR) || ' ' || strftime(dt, '%Y') AS dt_char,
       n, CAST(sum(n) OVER (PARTITION BY simid) AS BIGINT) AS total,
       CASE WHEN sum(n) OVER (PARTITION BY simid) > 0 THEN 100.0 * n / sum(n) OVER (PARTITION BY simid) ELSE 0.0 END AS pct,
       CAST(sum(n) OVER (PARTITION BY simid ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS n_cum
FROM spine
