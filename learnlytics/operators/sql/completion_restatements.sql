WITH {cohorts},
closes AS (
  SELECT DISTINCT last_day(coalesce("end", start)) AS closed FROM user_sim_log
),
known AS (
  SELECT c.closed, k.wait, l.*, row_number() OVER (PARTITION BY c.closed, k.wait, l.logid ORDER BY l.dt DESC) AS place
  FROM closes c, (VALUES (0), (7), (30), (100000)) AS k(wait), user_sim_log l
  WHERE l.dt <= c.closed + k.wait
)
SELECT simid, CAST(date_trunc('month', closed) AS DATE) AS month, count(*) FILTER (wait = 0) AS n_at_close, count(*) FILTER (wait = 7) AS n_7_days,
       count(*) FILTER (wait = 30) AS n_30_days, count(*) FILTER (wait = 100000) AS n_final,
       100.0 * (count(*) FILTER (wait = 100000) - count(*) FILTER (wait = 0)) / nullif(count(*) FILTER (wait = 100000), 0) AS pct_late
FROM known
WHERE place = 1 AND hex(complete) = '01' AND last_day(coalesce("end", start)) = closed AND userid IN (SELECT userid FROM learners)
GROUP BY simid, closed
