WITH {cohorts},
lrn AS (SELECT DISTINCT simid, userid FROM cc),
prac AS (SELECT simid, userid, sum(coalesce(duration, 0)) AS secs FROM explore_sim_log GROUP BY ALL),
facts AS (
  SELECT l.simid, count(*) AS total, count(p.secs) AS n, median(p.secs) / 60.0 AS med
  FROM lrn l LEFT JOIN prac p ON p.simid = l.simid AND p.userid = l.userid GROUP BY l.simid
)
SELECT s.simid, s.simname, CAST(coalesce(f.total, 0) AS BIGINT) AS total, CAST(coalesce(f.n, 0) AS BIGINT) AS n,
       CASE WHEN coalesce(f.total, 0) > 0 THEN 100.0 * f.n / f.total ELSE 0.0 END AS pct,
       CAST(f.med AS DOUBLE) AS avg_practice_duration
FROM sims s LEFT JOIN facts f ON f.simid = s.simid
