WITH {cohorts},
pm AS (SELECT p.project, p.simid, p.sim_order, s.simname FROM projects p JOIN sims s USING (simid)),
pairs AS (SELECT DISTINCT simid, userid FROM cc),
inp AS (SELECT pm.project, pairs.simid, pairs.userid FROM pairs JOIN pm USING (simid)),
size AS (SELECT project, count(DISTINCT simid) AS size FROM pm GROUP BY project),
per AS (SELECT project, userid, count(DISTINCT simid) AS k FROM inp GROUP BY ALL),
tot AS (
  SELECT per.project, count(*) AS total, count(*) FILTER (WHERE per.k = size.size) AS total_all
  FROM per JOIN size USING (project) GROUP BY per.project
),
persim AS (SELECT project, simid, count(*) AS n FROM inp GROUP BY ALL)
SELECT pm.project, pm.simid, pm.simname, pm.sim_order,
       CAST(coalesce(t.total, 0) AS BIGINT) AS total, CAST(coalesce(t.total_all, 0) AS BIGINT) AS total_all_complete,
       CASE WHEN coalesce(t.total, 0) > 0 THEN 100.0 * t.total_all / t.total ELSE 0.0 END AS pct_all_complete,
       CAST(coalesce(ps.n, 0) AS BIGINT) AS n,
       CASE WHEN coalesce(t.total, 0) > 0 THEN 100.0 * coalesce(ps.n, 0) / t.total ELSE 0.0 END AS pct
FROM pm LEFT JOIN tot t USING (project) LEFT JOIN persim ps ON ps.project = pm.project AND ps.simid = pm.simid
