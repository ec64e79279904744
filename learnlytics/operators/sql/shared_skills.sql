WITH {cohorts},
pm AS (SELECT p.project, p.simid, s.simname FROM projects p JOIN sims s USING (simid)),
one AS (SELECT simid, skillname, min(orderid) AS orderid FROM visible_skills GROUP BY ALL),
inp AS (SELECT pm.project, pm.simid, pm.simname, one.skillname, one.orderid FROM one JOIN pm USING (simid)),
shared AS (SELECT project, skillname FROM inp GROUP BY ALL HAVING count(DISTINCT simid) >= 2),
base AS ({query:skill_baseline}),
imp AS ({query:skill_improvement}),
facts AS (
  SELECT simid, orderid, skillname, attempt, n, avg_skillscore FROM base
  UNION ALL
  SELECT simid, orderid, skillname, attempt, n, avg_skillscore FROM imp WHERE attempt = 'Last Attempt'
)
SELECT i.project, i.simid, i.simname, i.skillname, f.attempt, f.n, f.avg_skillscore
FROM inp i JOIN shared USING (project, skillname)
JOIN facts f ON f.simid = i.simid AND f.orderid = i.orderid AND f.skillname = i.skillname
