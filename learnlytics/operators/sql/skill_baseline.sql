WITH {cohorts},
sc AS (SELECT logid, scoreid, max(value) AS value FROM sim_score_log GROUP BY logid, scoreid),
first_att AS (SELECT logid, simid, userid FROM fl WHERE label = 'First Attempt'),
ls AS (
  SELECT a.simid, a.userid, k.orderid, k.skillname, max(sc.value) AS value
  FROM first_att a JOIN sc ON sc.logid = a.logid JOIN visible_skills k ON k.scoreid = sc.scoreid AND k.simid = a.simid
  WHERE sc.value IS NOT NULL GROUP BY ALL
),
facts AS (SELECT simid, orderid, skillname, avg(value) AS avg_skillscore FROM ls GROUP BY ALL),
nsim AS (SELECT simid, count(*) AS n_sim FROM first_att GROUP BY simid)
SELECT k.simid, s.simname, k.orderid, k.skillname, k.bench, k.hidden, 'First Attempt' AS attempt,
       CAST(CASE WHEN f.avg_skillscore IS NOT NULL THEN coalesce(n.n_sim, 0) ELSE 0 END AS BIGINT) AS n,
       coalesce(f.avg_skillscore, 0.0) AS avg_skillscore
FROM visible_skills k JOIN sims s ON s.simid = k.simid
LEFT JOIN facts f ON f.simid = k.simid AND f.orderid = k.orderid AND f.skillname = k.skillname
LEFT JOIN nsim n ON n.simid = k.simid
