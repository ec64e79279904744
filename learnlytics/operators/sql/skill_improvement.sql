WITH {cohorts},
sc AS (SELECT logid, scoreid, max(value) AS value FROM sim_score_log GROUP BY logid, scoreid),
att AS (SELECT logid, simid, userid, label FROM fl WHERE n_attempts >= 2),
ls AS (
  SELECT a.simid, a.userid, a.label, k.orderid, k.skillname, max(sc.value) AS value
  FROM att a JOIN sc ON sc.logid = a.logid JOIN visible_skills k ON k.scoreid = sc.scoreid AND k.simid = a.simid
  WHERE sc.value IS NOT NULL GROUP BY ALL
),
paired AS (
  SELECT simid, userid, orderid, skillname,
         max(CASE WHEN label = 'First Attempt' THEN value END) AS v_first,
         max(CASE WHEN label = 'Last Attempt' THEN value END) AS v_last
  FROM ls GROUP BY ALL
),
facts AS (
  SELECT simid, orderid, skillname, avg(v_first) AS avg_first, avg(v_last) AS avg_last, avg(v_last - v_first) AS avg_chg
  FROM paired GROUP BY ALL
),
nsim AS (SELECT simid, count(*) AS n FROM att WHERE label = 'First Attempt' GROUP BY simid)
SELECT k.simid, s.simname, k.orderid, k.skillname, k.bench, k.hidden, a.attempt,
       CAST(coalesce(n.n, 0) AS BIGINT) AS n,
       coalesce(CASE WHEN a.attempt = 'First Attempt' THEN f.avg_first ELSE f.avg_last END, 0.0) AS avg_skillscore,
       CASE WHEN a.attempt = 'Last Attempt' THEN f.avg_chg END AS avg_chg_skillscore
FROM visible_skills k JOIN sims s ON s.simid = k.simid
CROSS JOIN (VALUES ('First Attempt'), ('Last Attempt')) AS a(attempt)
LEFT JOIN facts f ON f.simid = k.simid AND f.orderid = k.orderid AND f.skillname = k.skillname
LEFT JOIN nsim n ON n.simid = k.simid
