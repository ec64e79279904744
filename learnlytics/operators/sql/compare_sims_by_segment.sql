WITH {cohorts},
per AS (
  SELECT s.simid, s.userid, avg(s.value) AS m
  FROM first_scores s JOIN visible_skills k ON k.simid = s.simid AND k.orderid = s.orderid AND k.skillname = s.skillname
  WHERE k.bench IS NOT NULL GROUP BY ALL
),
f AS (
  SELECT p.project, per.simid, d.region AS demog_val, count(*) AS n, avg(per.m) AS avg_skillscore
  FROM per JOIN demo d ON d.userid = per.userid JOIN projects p ON p.simid = per.simid
  WHERE d.region IS NOT NULL GROUP BY ALL
)
SELECT f.project, f.simid, s.simname, f.demog_val, f.n, f.avg_skillscore,
       max(f.avg_skillscore) OVER (PARTITION BY f.project) AS max_value
FROM f JOIN sims s ON s.simid = f.simid
