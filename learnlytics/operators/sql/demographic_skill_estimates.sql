WITH {cohorts},
l AS (SELECT s.*, d.region, d.department, d.tenure FROM first_scores s JOIN demo d USING (userid)),
lng AS (
  SELECT 'region' AS demog_var, region AS demog_val, skillname, value FROM l
  UNION ALL SELECT 'department', department, skillname, value FROM l
  UNION ALL SELECT 'tenure', tenure, skillname, value FROM l
),
a AS (
  SELECT demog_var, demog_val, skillname, count(*) AS c, avg(value) AS est, stddev_samp(value) AS sd
  FROM lng WHERE demog_val IS NOT NULL GROUP BY ALL
)
SELECT demog_var, demog_val, skillname, c, est,
       CASE WHEN c >= 2 THEN est - 1.96 * sd / sqrt(c) END AS ci_l,
       CASE WHEN c >= 2 THEN est + 1.96 * sd / sqrt(c) END AS ci_u
FROM a
