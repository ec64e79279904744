WITH {cohorts},
l AS (SELECT d.* FROM (SELECT DISTINCT userid FROM cc) AS c JOIN demo d USING (userid)),
lng AS (
  SELECT 'region' AS demog_var, region AS demog_val FROM l
  UNION ALL SELECT 'department', department FROM l
  UNION ALL SELECT 'tenure', tenure FROM l
),
f AS (SELECT demog_var, demog_val, count(*) AS n FROM lng WHERE demog_val IS NOT NULL GROUP BY ALL)
SELECT demog_var, demog_val, n, CAST(sum(n) OVER (PARTITION BY demog_var) AS BIGINT) AS total,
       100.0 * n / sum(n) OVER (PARTITION BY demog_var) AS pct
FROM f
