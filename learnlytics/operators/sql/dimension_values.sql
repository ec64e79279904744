WITH {cohorts},
lng AS (
  SELECT 'region' AS demog_var, region AS demog_val, region_ord AS ord FROM demo
  UNION ALL SELECT 'department', department, CAST(NULL AS INTEGER) FROM demo
  UNION ALL SELECT 'tenure', tenure, tenure_ord FROM demo
  UNION ALL SELECT 'languageid', CAST(languageid AS VARCHAR), CAST(NULL AS INTEGER) FROM demo
),
v AS (SELECT demog_var, demog_val, min(ord) AS ord FROM lng WHERE demog_val IS NOT NULL GROUP BY ALL)
SELECT demog_var, demog_val,
       CAST(row_number() OVER (PARTITION BY demog_var ORDER BY ord ASC NULLS LAST, demog_val) AS INTEGER) AS position
FROM v
