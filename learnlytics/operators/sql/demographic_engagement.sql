WITH {cohorts},
per AS (
  SELECT a.simid, a.userid, max(a.complete) AS done, d.region, d.department, d.tenure
  FROM ac a JOIN demo d ON d.userid = a.userid
  WHERE d.region IS NOT NULL AND d.department IS NOT NULL AND d.tenure IS NOT NULL
  GROUP BY a.simid, a.userid, d.region, d.department, d.tenure
),
f AS (
  SELECT simid, region, department, tenure, count(*) FILTER (WHERE done = 0) AS s1, count(*) FILTER (WHERE done = 1) AS s2
  FROM per GROUP BY ALL
)
SELECT simid, region, department, tenure, CAST(st.stat_order AS INTEGER) AS stat_order, st.stat,
       CAST(CASE WHEN st.stat_order = 1 THEN s1 ELSE s2 END AS BIGINT) AS _n
FROM f CROSS JOIN (VALUES (1, 'Not Completed'), (2, 'Completed')) AS st(stat_order, stat)
