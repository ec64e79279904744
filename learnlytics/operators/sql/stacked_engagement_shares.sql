WITH {cohorts},
per AS (SELECT simid, userid, sum(complete) AS c FROM ac GROUP BY simid, userid),
per_sim AS (
  SELECT simid, count(*) AS total, count(*) FILTER (WHERE c = 0) AS s1, count(*) FILTER (WHERE c >= 1) AS s2
  FROM per GROUP BY simid
),
rows_ AS (
  SELECT s.simid, st.stat_order, st.stat,
         CASE WHEN coalesce(p.total, 0) > 0
              THEN CAST(CASE st.stat_order WHEN 1 THEN p.s1 ELSE p.s2 END AS DOUBLE) / p.total ELSE 0.0 END AS share
  FROM sims s CROSS JOIN (VALUES (1, 'Not Completed'), (2, 'Completed')) AS st(stat_order, stat)
  LEFT JOIN per_sim p ON p.simid = s.simid
)
SELECT simid, CAST(stat_order AS INTEGER) AS stat_order, stat,
       coalesce(sum(share) OVER (PARTITION BY simid ORDER BY stat_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS lower,
       sum(share) OVER (PARTITION BY simid ORDER BY stat_order ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upper,
       share
FROM rows_
