WITH {cohorts},
per AS (
  SELECT simid, userid, sum(complete) AS c FROM ac GROUP BY simid, userid
),
per_sim AS (
  SELECT simid, count(*) AS total,
         count(*) FILTER (WHERE c = 0) AS s1, count(*) FILTER (WHERE c >= 1) AS s2,
         count(*) FILTER (WHERE c >= 2) AS s3, count(*) FILTER (WHERE c >= 3) AS s4,
         count(*) FILTER (WHERE c >= 4) AS s5
  FROM per GROUP BY simid
),
stats(stat_order, stat) AS (
  VALUES (1, 'Not Completed'), (2, 'Completed'), (3, '2 or more'), (4, '3 or more'), (5, '4 or more')
)
SELECT s.simid, s.simname, CAST(st.stat_order AS INTEGER) AS stat_order, st.stat,
       CAST(coalesce(CASE st.stat_order WHEN 1 THEN p.s1 WHEN 2 THEN p.s2 WHEN 3 THEN p.s3 WHEN 4 THEN p.s4 ELSE p.s5 END, 0) AS BIGINT) AS n,
       CAST(coalesce(p.total, 0) AS BIGINT) AS total,
       CASE WHEN coalesce(p.total, 0) > 0
            THEN 100.0 * CAST(CASE st.stat_order WHEN 1 THEN p.s1 WHEN 2 THEN p.s2 WHEN 3 THEN p.s3 WHEN 4 THEN p.s4 ELSE p.s5 END AS DOUBLE) / p.total
            ELSE 0.0 END AS pct
FROM sims s CROSS JOIN stats st LEFT JOIN per_sim p ON p.simid = s.simid
