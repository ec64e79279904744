WITH {cohorts},
numd AS (
  SELECT *, row_number() OVER (PARTITION BY simid, userid ORDER BY start_ts, logid) AS attempt FROM ac
),
per AS (
  SELECT simid, userid, min(CASE WHEN passed = 1 THEN attempt END) AS p, max(complete) AS done
  FROM numd GROUP BY simid, userid HAVING max(complete) = 1
),
tot AS (SELECT simid, count(*) AS total FROM per GROUP BY simid),
facts AS (SELECT simid, least(p, 4) AS stat_order, count(*) AS n FROM per WHERE p IS NOT NULL GROUP BY ALL),
nsk AS (SELECT simid, count(*) AS n_skills FROM score WHERE bench > 0 GROUP BY simid),
stats(stat_order, stat) AS (VALUES (1, '1'), (2, '2'), (3, '3'), (4, '4+'))
SELECT s.simid, s.simname, CAST(coalesce(k.n_skills, 0) AS BIGINT) AS n_skills, CAST(st.stat_order AS INTEGER) AS stat_order,
       st.stat, CAST(coalesce(f.n, 0) AS BIGINT) AS n, CAST(coalesce(t.total, 0) AS BIGINT) AS total,
       CASE WHEN coalesce(t.total, 0) > 0 THEN 100.0 * coalesce(f.n, 0) / t.total ELSE 0.0 END AS pct
FROM sims s CROSS JOIN stats st
LEFT JOIN facts f ON f.simid = s.simid AND f.stat_order = st.stat_order
LEFT JOIN tot t ON t.simid = s.simid
LEFT JOIN nsk k ON k.simid = s.simid
