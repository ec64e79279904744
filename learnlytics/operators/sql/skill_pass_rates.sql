WITH {cohorts},
numd AS (
  SELECT *, row_number() OVER (PARTITION BY simid, userid ORDER BY start_ts, logid) AS attempt FROM ac
),
comp AS (SELECT simid, userid FROM numd GROUP BY simid, userid HAVING max(complete) = 1),
tot AS (SELECT simid, count(*) AS total FROM comp GROUP BY simid),
sc AS (SELECT logid, scoreid, max(value) AS value FROM sim_score_log GROUP BY logid, scoreid),
passing AS (
  SELECT n.simid, n.userid, k.orderid, k.skillname, min(n.attempt) AS p
  FROM numd n
  JOIN comp c ON c.simid = n.simid AND c.userid = n.userid
  JOIN sc ON sc.logid = n.logid
  JOIN visible_skills k ON k.scoreid = sc.scoreid AND k.simid = n.simid
  WHERE k.bench IS NOT NULL AND sc.value >= k.bench
  GROUP BY ALL
),
facts AS (SELECT simid, orderid, skillname, least(p, 4) AS stat_order, count(*) AS n FROM passing GROUP BY ALL),
stats(stat_order, stat) AS (VALUES (1, '1'), (2, '2'), (3, '3'), (4, '4+')),
r AS (
  SELECT k.simid, s.simname, k.orderid, k.skillname, CAST(st.stat_order AS INTEGER) AS stat_order, st.stat,
         CAST(coalesce(f.n, 0) AS BIGINT) AS n, CAST(coalesce(t.total, 0) AS BIGINT) AS total,
         CASE WHEN coalesce(t.total, 0) > 0 THEN 100.0 * coalesce(f.n, 0) / t.total ELSE 0.0 END AS pct
  FROM visible_skills k JOIN sims s ON s.simid = k.simid CROSS JOIN stats st
  LEFT JOIN facts f ON f.simid = k.simid AND f.orderid = k.orderid AND f.skillname = k.skillname AND f.stat_order = st.stat_order
  LEFT JOIN tot t ON t.simid = k.simid
  WHERE k.bench IS NOT NULL
)
SELECT *, sum(pct) OVER (PARTITION BY simid, orderid, skillname) AS total_pct FROM r
