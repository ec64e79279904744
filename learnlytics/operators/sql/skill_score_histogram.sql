WITH {cohorts},
sc AS (SELECT logid, scoreid, max(value) AS value FROM sim_score_log GROUP BY logid, scoreid),
first_att AS (SELECT logid, simid, userid FROM fl WHERE label = 'First Attempt'),
ls AS (
  SELECT a.simid, a.userid, k.orderid, k.skillname, max(sc.value) AS value
  FROM first_att a JOIN sc ON sc.logid = a.logid JOIN visible_skills k ON k.scoreid = sc.scoreid AND k.simid = a.simid
  WHERE sc.value IS NOT NULL GROUP BY ALL
),
st AS (
  SELECT simid, skillname, count(*) AS cnt, min(value) AS lo, max(value) AS hi,
         quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM ls GROUP BY ALL
),
stk AS (
  SELECT *, CASE WHEN q3 - q1 <= 0 OR hi = lo THEN 1
                 ELSE greatest(1, CAST(ceil((hi - lo) / (2.0 * (q3 - q1) / pow(CAST(cnt AS DOUBLE), 1.0 / 3.0))) AS INTEGER)) END AS k
  FROM st
),
binned AS (
  SELECT ls.simid, ls.skillname,
         CASE WHEN stk.hi = stk.lo THEN 1 ELSE least(stk.k, CAST(floor((ls.value - stk.lo) * stk.k / (stk.hi - stk.lo)) AS INTEGER) + 1) END AS bin,
         count(*) AS n
  FROM ls JOIN stk USING (simid, skillname) GROUP BY ALL
),
spine AS (SELECT stk.*, CAST(b.bin AS INTEGER) AS bin FROM stk, LATERAL (SELECT unnest(range(1, stk.k + 1)) AS bin) AS b)
SELECT s.simid, s.skillname, s.bin, s.lo + (s.bin - 1) * (s.hi - s.lo) / s.k AS bin_lower,
       s.lo + s.bin * (s.hi - s.lo) / s.k AS bin_upper, CAST(coalesce(b.n, 0) AS BIGINT) AS n,
       100.0 * coalesce(b.n, 0) / s.cnt AS pct
FROM spine s LEFT JOIN binned b ON b.simid = s.simid AND b.skillname = s.skillname AND b.bin = s.bin
