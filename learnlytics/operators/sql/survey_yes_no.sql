WITH {cohorts},
qs AS (SELECT * FROM quiz_question WHERE typeid = 1 AND simid IN (SELECT simid FROM sims)),
kept AS (
  SELECT * FROM ans_cc WHERE yesno IS NOT NULL AND questionid IN (SELECT questionid FROM qs)
  QUALIFY row_number() OVER (PARTITION BY questionid, userid ORDER BY end_ts ASC NULLS LAST, logid, answerid) = 1
),
facts AS (SELECT questionid, CASE WHEN yesno = 1 THEN 1 ELSE 2 END AS answerid, count(*) AS n FROM kept GROUP BY ALL),
tot AS (SELECT questionid, count(*) AS total FROM kept GROUP BY ALL)
SELECT q.simid, q.questionid, CAST(q.orderid AS INTEGER) AS orderid, q.question, CAST(q.typeid AS INTEGER) AS typeid,
       CAST(v.answerid AS INTEGER) AS answerid, v.answer, CAST(coalesce(f.n, 0) AS BIGINT) AS n,
       CAST(coalesce(t.total, 0) AS BIGINT) AS total,
       CASE WHEN coalesce(t.total, 0) > 0 THEN 100.0 * coalesce(f.n, 0) / t.total ELSE 0.0 END AS pct
FROM qs q CROSS JOIN (VALUES (1, 'Yes'), (2, 'No')) AS v(answerid, answer)
LEFT JOIN facts f ON f.questionid = q.questionid AND f.answerid = v.answerid
LEFT JOIN tot t ON t.questionid = q.questionid
