WITH {cohorts},
qs AS (SELECT * FROM quiz_question WHERE typeid = 2 AND simid IN (SELECT simid FROM sims)),
kept AS (
  SELECT a.* FROM ans_cc a JOIN quiz_option o ON o.optionid = a.optionid AND o.questionid = a.questionid
  WHERE a.questionid IN (SELECT questionid FROM qs)
  QUALIFY row_number() OVER (PARTITION BY a.questionid, a.userid ORDER BY a.end_ts ASC NULLS LAST, a.logid, a.answerid) = 1
),
facts AS (SELECT optionid, count(*) AS n FROM kept GROUP BY ALL),
tot AS (SELECT questionid, count(*) AS total FROM kept GROUP BY ALL)
SELECT q.simid, q.questionid, CAST(q.orderid AS INTEGER) AS orderid, q.question, CAST(q.typeid AS INTEGER) AS typeid,
       o.optionid, CAST(o.orderid AS INTEGER) AS answerid, o.optiontext AS answer, CAST(o.value AS INTEGER) AS optionvalue,
       CAST(coalesce(f.n, 0) AS BIGINT) AS n, CAST(coalesce(t.total, 0) AS BIGINT) AS total,
       CASE WHEN coalesce(t.total, 0) > 0 THEN 100.0 * coalesce(f.n, 0) / t.total ELSE 0.0 END AS pct
FROM qs q JOIN quiz_option o ON o.questionid = q.questionid
LEFT JOIN facts f ON f.optionid = o.optionid
LEFT JOIN tot t ON t.questionid = q.questionid
