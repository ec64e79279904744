WITH {cohorts},
firsts AS (
  SELECT q.simid, q.questionid, n.userid, o.optionid, CAST(coalesce(o.correct = 1, false) AS INTEGER) AS is_right
  FROM knowledge_answer a JOIN knowledge_option o ON o.optionid = a.optionid JOIN knowledge_question q ON q.questionid = o.questionid
  JOIN num n ON n.logid = a.logid
  QUALIFY row_number() OVER (PARTITION BY q.questionid, n.userid ORDER BY n.attempt, a.attempt, a.answerid) = 1
),
rests AS (
  SELECT f.questionid, f.userid, f.is_right, avg(g.is_right) AS rest
  FROM firsts f JOIN firsts g ON g.simid = f.simid AND g.userid = f.userid AND g.questionid <> f.questionid
  GROUP BY ALL
),
links AS (
  SELECT questionid, CASE WHEN min(rest) < max(rest) AND min(is_right) < max(is_right) THEN corr(is_right, rest) END AS discrimination
  FROM rests GROUP BY questionid
)
SELECT q.simid, q.questionid, q.orderid, q.question, count(f.userid) AS n, 100.0 * sum(f.is_right) / nullif(count(f.userid), 0) AS pct_correct,
       (SELECT count(*) FROM knowledge_option o WHERE o.questionid = q.questionid AND o.optionid NOT IN (SELECT optionid FROM firsts)) AS n_unused,
       any_value(l.discrimination) AS discrimination
FROM knowledge_question q LEFT JOIN firsts f ON f.questionid = q.questionid LEFT JOIN links l ON l.questionid = q.questionid
WHERE q.simid IN (SELECT simid FROM sims)
GROUP BY q.simid, q.questionid, q.orderid, q.question
